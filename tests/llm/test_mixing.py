import math
import random
from collections import Counter, defaultdict

import pytest

from tapeloom.llm.mixing import assign_cyclic_weights, build_mix_plan, apply_mix_plan
from tapeloom.llm.queries import source_mixing, read_text_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    with_conflicting_columns,
    split_on_whitespace,
)


def targets_by_brute_force(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in sources if name not in capped)
        targets = {
            name: remaining * weights[name] / uncapped_weight
            for name in sources
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_follows_targets(plan, docs):
    sizes, by_source = Counter(), defaultdict(list)
    for doc in docs:
        sizes[doc.source] += len(split_on_whitespace(doc.text))
    for row in plan:
        by_source[row.source].append(row)
    assert Counter(row.doc_id for row in plan) == Counter({doc.doc_id for doc in docs})
    for source, target in targets_by_brute_force(sizes).items():
        rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], rows[0].target)
            for row in rows
        )
        assert rows[0].target == pytest.approx(target)
        assert all(
            math.floor(rate) <= row.copies <= min(2, math.ceil(rate)) for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 1
        sampled_size = sum(row.copies * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows)


def test_handles_edge_case_sources_and_rows(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Zed", "", "é", "￿", "🙂", None]
    rows = [
        (n, "w " * rng.randrange(40), "en", rng.choice(sources), 0) for n in range(900)
    ]
    rows += [(900, None, None, "silent", None), (None, "a b", "en", None, 3)]
    rows += [(901, "twice", "en", "", 5)] * 2 + [(902, "w " * 20_000, "en", "long", 0)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "size", "copies", "key", "weight"
    )
    plan = build_mix_plan(docs, assign_cyclic_weights(docs))
    plan_rows = plan.collect()
    assert_follows_targets(plan_rows, docs.collect())
    assert set(
        build_mix_plan(docs.repartition(3), assign_cyclic_weights(docs)).collect()
    ) == set(plan_rows)
    assert set(
        build_mix_plan(docs, assign_cyclic_weights(docs), seed=1).collect()
    ) != set(plan_rows)

    copies = {row.doc_id: row.copies for row in plan_rows}
    expected = Counter(doc for doc in docs.collect() for _ in range(copies[doc.doc_id]))
    assert Counter(apply_mix_plan(docs, plan).collect()) == expected


def test_excludes_unlisted_sources_even_when_below_target(spark):
    weights = spark.createDataFrame([("s0", 1.0)], "source string, weight double")
    plan = build_mix_plan(documents(spark, ["a b"] * 6), weights).collect()
    assert {(row.source, row.copies) for row in plan} == {
        ("s0", 2),
        ("s1", 0),
        ("s2", 0),
    }


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        apply_mix_plan(
            docs, build_mix_plan(docs, assign_cyclic_weights(docs))
        ).collect()
        == []
    )


def test_source_mixing_on_sample_data(spark, sample_dir):
    plan = source_mixing(spark, sample_dir).collect()
    assert_follows_targets(
        plan, read_text_table(spark, sample_dir, "documents").collect()
    )
    assert all(row.taken == row.copies * row["size"] for row in plan)
