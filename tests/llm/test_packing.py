import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tapeloom.llm.packing import (
    batch_by_length,
    optimal_bucket_bounds,
    build_padded_batches,
    compute_token_lengths,
)
from tapeloom.llm.queries import EOS_TOKEN_ID, training_batches
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def padded_size(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 99), st.integers(1, 50), min_size=1, max_size=9),
    st.data(),
)
def test_bucket_bounds_minimize_padding(histogram, data):
    n_buckets = data.draw(st.integers(1, 5))
    bounds = optimal_bucket_bounds(histogram, n_buckets)
    candidates = combinations(histogram, min(n_buckets, len(histogram)))
    min_size = min(
        padded_size(histogram, candidate)
        for candidate in candidates
        if max(histogram) in candidate
    )
    assert len(bounds) <= n_buckets and bounds == sorted(set(bounds))
    assert padded_size(histogram, bounds) == min_size


def test_assigns_each_token_to_one_batch_within_budget(spark):
    rng = random.Random(1)
    rows = [(doc_id, int(rng.lognormvariate(3, 1.2))) for doc_id in range(600)]
    rows += [(1000, 17)] * 300 + [
        (None, 5),
        (None, 9),
        (1001, None),
        (1002, 10_000),
        (1003, 64),
    ]
    lengths = with_conflicting_columns(
        spark.createDataFrame(rows, LENGTHS_SCHEMA), "start", "total", "slot"
    )
    packed = batch_by_length(lengths, 64, 4, 200).collect()

    tokens = Counter(
        (row.doc_id, row.start + n) for row in packed for n in range(row.n_tokens)
    )
    assert tokens == Counter(
        (doc_id, n) for doc_id, n_tokens in rows for n in range(n_tokens or 0)
    )
    assert len({(row.doc_id, row.copy_no, row.start) for row in packed}) == len(packed)
    bounds = optimal_bucket_bounds(Counter(row.n_tokens for row in packed), 4)
    slots_by_bucket = defaultdict(list)
    for row in packed:
        assert row.bucket_length == min(
            bound for bound in bounds if bound >= row.n_tokens
        )
        slots_by_bucket[row.bucket_length].append((row.batch_no, row.slot))
    for bound, slots in slots_by_bucket.items():
        assert sorted(slots) == [divmod(i, 200 // bound) for i in range(len(slots))]
    assert set(batch_by_length(lengths.repartition(3), 64, 4, 200).collect()) == set(
        packed
    )


def test_token_lengths_include_eos_token(spark):
    lengths = compute_token_lengths(documents(spark, [None, "", "the cat"]))
    assert [row.n_tokens for row in lengths.collect()] == [1, 1, 3]


def iter_batch_rows(batch):
    matrix = np.frombuffer(batch.input_ids, "<u4").reshape(-1, batch.bucket_length)
    return zip(batch.sequences, matrix.tolist(), strict=True)


def test_padded_batches_contain_each_token_exactly_once(spark, as_on_a_cluster):
    sizes = [*((i, 1 + 7 * i) for i in range(30)), (None, 5), *[(99, 17)] * 40]
    rows, token_origins, pad_id = [], [], 2**32 - 2
    for doc_id, size in [*sizes, (100, 5000)]:
        ids = np.arange(len(token_origins), len(token_origins) + size, dtype="<u4")
        rows.append((doc_id, len(token_origins), size, ids.tobytes()))
        token_origins += [(doc_id, pos) for pos in range(size)]
    tokens = with_conflicting_columns(
        spark.createDataFrame(rows, TOKENS_SCHEMA), "document", "slot", "lines"
    )

    actual_ids = []
    for batch in build_padded_batches(tokens, pad_id, 64, 4, 200).collect():
        assert len(batch.input_ids) <= 4 * 200
        for (doc_id, start, n_tokens), row in iter_batch_rows(batch):
            assert token_origins[row[0]] == (doc_id, start)
            assert row == [
                *range(row[0], row[0] + n_tokens),
                *[pad_id] * len(row[n_tokens:]),
            ]
            actual_ids += row[:n_tokens]
    assert sorted(actual_ids) == list(range(len(token_origins)))


def test_builds_training_batches_from_documents(spark, tmp_path, out_dir):
    docs = documents(spark, EDGE_CASE_TEXTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    batches = training_batches(spark, str(tmp_path), out_dir, pad_id=0).collect()
    ids_by_doc = {
        seq.doc_id: row[: seq.n_tokens]
        for batch in batches
        for seq, row in iter_batch_rows(batch)
    }
    assert {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()} == dict(
        compute_token_lengths(docs).collect()
    )
    assert {ids[-1] for ids in ids_by_doc.values()} == {EOS_TOKEN_ID}


def test_empty_table(spark):
    assert (
        build_padded_batches(spark.createDataFrame([], TOKENS_SCHEMA), 0).collect()
        == []
    )
    assert batch_by_length(spark.createDataFrame([], LENGTHS_SCHEMA)).collect() == []
