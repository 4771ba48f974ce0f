import random
import re
from collections import Counter
from itertools import combinations, count, islice

import pytest

from tapeloom.llm import jaccard
from tapeloom.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tapeloom.llm.queries import jaccard_join, read_text_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)


def classes_by_brute_force(texts, shingle_size=5, threshold_percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_on_whitespace(text)]
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    component, n_links = {doc_id: doc_id for doc_id in shingles}, Counter()
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            n_links.update((left_id, right_id))
            min_root, max_root = sorted((component[left_id], component[right_id]))
            component = {
                key: min_root if root == max_root else root
                for key, root in component.items()
            }
    return sorted(
        (key, len(shingles[key]), component[key], n_links[key]) for key in shingles
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("group_sets", [4, 512])
def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, group_sets
):
    rng = random.Random(2)
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    distinct_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 30,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(80)),
        *(f"{boilerplate} {generate_text(rng, rng.randint(1, 25))}" for _ in range(40)),
        *chain,
        *(
            " ".join(distinct_words[start:end])
            for start, end in [(0, 104), (0, 79), (26, 104)]
        ),
        base_text.upper(),
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    expected = classes_by_brute_force(dict(enumerate(texts)))
    assert (
        collect_sorted_tuples(cluster_near_duplicates(docs, group_sets=group_sets))
        == expected
    )
    clusters_without_counts = cluster_near_duplicates(
        docs, group_sets=group_sets, count_links=False
    )
    assert collect_sorted_tuples(clusters_without_counts) == [
        row[:3] for row in expected
    ]


def test_small_shards_produce_the_same_clusters(spark):
    rng = random.Random(5)
    originals = [generate_text(rng, 80) for _ in range(40)]
    texts = [
        apply_random_edits(rng, text, n_edits)
        for n_edits in range(4)
        for text in originals
    ]
    clusters = cluster_near_duplicates(documents(spark, texts), shard_bytes=1000)
    assert collect_sorted_tuples(clusters) == classes_by_brute_force(
        dict(enumerate(texts))
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of group pairs compared in each step of a join."""
    pair_counts, original_links = [], jaccard._links

    def links_spy(groups, neighbours, percent):
        pair_counts.append(neighbours.count())
        return original_links(groups, neighbours, percent)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    return pair_counts


def test_large_cluster_is_connected_without_comparing_all_group_pairs(spark, compared):
    base_text = generate_text(random.Random(4), 100)
    # Each text appears twice, so no token is unique to a document and all 3000 sets stay distinct.
    docs = documents(spark, [f"{base_text} {i}" for i in range(3000)] * 2)
    clusters = cluster_near_duplicates(docs, group_sets=30, count_links=False)
    assert collect_sorted_tuples(clusters) == [
        (doc_id, 97, 0) for doc_id in range(6000)
    ]
    assert 0 < sum(compared) < 250


def test_counts_links_between_templated_texts_without_pairwise_comparison(
    spark, compared
):
    base_text = generate_text(random.Random(4), 100)
    docs = documents(spark, [f"{base_text} {i}" for i in range(3000)])
    clusters = cluster_near_duplicates(docs, group_sets=30)
    assert collect_sorted_tuples(clusters) == [
        (doc_id, 97, 0, 2999) for doc_id in range(3000)
    ]
    assert sum(compared) == 0


def test_templated_texts_above_and_below_threshold(spark):
    unique_words = (f"own{i}" for i in count())
    texts = [
        " ".join(
            [
                *(f"form{template_id}word{i}" for i in range(12)),
                *islice(unique_words, n_unique),
            ]
        )
        for template_id, suffix_lengths in enumerate(
            [[2], [3], [0, 4], [0, 5], [1, 2, 3, 4]]
        )
        for n_unique in suffix_lengths * 3
    ]
    clusters = cluster_near_duplicates(documents(spark, texts), 1)
    assert collect_sorted_tuples(clusters) == classes_by_brute_force(
        dict(enumerate(texts)), 1
    )


def test_sets_with_only_frequent_tokens(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 9)))
        for _ in range(200)
    ]
    clusters = cluster_near_duplicates(documents(spark, texts), 1, 60, group_sets=8)
    assert collect_sorted_tuples(clusters) == classes_by_brute_force(
        dict(enumerate(texts)), 1, 60
    )


def test_keeps_one_document_per_cluster(spark):
    rows = [
        *[(5, "same words", "en", "s", 10)] * 2,
        (-7, "Same  words", None, None, None),
        *[(8, None, "en", "s", 0)] * 2,
        (9, "b", "en", "s", 1),
        (9, "a", "en", "s", 1),
        (None, "same words", "en", "s", 10),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "component_id", "place", "shard"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([(-7, "Same  words"), (8, None), (9, "a"), (None, "same words")])


def test_heavily_repeated_row_is_partially_deduplicated_before_shuffle(
    spark, as_on_a_cluster, capsys
):
    text = generate_text(random.Random(5), 400)
    docs = spark.range(3000).selectExpr("least(id, 1)", f"if(id > 0, '{text}', '')")
    deduplicated_df = drop_near_duplicates(docs.toDF("doc_id", "text"))
    deduplicated_df.explain()
    assert re.search(r"WindowGroupLimit .*, 1, Partial", capsys.readouterr().out)
    assert collect_sorted_tuples(deduplicated_df) == [(0, ""), (1, text)]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_jaccard_join_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        read_text_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_tuples(
        jaccard_join(spark, sample_dir)
    ) == classes_by_brute_force(texts)
