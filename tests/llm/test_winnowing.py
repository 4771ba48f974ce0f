import random

import pytest
from pyspark.sql import functions as F

from tapeloom.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_similarity,
    winnow,
    with_fingerprint,
)
from tapeloom.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def winnow_by_brute_force(hashes, window):
    starts = range(max(1, len(hashes) - window + 1) if hashes else 0)
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    positions = {
        min(indices, key=lambda pos: (hashes[pos] >> 31, -pos)) for indices in windows
    }
    return [(hashes[pos], pos) for pos in sorted(positions)]


def compute_rolling_hashes_sequentially(word_hashes, ngram_size):
    def rotate_left(value, bits):
        return (value % 2**64 << bits | value % 2**64 >> 64 - bits) % 2**64

    rolling_hash = 0
    for pos, word_hash in enumerate(word_hashes):
        rolling_hash = rotate_left(rolling_hash, 1) ^ word_hash % 2**64
        if pos >= ngram_size:
            rolling_hash ^= rotate_left(word_hashes[pos - ngram_size], ngram_size)
        if pos + 1 >= min(ngram_size, len(word_hashes)):
            yield (rolling_hash + 2**63) % 2**64 - 2**63


def test_selects_rightmost_minimum_on_ties(spark):
    hashes = F.lit([value << 40 for value in (5, 3, 9, 3, 8, 7, 7, 7, 9)])
    actual = spark.range(1).select(winnow(hashes, 4)).first()[0]
    assert [(entry.hash >> 40, entry.position) for entry in actual] == [(3, 3), (7, 7)]


@pytest.mark.parametrize(("gram_words", "window"), [(5, 8), (1, 1), (3, 7)])
def test_fingerprints_match_reference_rolling_hash(spark, gram_words, window):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "la " * 30,
        generate_text(rng, 50_000),
        *(generate_text(rng, n) for n in range(20)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint", "x", "hash")
    word_hashes = F.transform(
        split_words(F.lower("text")), lambda word: F.xxhash64(word)
    )
    fingerprints_df = with_fingerprint(docs, gram_words, window)
    for actual, hashes in fingerprints_df.select("fingerprint", word_hashes).collect():
        assert actual == winnow_by_brute_force(
            list(compute_rolling_hashes_sequentially(hashes, gram_words)), window
        )
    assert with_fingerprint(docs.limit(0)).collect() == []


def test_twelve_word_overlap_shares_hash_at_same_relative_position(spark):
    rng, rows = random.Random(2), []
    for _ in range(300):
        shared, offsets = generate_text(rng, 12), [rng.randrange(30), rng.randrange(30)]
        rows.append(
            (
                *offsets,
                *(
                    f"{generate_text(rng, n)} {shared} {generate_text(rng, 20)}"
                    for n in offsets
                ),
            )
        )
    pairs = spark.createDataFrame(rows, "here int, there int, one string, other string")
    fingerprints_df = pairs.select(
        "here", "there", fingerprint("one"), fingerprint("other")
    )
    for left_offset, right_offset, left, right in fingerprints_df.collect():
        assert {(h, pos - left_offset) for h, pos in left} & {
            (h, pos - right_offset) for h, pos in right
        }


def test_fingerprint_similarity_and_formatting(spark):
    rng = random.Random(3)
    shared, left, right = (generate_text(rng, 2000) for _ in range(3))
    rows = [(left, left.upper()), (None, ""), (left, right), (left, None)]
    rows.append((shared + left, shared + right))
    pairs = spark.createDataFrame(rows, "one string, other string")
    df = pairs.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    actual = df.select(
        fingerprint_similarity(df.one, df.other), format_fingerprint(df.other)
    ).collect()
    assert [row[0] for row in actual] == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.03)]
    assert actual[1][1] == "" and actual[0][1] != actual[2][1]


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    with_fingerprint(
        spark.range(3).select(F.col("id").cast("string").alias("text"))
    ).explain()
    plan = capsys.readouterr().out
    assert "Range" in plan and "Python" not in plan and "Exchange" not in plan
