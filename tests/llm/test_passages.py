import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tapeloom.llm.passages import remove_repeated_passages
from tapeloom.llm.queries import substring_dedup, read_text_table
from tapeloom.llm.words import Words
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)


def deduplicate_by_brute_force(texts, window):
    words_by_doc = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + i for start in duplicate_starts for i in range(window)
        }
        yield [word for pos, word in enumerate(words) if pos not in removed_positions]


def assert_matches_brute_force(spark, texts, window, **options):
    actual = by_id(remove_repeated_passages(documents(spark, texts), window, **options))
    assert len(actual) == len(texts)
    for doc_id, expected in enumerate(deduplicate_by_brute_force(texts, window)):
        row, words = actual[doc_id], split_on_whitespace(texts[doc_id])
        assert split_on_whitespace(row.text) == expected
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(expected))
        removed_positions = {
            start + i for start, length in row.removed for i in range(length)
        }
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == expected
        if not row.n_removed:
            assert row.text == texts[doc_id]


def test_removes_duplicate_passages_across_and_within_documents(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    words = passage.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 20)}\n{passage}\t{generate_text(rng, 20)}"
            for _ in range(40)
        ),
        *(apply_random_edits(rng, passage, 1) for _ in range(20)),
        " ".join(words[3:37]),
        "\n ".join(words[3:38]),
        "x" + " ".join(words[3:38]),
        passage.upper(),
        "la " * 35,
        "lu " * 36,
        "one two three " * 30 + generate_text(rng, 10),
        long_text,
        apply_random_edits(rng, long_text, 50),
        generate_text(rng, 300),
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [2, 7, 12])
def test_removes_overlapping_duplicates_across_multiple_automata(spark, window):
    rng = random.Random(window)
    vocabulary = (
        "ab" if window > 7 else "abc" if window > 2 else [f"w{n}" for n in range(70)]
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(90)]
    assert_matches_brute_force(
        spark, texts, window, shard_bytes=400, automaton_bytes=100
    )


def test_handles_very_long_words_in_repeated_passages(spark):
    texts = [f"one two {'x' * 3_000_000}{suffix} three four" for suffix in "aab"]
    assert_matches_brute_force(spark, texts, 3)


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    def hash_by_length(self):
        return (self.ends - self.starts).astype(np.uint64)

    monkeypatch.setattr(Words, "word_hashes", property(hash_by_length))
    texts = ["a bb ccc dddd", "e ff ggg hhhh"]
    actual = remove_repeated_passages(documents(spark, texts), 4).collect()
    assert sorted(row.text for row in actual) == texts


def test_preserves_whitespace_between_remaining_words(spark):
    texts = ["first\tline\nsame old words\nlast  line", "same old words"]
    actual = by_id(remove_repeated_passages(documents(spark, texts), 3))
    assert [actual[0].text, actual[1].text] == ["first\tline\nlast  line", ""]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(1, "a b c d", "en", "s", 7)] * 2 + [(None, "e f g h", None, None, None)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "shard", "others", "N_WORDS"
    )
    actual = remove_repeated_passages(docs, 3).collect()
    assert Counter((row.doc_id, row.text, row.n_words) for row in actual) == {
        (1, "", 4): 2,
        (None, "e f g h", 4): 1,
    }
    assert {(row.shard, row.others, row["a.b"]) for row in actual} == {("mine",) * 3}


def test_handles_duplicate_rows_across_shards(spark):
    rows = [(None, "a b c d", "en", "s", 7)] * 300 + [(1, "x b c d", "en", "s", 7)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "size", "repeats"
    )
    actual = remove_repeated_passages(docs, 3, shard_bytes=500).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == {
        (None, ""): 300,
        (1, "x"): 1,
    }


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_substring_dedup_on_sample_data(spark, sample_dir):
    docs = read_text_table(spark, sample_dir, "documents").collect()
    actual = by_id(substring_dedup(spark, sample_dir))
    for doc, expected in zip(
        docs, deduplicate_by_brute_force([doc.text for doc in docs], 35)
    ):
        assert actual[doc.doc_id].n_removed == len(split_on_whitespace(doc.text)) - len(
            expected
        )
        assert (
            actual[doc.doc_id].kept_sha256
            == hashlib.sha256(" ".join(expected).encode()).hexdigest()
        )
