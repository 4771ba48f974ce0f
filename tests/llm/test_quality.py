import math
import re
from collections import Counter

import numpy as np
import pytest

from tapeloom.llm.quality import fit_references, with_quality
from tapeloom.llm.queries import quality_rules, read_text_table
from tapeloom.llm.text_stats import js_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    with_conflicting_columns,
    split_on_whitespace,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_by_brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    ]


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_text_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def references(sample):
    return fit_references(sample)


@pytest.fixture(scope="module")
def judged(spark, sample_dir):
    return by_id(quality_rules(spark, sample_dir))


def test_js_distance_between_known_distributions():
    distances = js_distance(np.array([[5, 0], [0, 5], [5, 5]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_base_metrics_on_sample_data(sample, judged):
    for doc in sample.collect():
        assert [
            judged[doc.doc_id][name] for name in BASE_COLUMNS
        ] == base_by_brute_force(doc.text)
    assert not any(row.kept and row.base_failed for row in judged.values())


def test_filter_decisions_match_held_out_labels(spark, sample_dir, judged):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    for quality in (0, 1):
        rows = [judged[label.doc_id] for label in labels if label.quality == quality]
        assert (
            np.mean([row.kept == quality for row in rows if not row.base_failed]) > 0.95
        )


def test_distances_detect_all_caps_and_keyword_stuffing(
    spark, sample, references, judged
):
    english_docs = (
        doc for doc in sample.collect() if doc.lang == "en" and judged[doc.doc_id].kept
    )
    text = next(
        doc.text for doc in english_docs if 300 < judged[doc.doc_id].n_words < 600
    )
    common_words = {word.decode() for word in references["en"].vocabulary}
    # Both low-quality variants are synthetic test data.
    keywords = " ".join(
        word for word in text.split() if word.lower().strip(".,") not in common_words
    )
    docs = documents(spark, [text, text.upper(), keywords])
    original, all_caps, keyword_stuffed = with_quality(docs, references).collect()
    assert (original.kept, all_caps.kept, keyword_stuffed.kept) == (True, False, False)
    assert (
        all_caps.word_distance == original.word_distance
        and all_caps.class_distance > 0.5
    )
    assert (
        keyword_stuffed.class_distance < 0.15 and keyword_stuffed.word_distance > 0.35
    )


@pytest.mark.parametrize("lang", ["en", "unheard of", None])
def test_handles_edge_case_rows_and_conflicting_columns(spark, references, lang):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a\n\n \n \na\na\r\n# <b>",
        "a b c " * 50_000,
        "x " * 8,
        "x " * 9,
    ]
    docs = with_conflicting_columns(documents(spark, texts, lang), "kept", "fields")
    actual = with_quality(docs, references).collect()
    assert [[row[name] for name in BASE_COLUMNS] for row in actual] == list(
        map(base_by_brute_force, texts)
    )
    assert {(row.kept, row.fields) for row in actual} == {(False, "mine")}
    assert (actual[0].class_distance, actual[0].word_distance) == (None, None)


def test_references_are_independent_of_partitioning(sample, references):
    for lang, refitted in fit_references(sample.repartition(5)).items():
        assert refitted.vocabulary == references[lang].vocabulary
        assert np.array_equal(refitted.word_shares, references[lang].word_shares)
        assert np.array_equal(refitted.class_shares, references[lang].class_shares)


def test_handles_empty_and_punctuation_only_training_data(spark):
    empty_df = documents(spark, [])
    punctuation_df = documents(spark, ["! " * 200] * 10)
    assert with_quality(empty_df, fit_references(empty_df)).collect() == []
    assert not any(
        row.kept
        for row in with_quality(
            punctuation_df, fit_references(punctuation_df)
        ).collect()
    )
