"""Quality filters that compare a document's character and word distributions with its language's.

Reference distributions are fitted on all documents of each language. Short texts deviate from them
through sampling noise, so the thresholds widen as texts get shorter, and the shortest texts skip
the distance checks.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm import text_stats
from tapeloom.llm.arrays import (
    map_to_rows,
    split_text_batches,
    slice_by_text_size,
    to_utf8_bytes,
)
from tapeloom.llm.columns import with_struct_fields
from tapeloom.llm.text_stats import CHARACTER_CLASSES, js_distance
from tapeloom.llm.words import Words

# Shorter texts are not representative of their language and are excluded from fitting.
REFERENCE_TEXT_BYTES = 200

# Frequencies use fixed-point integers so that sums are exact regardless of aggregation order.
_CLASS_FREQUENCY_SCALE = 1000
_WORD_FREQUENCY_SCALE = 1_000_000

_QUALITY_FIELDS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "class_distance": "double",
    "word_distance": "double",
}


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and common words (plus an "other" bin)."""

    class_shares: np.ndarray
    vocabulary: Sequence[bytes]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Base rule thresholds, maximum distances for long texts, and minimum lengths to check them.

    The first ``free_digits`` digits are ignored so that a few numbers don't fail a short text.
    """

    min_words: int = 20
    repeat_percent: int = 30
    class_distance: float = 0.18
    class_guard_chars: int = 100
    free_digits: int = 40
    word_distance: float = 0.3
    word_guard_words: int = 50


def fit_references(
    docs: DataFrame,
    vocabulary_size: int = 24,
    min_docs: int = 10,
    max_languages: int = 1000,
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_docs`` sufficiently long texts.

    Character class frequencies are medians across documents, for robustness to outliers. The
    vocabulary holds the words that are repeated within the most documents, with ties broken by byte
    order. Word frequencies are means across documents. Raises ``ValueError`` if more than
    ``max_languages`` languages qualify.
    """
    texts = docs.select(F.col("lang").cast("string"), "text").where(
        F.col("lang").isNotNull() & (F.octet_length("text") >= REFERENCE_TEXT_BYTES)
    )
    doc_counts = texts.groupBy("lang").count().where(F.col("count") >= min_docs)
    languages = [row.lang for row in doc_counts.limit(max_languages + 1).collect()]
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} common values")
    texts = texts.where(F.col("lang").isin(languages))
    vocabularies = _build_vocabularies(texts, vocabulary_size)
    frequencies = _aggregate_frequencies(texts, vocabularies)
    references = {}
    for lang in sorted(languages):
        classes, words = np.split(np.array(frequencies[lang]), [len(CHARACTER_CLASSES)])
        references[lang] = LanguageReference(
            classes / max(classes.sum(), 1),
            vocabularies[lang],
            words / max(words.sum(), 1),
        )
    return references


def with_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each row's ``text`` for its ``lang``, adding or replacing the quality columns.

    The columns are ``n_words``; ``word_chars``; ``n_symbols`` (any of ``#*$%&|<>``);
    ``n_dup_lines``; ``n_repeat_words`` (words in repeated 8-grams); ``base_failed`` (too few words,
    or too many repeated); ``class_distance`` and ``word_distance`` (null if the text is too short
    or there is no reference); and ``kept`` (the base rules and both distance checks pass).

    Null text is treated as empty and fails. If a row's language is null or has no reference, its
    character classes are compared with the nearest reference and the word check is skipped. A
    distance equal to its threshold passes. Duplicate rows get the same result.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _QUALITY_FIELDS.items())
    )
    def compute_quality(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, langs in batches:
            for rows in slice_by_text_size(texts):
                yield _evaluate_quality(
                    to_utf8_bytes(texts[rows]), langs[rows], references, thresholds
                )

    return with_struct_fields(
        docs,
        compute_quality("text", F.col("lang").cast("string")),
        list(_QUALITY_FIELDS),
    )


def _group_by_language(
    texts: Sequence[bytes], langs: pa.Array
) -> Iterator[tuple[str, list, list]]:
    rows_by_lang = defaultdict(list)
    for row, lang in enumerate(langs.to_pylist()):
        rows_by_lang[lang].append(row)
    for lang, rows in rows_by_lang.items():
        yield lang, rows, [texts[row] for row in rows]


def _build_vocabularies(
    texts: DataFrame, vocabulary_size: int
) -> dict[str, list[bytes]]:
    def count_reused_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            for lang, _, lang_texts in _group_by_language(
                to_utf8_bytes(batch["text"]), batch["lang"]
            ):
                words, counts = text_stats.find_reused_words(lang_texts)
                yield from (
                    (lang, word, n_docs) for word, n_docs in zip(words, counts.tolist())
                )

    rank_window = Window.partitionBy("lang").orderBy(F.desc("n_docs"), "word")
    top_words = (
        map_to_rows(
            texts, count_reused_words, "lang string, word binary, n_docs bigint"
        )
        .groupBy("lang", "word")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= vocabulary_size)
    )
    vocabularies = defaultdict(list)
    for row in sorted(top_words.collect(), key=lambda row: row.rank):
        vocabularies[row.lang].append(bytes(row.word))
    return vocabularies


def _aggregate_frequencies(
    texts: DataFrame, vocabularies: Mapping[str, Sequence[bytes]]
) -> dict[str, list]:
    """Return each language's median class frequencies, followed by its summed word frequencies."""

    def aggregate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            for lang, _, lang_texts in _group_by_language(
                to_utf8_bytes(batch["text"]), batch["lang"]
            ):
                for index, class_freqs in enumerate(
                    _quantize_frequencies(
                        text_stats.count_character_classes(lang_texts),
                        _CLASS_FREQUENCY_SCALE,
                    ).T
                ):
                    for frequency, n_docs in zip(
                        *np.unique(class_freqs, return_counts=True)
                    ):
                        yield lang, index, frequency, n_docs
                word_freqs = _quantize_frequencies(
                    text_stats.word_counts(lang_texts, vocabularies[lang]),
                    _WORD_FREQUENCY_SCALE,
                )
                for index, total in enumerate(
                    word_freqs.sum(axis=0), start=len(CHARACTER_CLASSES)
                ):
                    yield lang, index, None, total

    median_or_sum = F.coalesce(
        F.percentile("share", 0.5, F.col("weight")), F.sum("weight")
    )
    partials = map_to_rows(
        texts, aggregate_batches, "lang string, cell int, share bigint, weight bigint"
    )
    frequencies = defaultdict(list)
    for lang, _, value in sorted(
        partials.groupBy("lang", "cell").agg(median_or_sum).collect()
    ):
        frequencies[lang].append(value)
    return frequencies


def _quantize_frequencies(counts: np.ndarray, scale: int) -> np.ndarray:
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (counts * scale + totals // 2) // totals


def _evaluate_quality(
    texts: Sequence[bytes],
    langs: pa.Array,
    references: Mapping[str, LanguageReference],
    thresholds: QualityThresholds,
) -> pa.StructArray:
    words = Words(texts)
    class_counts = text_stats.count_character_classes(texts)
    counts_by_class = dict(zip(CHARACTER_CLASSES, class_counts.T))
    n_chars = class_counts.sum(axis=1)
    n_repeat_words = text_stats.count_repeated_ngram_words(words)
    base_failed = (words.counts < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.repeat_percent * words.counts
    )
    counts_by_class["digit"] -= np.minimum(
        counts_by_class["digit"], thresholds.free_digits
    )
    class_distance, word_distance, word_threshold = np.full((3, len(texts)), np.nan)
    for lang, rows, lang_texts in _group_by_language(texts, langs):
        reference = references.get(lang)
        for candidate in [reference] if reference else references.values():
            distances = js_distance(class_counts[rows], candidate.class_shares)
            class_distance[rows] = np.fmin(class_distance[rows], distances)
        if reference:
            word_counts = text_stats.word_counts(lang_texts, reference.vocabulary)
            word_distance[rows] = js_distance(word_counts, reference.word_shares)
            word_threshold[rows] = _adjusted_distance_threshold(
                thresholds.word_distance, word_counts
            )
    class_distance[n_chars < thresholds.class_guard_chars] = np.nan
    word_distance[words.counts < thresholds.word_guard_words] = np.nan
    class_threshold = _adjusted_distance_threshold(
        thresholds.class_distance, class_counts
    )
    columns = [
        words.counts,
        n_chars - counts_by_class["space"] - counts_by_class["line_break"],
        counts_by_class["markup"],
        list(map(text_stats.repeated_lines, texts)),
        n_repeat_words,
        base_failed,
        ~(
            base_failed
            | (class_distance > class_threshold)
            | (word_distance > word_threshold)
        ),
        class_distance,
        word_distance,
    ]
    arrays = [pa.array(column, from_pandas=True) for column in columns]
    return pa.StructArray.from_arrays(arrays, list(_QUALITY_FIELDS))


def _adjusted_distance_threshold(
    base_threshold: float, counts: np.ndarray
) -> np.ndarray:
    """Widen the threshold by the divergence expected from sampling noise at each sample size."""
    sampling_bias = (counts.shape[1] - 1) / (
        8 * math.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(base_threshold**2 + sampling_bias)
