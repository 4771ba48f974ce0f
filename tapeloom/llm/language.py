"""Language identification with a byte-level bidirectional GRU.

The full text is split into fixed-size windows that are scored in batches. The network classifies
every byte, and document probabilities are the mean over all bytes. The score of a multilingual text
therefore approximates the fraction written in its dominant language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.arrays import slice_by_text_size, to_utf8_bytes
from tapeloom.llm.columns import temp_column_name, with_struct_fields
from tapeloom.llm.gru import PAD, Network, train

UNDETERMINED = "und"

WINDOW_BYTES = 64
EXCERPT_CHARS = 512

_PREDICTION_SCHEMA = "lang_pred string, score double"
_LETTER_PATTERN = regex.compile(r"\p{L}")
_TRAINING_BATCH_SIZE = 96
_MAX_STEPS = 5000
_MAX_DOWNSAMPLED_LANGUAGES = 1000
# Oversample because duplicates and texts without letters are dropped after sampling.
_OVERSAMPLING_FACTOR = 3
# Windows per batch, sized so that their hidden states fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the language labels and the trained network."""

    languages: tuple[str, ...]
    network: Network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return per-language probabilities for each text, or zeros for an empty text."""
        window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
        windows = _encode_windows(texts, window_counts)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            byte_ids = np.ascontiguousarray(windows[batch].T)
            byte_probs = (
                self.network.probabilities(byte_ids) * (byte_ids != PAD)[:, None]
            )
            np.add.at(
                prob_sums,
                text_indices[batch],
                byte_probs.sum(axis=0).T.astype(np.float64),
            )
        return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i
            for i, text in enumerate(texts.to_pylist())
            if _LETTER_PATTERN.search(text or "")
        ]
        if valid_indices and self.languages:
            probs = self.probabilities(to_utf8_bytes(texts.take(valid_indices)))
            labels[valid_indices] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1).round(4)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = 1000,
    sample_rows: int = 50_000,
    hidden_size: int = 16,
    steps_per_language: int = 75,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on a sample of rows with a ``lang`` and a ``text`` containing letters.

    Sampling is hash-based over all rows and stratified by language, with at most
    ``rows_per_language`` per language and ``sample_rows`` in total. Each row contributes an excerpt
    of up to :data:`EXCERPT_CHARS` characters from a pseudorandom offset, and excerpts are
    deduplicated. If no rows qualify, the model has no languages.
    """
    n_offsets = F.greatest(F.lit(1), F.length("text") - EXCERPT_CHARS + 1)
    excerpt = F.substring(
        "text", 1 + F.pmod(F.hash("text", F.lit(seed)), n_offsets), EXCERPT_CHARS
    )
    sample_window = Window.partitionBy("lang").orderBy(
        F.xxhash64("excerpt", F.lit(seed))
    )
    sample = (
        _downsample_by_language(
            labelled_docs, _OVERSAMPLING_FACTOR * rows_per_language, seed
        )
        .select("lang", excerpt.alias("excerpt"))
        .filter(F.col("excerpt").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= rows_per_language)
        .orderBy("place", "lang")
        .limit(sample_rows)
        .collect()
    )
    languages = sorted({row.lang for row in sample})
    examples = [
        [row.excerpt.encode() for row in sample if row.lang == lang]
        for lang in languages
    ]
    rng = np.random.default_rng(seed)
    network = Network.initial(hidden_size, len(languages), rng)
    if len(languages) > 1:
        steps = min(_MAX_STEPS, steps_per_language * len(languages))
        network = train(
            network, _training_batches(examples, rng), np.linspace(0.04, 0.001, steps)
        )
    return LanguageModel(tuple(languages), network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), replacing any columns with those names.

    Predictions depend only on the full ``text``, so duplicate rows get the same result. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first.
    """
    return with_struct_fields(
        docs, _make_predictor(model)("text"), ["lang_pred", "score"]
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a known language."""
    pred_col = temp_column_name("language")
    is_identified = (F.col(pred_col).lang_pred != UNDETERMINED) & (
        F.col(pred_col).score >= min_score
    )
    return (
        docs.withColumn(pred_col, _make_predictor(model)("text"))
        .filter(is_identified)
        .drop(pred_col)
    )


def _downsample_by_language(
    labelled_docs: DataFrame, target_rows: int, seed: int
) -> DataFrame:
    """Downsample frequent languages to about ``target_rows`` each, without shuffling the texts."""
    docs = labelled_docs.select(F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    lang_counts = docs.groupBy("lang").count().filter(F.col("count") > target_rows)
    top_langs = (
        lang_counts.orderBy(F.desc("count"), "lang")
        .limit(_MAX_DOWNSAMPLED_LANGUAGES)
        .collect()
    )
    if not top_langs:
        return docs
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in top_langs
            for item in (lang, target_rows / count)
        )
    )
    uniform_hash = F.xxhash64("text", F.lit(seed)) / 2.0**64 + 0.5
    return docs.filter(
        uniform_hash
        <= F.coalesce(F.try_element_at(fractions, F.col("lang")), F.lit(1.0))
    )


def _make_predictor(model: LanguageModel):
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_text_size(texts):
                yield model.predict(texts[row_slice])

    return predict_language


def _encode_windows(texts: Sequence[bytes], window_counts: Sequence[int]) -> np.ndarray:
    """Encode texts as padded byte windows, lowercasing ASCII letters for case insensitivity."""
    padded = (
        text.ljust(count * WINDOW_BYTES, bytes([PAD]))
        for text, count in zip(texts, window_counts)
    )
    return np.frombuffer(b"".join(padded).lower(), np.uint8).reshape(-1, WINDOW_BYTES)


def _training_batches(
    examples: Sequence[Sequence[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of windows, truncating some to mimic a text's last window."""
    while True:
        labels = rng.integers(len(examples), size=_TRAINING_BATCH_SIZE)
        windows = []
        for label, (text_rand, start_rand, width_rand) in zip(
            labels, rng.random((_TRAINING_BATCH_SIZE, 3))
        ):
            text = examples[label][int(text_rand * len(examples[label]))]
            width = min(WINDOW_BYTES, 4 + int(4 * width_rand * WINDOW_BYTES))
            start = int(start_rand * max(1, len(text) - width + 1))
            windows.append(text[start : start + width])
        yield np.ascontiguousarray(
            _encode_windows(windows, [1] * len(windows)).T
        ), labels
