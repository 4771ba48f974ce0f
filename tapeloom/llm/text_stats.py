"""Vectorized per-text statistics for the quality filters."""

import string
import unicodedata
from collections.abc import Sequence

import numpy as np

from tapeloom.llm.arrays import coverage_mask, segment_sums
from tapeloom.llm.words import Words

CHARACTER_CLASSES = (
    "space",
    "line_break",
    "markup",
    "exclamation",
    "upper",
    "letter",
    "digit",
    "punctuation",
    "other",
)
REPEAT_WORDS = 8

_CLASS_BY_CHARACTER = {
    **dict.fromkeys(" \t\x0b\x0c\r", "space"),
    "\n": "line_break",
    **dict.fromkeys("#*$%&|<>", "markup"),
    **dict.fromkeys("!?", "exclamation"),
}
# Keyed by Unicode general category, or by its first letter as a fallback.
_CLASS_BY_UNICODE_CATEGORY = {
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}

_LOWER_CASE = bytes(range(256)).lower()
_PUNCTUATION = string.punctuation.encode()


def count_character_classes(texts: Sequence[bytes]) -> np.ndarray:
    """Count each text's code points in each of :data:`CHARACTER_CLASSES`."""
    decoded = [text.decode(errors="replace") for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    alphabet = [*range(128), *np.unique(codes[codes > 127]).tolist()]
    class_by_code = np.zeros(max(alphabet) + 1, np.uint8)
    class_by_code[alphabet] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code))) for code in alphabet
    ]
    n_classes = len(CHARACTER_CLASSES)
    bins = np.repeat(np.arange(len(texts)) * n_classes, list(map(len, decoded)))
    bins += class_by_code[codes]
    return np.bincount(bins, minlength=len(texts) * n_classes).reshape(
        len(texts), n_classes
    )


def normalize_words(texts: Sequence[bytes]) -> Words:
    """Remove ASCII punctuation, lowercase ASCII letters and split the texts into words."""
    return Words([text.translate(_LOWER_CASE, _PUNCTUATION) for text in texts])


def word_counts(texts: Sequence[bytes], vocabulary: Sequence[bytes]) -> np.ndarray:
    """Count vocabulary words in each normalized text. The last column counts all other words."""
    words = normalize_words(texts)
    vocabulary_hashes = Words(vocabulary).word_hashes
    columns = np.full(len(words), len(vocabulary_hashes))
    for column, word_hash in enumerate(vocabulary_hashes):
        columns[words.word_hashes == word_hash] = column
    n_columns = len(vocabulary_hashes) + 1
    bins = words.owners.astype(np.int64) * n_columns + columns
    return np.bincount(bins, minlength=len(texts) * n_columns).reshape(
        len(texts), n_columns
    )


def find_reused_words(texts: Sequence[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Return the normalized words repeated within a text, and how many texts repeat each."""
    words = normalize_words(texts)
    text_word_keys = words.word_hashes + words.owners.astype(np.uint64)
    order = np.argsort(text_word_keys)
    is_duplicate = np.diff(text_word_keys[order]) == 0
    repeat_positions = order[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]
    _, first_indices, counts = np.unique(
        words.word_hashes[repeat_positions], return_index=True, return_counts=True
    )
    return (
        words.excerpts(
            repeat_positions[first_indices], repeat_positions[first_indices] + 1
        ),
        counts,
    )


def repeated_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_repeated_ngram_words(words: Words) -> np.ndarray:
    """Count each text's words covered by n-grams (n = :data:`REPEAT_WORDS`) repeated within it."""
    starts = words.windows(REPEAT_WORDS)
    text_ngram_keys = words.hashes(starts, REPEAT_WORDS) + words.owners[starts].astype(
        np.uint64
    )
    order = np.argsort(text_ngram_keys)
    matches = np.flatnonzero(np.diff(text_ngram_keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([matches, matches + 1])]]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WORDS, len(words)),
        words.offsets,
    )


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) of each row of counts from a distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean_entropy = (_entropy(probs) + _entropy(reference)) / 2
    return np.sqrt(np.maximum(_entropy((probs + reference) / 2) - mean_entropy, 0))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -np.sum(probs * np.log2(np.where(probs > 0, probs, 1)), axis=-1)


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    default_class = _CLASS_BY_UNICODE_CATEGORY.get(
        category
    ) or _CLASS_BY_UNICODE_CATEGORY.get(category[0], "other")
    return _CLASS_BY_CHARACTER.get(character, default_class)
