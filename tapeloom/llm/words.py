"""Word tokenisation on ASCII whitespace, and hashing of word sequences."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.llm.arrays import lengths_to_offsets, find_true_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Any odd number can be the base of a polynomial hash, because it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes each input bit into all 64 bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """A tokenised batch of UTF-8 texts, stored as offsets to avoid a Python object per word.

    Words are indexed consecutively across the batch. Word ``i`` is ``data[starts[i]:ends[i]]``.
    Text ``t`` begins at byte ``text_starts[t]`` and has ``counts[t]`` words, starting at word
    index ``offsets[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = find_true_runs(
            (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        )
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        text_ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(length, len(self) + length) <= text_ends)

    def hashes(self, start_idx: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` words starting at each index in ``start_idx``."""
        sums, inverse_powers = self._prefix_sums
        return splitmix64_finalize(
            (sums[start_idx + length] - sums[start_idx]) * inverse_powers[start_idx]
        )

    def excerpts(self, start_idx: np.ndarray, end_idx: np.ndarray) -> list[bytes]:
        """Return the text of each half-open word range, preserving internal whitespace."""
        spans = zip(self.starts[start_idx].tolist(), self.ends[end_idx - 1].tolist())
        return [self.data[start:end] for start, end in spans]

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Short-word hashing is vectorised, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        pending = np.arange(len(self))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64_finalize(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        long_words = self.excerpts(pending, pending + 1)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.word_hashes * np.full(len(self), _HASH_BASE, np.uint64).cumprod(),
            out=sums[1:],
        )
        return sums, np.full(len(self), _INVERSE_HASH_BASE, np.uint64).cumprod()
