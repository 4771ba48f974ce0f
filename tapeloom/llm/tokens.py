"""Batch tokenization of text columns using a ``tokenizers`` file."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tapeloom.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_text_size

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each cached word takes about 40 bytes.
WORD_CACHE_SIZE = 2_000_000

_SPACING_PROBE = " It's  a\ttest,\n\nof 12 3 \x0bwords \x0c\ŕé 漢 字 ! ? "
_WORDS_PER_CALL = 256


def default_tokenizer_file() -> str:
    """Return the default tokenizer's path under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a word's token ids do not depend on its context. Each word
    is then tokenized once and cached, which is several times faster.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text = self._ids([_SPACING_PROBE])
        per_word = self._ids(_SPACING_PROBE.split())
        self._by_word = np.array_equal(full_text[0], per_word[0])
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = np.zeros(0, np.uint32)
        self._word_offsets = lengths_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            return self._ids(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._word_offsets[cache_indices]
        lengths = (self._word_offsets[cache_indices + 1] - starts)[word_indices]
        ids = self._word_ids[concat_ranges(starts[word_indices], lengths)]
        return ids, lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, tokenizing and caching any misses."""
        if len(self._words) > self._remembered_words:
            # Frequent words tend to be cached first, so evict the newer half.
            n_retained = self._remembered_words // 2
            self._words, self._word_offsets = (
                self._words[:n_retained],
                self._word_offsets[: n_retained + 1],
            )
            self._word_ids = self._word_ids[: self._word_offsets[-1]]
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batches = batched(new_words.to_pylist(), _WORDS_PER_CALL)
        ids, _ = self._ids(["\n".join(batch) + "\n" for batch in batches])
        is_separator = ids == self._tokenizer.token_to_id("\n")
        ends = (
            len(self._word_ids)
            + np.flatnonzero(is_separator)
            - np.arange(len(new_words))
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = np.concatenate([self._word_ids, ids[~is_separator]])
        self._word_offsets = np.concatenate([self._word_offsets, ends])
        return cache_indices


class BroadcastEncoder:
    """A tokenizer read on the driver and broadcast, so executors don't need the tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        self._broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with the worker's cached encoder. See :meth:`Encoder.encode`."""
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        worker_state = self._broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)

    def count(self, text: Column | str) -> Column:
        """Return a column with each text's token count, or 0 for null."""

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in slice_by_text_size(texts):
                    yield pa.array(np.diff(self.encode(texts[rows])[1]))

        return count_tokens(text)
