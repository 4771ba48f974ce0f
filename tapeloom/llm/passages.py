"""Substring deduplication using Aho-Corasick automata.

A **window** is a fixed number of consecutive words. It is **repeated** if the same words also start
at any other position in the corpus. The algorithm has three stages:

1. *Generate candidates.* Each window selects one of its shorter n-grams as its anchor (a
   minimizer), based only on content. A window can only repeat if its anchor does, and there are an
   eighth as many anchors as windows. Runs of windows with repeated anchors are extracted as
   **candidate spans**.
2. *Verify.* The windows in the candidate spans are counted. Repeated windows that always occur
   consecutively are chained into a **passage**, so a repeated window never occurs outside its
   passage. Passages are then counted by text, which removes the reliance on 64-bit hashes.
3. *Match.* Each shard of the corpus compiles the passages it may contain into Aho-Corasick
   automata, and scans all its documents with them.

Only hashes and passages are shuffled, never positions, and automaton size is bounded regardless of
corpus size.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.arrays import (
    bounded_slices,
    change_mask,
    coverage_mask,
    find_true_runs,
    segment_sums,
    to_utf8_bytes,
)
from tapeloom.llm.columns import quoted
from tapeloom.llm.shards import MAX_COUNT, SHARD, Shards
from tapeloom.llm.staging import scratch_folder, materialize
from tapeloom.llm.words import Words, splitmix64_finalize

WINDOW_WORDS = 35

# An automaton uses about 80 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 1 << 20

# Small enough that a typical shard's passages fit in a single automaton.
SHARD_BYTES = 2 << 20

# Automata are freed recursively, so passage length must be bounded. Chains are split every
# _PASSAGE_WINDOWS windows, and words longer than _MAX_WORD_BYTES are matched by their digest.
_PASSAGE_WINDOWS = 512
_MAX_WORD_BYTES = 63

_TEXT_COUNTS_SCHEMA = f"{SHARD} int, text string, occurrences bigint"
_SPAN_TYPE = pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word covered by any occurrence of a repeated window.

    ``docs`` must have ``doc_id`` and ``text``. Each row is returned once, with ``n_words`` (before
    removal), ``n_removed`` and the ``removed`` word ranges, replacing any columns with those names.
    Repeats are detected on the input text, including within a single document. Whitespace between
    retained words is preserved, so a text with nothing removed is unchanged, as are null and empty
    texts. Duplicate rows count as repeats of each other. ``doc_id`` may be null or duplicated.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    passthrough_cols = [name for name in docs.columns if name != "text"]
    rows = docs.select(
        "doc_id", "text", F.struct(*map(quoted, passthrough_cols)).alias("others")
    )
    shards = Shards.deal(rows, shard_bytes)
    passages = find_repeated_passages(shards, window_words)
    result_types = {
        "n_words": "bigint",
        "n_removed": "bigint",
        "removed": "array<struct<first_word: bigint, n_words: bigint>>",
    }
    result_cols = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in result_types.items()
    ]

    def deduplicate_shard(rows: pa.Table, passages: pa.Table) -> pa.Table:
        texts = to_utf8_bytes(rows["text"])
        return _remove_flagged_words(
            rows,
            texts,
            _match_passages(texts, to_utf8_bytes(passages["text"]), automaton_bytes),
        )

    deduped = (
        shards.rows.groupBy(SHARD)
        .cogroup(passages.groupBy(SHARD))
        .applyInArrow(
            deduplicate_shard, rows.select("others", "text", *result_cols).schema
        )
    )
    retained_cols = [name for name in docs.columns if name.lower() not in result_types]
    restored_cols = [
        deduped.text if name == "text" else deduped.others[name].alias(name)
        for name in retained_cols
    ]
    return deduped.select(*restored_cols, *result_types)


def find_repeated_passages(
    shards: Shards, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the ``text`` of each verified passage, once per ``shard`` that contains it."""
    text_shards = Shards(shards.rows.select(SHARD, "text"), shards.count)
    with scratch_folder(shards.rows.sparkSession) as scratch_dir:
        candidates = text_shards.with_totals(
            partial(_Anchors, window_words), _TEXT_COUNTS_SCHEMA
        )
        candidate_shards = Shards(materialize(candidates, scratch_dir), shards.count)
        passages = materialize(
            candidate_shards.with_totals(
                partial(_WindowChains, window_words), _TEXT_COUNTS_SCHEMA
            )
        )
    passages = passages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    totals = passages.groupBy("digest").agg(F.sum("occurrences").alias("occurrences"))
    # Single-occurrence passages only arise from hash collisions, so this table is nearly empty.
    false_positives = materialize(totals.filter(F.col("occurrences") < 2))
    return passages.join(false_positives, "digest", "left_anti").select(SHARD, "text")


class _Anchors:
    """Select anchors for a shard's windows and extract candidate spans around repeated anchors."""

    weights = None

    def __init__(self, window_words: int, rows: pa.Table):
        self._shard = rows[SHARD][0]
        self._window_words = window_words
        self._words = words = Words(to_utf8_bytes(rows["text"]))
        self._windows = words.windows(window_words)
        ngrams_per_window = 1 << (window_words // 2).bit_length() - 1
        anchor_words = window_words - ngrams_per_window + 1
        positions = np.arange(len(words) - anchor_words + 1)
        hashes = words.hashes(positions, anchor_words)
        # Pack the position into the low bits so that the minimum also gives the argmin.
        minimizers = (hashes >> 32 << 32) | positions.astype(np.uint64)
        for level in range(ngrams_per_window.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        anchors = minimizers[self._windows].astype(np.uint32)
        is_new_anchor = change_mask(anchors)
        self._anchor_numbers = np.cumsum(is_new_anchor) - 1
        self.keys = splitmix64_finalize(hashes[anchors[is_new_anchor]])

    def finish(self, totals: np.ndarray) -> pa.Table:
        is_candidate = np.zeros(len(self._words), bool)
        is_candidate[self._windows] = totals[self._anchor_numbers] > 1
        run_starts, run_ends = find_true_runs(is_candidate)
        spans = self._words.excerpts(run_starts, run_ends + self._window_words - 1)
        return _build_text_counts_table(self._shard, Counter(spans))


class _WindowChains:
    """Chain a shard's candidate windows into passages using window and transition counts."""

    def __init__(self, window_words: int, rows: pa.Table):
        self._shard = rows[SHARD][0]
        self._window_words = window_words
        self._words = words = Words(to_utf8_bytes(rows["text"]))
        self._copies = rows["occurrences"].to_numpy()[words.owners]
        self._windows = words.windows(window_words)
        self._steps = words.windows(window_words + 1)
        self.keys = np.concatenate(
            [
                words.hashes(self._windows, window_words),
                words.hashes(self._steps, window_words + 1),
            ]
        )
        self.weights = self._copies[np.concatenate([self._windows, self._steps])]

    def finish(self, totals: np.ndarray) -> pa.Table:
        counts = totals[: len(self._windows)]
        transition_counts = np.zeros(len(self._words), np.uint32)
        transition_counts[self._steps + 1] = totals[len(self._windows) :]
        # Adjacent windows always co-occur if their transition count equals both window counts.
        is_chained = (
            (transition_counts[self._windows] == counts)
            & ~change_mask(counts)
            & (counts < MAX_COUNT)
        )
        chain_starts = np.maximum.accumulate(np.where(is_chained, 0, self._windows))
        is_passage_start = (self._windows - chain_starts) % _PASSAGE_WINDOWS == 0
        first_windows = self._windows[is_passage_start & (counts > 1)]
        last_windows = self._windows[np.roll(is_passage_start, -1) & (counts > 1)]
        excerpts = self._words.excerpts(
            first_windows, last_windows + self._window_words
        )
        raw_counts = _sum_counts_by_text(excerpts, self._copies[first_windows].tolist())
        passage_counts = _sum_counts_by_text(
            map(_normalize_whitespace, raw_counts), raw_counts.values()
        )
        return _build_text_counts_table(self._shard, passage_counts)


def _match_passages(
    texts: Sequence[bytes], passages: Sequence[bytes], automaton_bytes: int
) -> np.ndarray:
    """Return a boolean mask of the words in ``texts`` that are covered by a passage match."""
    # Passages never contain newlines, so a match cannot span two texts.
    words = Words([_normalize_whitespace(text) + b" \n" for text in texts])
    joined_text = words.data.decode("latin-1")
    is_matched = np.zeros(len(words), bool)
    for batch in bounded_slices(
        [len(passage) for passage in passages], automaton_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage in passages[batch]:
            automaton.add_word(
                f" {passage.decode('latin-1')} ", passage.count(b" ") + 1
            )
        automaton.make_automaton()
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(joined_text)), np.int64
        )
        ends = np.searchsorted(words.ends, matches[0::2]) + 1
        is_matched |= coverage_mask(ends - matches[1::2], ends, len(words))
    return is_matched


def _remove_flagged_words(
    rows: pa.Table, texts: Sequence[bytes], is_removed: np.ndarray
) -> pa.Table:
    """Remove the flagged words and their trailing whitespace from each row's text."""
    words = Words(texts)
    n_removed = segment_sums(is_removed, words.offsets)
    cleaned = list(texts)
    removed_spans = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        byte_offsets = np.append(
            words.starts[word_slice] - words.text_starts[row], len(texts[row])
        )
        run_starts, run_ends = find_true_runs(is_removed[word_slice])
        retained_ranges = zip(
            [0, *byte_offsets[run_ends]], [*byte_offsets[run_starts], len(texts[row])]
        )
        cleaned[row] = b"".join(
            texts[row][start:end] for start, end in retained_ranges
        ).strip()
        removed_spans[row] = list(
            zip(run_starts.tolist(), (run_ends - run_starts).tolist())
        )
    return pa.table(
        {
            "others": rows["others"],
            "text": pa.array(
                cleaned, pa.binary(), rows["text"].is_null().to_numpy()
            ).view("string"),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
        }
    )


def _normalize_whitespace(text: bytes) -> bytes:
    words = text.split()
    if max(map(len, words), default=0) > _MAX_WORD_BYTES:
        words = map(_hash_long_word, words)
    return b" ".join(words)


def _hash_long_word(word: bytes) -> bytes:
    return (
        word
        if len(word) <= _MAX_WORD_BYTES
        else hashlib.sha256(word).hexdigest().encode()
    )


def _sum_counts_by_text(
    texts: Iterable[bytes], counts: Iterable[int]
) -> Counter[bytes]:
    totals = Counter()
    for text, count in zip(texts, counts):
        totals[text] += count
    return totals


def _build_text_counts_table(shard: pa.Scalar, text_counts: Counter[bytes]) -> pa.Table:
    return pa.table(
        {
            SHARD: pa.repeat(shard, len(text_counts)),
            "text": pa.array(text_counts.keys(), pa.binary()).view("string"),
            "occurrences": pa.array(text_counts.values(), pa.int64()),
        }
    )
