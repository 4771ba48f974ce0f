"""Document fingerprinting with the winnowing algorithm, as native column expressions.

Implements Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003), on lower-cased words. Two texts that share ``gram_words + window - 1``
consecutive words are guaranteed to share a fingerprint hash, whose positions locate the match.
Matches shorter than ``gram_words`` are not detected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.words import split_words

NGRAM_WORDS = 5
WINDOW_SIZE = 8

_LOW_BITS_MASK = 2**31 - 1


def with_fingerprint(
    docs: DataFrame, gram_words: int = NGRAM_WORDS, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the :func:`fingerprint` of ``text``."""
    return docs.withColumn("fingerprint", fingerprint("text", gram_words, window))


def fingerprint(
    text: Column | str, gram_words: int = NGRAM_WORDS, window: int = WINDOW_SIZE
) -> Column:
    """Return a text's fingerprint as an ordered array of (``hash``, ``position``) structs.

    ``position`` is the zero-based index of the n-gram's first word. The result depends only on the
    text. A text shorter than an n-gram or a window yields one entry; a null text or one without
    words yields none.
    """
    if gram_words < 1 or window < 1:
        raise ValueError("gram_words and window must be positive")
    word_hashes = F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word))
    return winnow(
        _bind_once(word_hashes, lambda hashes: _rolling_hashes(hashes, gram_words)),
        window,
    )


def winnow(hashes: Column, window: int) -> Column:
    """Select the minimum hash of each sliding window, deduplicated by position.

    Hashes are compared by their upper 33 bits, and ties go to the rightmost. The lower bits are
    replaced by a value that decreases with position, so a plain minimum both breaks ties and
    encodes the selected position.
    """

    def select_window_minima(values: Column) -> Column:
        minima = F.transform(
            values, lambda value, pos: value.bitwiseOR(_LOW_BITS_MASK) - pos
        )
        width = 1
        while width < window:
            step = min(width, window - width)
            minima = _extend_window_min(minima, step)
            width = width + step
        full_window_minima = F.slice(
            minima, 1, F.greatest(F.lit(1), F.size(values) - window + 1)
        )
        positions = F.transform(F.array_distinct(full_window_minima), _decode_position)
        return F.transform(
            positions,
            lambda pos: F.struct(
                F.get(values, pos).alias("hash"), pos.alias("position")
            ),
        )

    return _bind_once(hashes, select_window_minima)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs, with hexadecimal hashes."""
    pairs = F.transform(
        entries, lambda entry: F.concat_ws(":", entry.position, F.hex(entry.hash))
    )
    return F.array_join(pairs, " ")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), func), 0)


def _rolling_hashes(word_hashes: Column, gram_words: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of every n-gram.

    All n-grams are updated together: each pass rotates their hashes by one bit and XORs in the
    hash of the next word.
    """
    ngram_count = F.greatest(F.lit(1), F.size(word_hashes) - gram_words + 1)
    hashes = F.slice(word_hashes, 1, ngram_count)
    for offset in range(1, gram_words):
        hashes = F.zip_with(
            hashes, F.slice(word_hashes, offset + 1, ngram_count), _update_rolling_hash
        )
    return hashes


def _update_rolling_hash(gram: Column, word: Column) -> Column:
    rotated = F.shiftleft(gram, 1).bitwiseOR(F.shiftrightunsigned(gram, 63))
    return F.coalesce(rotated.bitwiseXOR(word), gram)


def _extend_window_min(minima: Column, step: int) -> Column:
    def pairwise_min(values: Column) -> Column:
        shifted = F.slice(values, step + 1, F.size(values))
        return F.zip_with(values, shifted, lambda left, right: F.least(left, right))

    return _bind_once(minima, pairwise_min)


def _decode_position(ranked: Column) -> Column:
    return (_LOW_BITS_MASK - ranked.bitwiseAND(_LOW_BITS_MASK)).cast("int")
