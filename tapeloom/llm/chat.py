"""Split conversations into training windows of whole turns that fit a token budget.

Every turn is new in exactly one window. Later windows repeat the system turn and recent history as
context. Repeated turns are masked from the loss, so each assistant response is trained on once.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm import chat_template as template
from tapeloom.llm.arrays import map_to_rows, iter_rows, split_text_batches
from tapeloom.llm.chat_template import ASSISTANT, SYSTEM, Turn
from tapeloom.llm.staging import materialize
from tapeloom.llm.tokens import BroadcastEncoder
from tapeloom.operators.series import Series

_WINDOW_SCHEMA = (
    "first_turn bigint, n_repeated int, n_tokens bigint, over_budget boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


@dataclass(frozen=True)
class TokenBudget:
    """Size limits for a window and its history. Each template marker counts as one token.

    A window also ends after every ``section_turns`` turns of a conversation. Sections are
    processed in parallel, so no task needs a whole conversation.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 1024
    section_turns: int = 1024


def build_chat_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build training windows, reading only ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has a ``conv_id``, the rendered ``text``, its ``loss_spans`` (code point offsets,
    end exclusive) and ``n_tokens``. The first ``n_repeated`` turns are repeated context, and
    ``first_turn`` is the zero-based index of the first new turn in the conversation. A leading
    system turn is included in every window. Turns are never truncated: one that can't fit gets a
    window with ``over_budget`` set.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turns sort last, ties are broken by role and text, and duplicate rows are separate turns.
    """
    encoder = BroadcastEncoder(turns_df.sparkSession, tokenizer_file)

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        counted_rows = _with_token_counts(encoder, batches)
        for (conv_id, section), rows in groupby(
            counted_rows, itemgetter("conv_id", "section")
        ):
            for window in _build_section_windows(
                list(rows), section * budget.section_turns, budget
            ):
                yield conv_id, *window

    sections_df = _assign_sections(turns_df, budget).repartition("conv_id", "section")
    sorted_df = sections_df.sortWithinPartitions("conv_id", "section", "turn_no")
    return map_to_rows(
        sorted_df, generate_windows, f"{_id_field_ddl(turns_df)}, {_WINDOW_SCHEMA}"
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute checksums of each conversation from its windows, for validation against the input.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns``.
    ``loss_sha256`` hashes the unescaped text in the loss spans, ``loss_chars`` characters in total.
    Hashing is order-dependent, so a conversation's windows stream through one task in small batches.
    """

    def generate_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conv_windows in groupby(iter_rows(batches), itemgetter("conv_id")):
            yield conv_id, *_compute_digest(conv_windows)

    projected_df = windows_df.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_to_rows(
        sorted_df, generate_digests, f"{_id_field_ddl(windows_df)}, {_DIGEST_SCHEMA}"
    )


def _id_field_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _assign_sections(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Number the turns and assign each to its own section and later ones that may repeat it."""
    section_size = budget.section_turns
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        F.lit(1).alias("one"),
    )
    last_sections_df = normalized_df.groupBy("conversation").agg(
        F.expr(f"(count(*) - 1) div {section_size} AS last")
    )
    turn_series = Series.cut(
        normalized_df, ["conversation"], ["is_unnumbered", "turn", "role", "text"]
    )
    is_system_prompt = (F.col("turn_no") == 0) & (F.col("role") == SYSTEM)
    last_history_section = F.when(
        ~is_system_prompt,
        F.expr(f"(turn_no + {budget.history_turns}) div {section_size}"),
    )
    end_section = F.least(last_history_section, F.coalesce("last", F.lit(0)))
    return (
        turn_series.with_total_before("one", "turn_no")
        .join(
            materialize(last_sections_df.filter(F.col("last") > 0)),
            "conversation",
            "left",
        )
        .withColumn(
            "section",
            F.explode(F.sequence(F.expr(f"turn_no div {section_size}"), end_section)),
        )
        .select("conversation.conv_id", "section", "turn_no", "role", "text")
    )


def _with_token_counts(
    encoder: BroadcastEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk in split_text_batches(batches):
        rows = chunk.to_pylist()
        contents = [
            template.render_content(Turn(row["role"], row["text"])) for row in rows
        ]
        _, offsets = encoder.encode(pa.array(contents, pa.string()))
        for row, count in zip(rows, np.diff(offsets).tolist()):
            yield row | {"tokens": count + template.marker_count(row["role"])}


def _build_section_windows(
    rows: Sequence[dict], first_turn: int, budget: TokenBudget
) -> Iterator[tuple]:
    """Yield windows for the turns starting at ``first_turn``; earlier rows are context only."""
    has_system = rows[0]["turn_no"] == 0 and rows[0]["role"] == SYSTEM
    system_rows = rows[:has_system]
    dialog_rows = rows[has_system:]
    fixed_tokens = 1 + sum(row["tokens"] for row in system_rows)
    prefix_sums = [0, *accumulate(row["tokens"] for row in dialog_rows)]
    is_assistant = [row["role"] == ASSISTANT for row in dialog_rows]
    first_new = sum(row["turn_no"] < first_turn for row in dialog_rows)
    spans = list(
        _select_spans(
            prefix_sums, is_assistant, first_new, budget.tokens - fixed_tokens, budget
        )
    )
    for start, end in spans or [(0, 0)]:
        window_rows = [*system_rows, *dialog_rows[start:end]]
        n_repeated = sum(row["turn_no"] < first_turn for row in window_rows)
        text, loss_spans = template.render(
            [Turn(row["role"], row["text"]) for row in window_rows], n_repeated
        )
        n_tokens = fixed_tokens + prefix_sums[end] - prefix_sums[start]
        yield first_turn, n_repeated, n_tokens, n_tokens > budget.tokens, text, loss_spans
        first_turn = window_rows[-1]["turn_no"] + 1


def _select_spans(
    prefix_sums: Sequence[int],
    is_assistant: Sequence[bool],
    first_new: int,
    max_tokens: int,
    budget: TokenBudget,
) -> Iterator[tuple[int, int]]:
    """Select the longest turn spans that fit ``max_tokens``, using prefix sums of token counts."""
    while first_new < len(is_assistant):
        min_offset = max(
            prefix_sums[first_new] - budget.history_tokens,
            prefix_sums[first_new + 1] - max_tokens,
        )
        start = bisect_left(
            prefix_sums, min_offset, max(0, first_new - budget.history_turns), first_new
        )
        end = max(
            first_new + 1,
            bisect_right(prefix_sums, prefix_sums[start] + max_tokens) - 1,
        )
        if end < len(is_assistant):
            # A trailing prompt adds no training signal, so defer it to the next window.
            end = next(
                (stop for stop in range(end, first_new, -1) if is_assistant[stop - 1]),
                end,
            )
        yield start, end
        first_new = end


def _compute_digest(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in template.parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
