"""Parallel evaluation of recurrences, where each row depends on the previous row's result.

Window functions cannot express these computations, but a series still need not be processed in a
single task. Each segment is first summarised in parallel, independently of its initial state. A
prefix scan over each series' summaries yields those states, and all segments then run in parallel.
"""

import json
from fractions import Fraction
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.operators.series import POSITION, SEGMENT, Series, map_segments
from tapeloom.operators.sorted_rows import find_group_slices


class Recurrence(Protocol):
    """A stateful rule that derives new columns from one column of a series.

    The initial state of a series is None. States and summaries are serialised as JSON between
    tasks, so they must consist of numbers, fractions, None and sequences.
    """

    output: pa.Schema

    def read(self, column: pa.Array) -> np.ndarray:
        """Convert the input column to the values expected by the other methods."""

    def run(self, state: Any, values: np.ndarray) -> tuple[list[np.ndarray], Any]:
        """Return the output columns and the final state for consecutive values."""

    def summarise(self, values: np.ndarray) -> Any:
        """Return a compact summary of consecutive values for use by :meth:`skip`."""

    def skip(self, state: Any, summary: Any) -> Any:
        """Return the final state that :meth:`run` would produce for the summarised values."""


def with_recurrence(series: Series, column: str, rule: Recurrence) -> DataFrame:
    """Apply ``rule`` to ``column`` of each series and append its output columns."""
    keys = series.keys

    def apply_rule(segment: pa.RecordBatch) -> pa.RecordBatch:
        values = rule.read(segment[column])
        initial_state = _from_json(segment["state"][0].as_py())
        outputs = [
            rule.run(None if group_slice.start else initial_state, values[group_slice])[
                0
            ]
            for group_slice in find_group_slices(segment, keys)
        ]
        for field, chunks in zip(rule.output, zip(*outputs)):
            segment = segment.append_column(
                field, pa.array(np.concatenate(chunks), field.type)
            )
        return segment.drop_columns("state")

    df = series.rows.join(
        F.broadcast(_compute_boundary_states(series, column, rule)), POSITION, "left"
    )
    schema = StructType([*df.drop("state").schema, *from_arrow_schema(rule.output)])
    return map_segments(df, apply_rule, schema)


def _compute_boundary_states(
    series: Series, column: str, rule: Recurrence
) -> DataFrame:
    """Return the state wherever a series continues into a new segment (at most one per segment)."""
    keys = series.keys
    locator_columns = [*series.keys, POSITION]

    def summarise_segment(segment: pa.RecordBatch) -> pa.RecordBatch:
        """Return the start rows of the segment's first and last series, with a summary of the last.

        Only the first can start in an earlier segment, and only the last can continue into the next.
        """
        last_slice = find_group_slices(segment, keys)[-1]
        summary = rule.summarise(rule.read(segment[column][last_slice]))
        summaries = {0: None, last_slice.start: _to_json(summary)}
        start_rows = segment.select(locator_columns).take(list(summaries))
        return start_rows.append_column("summary", pa.array(summaries.values()))

    def propagate_states(table: pa.Table) -> pa.Table:
        table = table.sort_by(POSITION)
        state = None
        states = []
        for summary in table["summary"].to_pylist()[:-1]:
            state = rule.skip(state, _from_json(summary))
            states.append(_to_json(state))
        return pa.table(
            {POSITION: table[POSITION][1:], "state": pa.array(states, pa.string())}
        )

    df = series.rows.select(*locator_columns, SEGMENT, column)
    summaries_df = map_segments(
        df,
        summarise_segment,
        df.select(*locator_columns, F.lit("").alias("summary")).schema,
    )
    return summaries_df.groupBy(*keys).applyInArrow(
        propagate_states, f"{POSITION} bigint, state string"
    )


def _to_json(value: Any) -> str:
    def encode_fraction(fraction: Fraction) -> dict:
        return {"ratio": [hex(fraction.numerator), hex(fraction.denominator)]}

    return json.dumps(value, default=encode_fraction)


def _from_json(text: str | None) -> Any:
    def decode_fraction(fields: dict) -> Fraction:
        return Fraction(*(int(digits, 16) for digits in fields["ratio"]))

    return text and json.loads(text, object_hook=decode_fraction)
