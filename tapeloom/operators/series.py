"""Ordered processing of series that are too large for a single task.

A window partitioned by instrument sends all its trades to one task, and the busiest instrument can
account for a third of all trades. To avoid this skew, rows are range-partitioned by key and sort
order into similarly sized **segments**, even when trades cluster in one instrument, day or second.
Each segment is then processed independently, using a small summary of the preceding segments.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeloom.operators.sorted_rows import rebatch_by_key
from tapeloom.workspace import checkpoint

# Both increase monotonically along a series. Positions are unique, and consecutive within a segment.
SEGMENT = "segment"
POSITION = "place"

IS_OWN = "is_own"

# Segments are hash-partitioned across tasks. With only one per task, collisions would cause skew.
SEGMENTS_PER_PARTITION = 16

# Stride of monotonically_increasing_id between the first rows of consecutive partitions.
_POSITIONS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Series:
    """Rows forming one ordered series per key, with ``segment`` and ``place`` (position) columns.

    The segment count scales with the number of partitions rather than the number of rows, so a
    table with one row per segment is small enough to broadcast.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    partition_rows: dict[int, int]
    segment_rows: int

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        partitions: int | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Series":
        """Range-partition and sort the rows, then split the partitions into segments.

        Spark chooses the partition count by default. Keys must not be null, and ``order_by`` must
        be unique within a key. Range boundaries are sampled, so the result is checkpointed to give
        all downstream steps the same partitioning. Before the checkpoint, ``condense`` may reduce
        the sorted rows, provided it preserves their partitioning and order.
        """
        sort_columns = [*keys, *order_by]
        partitioned_df = rows.repartitionByRange(
            *([partitions] if partitions else []), *sort_columns
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_columns)
        reduced_df = condense(sorted_df) if condense else sorted_df
        indexed_df = checkpoint(
            reduced_df.withColumn(POSITION, F.monotonically_increasing_id())
        )
        counts = indexed_df.groupBy(
            F.expr(f"{POSITION} div {_POSITIONS_PER_PARTITION}")
        ).count()
        partition_rows = dict(sorted(counts.collect()))
        segment_rows = (
            1 + max(partition_rows.values(), default=0) // SEGMENTS_PER_PARTITION
        )
        segmented_df = indexed_df.withColumn(
            SEGMENT, F.expr(f"{POSITION} div {segment_rows}")
        )
        return cls(segmented_df, tuple(keys), partition_rows, segment_rows)

    def within_segment(self) -> WindowSpec:
        """Return a window over the rows of one series within one segment."""
        return Window.partitionBy(SEGMENT, *self.keys).orderBy(POSITION)

    def across_segments(self) -> WindowSpec:
        """Return a window over the per-segment summaries of a series."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    def with_total_before(self, value: str, name: str) -> DataFrame:
        """Add the running total of ``value`` over a series' preceding rows (0 for the first row)."""
        preceding_frame = (Window.unboundedPreceding, -1)
        segment_keys = [*self.keys, SEGMENT]
        offset = F.sum(F.sum(value)).over(
            self.across_segments().rowsBetween(*preceding_frame)
        )
        # Only a segment's first series can start earlier, so there is at most one row per segment.
        offsets = (
            self.rows.groupBy(segment_keys)
            .agg(offset.alias("carried"))
            .dropna(subset="carried")
        )
        window = self.within_segment().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = (
            F.coalesce("carried", F.lit(0)) + F.sum(value).over(window) - F.col(value)
        )
        joined_df = self.rows.join(F.broadcast(offsets), segment_keys, "left")
        return joined_df.withColumn(name, total).drop("carried")

    def with_dense_places(self) -> DataFrame:
        """Return the rows with zero-based positions that are contiguous across partitions."""
        offsets = accumulate(self.partition_rows.values(), initial=0)
        offset_table = pa.Table.from_pylist(
            [
                {"partition": key, "start": start}
                for key, start in zip(self.partition_rows, offsets)
            ],
            pa.schema({"partition": pa.int64(), "start": pa.int64()}),
        )
        return (
            self.rows.withColumn(
                "partition", F.expr(f"{POSITION} div {_POSITIONS_PER_PARTITION}")
            )
            .join(
                F.broadcast(self.rows.sparkSession.createDataFrame(offset_table)),
                "partition",
            )
            .withColumn(
                POSITION,
                F.expr(f"start + {POSITION} - partition * {_POSITIONS_PER_PARTITION}"),
            )
            .drop("partition", "start")
        )

    def with_overlap(self, before: int, after: int = 0) -> DataFrame:
        """Return segments padded with copies of ``before`` preceding and ``after`` following rows.

        A window within a segment can then access all neighbours of each row marked ``is_own``.
        """
        segment_size = max(self.segment_rows, before, after)
        first_segment, own_segment, last_segment = (
            F.expr(f"({POSITION} + {offset}) div {segment_size}")
            for offset in (-after, 0, before)
        )
        replicated_df = self.with_dense_places().withColumn(
            SEGMENT, F.explode(F.sequence(first_segment, last_segment))
        )
        return replicated_df.withColumn(IS_OWN, F.col(SEGMENT) == own_segment)


def map_segments(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply a function to each segment of :attr:`Series.rows`, or of a projection of it.

    The rows are already partitioned and sorted, so unlike a window this needs no shuffle or sort.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(function, rebatch_by_key(batches, SEGMENT))

    return rows.mapInArrow(map_partition, schema.toNullable())


def with_row_ids(
    rows: DataFrame, order_by: Sequence[str], name: str, after: int
) -> DataFrame:
    """Assign consecutive row IDs starting at ``after + 1``, without a single-partition sort."""
    indexed_df = Series.cut(rows, (), order_by).with_dense_places()
    return indexed_df.select((F.col(POSITION) + after + 1).alias(name), *rows.columns)
