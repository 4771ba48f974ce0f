"""Stores that hold one document per market and trading day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import Day, parse_day
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.documents import filter_date_range
from tapeloom.operators.series import with_row_ids
from tapeloom.sinks.store import MergeFunction, Partitions, Store
from tapeloom.sinks.tables import collect_distinct_dates
from tapeloom.workspace import checkpoint

MONTH_COLUMN = "trade_month"


def trade_month() -> Column:
    """Truncate ``trade_day`` to the first day of its month."""
    return F.trunc("trade_day", "month")


def get_month_partitions(rows: DataFrame) -> Partitions:
    """Return the distinct ``trade_day`` months in ``rows``."""
    return collect_distinct_dates(rows, trade_month())


class DailyStore:
    """A :class:`Store` of rows with ``market_id`` and ``trade_day``.

    It is partitioned by month, so updates and date range queries read only the relevant partitions.
    If ``id_column`` is set, new days are assigned sequential ids after the highest stored id.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str | None = None):
        self.table = Store(spark, path, MONTH_COLUMN)
        self.id_column = id_column

    def exists(self) -> bool:
        """Return whether anything has been written to the store."""
        return self.table.exists()

    def read(self, months: Partitions | None = None) -> DataFrame:
        """Read the given month partitions, or the whole store by default."""
        return self.table.read(months).drop(MONTH_COLUMN)

    def between(self, start: Day | None = None, end: Day | None = None) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive. ``None`` leaves that side unbounded."""
        if start is None and end is None:
            return self.read()
        months = [
            month
            for month in self.table.partitions()
            if (start is None or month >= parse_day(start).replace(day=1))
            and (end is None or month <= parse_day(end))
        ]
        return filter_date_range(self.read(months), start, end)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows without checking for duplicates."""
        self.table.append(rows.withColumn(MONTH_COLUMN, trade_month()), label)

    def replace(
        self,
        rows: DataFrame,
        months: Partitions | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the given month partitions with ``rows``, or the whole store by default."""
        self.table.replace(rows.withColumn(MONTH_COLUMN, trade_month()), months, label)

    def compact(self, merge_fn: MergeFunction) -> None:
        """Rewrite month partitions fragmented by appends, applying ``merge_fn`` to their rows."""
        self.table.compact(
            lambda rows: merge_fn(rows.drop(MONTH_COLUMN)).withColumn(
                MONTH_COLUMN, trade_month()
            )
        )

    def last_id(self) -> int:
        """Return the highest stored id, or 0 if there is none."""
        return (
            self.exists() and self.read().agg(F.max(self.id_column)).first()[0]
        ) or 0

    def mark_new_days(self, incoming_rows: DataFrame) -> DataFrame:
        """Add an ``is_new`` flag that is true if the market and day are not currently stored."""
        incoming_rows = checkpoint(incoming_rows)
        if not self.exists():
            return incoming_rows.withColumn("is_new", F.lit(True))
        existing_keys = (
            self.read(get_month_partitions(incoming_rows))
            .select(*MARKET_DAY_KEY)
            .distinct()
        )
        marked_rows = incoming_rows.join(
            existing_keys.withColumn("is_new", F.lit(False)),
            list(MARKET_DAY_KEY),
            "left",
        )
        return marked_rows.select(*incoming_rows.columns, "is_new").fillna(
            {"is_new": True}
        )

    def append_new_days(
        self, marked_rows: DataFrame, label: str | None = None
    ) -> int | None:
        """Append the rows flagged as new by :meth:`mark_new_days`.

        Returns the highest id before the append, or ``None`` if the store has no ``id_column``.
        """
        new_rows = marked_rows.filter("is_new").drop("is_new")
        last_id = None
        if self.id_column:
            last_id = self.last_id()
            new_rows = with_row_ids(
                new_rows, MARKET_DAY_KEY, self.id_column, after=last_id
            )
        self.append(new_rows, label)
        return last_id

    def insert_new_days(self, incoming_rows: DataFrame) -> DataFrame:
        """Insert the days not yet stored and return the report from :func:`build_insert_report`."""
        marked_rows = self.mark_new_days(incoming_rows)
        self.append_new_days(marked_rows)
        return build_insert_report(marked_rows)


def build_insert_report(marked_rows: DataFrame) -> DataFrame:
    """Count the incoming, inserted and skipped (already stored) days per market."""
    return marked_rows.groupBy("market_id").agg(
        F.count("*").alias("offered_days"),
        F.count_if("is_new").alias("inserted_days"),
        F.count_if(~F.col("is_new")).alias("skipped_days"),
    )
