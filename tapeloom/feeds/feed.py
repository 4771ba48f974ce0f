"""Shared parsing, validation and quarantine logic for feeds.

Each payload is validated as a single row, with its records in an array. Parsing therefore needs no
shuffle, and an invalid payload is quarantined with a reject reason without blocking the others.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import Day
from tapeloom.sinks.tables import write_quarantine
from tapeloom.sources.bodies import small_batches
from tapeloom.sources.tables import read_payloads
from tapeloom.workspace import cached

# Later fetches take precedence, as do later rows within a payload.
PUBLICATION_ORDER = ("payload_id", "row_no")

_LINEAGE_COLUMNS = (
    "payload_id",
    "market_id",
    "feed",
    "request_day",
    "file_path",
    "fetched_at",
)


@dataclass(frozen=True)
class Feed:
    """Definition of an exchange report feed.

    ``inspect`` adds two columns to the payloads: ``reason`` (null if the payload is valid) and the
    ``records`` array. ``convert`` takes one row per record, with the columns ``record``,
    ``payload_id``, ``row_no``, ``market_id`` and ``request_day``, and returns typed rows.
    ``source_names`` maps the output columns to the exchange's original column names.
    """

    name: str
    table: str
    inspect: Callable[[DataFrame], DataFrame]
    convert: Callable[[DataFrame], DataFrame]
    source_names: Mapping[str, str] = field(compare=False)
    shares_table: bool = True

    def owns(self) -> Column:
        """Return a predicate that matches this feed's rows in its payload table."""
        return F.col("feed") == self.name if self.shares_table else F.lit(True)

    def parse(self, payloads: DataFrame) -> "ParsedFeed":
        """Parse and validate this feed's rows in a payload table."""
        rejected_body = F.when(F.isnotnull("reason"), F.col("body").cast("binary"))
        columns = [*_LINEAGE_COLUMNS, "reason", "records", rejected_body.alias("body")]
        return ParsedFeed(
            self, self.inspect(payloads.filter(self.owns())).select(columns)
        )

    def read(
        self, spark: SparkSession, data_dir: str, request_day: Day | None = None
    ) -> "ParsedFeed":
        """Read and parse this feed's landed payloads, optionally for a single request day."""
        return read_feeds(spark, data_dir, self, request_day=request_day)[0]


@dataclass(frozen=True)
class ParsedFeed:
    """A feed's parsed payloads and their validation results, one row per payload."""

    feed: Feed
    payloads: DataFrame

    def rows(self) -> DataFrame:
        """Return typed rows from the valid payloads; ``row_no`` is the 1-based record position."""
        valid_records = F.when(F.isnull("reason"), F.col("records"))
        records = self.payloads.select(
            "payload_id",
            "market_id",
            "request_day",
            F.posexplode(valid_records).alias("index", "record"),
        )
        return self.feed.convert(records.withColumn("row_no", F.col("index") + 1))

    def rejects(self) -> DataFrame:
        """Return the rejected payloads, each with its ``reason`` and raw body."""
        return self.payloads.filter(F.isnotnull("reason")).drop("records")


def read_feeds(
    spark: SparkSession, data_dir: str, *feeds: Feed, request_day: Day | None = None
) -> list[ParsedFeed]:
    """Read multiple feeds as :meth:`Feed.read` does, listing each table's files only once."""
    table_names = {feed.table for feed in feeds}
    tables = {
        name: read_payloads(spark, data_dir, name, request_day) for name in table_names
    }
    return [feed.parse(tables[feed.table]) for feed in feeds]


def with_reject_reasons(payloads: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Compute each payload's reject ``reason`` in a single pass, for feeds that share a table."""
    feed_filters = {feed: feed.owns() for feed in feeds}
    validated = payloads.filter(
        reduce(lambda acc, x: acc | x, feed_filters.values())
    ).withColumns(
        {"fetched_body": F.col("body"), "own_reason": F.lit(None).cast("string")}
    )
    for feed, in_feed in feed_filters.items():
        # Null out the other feeds' bodies so this feed spends almost no time parsing them.
        parsed = feed.inspect(
            validated.withColumn("body", F.when(in_feed, F.col("fetched_body")))
        )
        reject_reason = F.when(in_feed, F.col("reason")).otherwise(F.col("own_reason"))
        validated = parsed.withColumn("own_reason", reject_reason).select(
            validated.columns
        )
    return validated.select(*_LINEAGE_COLUMNS, F.col("own_reason").alias("reason"))


def requested_day_columns() -> list[Column | str]:
    """Return the leading columns for feeds that use ``request_day`` as ``trade_day``."""
    return [
        "payload_id",
        "row_no",
        "market_id",
        F.col("request_day").alias("trade_day"),
    ]


def union_rejects(*feeds: ParsedFeed) -> DataFrame:
    """Union the rejected payloads of multiple feeds."""
    return reduce(DataFrame.union, (feed.rejects() for feed in feeds))


@contextmanager
def quarantining(run_dir: str, *feeds: ParsedFeed) -> Iterator[None]:
    """Write rejects to ``quarantine`` and cache payloads within the block to avoid reparsing."""
    with small_batches(feeds[0].payloads.sparkSession), cached(
        *(feed.payloads for feed in feeds)
    ):
        write_quarantine(union_rejects(*feeds), run_dir)
        yield
