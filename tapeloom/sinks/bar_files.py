"""Bar files for charting software: ``yyyy-MM-dd,HH:mm:ss,open,high,low,close``, no header."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import compact_date, format_date, time_text
from tapeloom.market import PRICES
from tapeloom.sinks.files import Folder

BAR_FILES = "bar_files"


def bar_line(prices: Iterable[str] = PRICES) -> Column:
    """Format a bar as a CSV line timestamped with ``bar_end``. Expects two-decimal prices."""
    return F.concat_ws(",", format_date("bar_end"), time_text("bar_end"), *prices)


def write_bar_files(
    bars: DataFrame, out_dir: str, days: Iterable[dt.date] = ()
) -> None:
    """Write ``bar_line`` in time order to ``<out_dir>/bar_files/<yyyyMMdd>.txt`` per ``file_day``.

    A day's existing file is replaced atomically, and other days are untouched. Existing files for
    any ``days`` that no longer have bars are truncated. Each day is written by a single task, with
    one line per minute.
    """
    spark = bars.sparkSession
    folder = Folder(spark, f"{out_dir}/{BAR_FILES}")
    stale_files = {f"{day:%Y%m%d}.txt" for day in days}.intersection(folder.names())
    lines = (
        bars.withColumn("day", format_date("file_day", ""))
        .repartition(spark.sparkContext.defaultParallelism, "day")
        .sortWithinPartitions("day", "bar_end")
        .select("day", "bar_line")
    )
    with folder.draft() as staging_dir:
        lines.write.partitionBy("day").option("maxRecordsPerFile", 0).text(
            staging_dir, "none"
        )
        for part_file in Folder(spark, staging_dir).glob("day=*/part-*"):
            name = f"{part_file.split('/')[-2].removeprefix('day=')}.txt"
            folder.move_in(part_file, name, replace=True)
            stale_files.discard(name)
    for name in stale_files:
        folder.create_text(name, "", replace=True)


def read_bar_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the bars written by :func:`write_bar_files`, with prices at two-decimal precision."""
    fields = [
        "bar_date string",
        "bar_time string",
        *(f"{name} double" for name in PRICES),
    ]
    lines = spark.read.schema(", ".join(fields)).csv(f"{out_dir}/{BAR_FILES}")
    return lines.select(
        compact_date(F.substring_index("_metadata.file_name", ".", 1)).alias(
            "file_day"
        ),
        F.concat_ws(" ", "bar_date", "bar_time").cast("timestamp_ntz").alias("bar_end"),
        *PRICES,
    )
