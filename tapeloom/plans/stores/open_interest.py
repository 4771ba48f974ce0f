"""Validation and reshaping jobs for the nested open-interest store."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.open_interest import ENTRY_FIELDS
from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.numbers import widen_to_decimal
from tapeloom.functions.text import normalize_spelling
from tapeloom.market import INVESTORS, MARKET_DAY_KEY, MEASURES
from tapeloom.operators.daily_series import compute_net_positions
from tapeloom.operators.documents import get_latest_documents, explode_contracts
from tapeloom.sinks.tables import write_by_status, write_table
from tapeloom.sources.tables import read_table
from tapeloom.workspace import new_run_folder


def flatten_open_interest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten every stored document into the ``entries`` table, leaving values unchanged."""
    entries = explode_contracts(read_table(spark, data_dir, "oi_store"))
    return write_table(entries, new_run_folder(spark, out_dir), "entries")


def open_interest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest documents to one row per product and day, with lots by investor type.

    Duplicate entries are summed. A column with no values to sum is null.
    """
    # Spark cannot prune nested fields through an aggregate, so select the four required ones first.
    required_fields = ("product", "investor", "long_oi_lots", "short_oi_lots")
    pruned_contracts = F.arrays_zip(
        *(F.col(f"contracts.{name}").alias(name) for name in required_fields)
    )
    documents = read_table(spark, data_dir, "oi_store").withColumn(
        "contracts", pruned_contracts
    )
    entries = explode_contracts(get_latest_documents(documents))
    lot_sums = (
        F.sum(F.when(F.col("investor") == name, F.col(f"{side}_oi_lots"))).alias(
            f"{kind}_{side}"
        )
        for kind, name in INVESTORS.items()
        for side in ("long", "short")
    )
    product = normalize_spelling("product").alias("product")
    return (
        entries.dropna(subset="product")
        .groupBy(*MARKET_DAY_KEY, product)
        .agg(*lot_sums)
    )


def open_interest_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor type's daily net index futures position, in full-size lots."""
    return compute_net_positions(read_table(spark, data_dir, "oi_store"))


def validate_open_interest_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate that every stored document is complete and its net values equal long minus short.

    ``verdict`` is ``no_date``, ``no_entries``, ``incomplete``, ``unbalanced`` or ``valid``. Writes
    each document and its verdict to ``documents``, split into passed and quarantined rows.
    """
    entry_arrays = {
        "entries": F.col("contracts"),
        "incomplete_entries": F.filter("contracts", _is_incomplete),
        "unbalanced_entries": F.filter("contracts", _is_unbalanced),
    }
    failure_reason = first_failed_check(
        no_date=F.isnotnull("trade_day"),
        no_entries=F.col("entries") > 0,
        incomplete=F.col("incomplete_entries") == 0,
        unbalanced=F.col("unbalanced_entries") == 0,
    )
    counts = {
        name: F.coalesce(F.array_size(entries), F.lit(0))
        for name, entries in entry_arrays.items()
    }
    documents = read_table(spark, data_dir, "oi_store").withColumns(counts)
    documents = documents.withColumn(
        "verdict", F.coalesce(failure_reason, F.lit("valid"))
    )
    is_valid = F.col("verdict") == "valid"
    written = write_by_status(
        documents, new_run_folder(spark, out_dir), "documents", is_valid
    )
    return written.drop("contracts")


def _is_incomplete(entry: Column) -> Column:
    return reduce(operator.or_, (entry[name].isNull() for name in ENTRY_FIELDS))


def _is_unbalanced(entry: Column) -> Column:
    """Check whether any net value differs from long minus short.

    Comparisons with null yield null, so such an entry is flagged only if another measure mismatches.
    """
    measures = (
        name.removeprefix("net_") for name in MEASURES if name.startswith("net_")
    )
    mismatches = (
        widen_to_decimal(entry[f"long_{measure}"]) - entry[f"short_{measure}"]
        != entry[f"net_{measure}"]
        for measure in measures
    )
    return reduce(operator.or_, mismatches)
