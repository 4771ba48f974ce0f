"""Upsert and compaction jobs for the index store. Changes become visible to readers atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.feed import quarantining, read_feeds
from tapeloom.feeds.index import INDEX_PRICE, TOTAL_RETURN
from tapeloom.market import INDEX_VALUES, MARKET_DAY_KEY
from tapeloom.operators.documents import get_latest_documents
from tapeloom.operators.series import with_row_ids
from tapeloom.plans.stores.offers import get_latest_index_days
from tapeloom.sinks.daily_store import DailyStore, get_month_partitions
from tapeloom.sinks.store import Store
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tables import read_table
from tapeloom.workspace import checkpoint, resolve_output_folder, new_run_folder


def correct_index_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest published index values, replacing provisional values and backfilling gaps.

    A new store is seeded with the latest rows of ``index_store``. A published null never overwrites
    a stored value. Only month partitions with published days are rewritten, with one row per day.
    Returns every day with its ``change_kind``: ``inserted``, ``updated`` or ``unchanged``. Writes
    the counts per market to ``report``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store = DailyStore(spark, f"{out_dir}/index_store", id_column="doc_id")
    if not store.exists():
        store.append(get_latest_documents(read_table(spark, data_dir, "index_store")))
    run_dir = new_run_folder(spark, out_dir)
    feeds = read_feeds(spark, data_dir, INDEX_PRICE, TOTAL_RETURN)
    with quarantining(run_dir, *feeds):
        published = checkpoint(get_latest_index_days(*feeds))
    months = get_month_partitions(published)
    merged = checkpoint(
        _merge_published_days(get_latest_documents(store.read(months)), published)
    )
    is_new = F.col("change_kind") == "inserted"
    new_rows = with_row_ids(
        merged.filter(is_new).drop("doc_id"), MARKET_DAY_KEY, "doc_id", store.last_id()
    )
    store.replace(merged.filter(~is_new).union(new_rows).drop("change_kind"), months)

    unaffected_rows = get_latest_documents(
        store.read(set(store.table.partitions()).difference(months))
    )
    days = merged.union(
        unaffected_rows.withColumn("change_kind", F.lit("unchanged"))
    ).drop("doc_id")
    report = days.groupBy("market_id", "change_kind").agg(F.count("*").alias("days"))
    write_table(report, run_dir, "report")
    return days


def _merge_published_days(stored: DataFrame, published: DataFrame) -> DataFrame:
    stored = stored.select(
        "doc_id", *MARKET_DAY_KEY, F.struct(*INDEX_VALUES).alias("stored")
    )
    values = [F.coalesce(name, f"stored.{name}").alias(name) for name in INDEX_VALUES]
    change_kind = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.struct(*values) != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    return stored.join(published, list(MARKET_DAY_KEY), "full").select(
        "doc_id", *MARKET_DAY_KEY, *values, change_kind.alias("change_kind")
    )


def compact_index_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the index store after blind appends, keeping the latest row per market and day.

    Reads the store in ``out_dir`` if it exists, otherwise the input table. Superseded and undated
    rows are archived in the ``set_aside`` store before removal. Returns the deduplicated rows, with
    each day's original row count (``copies``) and whether their values differed (``conflicting``).
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store = DailyStore(spark, f"{out_dir}/index_store")
    version = store.table.version()
    rows = store.read() if version else read_table(spark, data_dir, "index_store")
    values = F.struct(*INDEX_VALUES)
    deduplicated = checkpoint(
        rows.dropna(subset="trade_day")
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            *(
                F.max_by(name, "doc_id").alias(name)
                for name in ("doc_id", *INDEX_VALUES)
            ),
            F.count("*").alias("copies"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
    )
    duplicate_keys = deduplicated.filter(F.col("copies") > 1).select(
        *MARKET_DAY_KEY, F.col("doc_id").alias("kept_id")
    )
    reason = F.when(F.isnull("trade_day"), "undated").when(
        F.col("doc_id") < F.col("kept_id"), "superseded"
    )
    classified_rows = rows.join(
        duplicate_keys, list(MARKET_DAY_KEY), "left"
    ).withColumn("reason", reason)
    archive_store = Store(spark, f"{out_dir}/set_aside")
    archive_store.append(
        classified_rows.dropna(subset="reason"), label=f"from-version-{version}"
    )
    store.replace(deduplicated.select(rows.columns))
    return deduplicated
