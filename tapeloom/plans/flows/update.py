"""Incremental load of the foreign flow history read by the other jobs in this package."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.feed import PUBLICATION_ORDER, quarantining
from tapeloom.feeds.institutions import FOREIGN_STOCKS, STOCK_FIELDS
from tapeloom.functions.clock import Day
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.latest import get_top_ranked_records
from tapeloom.operators.series import with_row_ids
from tapeloom.plans.stores.updates import open_store
from tapeloom.sinks.daily_store import build_insert_report
from tapeloom.sinks.tables import write_table
from tapeloom.workspace import resolve_output_folder, new_run_folder


def update_foreign_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Append per-stock foreign investor flows for days that are not yet in the history.

    Uses each day's first accepted response and assigns its rows the next ``flow_id`` values. Updates
    the ``foreign_flows`` store, writes ``report`` and ``quarantine``, and returns the full store.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run_dir = new_run_folder(spark, out_dir)
    store = open_store(spark, data_dir, out_dir, "foreign_flows")
    responses = FOREIGN_STOCKS.read(spark, data_dir, request_day)
    with quarantining(run_dir, responses):
        flagged_df = store.mark_new_days(
            get_top_ranked_records(
                responses.rows(), MARKET_DAY_KEY, F.asc("payload_id")
            )
        )
    new_flows = with_row_ids(
        flagged_df.filter("is_new"), PUBLICATION_ORDER, "flow_id", after=store.last_id()
    )
    store.append(new_flows.select("flow_id", *MARKET_DAY_KEY, *STOCK_FIELDS))
    write_table(
        build_insert_report(flagged_df.select(*MARKET_DAY_KEY, "is_new").distinct()),
        run_dir,
        "report",
    )
    return store.read()
