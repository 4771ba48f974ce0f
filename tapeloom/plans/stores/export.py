"""Export the open-interest store for a document database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.open_interest import ENTRY_FIELDS, LOCAL_FIELD_NAMES
from tapeloom.operators.documents import get_latest_documents
from tapeloom.sources.tables import read_table
from tapeloom.workspace import new_run_folder

# Chinese field name for a document's contracts array.
LOCALISED_CONTRACTS_COLUMN = "期貨契約"


def export_open_interest_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current open-interest documents as JSON Lines with Chinese field names.

    This is the import format for document databases. Writes ``documents_json``, then reads it back
    and returns it with the store's column names.
    """
    path = f"{new_run_folder(spark, out_dir)}/documents_json"
    documents = get_latest_documents(read_table(spark, data_dir, "oi_store")).select(
        "market_id",
        F.col("trade_day").alias("date"),
        _rename_struct_fields("contracts", LOCAL_FIELD_NAMES).alias(
            LOCALISED_CONTRACTS_COLUMN
        ),
    )
    documents.write.json(path, ignoreNullFields=False)
    return spark.read.json(path, documents.schema, mode="FAILFAST").select(
        "market_id",
        F.col("date").alias("trade_day"),
        _rename_struct_fields(LOCALISED_CONTRACTS_COLUMN, ENTRY_FIELDS).alias(
            "contracts"
        ),
    )


def _rename_struct_fields(array_col: str, field_names: tuple[str, ...]) -> Column:
    product, investor, *measures = (f"`{name}`" for name in field_names)
    fields = [
        f"{product} string",
        f"{investor} string",
        *(f"{name} bigint" for name in measures),
    ]
    return F.col(array_col).cast(f"array<struct<{', '.join(fields)}>>")
