"""Spreadsheet-compatible CSV exports."""

from pyspark.sql import DataFrame

_UTF8_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(rows: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write UTF-8 CSV files with a byte order mark (BOM) and a header, then read them back.

    Spreadsheets need the BOM to recognise UTF-8. Spark has no option for it, so it is prepended
    to the first column name. Timestamps are written with second precision.
    """
    path = f"{run_dir}/{name}"
    first_column = rows.columns[0]
    rows_with_bom = rows.withColumnRenamed(first_column, _UTF8_BOM + first_column)
    rows_with_bom.write.options(**_CSV_OPTIONS).csv(
        path, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    reader = rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS)
    return reader.csv(path, escape='"', lineSep="\n", mode="FAILFAST")
