"""Helpers for comparing job output with expected rows, ignoring order and floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.definitions import definition
from tapeloom.sources.tables import SCHEMAS
from tapeloom.workspace import get_latest_run_folder


def create_dataframe(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    table = pa.table(columns)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def bar_files(out_dir):
    """Return the lines of each daily bar file, keyed by date."""
    files = Path(out_dir, "bar_files").glob("[!.]*")
    return {
        file.name.removesuffix(".txt"): file.read_text().splitlines() for file in files
    }


def get_file_mtimes(directory, pattern="part-*"):
    """Return (path, mtime_ns) pairs for the matching files under a directory."""
    mtimes = {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob(pattern)
    }
    assert mtimes
    return mtimes


def read_latest_output(spark, out_dir, name):
    """Read an output table from the latest run."""
    return spark.read.parquet(f"{get_latest_run_folder(spark, out_dir)}/{name}")


def plain(value):
    """Recursively convert rows, lists and dictionaries to tuples of their values."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting columns first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(map(plain, table.to_pylist()), key=_sort_key)


def assert_rows_equal(df, expected):
    """Assert that a DataFrame matches the expected rows in any order, and return the row count."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{df.columns}\ngot    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )
    return len(actual)


def run_sql_definition(name, data_dir):
    """Run the named SQL definition in DuckDB against the Parquet tables in `data_dir`."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            conn.read_parquet(str(path)).create_view(table)
    return conn.sql(definition(name))


def assert_matches_sql_definition(df, name, data_dir):
    expected = run_sql_definition(name, data_dir)
    assert df.columns == expected.columns
    return assert_rows_equal(df, expected.fetchall())


def _sort_key(value):
    if isinstance(value, tuple):
        non_floats = [item for item in value if not isinstance(item, float)]
        return (
            1,
            repr(non_floats),
            [_sort_key(item) for item in value if isinstance(item, float)],
        )
    return (0, 0) if math.isnan(value) else (1, value)


def _is_close(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
