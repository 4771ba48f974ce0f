"""Column helpers that are safe to use with arbitrary input column names."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def temp_column_name(prefix: str) -> str:
    """Return a deterministic temporary column name, suffixed to avoid clashing with the input."""
    return f"{prefix}_{uuid.uuid5(uuid.NAMESPACE_OID, prefix).hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add ``fields`` as columns, replacing any with the same name."""
    temp_col = temp_column_name("fields")
    new_columns = {field: F.col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct).withColumns(new_columns).drop(temp_col)
