"""Writers for plain Parquet outputs, updatable stores and text file exports."""
