"""Compare deterministic jobs with their SQL definitions or Python reference implementations."""

from tapeloom.catalog import discover_batch_jobs
from tapeloom.definitions import has_definition
from tests.support import plain_archives, plain_reports, plain_series
from tests.support.compare import assert_matches_sql_definition, assert_rows_equal

# Exclude file ingestion because it writes the input tables that all other jobs only read.
JOBS = {
    name: job for name, job in discover_batch_jobs().items() if name != "take_in_files"
}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_archives, plain_reports, plain_series)
    for name in JOBS
    if hasattr(module, name)
}
JOBS_WITH_REFERENCE = [
    name for name in JOBS if has_definition(name) or name in REFERENCE_IMPLEMENTATIONS
]


def assert_matches_reference(result_df, job_name, data_dir):
    """Assert that a job's output matches its reference on ``data_dir`` and return the row count."""
    if has_definition(job_name):
        return assert_matches_sql_definition(result_df, job_name, data_dir)
    return assert_rows_equal(result_df, REFERENCE_IMPLEMENTATIONS[job_name](data_dir))
