"""Compare each deterministic job with its SQL or pure Python reference implementation."""

import pytest

from tests.support.results import JOBS_WITH_REFERENCE, JOBS, assert_matches_reference
from tests.support.running import CLUSTER_LIKE_CONF, changed_settings, run_concurrently
from tests.support.tables import write_tables


def run_and_match(spark, data_dir, name):
    return assert_matches_reference(JOBS[name](spark, data_dir), name, data_dir)


class TestOddAndSkewedRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, odd_dir):
        with changed_settings(spark, CLUSTER_LIKE_CONF):
            yield from run_concurrently(request, run_and_match, spark, odd_dir)

    @pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
    def test_matches_reference(self, checks, name):
        assert checks[name].result() > 0


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, sample_dir):
        yield from run_concurrently(request, run_and_match, spark, sample_dir)

    @pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
    def test_matches_reference(self, checks, name):
        assert checks[name].result() > 0


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
        yield from run_concurrently(
            request, lambda name: JOBS[name](spark, data_dir).collect()
        )

    @pytest.mark.parametrize("name", JOBS)
    def test_result_is_empty(self, results, name):
        assert results[name].result() == []
