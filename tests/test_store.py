"""Tests for atomic table updates."""

import pytest

from tapeloom.sinks.daily_store import DailyStore
from tapeloom.sinks.files import Folder
from tapeloom.sinks.store import Store
from tests.support.compare import create_dataframe, collect_sorted_rows
from tests.support.running import stopping
from tests.support.tables import DAY, day


@pytest.fixture
def store(spark, out_dir):
    store = Store(spark, out_dir, "day")
    store.append(
        create_dataframe(spark, value=[1, 2, 3], day=[DAY, day(1), None]), "first"
    )
    return store


def values(df):
    return [value for (value,) in collect_sorted_rows(df, "value")]


def test_replace_overwrites_only_specified_partitions(spark, store):
    snapshot_df = store.read()
    store.replace(create_dataframe(spark, value=[4], day=[DAY]), [DAY, None])
    assert values(store.read()) == [2, 4]
    assert values(store.read([day(1), day(9)])) == [2]
    assert values(store.read([])) == []
    assert values(snapshot_df) == values(store.read_change("first")) == [1, 2, 3]
    unused_partitions = sorted(path.rpartition("/")[2] for path in store.unused_paths())
    assert unused_partitions == ["day=2024-10-22", "day=__HIVE_DEFAULT_PARTITION__"]


def test_reopened_store_retains_partition_column(spark, store, out_dir):
    reopened = Store(spark, out_dir)
    reopened.append(create_dataframe(spark, value=[4], day=[DAY]))
    assert values(store.read([DAY])) == [1, 4]
    assert reopened.unused_paths() == []


def test_compacts_small_files_only_in_inactive_partitions(spark, store):
    store.append(create_dataframe(spark, value=[4, 5], day=[DAY, day(1)]))
    store.compact(busy=[day(1)], max_folders=1)
    assert [
        len(store.read([partition]).inputFiles()) for partition in (DAY, day(1))
    ] == [1, 2]
    assert values(store.read()) == [1, 2, 3, 4, 5]


def test_labelled_append_is_idempotent(spark, store):
    for _ in range(2):
        store.append(create_dataframe(spark, value=[4], day=[DAY]), "second")
    assert (store.version(), values(store.read())) == (2, [1, 2, 3, 4])


def test_labels_are_retained_and_reads_do_not_list_manifests(
    spark, out_dir, monkeypatch
):
    store = Store(spark, out_dir)
    df = spark.range(1, numPartitions=1)
    for update_id in [*range(150), 0]:
        store.replace(df, label=f"update-{update_id}")
    unused_paths = set(store.unused_paths())
    assert sum("manifests" in path for path in unused_paths) == 139

    # Simulate a retention policy deleting the unused paths; the store must keep working.
    original_has = Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: f"{self.path}/{name}" not in unused_paths
        and original_has(self, name),
    )
    monkeypatch.delattr(Folder, "_entries")
    for version in range(150, 154):
        assert (store.version(), store.has("update-0"), store.read().count()) == (
            version,
            True,
            1,
        )
        store.replace(df)


def test_crash_before_manifest_commit_leaves_store_unchanged(spark, store):
    with stopping(Folder, "create_text"):
        store.replace(create_dataframe(spark, value=[4], day=[DAY]), label="second")
    assert not store.has("second")
    assert values(store.read()) == [1, 2, 3]
    assert len(store.unused_paths()) == 1


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="value:string"):
        store.append(create_dataframe(spark, value=["4"], day=[DAY]))


def test_manifest_is_never_overwritten(spark, out_dir):
    folder = Folder(spark, out_dir)
    folder.create_text("a.json", "臺")
    with pytest.raises(FileExistsError):
        folder.create_text("a.json", "other")
    assert (folder.names(), folder.read_text("a.json")) == (["a.json"], "臺")


def test_reading_missing_store_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Store(spark, out_dir).read()


def test_date_range_is_inclusive_and_prunes_month_partitions(spark, out_dir):
    store = DailyStore(spark, out_dir)
    days = [day(-40), DAY, day(1), day(2), None]
    store.append(create_dataframe(spark, value=[1, 2, 3, 4, 5], trade_day=days))
    date_range_df = store.between("2024/10/22", "2024/10/23")
    assert (values(date_range_df), len(date_range_df.inputFiles())) == ([2, 3], 1)
    assert values(store.between(start=day(1))) == [3, 4]
    assert values(store.between(end=DAY)) == [1, 2]
    assert values(store.between()) == [1, 2, 3, 4, 5]
