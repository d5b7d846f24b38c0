"""Test that storage writes are atomic and idempotent."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from riskloom import runtime
from riskloom.sources import storage
from riskloom.sources.catalog import data_files
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.versions import VersionedFolder, current_path, replace_table
from tests.support import assert_same_rows, rows_scanned


def test_work_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.work_folder(
        spark, "anything"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.latest()
    replace_table(spark.range(1), folder.root)
    with pytest.raises(InterruptedError), folder.publish() as version:
        spark.range(2).write.parquet(version.path)
        raise InterruptedError
    assert spark.read.parquet(current_path(spark, folder.root)).count() == 1
    replace_table(spark.range(3), folder.root)
    assert spark.read.parquet(current_path(spark, folder.root)).count() == 3


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "site string, n int", ["site"], merge_every=2
    )
    assert table.read().count() == 0
    batches = [
        [("a", 0), (None, 0)],
        [("b", 1)],
        [(None, 2)],
        [],
        [("a", 4)],
        [("c", 5)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            runtime.create_local_dataframe(spark, rows, table.schema), batch_id
        )
    replayed_df = table.upsert(
        runtime.create_local_dataframe(spark, [("z", 9)], table.schema), 4
    )

    assert_same_rows(replayed_df, [("a", 4)])
    assert_same_rows(table.read(), [("a", 4), ("b", 1), ("c", 5), (None, 2)])
    lookup_keys_df = runtime.create_local_dataframe(
        spark, [(None,), ("a",)], "site string"
    )
    assert_same_rows(
        table.read(before=2, matching=lookup_keys_df), [("a", 0), (None, 0)]
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2


def test_point_lookups_scan_few_rows_of_large_keyed_table(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], merge_every=3
    )
    for batch_id in range(10):
        table.upsert(
            spark.range(batch_id, 2_000_000, 10).withColumn("n", -col("id")), batch_id
        )

    listings, list_names = [], storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: listings.append(list_names(*args)) or listings[-1],
    )
    keys = [5, 1_000_009, 1_999_990]
    with rows_scanned(spark) as scan_counts:
        rows = table.read(
            before=10,
            matching=runtime.create_local_dataframe(spark, zip(keys), "id bigint"),
        ).collect()
    assert sorted(rows) == [(key, -key) for key in keys]
    assert sum(scan_counts) < 20_000 and max(map(len, listings)) <= 3


@pytest.mark.parametrize("n_stored", [500_000, 4_000_000])
def test_scan_for_recent_and_late_keys_is_bounded_regardless_of_table_size(
    spark, tmp_path, n_stored
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.upsert(spark.range(n_stored).withColumn("n", -col("id")), 0)
    keys = [*range(7, n_stored, n_stored // 10), *range(n_stored - 3000, n_stored, 3)]
    with rows_scanned(spark) as scan_counts:
        rows = table.read(
            matching=runtime.create_local_dataframe(
                spark, zip([None, *keys]), "id bigint"
            )
        ).collect()
    assert sorted(rows) == [(key, -key) for key in keys]
    assert sum(scan_counts) < 40_000
