from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, timestamp_seconds

from cartwright.parallel import map_concurrently
from cartwright.sources.files import HadoopFileSystem
from cartwright.sources.readers import input_fingerprint, read_table
from cartwright.sources.schema import ORDERS
from cartwright.sources.scratch import materialize, get_scratch_dir
from cartwright.sources.warehouse import WriteStep
from tests.support import collect_multiset, data_files, append_exports, write_exports


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_unpublished_table_cannot_be_read(spark, warehouse):
    warehouse.draft("numbers", spark.range(3))
    assert not warehouse.exists("numbers")
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")


def test_replace_preserves_existing_snapshots_and_files(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    files_before = data_files(warehouse.root)
    assert collect_sorted_ids(
        warehouse.replace("numbers", snapshot_df.filter("id > 0"))
    ) == [1, 2]
    assert collect_sorted_ids(snapshot_df) == [0, 1, 2]
    assert files_before < data_files(warehouse.root)
    assert {str(file.parent) for file in files_before} == set(
        warehouse.unused_folders("numbers")
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(100).select(expr("100 div (99 - id)").alias("id"))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    assert collect_sorted_ids(warehouse.read("numbers")) == [0, 1, 2]


def test_append_is_idempotent_per_writer_and_step(spark, warehouse):
    steps = [
        WriteStep("a", 0),
        WriteStep("a", 0),
        WriteStep("b", 0),
        WriteStep("a", 1),
        WriteStep("a", 0),
    ]
    for value, step in enumerate(steps):
        warehouse.append("numbers", spark.range(value, value + 1), step)
    assert collect_sorted_ids(warehouse.read("numbers")) == [0, 2, 3]


def test_latest_version_is_resolved_after_each_commit(spark, warehouse):
    for expected_version in range(1, 19):
        warehouse.truncate("orders", ORDERS.schema)
        assert warehouse.version("orders").number == expected_version
    assert warehouse.read("orders").schema == ORDERS.schema


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    fs.create_text(path, "ñ")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "other")
    assert fs.read_text(path) == "ñ"


def test_export_and_warehouse_reads_match_and_fingerprints_detect_changes(
    spark, tmp_path, warehouse, awkward
):
    exports_dir = write_exports(tmp_path / "exports", awkward)
    warehouse.replace(ORDERS.name, read_table(spark, exports_dir, ORDERS))
    assert collect_multiset(
        read_table(spark, warehouse.root, ORDERS)
    ) == collect_multiset(read_table(spark, exports_dir, ORDERS))

    def get_fingerprints():
        return {
            input_fingerprint(spark, data_dir, [ORDERS])
            for data_dir in (exports_dir, warehouse.root)
        }

    fingerprints_before = get_fingerprints()
    assert get_fingerprints() == fingerprints_before
    append_exports(exports_dir, {ORDERS: []})
    warehouse.truncate(ORDERS.name, ORDERS.schema)
    assert not get_fingerprints() & fingerprints_before


def test_concurrent_writes_keep_timestamp_statistics_and_restore_session_conf(
    spark, warehouse
):
    conf_before = spark.conf.getAll
    timestamps_df = spark.range(1, numPartitions=1).select(
        timestamp_seconds("id").alias("at")
    )
    map_concurrently(
        spark, lambda i: warehouse.replace(f"instants_{i}", timestamps_df), range(12)
    )
    columns = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in data_files(warehouse.root)
    ]
    assert len(columns) == 12 and all(
        column.statistics.has_min_max for column in columns
    )
    assert spark.conf.getAll == conf_before


def test_materialize_writes_to_shared_scratch_dir(spark):
    materialized_df = materialize(spark.range(3))
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    assert all(str(scratch_dir) in file for file in materialized_df.inputFiles())


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert get_scratch_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_publish_rejects_stale_base_version(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    base_version = warehouse.version("numbers")
    draft = warehouse.draft("numbers", spark.range(1, 2))
    warehouse.append("numbers", spark.range(2, 3))
    with pytest.raises(FileExistsError):
        warehouse.publish(
            "numbers", draft, keep=base_version.folders, after=base_version
        )
    assert collect_sorted_ids(warehouse.read("numbers")) == [0, 2]
