"""Batch and streaming readers that apply each table's declared schema.

A ``data_dir`` is either a warehouse written by a load job, or a folder of exports with one
Parquet file or directory ``<export name>.parquet`` per table.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from cartwright.sources.files import HadoopFileSystem
from cartwright.sources.schema import ALL_TABLES, Table
from cartwright.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the warehouse, falling back to its Parquet export."""
    warehouse = Warehouse(spark, data_dir)
    version = warehouse.version(table.name)
    if version.number:
        return warehouse.read(table.name, version).select(table.columns)
    return spark.read.schema(table.schema).parquet(
        f"{data_dir}/{table.export_name}.parquet"
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every table in ``data_dir`` as a temporary view and return the view names.

    Views use the warehouse table names, such as ``orders``, with hyphens replaced by ``_``.
    """
    warehouse = Warehouse(spark, data_dir)
    fs = HadoopFileSystem(spark, str(data_dir))
    views = {
        table.name: read_table(spark, data_dir, table)
        for table in ALL_TABLES
        if fs.exists(f"{data_dir}/{table.export_name}.parquet")
    }
    for name in filter(warehouse.exists, warehouse.names()):
        views[name.replace("-", "_")] = warehouse.read(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet export as a file stream."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob. Using a glob also supports single-file exports.
    return reader.parquet(f"{data_dir}/{{{table.export_name}.parquet}}")


class SourceSnapshot:
    """A point-in-time snapshot of a table in ``data_dir``, used for incremental loads.

    Attributes:
        state: JSON-serializable values that identify the table's files, computed from metadata.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: Table) -> None:
        self._table = table
        self._warehouse = Warehouse(spark, data_dir)
        self._files = HadoopFileSystem(spark, str(data_dir))
        self._version = self._warehouse.version(table.name)
        self._export = f"{self._warehouse.root}/{table.export_name}.parquet"
        if self._version.number:
            folders = self._version.folders
            self.state = {"digest": _digest(folders), "folders": len(folders)}
        else:
            self.state = dict(
                zip(("digest", "until"), self._files.digest(self._export))
            )

    @cached_property
    def rows(self) -> DataFrame:
        """The rows in this snapshot. Files that arrive later are left for the next run."""
        if self._version.number:
            return self._stored(self._version.folders)
        df = self._warehouse.spark.read.schema(self._table.schema).parquet(self._export)
        is_folder = not self._files.is_file(self._export)
        return (
            df.filter(~_file_modified_after(self.state["until"])) if is_folder else df
        )

    def added_since(self, previous: Mapping[str, Any] | None) -> DataFrame | None:
        """Return the rows appended since the ``previous`` state, or None after any other change."""
        if not previous or previous.keys() != self.state.keys():
            return None
        if self._version.number:
            folders = self._version.folders
            previous_count = previous["folders"]
            is_append_only = _digest(folders[:previous_count]) == previous["digest"]
            return self._stored(folders[previous_count:]) if is_append_only else None
        is_append_only = (
            self._files.digest(self._export, previous["until"])[0] == previous["digest"]
        )
        return (
            self.rows.filter(_file_modified_after(previous["until"]))
            if is_append_only
            else None
        )

    def _stored(self, folders: list[str]) -> DataFrame:
        version = replace(self._version, folders=folders)
        return self._warehouse.read(self._table.name, version).select(
            self._table.columns
        )


def input_fingerprint(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> str:
    """Return a metadata-only fingerprint that changes whenever any of the tables changes."""
    return "; ".join(
        SourceSnapshot(spark, data_dir, table).state["digest"] for table in tables
    )


def _digest(folders: Sequence[str]) -> str:
    return hashlib.sha256(" ".join(folders).encode()).hexdigest()


def _file_modified_after(cutoff_ms: int) -> Column:
    """Build a modification time predicate, which Spark evaluates without opening the files."""
    return col("_metadata.file_modification_time") > timestamp_millis(lit(cutoff_ms))
