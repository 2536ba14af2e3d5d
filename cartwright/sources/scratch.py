"""Scratch directories on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartwright.session import is_local
from cartwright.sources.parquet import write_parquet

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def has_scratch_dir(spark: SparkSession) -> bool:
    """Return whether a scratch directory is available for intermediate results."""
    return bool(_named_folder(spark)) or is_local(spark)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if configured_dir := _named_folder(spark):
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, grouped by application ID to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_dir(spark).rstrip('/')}/cartwright-{app_id}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate an iterative job's lineage with a reliable checkpoint on shared storage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, so it is computed only once.

    This costs slightly more than a checkpoint, but gives downstream steps column pruning and
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    write_parquet(df, path)
    if (folders := _temporary_folders.get()) is not None:
        folders.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created inside this block.

    Any DataFrame that depends on them must be written or collected inside the block.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _named_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
