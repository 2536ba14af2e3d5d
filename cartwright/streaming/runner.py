"""Exactly-once streaming writes to warehouse tables.

On restart, Spark replays the interrupted micro-batch. Every write carries the batch ID in its
``WriteStep``, so tables that have already committed the batch skip it and the others apply it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from cartwright.session import get_default_settings, preferring
from cartwright.sources.warehouse import WriteStep, Warehouse

MAX_FOLDERS = 16

# Keep state on disk, since it grows with the stream. Existing session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, WriteStep], None],
) -> None:
    """Call ``on_batch`` for each micro-batch, blocking until all available data is processed."""
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: on_batch(batch, WriteStep(name, batch_id))
        )
        .option("checkpointLocation", f"{warehouse.root}/stream_checkpoints/{name}")
        .trigger(availableNow=True)
    )
    with preferring(
        warehouse.spark, get_default_settings(warehouse.spark) | _STATE_STORE_SETTINGS
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def aggregate_running_totals(
    stream: DataFrame, key: Sequence[str], *totals: Column
) -> DataFrame:
    """Return one row per key in each micro-batch, with an ``is_new`` flag and running ``totals``.

    ``dropDuplicates`` would send every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. A key is new if all of its rows share one batch timestamp.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    with_batch_time = stream.withColumn("_batch_time", current_timestamp())
    return with_batch_time.groupBy(*key).agg(is_new, *totals)


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully evaluate a stateful micro-batch, committing its state. Unpersist on exit."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table whose update cost scales with micro-batch size, not table size.

    Changes are appended, and ``fold`` merges the rows for each key at read time. When a tier
    reaches ``MAX_FOLDERS`` folders, they are compacted into one folder in the next tier, so a row
    is rewritten only once per tier. Files are sorted by the first column to enable data skipping
    when filtering by ID.

    Attributes:
        schema: The table schema, which changes must provide and ``fold`` must preserve.
        fold: Merge function. Merging subsets and then their union must equal merging all rows.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        self.warehouse.declare(self.name, self.schema)

    def add(self, changes: DataFrame, step: WriteStep) -> None:
        if self.warehouse.has_taken(self.name, step):
            return
        version = self.warehouse.version(self.name)
        tiers = version.properties.get("tiers", {})
        tier, to_compact = 0, []
        while (
            len(tier_folders := [f for f in version.folders if tiers.get(f) == tier])
            + 1
            >= MAX_FOLDERS
        ):
            tier, to_compact = tier + 1, to_compact + tier_folders

        df = changes.select(self.schema.names)
        if to_compact:
            existing_df = self.warehouse.read(
                self.name, replace(version, folders=to_compact)
            )
            df = df.unionByName(existing_df)
        merged_df = self.fold(df).sortWithinPartitions(self.schema.names[0])
        draft = self.warehouse.draft(self.name, merged_df, seekable=True)
        retained = [folder for folder in version.folders if folder not in to_compact]
        tiers = {folder: tiers.get(folder) for folder in retained} | dict.fromkeys(
            draft.folders, tier
        )
        properties = {"tiers": tiers, "folded": not retained}
        self.warehouse.publish(
            self.name,
            draft,
            keep=retained,
            step=step,
            properties=properties,
            after=version,
        )

    def unfolded(self) -> DataFrame:
        """Return the stored changes unmerged, so callers can filter before merging."""
        return self.warehouse.read(self.name)

    def read(self) -> DataFrame:
        version = self.warehouse.version(self.name)
        df = self.warehouse.read(self.name, version)
        return df if version.properties.get("folded") else self.fold(df)
