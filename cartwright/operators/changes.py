"""Upserts for tables and incremental updates for their aggregates."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, isnull, lit, struct

from cartwright.operators.joins import filter_by_keys
from cartwright.operators.ranking import last_per_group
from cartwright.operators.sizing import file_count, materialize_unless_broadcastable
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import (
    WriteStep,
    Version,
    Warehouse,
    stored_file_entry,
)


def replace_by_key(
    warehouse: Warehouse,
    name: str,
    keys: DataFrame | None,
    df: DataFrame,
    step: WriteStep | None = None,
    properties: Mapping[str, Any] | None = None,
    write: Callable[[DataFrame], Version] | None = None,
) -> None:
    """Delete the rows matching ``keys`` from a table and insert ``df`` in a single commit.

    Only files that contain a matching key are rewritten, range-partitioned by key.

    Args:
        keys: The keys to delete, with an id as the first column. If None, this is an append.
        write: Writes the draft version, for tables with a custom layout.
    """
    if warehouse.has_taken(name, step):
        return
    version = warehouse.version(name)
    affected_files = []
    if keys is not None and version.folders:
        stored_keys = warehouse.read(name, version).select(
            *keys.columns, stored_file_entry().alias("file")
        )
        files = (
            filter_by_keys(stored_keys, keys, keys.columns).select("file").distinct()
        )
        affected_files = [row.file for row in files.collect()]
    if affected_files:
        df = materialize(df)
        existing = warehouse.read(name, replace(version, folders=affected_files))
        merged = df.unionByName(existing.join(keys, keys.columns, "left_anti"))
        df = repartition_by_key_range(
            merged, keys.columns, len(affected_files) + file_count(df, 1) - 1
        )
    draft = (write or partial(warehouse.draft, name))(df)
    retained_files = warehouse.all_but(name, version, affected_files)
    warehouse.publish(
        name,
        draft,
        keep=retained_files,
        step=step,
        properties=properties,
        after=version,
    )


def repartition_by_key_range(
    df: DataFrame, key: Sequence[str], n_files: int
) -> DataFrame:
    """Range-partition and sort rows so that each output file holds one sorted key range."""
    return df.repartitionByRange(n_files, *key).sortWithinPartitions(*key)


def apply_changes(
    existing: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``existing`` by key. The operation is idempotent."""
    unchanged = existing.join(changes.select(*key), list(key), "left_anti")
    return unchanged.unionByName(changes.select(existing.columns)).select(
        existing.columns
    )


def compute_signed_deltas(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Compute signed delta rows for updating aggregates incrementally.

    For each key whose latest incoming version is newer than all existing ones, emit that version
    with ``sign`` 1 and the version it supersedes, if any, with ``sign`` -1.
    """
    latest = materialize_unless_broadcastable(last_per_group(incoming, key, version))
    current = last_per_group(filter_by_keys(existing, latest, key), key, version)
    value_columns = [
        column for column in incoming.columns if column not in (*key, *version)
    ]

    def pack_with_sign(df: DataFrame, sign: int, name: str) -> DataFrame:
        entry = struct(*version, *value_columns, lit(sign).alias("sign"))
        return df.select(
            *key, struct(*version).alias(f"{name}_version"), entry.alias(name)
        )

    return (
        pack_with_sign(latest, 1, "new")
        .join(pack_with_sign(current, -1, "old"), list(key), "left")
        .filter(isnull("old") | (col("new_version") > col("old_version")))
        .select(*key, inline(array_compact(array("new", "old"))))
    )
