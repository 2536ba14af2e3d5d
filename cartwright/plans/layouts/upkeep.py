"""Small-file compaction to maintain read performance after many small appends."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from cartwright.functions.dates import utc_day
from cartwright.operators.frames import literal_rows
from cartwright.operators.sizing import FILE_BYTES, file_count
from cartwright.parallel import map_concurrently
from cartwright.plans.layouts.access import sort_order
from cartwright.sources.months import (
    LISTED_MONTHS,
    PARTITION_COLUMN,
    month_partition_names,
    partition_name,
)
from cartwright.sources.readers import read_table
from cartwright.sources.schema import STAGED_ORDER
from cartwright.sources.warehouse import Version, Warehouse, partition_of

ARCHIVE_TABLE = "staged_order_archive"


def compact_table(
    spark: SparkSession, data_dir: str, *, table: str, target_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact a warehouse table's files that are under half the target size, in a single commit.

    Rows stay in their partition, and compacted files are sorted to preserve data skipping. Large
    files and partitions with fewer than two small files are unchanged. Like any writer, this must
    not run while another job writes to the same table.
    """
    warehouse = Warehouse(spark, data_dir)
    version = warehouse.version(table)
    if "buckets" in version.properties:
        raise ValueError(f"the files of {table} are its buckets, and cannot be merged")
    small_files: dict[str, dict[str, int]] = defaultdict(dict)
    for file, size in warehouse.file_sizes(table, version.folders).items():
        if size < target_bytes / 2:
            small_files[partition_of(file)][file] = size
    small_files = {
        partition: sizes for partition, sizes in small_files.items() if len(sizes) > 1
    }

    def compact_partition(partition: str) -> list[str]:
        df = warehouse.read(
            table, replace(version, folders=list(small_files[partition]))
        )
        # Without a declared sort order, assume lookups by date if partitioned, else by first column.
        default_sort_column = "order_date" if partition else df.columns[0]
        sort_by = version.properties.get("sort_by") or [default_sort_column]
        sort_keys = sort_order(
            [*sort_by, *df.columns], version.properties.get("descending", ())
        )
        num_files = math.ceil(sum(small_files[partition].values()) / target_bytes)
        partition_by = [PARTITION_COLUMN] if partition else []
        compacted = df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
            *partition_by, *sort_keys
        )
        return warehouse.draft(table, compacted, *partition_by, seekable=True).folders

    if small_files:
        new_folders = [
            folder
            for folders in map_concurrently(spark, compact_partition, small_files)
            for folder in folders
        ]
        retained_paths = warehouse.all_but(
            table, version, [file for sizes in small_files.values() for file in sizes]
        )
        draft = Version(version.schema, new_folders)
        warehouse.publish(
            table,
            draft,
            keep=retained_paths,
            properties=version.properties,
            after=version,
        )
    return warehouse.read(table)


def archive_staged_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    target_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive all staged orders by month without validation, then compact the per-batch files.

    Returns the archived rows with their partition's file counts before and after compaction.
    """
    warehouse = Warehouse(spark, store_dir)
    month_partition = partition_name(
        utc_day("order_date"), month_partition_names(LISTED_MONTHS)
    )
    staged_orders = _repartition_by_batch(read_table(spark, data_dir, STAGED_ORDER))
    orders_with_partition = staged_orders.withColumn(PARTITION_COLUMN, month_partition)
    warehouse.publish(
        ARCHIVE_TABLE,
        warehouse.draft(ARCHIVE_TABLE, orders_with_partition, PARTITION_COLUMN),
    )

    def count_files() -> Counter[str]:
        file_sizes = warehouse.file_sizes(
            ARCHIVE_TABLE, warehouse.version(ARCHIVE_TABLE).folders
        )
        return Counter(map(partition_of, file_sizes))

    counts_before = count_files()
    compacted = compact_table(
        spark, warehouse.root, table=ARCHIVE_TABLE, target_bytes=target_bytes
    )
    counts = [
        (partition, counts_before[partition], count_after)
        for partition, count_after in count_files().items()
    ]
    file_stats = literal_rows(
        spark, counts, f"{PARTITION_COLUMN} string, files_before long, files_after long"
    )
    return compacted.join(broadcast(file_stats), PARTITION_COLUMN).select(
        *compacted.columns, *file_stats.columns[1:]
    )


def _repartition_by_batch(staged: DataFrame) -> DataFrame:
    """Repartition so that each partition holds at most one batch and large batches span several."""
    batch_sizes = sorted(staged.groupBy("batch_no").count().collect())
    rows_per_task = sum(size for _, size in batch_sizes) / file_count(staged, 1)
    allocations, num_tasks = [], 0
    for batch_no, size in batch_sizes:
        allocations.append((batch_no, num_tasks, math.ceil(size / rows_per_task)))
        num_tasks += allocations[-1][-1]
    allocations_df = literal_rows(
        staged.sparkSession, allocations, "batch_no int, first_task int, tasks int"
    )
    partition_id = col("first_task") + pmod(F.hash("row_id"), "tasks")
    repartitioned = staged.join(broadcast(allocations_df), "batch_no").repartitionById(
        max(num_tasks, 1), partition_id
    )
    return repartitioned.select(staged.columns)
