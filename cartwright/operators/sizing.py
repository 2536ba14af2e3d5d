"""Size estimates and session limits for choosing a query plan before execution."""

import math

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources.scratch import has_scratch_dir, materialize

FILE_BYTES = 128 * 2**20

_BYTES_PER_BUSY_TASK = 16 * 2**20
# Approximate size of a narrow row in an aggregation hash table.
_BYTES_PER_IN_MEMORY_ROW = 128
_MIN_ROWS_PER_TASK = 10_000


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: close for scans, far too high after joins, low after explodes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The bytes in ``spark.sql.autoBroadcastJoinThreshold``; negative if nothing may be sent."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    limit = broadcast_limit(df.sparkSession)
    return limit >= 0 and estimated_bytes(df) <= limit


def materialize_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is already known to be small enough to broadcast.

    Spark's estimate ignores rows removed by filters and aggregations. Use this on a join input
    that is likely to be small, so the join strategy is chosen from its actual size. Without a shared
    scratch directory, the plan is unchanged and the choice is left to adaptive query execution.
    """
    if fits_broadcast(df) or not has_scratch_dir(df.sparkSession):
        return df
    return materialize(df)


def file_count(stored_df: DataFrame, min_files: int = 8) -> int:
    """Return the number of output files to use, based on the estimated size of a scan."""
    return max(min_files, math.ceil(estimated_bytes(stored_df) / FILE_BYTES))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count at which each holds about the advisory size of narrow rows in memory.

    Spark applies ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` to compressed bytes, and
    never creates more tasks than there are shuffle partitions.
    """
    config_entry = (
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    advisory_bytes = spark._jsparkSession.sessionState().conf().getConf(config_entry)
    rows_per_task = max(_MIN_ROWS_PER_TASK, advisory_bytes // _BYTES_PER_IN_MEMORY_ROW)
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def repartition_across_cores(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a small input across all cores by a unique key, ahead of a fan-out operation.

    Scans are split by input size, which does not reflect downstream cost. An input that is
    already large enough to saturate the cluster is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= num_cores * _BYTES_PER_BUSY_TASK:
        return df
    return df.repartition(num_cores, key_col)
