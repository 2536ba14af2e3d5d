"""Top-k, row numbering and exact order statistics that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from cartwright.sources.scratch import materialize

SEQUENCE_COLUMN = "sequence_no"

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_HISTOGRAM_BITS = 12
_BLOCK_BITS = 24


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit map-side (for k up to 1,000 by default), so a hot group
    shuffles only ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("position")


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values in each group. Nulls rank lowest."""
    return first_per_group(df, group_cols, [desc(column) for column in order_by])


def with_sequence(sorted_df: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive sequence column so the sort order survives a write."""
    return sorted_df.withColumn(SEQUENCE_COLUMN, monotonically_increasing_id())


def sequence_to_position(
    stored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert a materialized ``with_sequence`` column to a 1-based ``position`` per group."""
    sequence = col(SEQUENCE_COLUMN)
    df = stored_df.withColumn("_part", shiftright(sequence, _ROW_BITS))
    # This window processes one row per sort partition, not the full dataset.
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    partition_sizes = df.groupBy(*group_cols, "_part").count()
    offsets = partition_sizes.select(
        *group_cols, "_part", (running_count - col("count") + 1).alias("_start")
    )
    position = col("_start") + sequence.bitwiseAND(2**_ROW_BITS - 1)
    output_cols = [column for column in stored_df.columns if column != SEQUENCE_COLUMN]
    return df.join(broadcast(offsets), [*group_cols, "_part"]).select(
        *output_cols, position.alias("position")
    )


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based ``position`` to each row, using a distributed sort."""
    return sequence_to_position(materialize(with_sequence(df.orderBy(*order_by))))


def nth_smallest(df: DataFrame, column: str, n: int) -> int:
    """Return the exact n-th smallest value (1-based) of an integer column, without sorting it.

    Each scan builds a histogram of about 4,096 equal-width buckets and narrows the search to the
    bucket containing the answer, so even ids spanning all 64 bits need at most six scans.
    """
    value = col(column)
    count, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    if not 1 <= n <= count:
        raise ValueError(
            f"{column} has {count} values, so there is no value number {n}"
        )
    while low < high:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        histogram = (
            df.filter(value.between(low, high))
            .groupBy(shiftright(value, shift))
            .count()
        )
        for bucket, bucket_size in sorted(histogram.collect()):
            if n <= bucket_size:
                low = max(low, bucket << shift)
                high = min(high, ((bucket + 1) << shift) - 1)
                break
            n -= bucket_size
    return low


def exact_percentiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column, one row per group with non-null values.

    Values are first counted in blocks of 2**24. Only blocks containing a requested rank are
    sorted, so no task gets more than that many rows, regardless of group size.

    Args:
        counts: One row per group and value, with its ``count``.
        group_cols: The grouping columns; none may be null.
        value_col: The integer column. Its range divided by 2**24 must be small enough for one
            task, as it is for durations in microseconds.
        percentiles: Maps each output column name to a percentile from 1 to 100.
    """
    row_count = col("count")
    values = counts.filter(col(value_col).isNotNull())
    values = values.withColumn("_block", shiftright(value_col, _BLOCK_BITS))
    group_window = Window.partitionBy(*group_cols)
    blocks = (
        values.groupBy(*group_cols, "_block")
        .agg(F.sum(row_count).alias("count"))
        .withColumn("_all", F.sum(row_count).over(group_window))
        .withColumn(
            "_below", F.sum(row_count).over(group_window.orderBy("_block")) - row_count
        )
    )

    def contains_rank(percent: int) -> Column:
        scaled_rank = col("_all") * percent
        count_below = col("_below")
        return (count_below * 100 < scaled_rank) & (
            scaled_rank <= (count_below + row_count) * 100
        )

    contains_any_rank = array_contains(
        array(*map(contains_rank, percentiles.values())), True
    )
    running_count = F.sum(row_count).over(
        Window.partitionBy(*group_cols, "_block").orderBy(value_col)
    )
    percentile_aggs = [
        F.min(when(contains_rank(percent), col(value_col))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        values.join(
            blocks.filter(contains_any_rank).drop("count"), [*group_cols, "_block"]
        )
        .withColumn("_below", col("_below") + running_count - row_count)
        .groupBy(*group_cols)
        .agg(*percentile_aggs)
    )
