"""Aggregate the events that follow each anchor timestamp, without a range join.

A range join pairs each of a key's anchors with every nearby event, which is quadratic for a hot
key. Instead, each event emits +1/-1 deltas bounding the interval of anchor times it matches, and a
sweep line accumulates the deltas in reverse time order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

from cartwright.operators.frames import union_all
from cartwright.sources.scratch import materialize

# The sweep runs within blocks of 2**24 microseconds, then within groups of 2**18 blocks, and finally
# across groups (about seven per year). Per key, a task holds at most one such window partition.
_LEVEL_BITS = (24, 18)


def following_events(
    anchors: DataFrame, events: DataFrame, key_col: str, window_micros: int
) -> DataFrame:
    """Summarize the events within ``window_micros`` after each anchor, both bounds inclusive.

    Args:
        anchors: ``key_col`` and ``time``, in microseconds. Duplicates count once.
        events: ``key_col``, ``event_id`` and ``time``. An event may have multiple timestamps.
        key_col: The column that anchors and events are matched on. No column may be null.
        window_micros: The length of the window after each anchor, in microseconds.

    Returns:
        One row per anchor: ``key_col``, ``time``, ``event_count`` (the number of distinct events)
        and ``first_time`` (the earliest event time, or null).
    """
    markers = [
        _build_interval_deltas(events, key_col, window_micros),
        events.select(key_col, "time", col("time").alias("next_time")),
        anchors.select(key_col, "time", lit(True).alias("is_moment")),
    ]
    grouped = union_all(markers).groupBy(key_col, "time")
    timeline = materialize(
        grouped.agg(*_sweep_aggregates(), F.max("is_moment").alias("is_moment"))
    )
    event_count = col("later_count") + zeroifnull("change")
    first_time = when(event_count > 0, least("next_time", "later_time"))
    return (
        _with_suffix_totals(timeline, key_col, _LEVEL_BITS)
        .filter("is_moment")
        .select(
            key_col,
            "time",
            event_count.alias("event_count"),
            first_time.alias("first_time"),
        )
    )


def _with_suffix_totals(
    timeline: DataFrame, key_col: str, level_bits: Sequence[int]
) -> DataFrame:
    """Add aggregates over each key's later rows, covering the current block and all later blocks."""
    if level_bits:
        timeline = timeline.withColumn("block", shiftright("time", level_bits[0]))
        blocks = timeline.groupBy(key_col, col("block").alias("time")).agg(
            *_sweep_aggregates()
        )
        suffix_totals = _with_suffix_totals(blocks, key_col, level_bits[1:])[
            key_col, "time", "later_count", "later_time"
        ]
        timeline = timeline.join(
            suffix_totals.withColumnRenamed("time", "block"), [key_col, "block"]
        )
        base_count = col("later_count")
        base_time = col("later_time")
        partition_cols = [key_col, "block"]
    else:
        base_count = lit(0)
        base_time = lit(None)
        partition_cols = [key_col]
    suffix_window = Window.partitionBy(partition_cols).orderBy(desc("time"))
    suffix_window = suffix_window.rowsBetween(Window.unboundedPreceding, -1)
    return timeline.withColumns(
        {
            "later_count": base_count + zeroifnull(F.sum("change").over(suffix_window)),
            "later_time": least(base_time, F.min("next_time").over(suffix_window)),
        }
    )


def _sweep_aggregates() -> list[Column]:
    return [F.sum("change").alias("change"), F.min("next_time").alias("next_time")]


def _build_interval_deltas(
    events: DataFrame, key_col: str, window_micros: int
) -> DataFrame:
    """Emit a ``change`` of 1 where the reverse sweep enters an event's interval and -1 on exit.

    An event's timestamps within one slot of width ``window_micros`` merge into one contiguous
    interval. Each interval is clipped against the previous one to avoid double counting.
    """
    slot_start = col("time") - pmod("time", lit(window_micros))
    is_in_slot = col("slot") == slot_start
    slots = (
        events.withColumn(
            "slot", explode(array(slot_start, slot_start + window_micros))
        )
        .groupBy(key_col, "event_id", "slot")
        .agg(
            F.min(when(is_in_slot, col("time"))).alias("first"),
            F.max("time").alias("last"),
            F.max(when(~is_in_slot, col("time"))).alias("previous"),
        )
        .filter(isnotnull("first"))
    )
    intervals = slots.withColumn(
        "out_of_reach", greatest(col("first") - window_micros - 1, "previous")
    )
    return intervals.selectExpr(
        key_col, "stack(2, last, 1, out_of_reach, -1) AS (time, change)"
    )
