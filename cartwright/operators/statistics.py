"""Column statistics. Each function takes tables keyed by name and returns one tidy DataFrame."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    get,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampType,
)

from cartwright.functions.dates import utc_text
from cartwright.operators.frames import union_all, union_with_source
from cartwright.operators.idsets import id_count, pack_bitmaps
from cartwright.operators.ranking import top_per_group
from cartwright.operators.sizing import file_count

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14
# KLL quantile sketches of this size have a rank error well below 1 in 2,000.
_QUANTILE_SIZE = 16_384
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 1000

_COLUMN_KEY = ["table_name", "column_name"]


class _TwoPhaseAggregate(NamedTuple):
    """A partial aggregate and the final aggregate that merges its results."""

    name: str
    of_part: Column
    of_parts: Callable[[str], Column]


AggregateFactory = Callable[[StructField], list[_TwoPhaseAggregate]]


def estimated_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` and ``distinct_estimate`` per column, with one scan and no wide shuffle."""
    hashed = {name: _hash_values(df) for name, df in tables.items()}
    return _aggregate_per_column(hashed, _row_count, _distinct_estimate)


def quick_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``exact_profile``, but with a ``distinct_estimate``. Cheap enough to run after each load."""
    return _build_profile(tables, estimated_distinct(tables), "distinct_estimate")


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and distinct counts, and its min and max as strings."""
    unpivoted, name_cols = _unpivot_values(tables)
    bitmaps = pack_bitmaps(unpivoted.fillna(0, "number"), ["number", "text", "slot"])
    counts = bitmaps.groupBy("slot").agg(id_count().alias("distinct_count"))
    return _build_profile(
        tables, counts.select(*name_cols, "distinct_count"), "distinct_count"
    )


def most_frequent_values(tables: Mapping[str, DataFrame], k: int) -> DataFrame:
    """Return the ``k`` most frequent values of string and integer columns, with their row share."""
    unpivoted, name_cols = _unpivot_values(tables)
    counts = unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("row_count"))
    counts = counts.withColumn("value", coalesce("text", col("number").cast("string")))
    table_sizes = union_with_source(
        {name: df.groupBy().count() for name, df in tables.items()}
    )
    return (
        top_per_group(counts, ["slot"], [desc("row_count"), "value"], k)
        .select(*name_cols, "position", "value", "row_count")
        .join(table_sizes, "table_name")
        .withColumn("share", col("row_count") / col("count"))
        .drop("count")
    )


def histogram_bounds(df: DataFrame, value: Column) -> DataFrame:
    """Estimate an integer column's ``bound`` at each ``percent`` (0-100). Min and max are exact."""
    partials = _group_by_task_batch(
        df.select(value.cast("long").alias("value")).dropna()
    ).agg(
        kll_sketch_agg_bigint("value", _QUANTILE_SIZE).alias("sketch"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    probabilities = expr(
        f"array({', '.join(f'{percent / 100}D' for percent in range(1, 100))})"
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(merged_sketch, probabilities)
    bounds = concat(array(F.min("low")), quantiles, array(F.max("high")))
    aggregated = partials.agg(when(count("low") > 0, bounds).alias("bounds"))
    return aggregated.select(posexplode("bounds").alias("percent", "bound"))


def _build_profile(
    tables: Mapping[str, DataFrame], distinct_counts: DataFrame, distinct_col: str
) -> DataFrame:
    return (
        _aggregate_per_column(tables, _row_count, _null_count, _extremes)
        .join(distinct_counts.select(*_COLUMN_KEY, distinct_col), _COLUMN_KEY, "left")
        .fillna(0, distinct_col)
        .select(
            *_COLUMN_KEY,
            "row_count",
            "null_count",
            distinct_col,
            "min_value",
            "max_value",
        )
    )


def _group_by_task_batch(df: DataFrame) -> GroupedData:
    """Group a scan's rows by batch of tasks, or into a single group if there are few tasks."""
    if file_count(df) <= _MERGE_GROUPS:
        return df.groupBy()
    return df.groupBy((spark_partition_id() % _MERGE_GROUPS).alias("part"))


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], *factories: AggregateFactory
) -> DataFrame:
    def aggregate_table(df: DataFrame) -> DataFrame:
        partial_aggs, column_stats = [], []
        for index, field in enumerate(df.schema):
            field_aggs = {
                f"{agg.name}_{index}": agg
                for factory in factories
                for agg in factory(field)
            }
            partial_aggs += [
                agg.of_part.alias(alias) for alias, agg in field_aggs.items()
            ]
            final_aggs = [
                agg.of_parts(alias).alias(agg.name) for alias, agg in field_aggs.items()
            ]
            column_stats.append(
                struct(lit(field.name).alias("column_name"), *final_aggs)
            )
        aggregated = (
            _group_by_task_batch(df)
            .agg(*partial_aggs)
            .agg(array(*column_stats).alias("columns"))
        )
        return aggregated.select(inline("columns"))

    return union_with_source({name: aggregate_table(df) for name, df in tables.items()})


def _sum_or_zero(part: str) -> Column:
    return expr(f"coalesce(sum({part}), 0L)")


def _row_count(_: StructField) -> list[_TwoPhaseAggregate]:
    return [_TwoPhaseAggregate("row_count", expr("count(*)"), _sum_or_zero)]


def _null_count(field: StructField) -> list[_TwoPhaseAggregate]:
    return [
        _TwoPhaseAggregate(
            "null_count", expr(f"count(*) - count(`{field.name}`)"), _sum_or_zero
        )
    ]


def _hash_values(df: DataFrame) -> DataFrame:
    """Hash non-null values, since HLL rejects decimals and timestamps and skips empty strings."""
    return df.selectExpr(
        *(f"nvl2(`{c}`, xxhash64(`{c}`), NULL) AS `{c}`" for c in df.columns)
    )


def _distinct_estimate(field: StructField) -> list[_TwoPhaseAggregate]:
    def estimate(part: str) -> Column:
        estimate_sql = f"hll_sketch_estimate(hll_union_agg({part}.sketch))"
        return expr(f"least({estimate_sql}, coalesce(sum({part}.values), 0L))")

    sketch_sql = f"hll_sketch_agg(`{field.name}`, {SKETCH_BITS}) AS sketch"
    partial_agg = expr(f"struct({sketch_sql}, count(`{field.name}`) AS values)")
    return [_TwoPhaseAggregate("distinct_estimate", partial_agg, estimate)]


def _extremes(field: StructField) -> list[_TwoPhaseAggregate]:
    return [
        _TwoPhaseAggregate(
            "min_value", F.min(field.name), lambda part: _as_text(F.min(part), field)
        ),
        _TwoPhaseAggregate(
            "max_value", F.max(field.name), lambda part: _as_text(F.max(part), field)
        ),
    ]


def _as_text(value: Column, field: StructField) -> Column:
    return (
        utc_text(value)
        if isinstance(field.dataType, TimestampType)
        else value.cast("string")
    )


def _as_grouping_columns(field: StructField) -> list[Column]:
    """Encode a value as ``number`` or ``text``, so that columns of all types share one shuffle."""
    quoted_name = f"`{field.name}`"
    match field.dataType:
        case StringType():
            number_sql, text_sql = "NULL", quoted_name
        case TimestampType():
            number_sql = f"unix_micros({quoted_name})"
            text_sql = "NULL"
        case DateType():
            number_sql = f"unix_date({quoted_name})"
            text_sql = "NULL"
        case DecimalType(scale=scale):
            number_sql = f"{quoted_name} * {10**scale}"
            text_sql = "NULL"
        case _:
            number_sql, text_sql = quoted_name, "NULL"
    return [
        expr(f"bigint({number_sql}) AS number"),
        expr(f"string({text_sql}) AS text"),
    ]


def _unpivot_values(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    """Return one row per non-null value, and expressions for its table and column names.

    Rows carry a compact ``slot`` index through the shuffle instead of the two names.
    """
    slots = [(name, column) for name, df in tables.items() for column in df.columns]

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        values = [
            struct(
                lit(slots.index((name, field.name))).alias("slot"),
                *_as_grouping_columns(field),
            )
            for field in df.schema
        ]
        return df.select(inline(array(*values)))

    name_cols = [
        get(lit(list(labels)), "slot").alias(column)
        for column, labels in zip(_COLUMN_KEY, zip(*slots))
    ]
    unpivoted = union_all(unpivot(name, df) for name, df in tables.items())
    return unpivoted.dropna(how="all", subset=["number", "text"]), name_cols
