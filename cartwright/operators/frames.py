"""Helpers for creating, unioning and comparing DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, from_json, greatest, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small literal DataFrame without starting Python workers, unlike ``createDataFrame``."""
    schema = StructType.fromDDL(schema_ddl)
    records = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    parsed = from_json(lit(records), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def compare_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return a one-row summary of how two DataFrames differ as multisets, treating nulls as equal.

    Each input is evaluated once, whereas ``exceptAll`` in both directions would evaluate it twice.
    """
    first_count = col("in_first")
    second_count = col("in_second")
    return (
        union_with_source({"first": first, "second": second}, "_side")
        .groupBy(first.columns)
        .agg(
            count_if(col("_side") == "first").alias("in_first"),
            count_if(col("_side") == "second").alias("in_second"),
        )
        .agg(
            F.sum(first_count).alias("first_rows"),
            F.sum(second_count).alias("second_rows"),
            F.sum(greatest(first_count - second_count, lit(0))).alias("only_first"),
            F.sum(greatest(second_count - first_count, lit(0))).alias("only_second"),
        )
        .fillna(0)
        .withColumn("agree", col("only_first") + col("only_second") == 0)
    )
