"""Bulk loads from raw CSV lines. Each line is either loaded as is or quarantined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    isnull,
    size,
    when,
)

from cartwright.functions.csv_fields import as_amount, as_id, as_instant, split_record
from cartwright.functions.dates import instant
from cartwright.operators.constraints import LOADED, any_null
from cartwright.plans.loads.target import Feed, LoadTarget
from cartwright.sources.schema import CUSTOMER, IMPORT_LINE, PRODUCT, Table
from cartwright.sources.scratch import materialize

# Default sign-up time for customer records that omit it. Can be overridden per load.
LOAD_TIME = "2026-01-15T00:00:00Z"

# Field parser for each column type. Strings pass through unchanged.
_PARSERS_BY_TYPE = {"long": as_id, "decimal": as_amount, "timestamp": as_instant}


def parse_lines(
    lines: DataFrame, table: Table, last_column_default: Column | None = None
) -> DataFrame:
    """Parse ``raw_text`` into the table's columns and add ``fault``: the first error, or null.

    The errors are ``malformed`` for an invalid record structure, ``missing`` for a null field and
    ``bad_type`` for a field that cannot be parsed as its column's type.

    Args:
        last_column_default: Value of the last column when a record omits it. If not set,
            every record must include all columns.
    """
    column_count = len(table.columns)
    field_count = size("_fields")
    parsed_columns = {}
    for index, (column, data_type) in enumerate(table.types.items()):
        field = get("_fields", index)
        parser = _PARSERS_BY_TYPE.get(data_type.typeName())
        parsed_columns[column] = parser(field) if parser else field
    is_complete = field_count == column_count
    if last_column_default is not None:
        last_column = table.columns[-1]
        parsed_columns[last_column] = when(
            field_count == column_count - 1, last_column_default
        ).otherwise(parsed_columns[last_column])
        is_complete = field_count.isin(column_count - 1, column_count)
    parse_error = (
        when(isnull("_fields") | ~is_complete, "malformed")
        .when(size(array_compact("_fields")) < field_count, "missing")
        .when(any_null(table.columns), "bad_type")
    )
    # Use a generator so the split runs once per line; a projection would be inlined into each filter.
    split_df = lines.withColumn(
        "_fields", explode(array(split_record(col("raw_text"))))
    )
    return (
        split_df.withColumns(parsed_columns)
        .withColumn("fault", parse_error)
        .drop("_fields")
    )


def import_customers_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    load_time: str = LOAD_TIME,
) -> DataFrame:
    """Append new customers from CSV lines, and return each line's outcome.

    An omitted sign-up time defaults to ``load_time``. For duplicate ids, the first line is kept.
    """
    target = LoadTarget(spark, data_dir, store_dir)
    outcomes_df = target.append(
        CUSTOMER, "import", csv_feed(CUSTOMER, instant(load_time))
    )
    is_loaded = col("outcome") == LOADED
    loaded_columns = [
        when(is_loaded, col(column)).alias(column) for column in CUSTOMER.columns
    ]
    return outcomes_df.select("line_id", "outcome", *loaded_columns)


def import_products_csv(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert a CSV price list into the product table, keeping the last valid line per product."""
    return LoadTarget(spark, data_dir, store_dir).merge(
        PRODUCT, "import", csv_feed(PRODUCT)
    )


def csv_feed(table: Table, last_column_default: Column | None = None) -> Feed:
    """Build a feed of the CSV lines that target a table, validated by ``parse_lines``."""
    return Feed(
        IMPORT_LINE,
        check=lambda lines: materialize(parse_lines(lines, table, last_column_default)),
        arrival=["line_id"],
        choose=lambda lines: lines.filter(col("target_table") == table.name).drop(
            "target_table"
        ),
    )
