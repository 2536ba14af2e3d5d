"""Per-constraint checks for violations that appending the staged feed as is would cause."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    when,
)

from cartwright.functions.dates import utc_day
from cartwright.functions.money import AMOUNT_TYPE
from cartwright.operators.constraints import (
    any_of,
    find_key_conflicts,
    mark_orphans,
    is_below_minimum,
    is_invalid_label,
)
from cartwright.operators.frames import union_all, union_with_source
from cartwright.sources.readers import read_table
from cartwright.sources.schema import DATED_ORDER, FEEDS, ORDERS, STAGED_ORDER, Table


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys that would be null or duplicated across stored and staged rows."""
    incoming = {
        target: read_table(spark, data_dir, staged) for staged, target in FEEDS.items()
    }
    incoming[DATED_ORDER] = incoming[ORDERS].withColumn(
        "order_date", utc_day("order_date")
    )
    violations = {}
    for table, df in incoming.items():
        conflicts = find_key_conflicts(
            read_table(spark, data_dir, table), df, table.key
        )
        violations[table.name] = conflicts.withColumnsRenamed(
            dict(zip(table.key, ["key_id", "key_date"]))
        )
    return union_with_source(violations)[
        "table_name", "key_id", "key_date", "stored_rows", "staged_rows"
    ]


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows whose customer, order or product is neither stored nor staged."""

    def find_orphans(df: DataFrame, column: str, parent: Table) -> DataFrame:
        parent_tables = [
            parent,
            *(staged for staged, target in FEEDS.items() if target is parent),
        ]
        parent_keys = union_all(
            read_table(spark, data_dir, table).select(column) for table in parent_tables
        )
        marked = mark_orphans(
            df.select("row_id", column), parent_keys, column, "is_orphan"
        )
        return marked.filter("is_orphan").select(
            "row_id", lit(column).alias("column_name"), col(column).alias("missing_id")
        )

    violations = {}
    for staged, target in FEEDS.items():
        df = read_table(spark, data_dir, staged)
        violations[staged.name] = union_all(
            find_orphans(df, *foreign_key) for foreign_key in target.parents.items()
        )
    return union_with_source(violations)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null in a required column of the staged tables."""
    violations = {}
    for staged in FEEDS:
        rules = {column: isnull(column) for column in staged.required}
        invalid_rows = _find_rule_violations(read_table(spark, data_dir, staged), rules)
        violations[staged.name] = invalid_rows.select(
            "row_id", "column_name", "batch_no"
        )
    return union_with_source(violations)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged amounts that are negative and the quantities that are not positive."""
    violations = {}
    for staged, target in FEEDS.items():
        if rules := {
            column: is_below_minimum(target, column) for column in target.minimums
        }:
            values = [
                when(col("column_name") == column, col(column)) for column in rules
            ]
            violations[staged.name] = _find_rule_violations(
                read_table(spark, data_dir, staged), rules
            ).select(
                "row_id",
                "column_name",
                coalesce(*values).cast(AMOUNT_TYPE).alias("bad_value"),
            )
    return union_with_source(violations)


def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged orders whose status is not one of the allowed labels."""
    orders = read_table(spark, data_dir, STAGED_ORDER)
    return orders.filter(is_invalid_label(ORDERS, "status")).select(
        "row_id", "order_id", "status"
    )


def _find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per violation in a single scan, with the failing column in ``column_name``."""
    failed_columns = array_compact(
        array(*(when(rule, column) for column, rule in rules.items()))
    )
    return df.filter(any_of(rules.values())).withColumn(
        "column_name", explode(failed_columns)
    )
