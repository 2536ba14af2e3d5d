"""Row validation against a table's declared constraints, which Parquet does not enforce."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cartwright.operators.frames import union_all, union_with_source
from cartwright.operators.idsets import (
    id_count,
    intersect_keys,
    subtract_keys,
    pack_bitmaps,
)
from cartwright.operators.joins import join_dimension
from cartwright.operators.sizing import fits_broadcast, materialize_unless_broadcastable
from cartwright.sources.schema import Table

LOADED = "loaded"
DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"


class ConstraintError(ValueError):
    """Raised when rows are not published because they violate a constraint."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def is_below_minimum(table: Table, column: str) -> Column:
    """Check whether a value is below the column's minimum. Nulls yield null and pass."""
    return col(column) < table.minimums[column]


def is_invalid_label(table: Table, column: str) -> Column:
    """Check whether a value is outside the column's allowed labels. Nulls yield null and pass."""
    return ~col(column).isin(*table.labels[column])


def first_value_violation(table: Table) -> Column:
    """Return the first row-level constraint violation, or null if there is none.

    The violations are ``missing``, ``out_of_range`` and ``bad_<column>`` for an invalid label.
    """
    violation = when(any_null(table.required), "missing")
    violation = violation.when(
        any_of(is_below_minimum(table, column) for column in table.minimums),
        "out_of_range",
    )
    for column in table.labels:
        violation = violation.when(is_invalid_label(table, column), f"bad_{column}")
    return violation


def mark_orphans(
    df: DataFrame,
    parents: DataFrame,
    column: str,
    flag: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag``, true where the foreign key in ``column`` has no parent row. Nulls pass.

    If the parent table is too large to broadcast, the missing ids are computed first. There are
    usually few of them, which avoids shuffling ``df``.
    """
    if fits_broadcast(parent_ids := parents.select(column)):
        joined = join_dimension(
            df, parent_ids.distinct().withColumn(flag, lit(False)), column, "left"
        )
        return joined.withColumn(flag, coalesce(flag, isnotnull(column)))
    keys_like = df if keys_like is None else keys_like
    missing_ids = materialize_unless_broadcastable(
        subtract_keys(keys_like, parent_ids, [column])
    ).withColumn(flag, lit(True))
    return join_dimension(df, missing_ids, column, "left", keys_like=keys_like).fillna(
        False, flag
    )


def with_violation(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add ``fault``: ``first_value_violation``, else ``orphan`` for a missing parent, else null.

    Args:
        df: Rows with the columns of ``table``. Extra columns are preserved.
        table: The table definition to validate against.
        read_table: Reads a parent table.
    """
    flagged = df
    for column, parent in table.parents.items():
        flagged = mark_orphans(
            flagged, read_table(parent), column, f"_no_{column}", keys_like=df
        )
    is_orphan = any_of(col(f"_no_{column}") for column in table.parents)
    return flagged.select(
        *df.columns, first_value_violation(table).when(is_orphan, ORPHAN).alias("fault")
    )


def with_load_outcome(
    validated: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    arrival_order: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace ``fault`` with ``outcome``: the violation, else ``loaded`` or ``duplicate_key``.

    For each new key, the first valid row is loaded, so an invalid row never blocks a later one.
    The last ``arrival_order`` column must uniquely identify a row.
    See ``join_dimension`` for ``keys_like``.
    """
    keys_like = validated if keys_like is None else keys_like
    row_id = col(arrival_order[-1])
    key_exists = col("_taken")
    valid_rows = validated.filter(isnull("fault")).select(
        *key, *arrival_order, lit(False).alias("_taken")
    )
    # Only existing or duplicate keys need to be joined back to the rows.
    conflicts = materialize_unless_broadcastable(
        union_all(
            [
                valid_rows,
                intersect_keys(keys_like, existing, key).withColumn(
                    "_taken", lit(True)
                ),
            ]
        )
        .groupBy(*key)
        .agg(
            min_by(row_id, struct(*arrival_order)).alias("_first"),
            F.max(key_exists).alias("_taken"),
            count("*").alias("count"),
        )
        .filter(col("count") > 1)
        .drop("count")
    )
    key_outcome = when(key_exists | (row_id != col("_first")), DUPLICATE_KEY).otherwise(
        LOADED
    )
    output_columns = [column for column in validated.columns if column != "fault"]
    joined = join_dimension(validated, conflicts, key, "left", keys_like=keys_like)
    return joined.select(
        *output_columns, coalesce("fault", key_outcome).alias("outcome")
    )


class AuditResult(NamedTuple):
    """A table's row count and the number of rows that violate a constraint."""

    row_count: int
    bad_rows: int


def audit_table(table: Table, read_table: Callable[[Table], DataFrame]) -> AuditResult:
    """Validate a whole table. Each invalid row counts once; all rows sharing a key are invalid."""
    validated = with_violation(read_table(table), table, read_table)
    counts = [count("*").alias("rows"), count("fault").alias("faulty")]
    if not table.key:
        return AuditResult(*validated.agg(*counts).first())
    bitmaps = pack_bitmaps(validated, table.key, *counts)
    n_rows, n_invalid, n_keys = bitmaps.agg(
        F.sum("rows"), F.sum("faulty"), id_count()
    ).first()
    if n_keys < (n_rows or 0):
        # Shuffle all keys only when the table has a null or duplicate key.
        invalid_per_key = when(col("rows") > 1, col("rows")).otherwise(col("faulty"))
        n_invalid = (
            validated.groupBy(*table.key)
            .agg(*counts)
            .agg(F.sum(invalid_per_key))
            .first()[0]
        )
    return AuditResult(n_rows or 0, n_invalid or 0)


def find_key_conflicts(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find incoming keys that are null or would be duplicates, assuming existing keys are valid."""
    sides = {
        "stored": intersect_keys(incoming, existing, key),
        "staged": incoming.select(*key),
    }
    return (
        union_with_source(sides, "side")
        .groupBy(*key)
        .agg(*(count_if(col("side") == side).alias(f"{side}_rows") for side in sides))
        .filter(any_null(key) | (col("stored_rows") + col("staged_rows") > 1))
    )
