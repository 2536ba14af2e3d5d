"""Insert any DataFrame into a table with constraints enforced, like ``INSERT ... SELECT``."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartwright.functions.dates import instant
from cartwright.operators.constraints import ConstraintError, audit_table
from cartwright.operators.idsets import intersect_keys
from cartwright.sources.schema import Table
from cartwright.sources.warehouse import WriteStep, Warehouse


def conform_to_schema(
    df: DataFrame, table: Table, load_time: datetime | str
) -> DataFrame:
    """Cast a DataFrame to the table's schema.

    Missing columns default to ``load_time`` if listed in ``table.stamped``, otherwise to null.
    """
    if unknown_columns := set(df.columns) - set(table.columns):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    defaults = {
        column: instant(load_time) if column in table.stamped else lit(None)
        for column in table.columns
        if column not in df.columns
    }
    typed_columns = [
        col(column).cast(data_type).alias(column)
        for column, data_type in table.types.items()
    ]
    return df.withColumns(defaults).select(typed_columns)


def insert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    *,
    load_time: datetime | str | None = None,
    step: WriteStep | None = None,
) -> None:
    """Append all rows to a stored table, creating it if it does not exist.

    The rows are written first and validated from the files, so they are computed only once.

    Args:
        load_time: Value for an omitted sign-up time. Defaults to the current time.
        step: Makes the insert idempotent, since each step is applied to a table only once.

    Raises:
        ConstraintError: A row violates a constraint. The table is unchanged.
    """
    for required_table in (*table.parents.values(), table):
        warehouse.declare(required_table.name, required_table.schema)
    if warehouse.has_taken(table.name, step):
        return
    conformed_df = conform_to_schema(df, table, load_time or datetime.now(timezone.utc))
    draft = warehouse.draft(table.name, conformed_df)
    written_df = warehouse.read(table.name, draft)

    def read_for_audit(required_table: Table) -> DataFrame:
        return (
            written_df
            if required_table is table
            else warehouse.read(required_table.name)
        )

    if invalid_count := audit_table(table, read_for_audit).bad_rows:
        raise ConstraintError(
            f"{invalid_count} rows break a constraint of {table.name}"
        )
    if (
        table.key
        and not intersect_keys(
            written_df, warehouse.read(table.name), table.key
        ).isEmpty()
    ):
        raise ConstraintError(f"some keys are stored in {table.name} already")
    warehouse.extend(table.name, draft, step)
