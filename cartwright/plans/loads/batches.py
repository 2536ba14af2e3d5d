"""Atomic appends of the daily batches.

Whether a batch is accepted depends on which earlier batches were accepted. Validating them one
by one would scan the store once per batch. Instead, up to 63 batches are validated together,
each represented by one bit of a bitmask: Spark aggregates each batch's constraint violations and
key overlaps with other batches, and the driver uses that small result to decide them in order.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sequence,
    zeroifnull,
)

from cartwright.operators.constraints import (
    DUPLICATE_KEY,
    ORPHAN,
    ConstraintError,
    first_value_violation,
)
from cartwright.operators.frames import literal_rows, union_all, union_with_source
from cartwright.operators.idsets import intersect_keys
from cartwright.parallel import map_concurrently
from cartwright.plans.loads.target import LoadTarget
from cartwright.sources.journal import LOAD_NO, Journal
from cartwright.sources.schema import (
    FEEDS,
    ORDERS,
    STAGED_ORDER,
    STAGED_ORDER_ITEM,
    STAGED_PAYMENT,
    STORE,
    Table,
)

MAX_BATCHES_PER_GROUP = 63

_CHILD_TABLES = (STAGED_ORDER_ITEM, STAGED_PAYMENT)
_DECISION_SCHEMA = (
    "table_name string, batch_no int, batch_rows bigint, appended boolean, rows_after bigint, "
    "reason string"
)


class _BatchDecision(NamedTuple):
    table_name: str
    batch_no: int
    batch_rows: int
    appended: bool
    rows_after: int
    reason: str | None


@dataclass(frozen=True)
class _BatchGroup:
    """Batch numbers in ascending order, each mapped to the staging tables where it is pending."""

    open_in: Mapping[int, list[str]]

    @property
    def numbers(self) -> list[int]:
        return list(self.open_in)

    def rows(self, target: LoadTarget, staging_table: Table) -> DataFrame:
        """Return the staging table's pending rows in this group, with their batch's ``bit``."""
        pending_batches = [
            batch_no
            for batch_no, tables in self.open_in.items()
            if staging_table.name in tables
        ]
        bit_index = array_position(lit(self.numbers), col("batch_no")).cast("int") - 1
        bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
        return (
            target.source(staging_table)
            .filter(col("batch_no").isin(pending_batches))
            .withColumn("bit", bit)
        )


def append_batches(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append each staged batch atomically, rejecting it if any row violates a constraint.

    Batches are processed in ascending order and, within a batch, orders before order items and
    payments. Every decision is recorded with its reason, and batches are never retried.

    Raises:
        ConstraintError: An already processed batch has late-arriving rows. Nothing more is
            appended until they are resent under a new batch number.
    """
    target = LoadTarget(spark, data_dir, store_dir)
    target.adopt(*STORE)
    journal = Journal(target.warehouse, ORDERS.name, "batches")
    if not journal.is_blank():
        _check_no_late_rows(target, journal)
        _append_accepted_batches(target, journal, resumed=True)
    has_more = True
    while has_more:
        group = _next_batch_group(target, journal)
        if group.numbers or journal.is_blank():
            decisions = _validate_batch_group(target, group) if group.numbers else []
            journal.record(literal_rows(spark, decisions, _DECISION_SCHEMA))
            _append_accepted_batches(target, journal)
        has_more = len(group.numbers) == MAX_BATCHES_PER_GROUP
    return journal.rows().select(
        "table_name", "batch_no", "batch_rows", "appended", "rows_after"
    )


def _count_batch_rows(target: LoadTarget) -> DataFrame:
    batches = union_with_source(
        {feed.name: target.source(feed).select("batch_no") for feed in FEEDS}
    )
    return batches.groupBy("table_name", "batch_no").count()


def _check_no_late_rows(target: LoadTarget, journal: Journal) -> None:
    processed_df = _count_batch_rows(target).join(
        journal.rows(), ["table_name", "batch_no"]
    )
    if (
        changed_batch := processed_df.filter(col("count") > col("batch_rows"))
        .orderBy("batch_no")
        .first()
    ):
        raise ConstraintError(
            f"batch {changed_batch.batch_no} of {changed_batch.table_name} was decided with {changed_batch.batch_rows} "
            f"rows and now has {changed_batch['count']}: send the late ones as a new batch"
        )


def _next_batch_group(target: LoadTarget, journal: Journal) -> _BatchGroup:
    pending_df = _count_batch_rows(target)
    if not journal.is_blank():
        pending_df = pending_df.join(
            journal.rows(), ["table_name", "batch_no"], "left_anti"
        )
    tables_per_batch = pending_df.groupBy("batch_no").agg(collect_list("table_name"))
    return _BatchGroup(
        dict(tables_per_batch.orderBy("batch_no").take(MAX_BATCHES_PER_GROUP))
    )


def _append_accepted_batches(
    target: LoadTarget, journal: Journal, resumed: bool = False
) -> None:
    """Append the accepted batches of the journal's latest batch group, parent table first."""
    step = journal.step
    accepted = (
        journal.rows().filter((col(LOAD_NO) == step.number) & col("appended")).collect()
    )

    def append_table(staging_table: Table) -> None:
        table = FEEDS[staging_table]
        warehouse = target.warehouse
        if warehouse.has_taken(table.name, step):
            return
        batch_sizes = {
            row.batch_no: row.batch_rows
            for row in accepted
            if row.table_name == staging_table.name
        }
        accepted_df = target.source(staging_table).filter(
            col("batch_no").isin(list(batch_sizes))
        )
        draft = warehouse.draft(table.name, accepted_df.select(table.columns))
        if resumed and warehouse.read(table.name, draft).count() != sum(
            batch_sizes.values()
        ):
            raise ConstraintError(
                f"batches of {staging_table.name} have changed since they were checked"
            )
        warehouse.extend(table.name, draft, step)

    append_table(STAGED_ORDER)
    map_concurrently(target.spark, append_table, _CHILD_TABLES)


def _validate_batch_group(
    target: LoadTarget, group: _BatchGroup
) -> list[_BatchDecision]:
    order_decisions = _validate_table_batches(target, group, STAGED_ORDER, {})
    accepted = [decision.batch_no for decision in order_decisions if decision.appended]
    # Negating a bit sets it and all higher bits, so an order is visible to its own and later batches.
    new_orders = (
        group.rows(target, STAGED_ORDER)
        .filter(col("batch_no").isin(accepted))
        .select("order_id", (-col("bit")).alias("seen_by"))
    )
    item_decisions, payment_decisions = map_concurrently(
        target.spark,
        lambda staging_table: _validate_table_batches(
            target, group, staging_table, {ORDERS: new_orders}
        ),
        _CHILD_TABLES,
    )
    return order_decisions + item_decisions + payment_decisions


def _validate_table_batches(
    target: LoadTarget,
    group: _BatchGroup,
    staging_table: Table,
    new_parents: Mapping[Table, DataFrame],
) -> list[_BatchDecision]:
    table = FEEDS[staging_table]
    counts_by_bit_index: dict[int, dict[str, Row]] = defaultdict(dict)
    for row in _compute_validation_counts(
        target, group.rows(target, staging_table), table, new_parents
    ).collect():
        counts_by_bit_index[row.slot][row.finding] = row

    decisions = []
    accepted_mask = 0
    stored_count = target.current(table).count()
    for bit_index, counts in sorted(counts_by_bit_index.items()):
        row_stats = counts.pop("row")
        key_stats = counts.pop("key")
        violations = set(counts)
        if key_stats.n < row_stats.n or key_stats.shared_with & accepted_mask:
            violations.add(DUPLICATE_KEY)
        if not violations:
            accepted_mask |= 1 << bit_index
            stored_count += row_stats.n
        reason = ", ".join(sorted(violations)) or None
        decisions.append(
            _BatchDecision(
                staging_table.name,
                group.numbers[bit_index],
                row_stats.n,
                not violations,
                stored_count,
                reason,
            )
        )
    return decisions


def _compute_validation_counts(
    target: LoadTarget,
    df: DataFrame,
    table: Table,
    new_parents: Mapping[Table, DataFrame],
) -> DataFrame:
    """Count the rows, distinct keys and violations of each type per batch ``slot``, as ``n``.

    Where ``finding`` is ``key``, ``shared_with`` is a bitmask of the batches with overlapping keys.
    """

    def batch_masks_by_key(key_columns: Sequence[str]) -> DataFrame:
        return df.groupBy(*key_columns).agg(bit_or("bit").alias("bit"))

    def explode_findings(
        source_df: DataFrame, mask: Column, *findings: Column
    ) -> DataFrame:
        return source_df.select(
            mask.alias("mask"), explode(array(*findings)).alias("finding")
        )

    bit = col("bit")
    existing_keys = intersect_keys(df, target.current(table), table.key)
    existing_keys = existing_keys.withColumn("clash", lit(DUPLICATE_KEY))
    staged_keys = batch_masks_by_key(table.key).join(
        existing_keys, list(table.key), "left"
    )
    finding_dfs = [
        explode_findings(df, bit, lit("row"), first_value_violation(table)),
        explode_findings(staged_keys, bit, lit("key"), col("clash")),
    ]
    for column, parent in table.parents.items():
        parent_keys = intersect_keys(df, target.current(parent), [column])
        parent_keys = parent_keys.withColumn("seen_by", lit(-1).cast("long"))
        if parent in new_parents:
            parent_keys = parent_keys.unionByName(new_parents[parent])
        foreign_keys = (
            batch_masks_by_key([column])
            .filter(isnotnull(column))
            .join(parent_keys, column, "left")
        )
        orphan_mask = bit.bitwiseAND(bitwise_not(zeroifnull("seen_by")))
        finding_dfs.append(explode_findings(foreign_keys, orphan_mask, lit(ORPHAN)))

    return (
        union_all(finding_dfs)
        .dropna()
        .groupBy("mask", "finding")
        .count()
        .withColumn("slot", explode(sequence(lit(0), lit(MAX_BATCHES_PER_GROUP - 1))))
        .filter(bit_get("mask", "slot") == 1)
        .groupBy("slot", "finding")
        .agg(F.sum("count").alias("n"), bit_or("mask").alias("shared_with"))
    )
