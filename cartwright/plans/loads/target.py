"""Shared steps for incremental loads.

However a feed is split into batches, the result matches a single run over the whole feed. To
guarantee this, a later batch may reclassify a row: an orphan is accepted once its parent arrives,
and a loaded row is replaced by a row with the same key that is earlier in arrival order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, first, isnotnull, isnull, lit, struct, when

from cartwright.operators.changes import (
    apply_changes,
    repartition_by_key_range,
    replace_by_key,
)
from cartwright.operators.constraints import LOADED, ORPHAN, with_load_outcome
from cartwright.operators.frames import union_all
from cartwright.operators.joins import prune_to_id_ranges, filter_by_keys
from cartwright.operators.ranking import last_per_group
from cartwright.operators.sizing import file_count
from cartwright.parallel import map_concurrently, run_concurrently
from cartwright.sources.journal import LOAD_NO, Journal
from cartwright.sources.readers import SourceSnapshot, read_table
from cartwright.sources.schema import Table
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse

# Column holding a row's previous outcome; null when the row is classified for the first time.
_PREVIOUS = "was"


@dataclass(frozen=True)
class Feed:
    """A source of unvalidated rows for a load.

    Attributes:
        table: The source table. Its first column is the row ID.
        check: Adds a ``fault`` column (null for valid rows) and preserves all input columns.
        arrival: The columns that define arrival order.
        choose: Selects the rows and columns to load. Defaults to all of them.
    """

    table: Table
    check: Callable[[DataFrame], DataFrame]
    arrival: Sequence[str]
    choose: Callable[[DataFrame], DataFrame] = lambda df: df


class LoadTarget:
    """A warehouse loaded from ``data_dir``, which is also the fallback for missing tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None
    ) -> None:
        self.spark = spark
        self.data_dir = self.feed_dir = data_dir
        self.warehouse = Warehouse(spark, store_dir)
        self._opened: dict[Table, DataFrame] = {}

    def source(self, table: Table) -> DataFrame:
        """Read a table from ``data_dir`` as of first access; the next run picks up newer files."""
        if table not in self._opened:
            self._opened.setdefault(table, read_table(self.spark, self.data_dir, table))
        return self._opened[table]

    def name_of(self, table: Table) -> str:
        """Return the name of the warehouse table that rows for ``table`` are written to."""
        return table.name

    def start(self, table: Table) -> DataFrame:
        """Return the initial contents of the warehouse table."""
        return self.source(table)

    def current(self, table: Table) -> DataFrame:
        """Return the warehouse table, or its initial contents if it does not exist yet."""
        name = self.name_of(table)
        return (
            self.warehouse.read(name)
            if self.warehouse.exists(name)
            else self.start(table)
        )

    def parents(self, table: Table) -> DataFrame:
        """Return the rows of ``table`` that foreign keys may reference."""
        return self.current(table)

    def adopt(self, *tables: Table) -> None:
        """Initialize the tables that do not exist in the warehouse yet."""

        def create_if_missing(table: Table) -> None:
            if not self.warehouse.exists(name := self.name_of(table)):
                self.warehouse.replace(name, self.start(table))

        map_concurrently(self.spark, create_if_missing, tables)

    def append(self, table: Table, job: str, feed: Feed) -> DataFrame:
        """Append valid rows with new keys, and return all rows with their ``outcome``."""
        name = self.name_of(table)
        journal = Journal(self.warehouse, name, job)

        def classify(df: DataFrame) -> DataFrame:
            return deduplicate_by_key(journal, feed, df, self.current(table), table.key)

        def write_target() -> None:
            self.adopt(table)
            pending = journal.owed_to(name)
            inserts = filter_accepted_rows(pending).select(table.columns)
            displaced_keys = get_displaced_keys(journal, pending, table.key)
            replace_by_key(self.warehouse, name, displaced_keys, inserts, journal.step)

        return self.sort_out(journal, feed, classify, write_target)

    def merge(self, table: Table, job: str, feed: Feed) -> DataFrame:
        """Upsert the latest valid row for each key, by arrival order.

        A changes table holds the latest row per key, along with the target's values ``before``
        the job first modified that key. Each batch is ranked against those rows only, and
        rewrites only the files that contain its keys.

        Returns the merged table, with each row's net ``action`` across all loads.
        """
        name = self.name_of(table)
        key = list(table.key)
        warehouse = self.warehouse
        journal = Journal(warehouse, name, job)
        changes_table = journal.sibling("changes")
        values = struct(*(column for column in table.columns if column not in key))

        def classify(df: DataFrame) -> DataFrame:
            return (
                feed.check(df)
                .withColumnRenamed("fault", "outcome")
                .fillna(LOADED, "outcome")
            )

        def update_changes() -> None:
            latest = last_per_group(
                filter_accepted_rows(journal.owed_to(changes_table)), key, feed.arrival
            )
            latest = materialize(latest.select(*table.columns, *feed.arrival, LOAD_NO))
            existing = filter_by_keys(self.current(table), latest, key)
            upserts = latest.join(
                existing.select(*key, values.alias("before")), key, "left"
            )
            if warehouse.version(changes_table).folders:
                original = first("before").over(
                    Window.partitionBy(key).orderBy(LOAD_NO)
                )
                candidates = union_all(
                    [
                        upserts,
                        filter_by_keys(warehouse.read(changes_table), latest, key),
                    ]
                )
                upserts = last_per_group(
                    candidates.withColumn("before", original), key, feed.arrival
                )
            replace_by_key(
                warehouse,
                changes_table,
                latest.select(key),
                upserts.orderBy(key),
                journal.step,
            )

        def write_target() -> None:
            if not warehouse.has_taken(changes_table, journal.step):
                update_changes()
            pending = journal.owed_to(name, warehouse.read(changes_table)).select(
                table.columns
            )
            if warehouse.exists(name):
                replace_by_key(
                    warehouse, name, pending.select(key), pending, journal.step
                )
            else:
                initial = self.start(table)
                merged = repartition_by_key_range(
                    apply_changes(initial, pending, key), key, file_count(initial)
                )
                warehouse.replace(name, merged, journal.step)

        self.sort_out(journal, feed, classify, write_target)
        before = col("before")
        action = when(before.isNull(), "inserted").when(before != values, "updated")
        actions = warehouse.read(changes_table).select(*key, action.alias("action"))
        return (
            self.current(table).join(actions, key, "left").fillna("unchanged", "action")
        )

    def sort_out(
        self,
        journal: Journal,
        feed: Feed,
        classify: Callable[[DataFrame], DataFrame],
        write_target: Callable[[], None],
    ) -> DataFrame:
        """Finish any interrupted load, then classify new rows and retry orphans.

        ``classify`` adds an ``outcome`` column. ``write_target`` writes the journal's accepted
        rows; rejected rows are quarantined with all their columns. Returns every row in the
        journal.
        """
        source = SourceSnapshot(self.spark, self.feed_dir, feed.table)
        feed_rows = feed.choose(source.rows)
        row_id = feed.table.columns[0]

        def get_reclassified_ids(classified: DataFrame) -> DataFrame:
            return classified.filter(isnotnull(_PREVIOUS)).select(row_id)

        def write_quarantine() -> None:
            name = journal.sibling("quarantine")
            pending = journal.owed_to(name)
            with_reason = pending.select(
                *feed_rows.columns, col("outcome").alias("reason")
            )
            rejected = with_reason.filter(col("reason") != LOADED)
            replace_by_key(
                self.warehouse,
                name,
                get_reclassified_ids(pending),
                rejected,
                journal.step,
            )

        if journal.is_blank():
            journal.record(
                classify(feed_rows).withColumn(_PREVIOUS, lit(None).cast("string")),
                source.state,
            )
        else:
            run_concurrently(self.spark, write_target, write_quarantine)
            journal_rows = journal.rows()
            source_changed = journal.judged_state() != source.state
            to_classify = journal_rows.select(
                *feed_rows.columns, col("outcome").alias(_PREVIOUS)
            )
            to_classify = to_classify.filter(col(_PREVIOUS) == ORPHAN)
            if source_changed:
                added = source.added_since(journal.judged_state())
                incoming = feed_rows if added is None else feed.choose(added)
                processed = prune_to_id_ranges(journal_rows, incoming, row_id)
                to_classify = union_all(
                    [to_classify, incoming.join(processed, row_id, "left_anti")]
                )
            outcomes = classify(materialize(to_classify))
            outcomes = materialize(
                outcomes.filter(~col("outcome").eqNullSafe(col(_PREVIOUS)))
            )
            if not source_changed and outcomes.isEmpty():
                return journal_rows
            journal.record(outcomes, source.state, get_reclassified_ids(outcomes))
        run_concurrently(self.spark, write_target, write_quarantine)
        return journal.rows()


def deduplicate_by_key(
    journal: Journal,
    feed: Feed,
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Classify rows against a unique key, re-evaluating previously loaded rows with those keys."""
    checked = feed.check(incoming)
    if journal.is_blank():
        keys_like = incoming if set(key) <= set(incoming.columns) else None
        return with_load_outcome(checked, existing, key, feed.arrival, keys_like)
    checked = materialize(checked)
    valid = checked.filter(isnull("fault"))
    loaded = filter_by_keys(filter_accepted_rows(journal.rows()), valid, key).drop(
        LOAD_NO, _PREVIOUS
    )
    loaded = materialize(loaded.withColumnRenamed("outcome", _PREVIOUS))
    other_existing = prune_to_id_ranges(existing, valid, key[0]).join(
        loaded, list(key), "left_anti"
    )
    return with_load_outcome(
        union_all([checked, loaded]), other_existing, key, feed.arrival
    )


def filter_accepted_rows(classified: DataFrame) -> DataFrame:
    """Return the rows whose outcome is ``LOADED``."""
    return classified.filter(col("outcome") == LOADED)


def get_displaced_keys(
    journal: Journal, classified: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Return the keys of previously loaded rows that are now rejected; None on the first load."""
    return (
        classified.filter(col(_PREVIOUS) == LOADED).select(*key)
        if journal.step.number > 1
        else None
    )
