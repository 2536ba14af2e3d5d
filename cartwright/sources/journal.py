"""A write-ahead journal that lets loads restart without losing or duplicating rows.

A load validates rows against the same tables that it modifies, so validating again on a retry
would give different results. It therefore records its validation results first, and populates
the target and quarantine tables from that journal alone.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartwright.operators.changes import replace_by_key
from cartwright.sources.warehouse import WriteStep, Version, Warehouse

LOAD_NO = "load_no"

_TABLE_SUFFIXES = ("-journal", "-quarantine", "-changes")


@dataclass(frozen=True)
class Journal:
    """A log of every row ``job`` has validated for ``table``, with its result and load number."""

    warehouse: Warehouse
    table: str
    job: str

    @property
    def name(self) -> str:
        return self.sibling("journal")

    @property
    def step(self) -> WriteStep:
        """The write step of the latest load. Tables that have committed it are up to date."""
        return WriteStep(self.name, self._last_load_in(self.name))

    def sibling(self, suffix: str) -> str:
        """Return the name of one of this job's auxiliary tables, such as its quarantine."""
        return f"{self.table}-{self.job}-{suffix}"

    def is_blank(self) -> bool:
        return not self.warehouse.version(self.name).folders

    def rows(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def judged_state(self) -> Mapping[str, Any] | None:
        """Return the feed state up to which all rows have been validated."""
        return self.warehouse.version(self.name).properties.get("feed")

    def record(
        self,
        results_df: DataFrame,
        feed_state: Mapping[str, Any] | None = None,
        revised_ids: DataFrame | None = None,
    ) -> None:
        """Record the next load's results, replacing any earlier results for ``revised_ids``."""
        step = WriteStep(self.name, self.step.number + 1)
        load_df = results_df.withColumn(LOAD_NO, lit(step.number))
        replace_by_key(
            self.warehouse, self.name, revised_ids, load_df, step, {"feed": feed_state}
        )

    def owed_to(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Filter the journal, or its subset ``df``, to the loads not yet applied to ``table``."""
        last_applied_load = self._last_load_in(table)
        return (self.rows() if df is None else df).filter(
            col(LOAD_NO) > last_applied_load
        )

    def _last_load_in(self, table: str) -> int:
        return self.warehouse.version(table).steps.get(self.name, 0)


def reset_load_history(warehouse: Warehouse, table: str) -> None:
    """Truncate a table's journal, quarantine and change tables so its rows can be reloaded."""
    for name in warehouse.names():
        is_auxiliary = name.startswith(f"{table}-") and name.endswith(_TABLE_SUFFIXES)
        if is_auxiliary and (version := warehouse.version(name)).folders:
            warehouse.publish(name, Version(version.schema), after=version)
