"""Tables partitioned by the month of ``order_date``.

Each configured month has its own partition; all other dates, and nulls, go to ``default``.
The month list is stored in the table properties, so writers and readers always agree on it.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    substring,
    translate,
    trunc,
    try_element_at,
)

from cartwright.functions.dates import Period
from cartwright.operators.changes import replace_by_key
from cartwright.operators.constraints import ConstraintError
from cartwright.operators.idsets import intersect_keys
from cartwright.sources.readers import SourceSnapshot
from cartwright.sources.schema import Table
from cartwright.sources.warehouse import WriteStep, Version, Warehouse, partition_of

# The months that have a dedicated partition by default.
LISTED_MONTHS = ("2024-05", "2024-06", "2024-07")
DEFAULT_PARTITION = "default"
PARTITION_COLUMN = "partition_name"


def month_partition_names(months: Iterable[str]) -> list[str]:
    """Convert ``YYYY-MM`` months to sorted, distinct ``YYYY_MM`` partition names."""
    month_starts = sorted({Period.month(month).start for month in months})
    return [f"{start.year:04d}_{start.month:02d}" for start in month_starts]


def partition_name(date_col: Column, partitions: Collection[str]) -> Column:
    """Map a date to its month partition if that is in ``partitions``, otherwise to the default."""
    if not partitions:
        return lit(DEFAULT_PARTITION)
    map_entries = ", ".join(
        f"DATE'{name.replace('_', '-')}-01', '{name}'" for name in partitions
    )
    month_partition = try_element_at(
        expr(f"map({map_entries})"), trunc(date_col, "month")
    )
    return coalesce(month_partition, lit(DEFAULT_PARTITION))


@dataclass(frozen=True)
class MonthTable:
    """The month-partitioned copy of ``table`` in a warehouse."""

    warehouse: Warehouse
    table: Table
    prefix: str = ""

    @classmethod
    def open(cls, warehouse: Warehouse, table: Table, data_dir: str) -> "MonthTable":
        """Sync the partitioned table with its source in ``data_dir`` and return it.

        New source files are loaded incrementally. Any other change triggers a full reload.

        Raises:
            ConstraintError: Syncing would lose or duplicate rows appended from another source.
        """
        target = cls(warehouse, table)
        source = SourceSnapshot(warehouse.spark, data_dir, table)
        version = warehouse.version(target.name)
        last_state, has_appends = (
            version.properties.get(key) for key in ("source", "has_own_rows")
        )
        if last_state == source.state:
            return target
        new_df = source.added_since(last_state)
        if has_appends and (new_df is None or target._holds_a_key_of(new_df)):
            raise ConstraintError(
                f"{table.name} has changed in conflict with the rows appended to {target.name}: "
                "partition it again, then repeat the appends"
            )
        warehouse.publish(
            target.name,
            target._draft(target.route(source.rows if new_df is None else new_df)),
            keep=() if new_df is None else version.folders,
            properties=version.properties
            | {"months": target.listed(), "source": source.state},
            after=version,
        )
        return target

    @property
    def name(self) -> str:
        return f"{self.prefix}{self.table.name}_by_month"

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def listed(self) -> list[str]:
        """Return the names of the dedicated month partitions."""
        properties = self.warehouse.version(self.name).properties
        return properties.get("months", month_partition_names(LISTED_MONTHS))

    def route(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Add the partition column, derived from ``order_date``."""
        names = self.listed() if partitions is None else partitions
        return df.withColumn(PARTITION_COLUMN, partition_name(col("order_date"), names))

    def replace(
        self, source: SourceSnapshot, months: Iterable[str] = LISTED_MONTHS
    ) -> None:
        """Overwrite the table without a shuffle, so no partition bottlenecks on a single task."""
        partitions = month_partition_names(months)
        draft = self._draft(self.route(source.rows, partitions))
        properties = {"months": partitions, "source": source.state}
        self.warehouse.publish(self.name, draft, properties=properties)

    def append(
        self,
        df: DataFrame,
        step: WriteStep | None = None,
        replace_keys: DataFrame | None = None,
    ) -> None:
        """Append rows to their partitions, rewriting only files that contain a key to replace."""
        properties = self.warehouse.version(self.name).properties
        properties |= {"months": self.listed(), "has_own_rows": True}
        new_df = self.route(df.select(self.table.columns))
        replace_by_key(
            self.warehouse,
            self.name,
            replace_keys,
            new_df,
            step,
            properties,
            self._draft,
        )

    def partitions(self) -> DataFrame:
        """Return the names of all partitions, including empty ones."""
        names = explode(lit([*self.listed(), DEFAULT_PARTITION]))
        return self.warehouse.spark.range(1, numPartitions=1).select(
            names.alias(PARTITION_COLUMN)
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def read_period(self, period: Period) -> DataFrame:
        """Read the rows in a period, pruning partitions before any files are listed."""
        partitions = self.listed()
        to_scan = {
            month if month in partitions else DEFAULT_PARTITION
            for month in month_partition_names(period.months())
        }
        version = self.warehouse.version(self.name).only(to_scan)
        return self.warehouse.read(self.name, version).filter(
            period.holds_date("order_date")
        )

    def split_default(self) -> None:
        """Atomically split the default partition by month. Rows with a null date remain in it."""
        version = self.warehouse.version(self.name)
        default_version = version.only([DEFAULT_PARTITION])
        df = self.warehouse.read(self.name, default_version)
        if df.filter(col("order_date").isNotNull()).isEmpty():
            return
        month = translate(substring(col("order_date").cast("string"), 1, 7), "-", "_")
        reassigned_df = df.withColumn(
            PARTITION_COLUMN, coalesce(month, lit(DEFAULT_PARTITION))
        )
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        draft = self._draft(reassigned_df.hint("rebalance", PARTITION_COLUMN))
        new_months = set(map(partition_of, draft.folders)) - {DEFAULT_PARTITION}
        self.warehouse.publish(
            self.name,
            draft,
            keep=[
                folder
                for folder in version.folders
                if folder not in default_version.folders
            ],
            properties=version.properties
            | {"months": sorted(new_months.union(self.listed()))},
            after=version,
        )

    def _holds_a_key_of(self, df: DataFrame) -> bool:
        return (
            bool(self.table.key)
            and not intersect_keys(df, self.read(), self.table.key).isEmpty()
        )

    def _draft(self, df: DataFrame) -> Version:
        """Write a date-sorted draft so range filters skip data, even in the default partition."""
        sorted_df = df.sortWithinPartitions(PARTITION_COLUMN, "order_date")
        return self.warehouse.draft(self.name, sorted_df, PARTITION_COLUMN)
