"""2D grid partitioning of graph links, so joins to their endpoints never shuffle the links.

A link's cell is given by the hash of its source (row) and the hash of its target (column). A node's
value is therefore replicated to only one row or column, and a sum per target has one partial per
row. The shuffle volume of a pass over the links scales with the number of nodes, not links.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from cartwright.operators.joins import join_dimension
from cartwright.operators.sizing import estimate_task_count
from cartwright.session import clone_session
from cartwright.sources.buckets import read_bucketed, replace_bucketed
from cartwright.sources.warehouse import Warehouse

# Approximate maximum nodes per stripe (grid row or column). A task holds one of each in memory.
STRIPE_NODES = 2_000_000

_MIN_SLICES = 2
# Lets a join on cell and node treat inputs partitioned by cell alone as co-partitioned.
_JOIN_BY_CELL_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Grid:
    """Partitioning scheme for directed links from the ``source`` column to the ``target`` column.

    Attributes:
        labels: The stored ``cell`` values in row-major order. Each hashes to a different bucket.
    """

    source: str
    target: str
    rows: int
    columns: int
    labels: list[int]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: str,
        target: str,
        nodes: int,
        held_links: int = 0,
    ) -> "Grid":
        """Build a grid with one cell per core, or more if needed for each task to fit in memory.

        ``nodes`` are always held in memory. Links are streamed unless counted in ``held_links``.
        """
        min_cells = estimate_task_count(spark, held_links)
        min_stripes = math.ceil(nodes / STRIPE_NODES)
        num_rows = max(math.isqrt(min_cells), min_stripes)
        num_cols = max(math.ceil(min_cells / num_rows), min_stripes)
        bucket = pmod(F.hash("id"), lit(num_rows * num_cols))
        min_ids = (
            spark.range(64 * num_rows * num_cols, numPartitions=1)
            .groupBy(bucket)
            .min("id")
        )
        return cls(
            source,
            target,
            num_rows,
            num_cols,
            [label for _, label in sorted(min_ids.collect())],
        )

    def store(self, links: DataFrame, link_count: int, is_skewed: Column) -> DataFrame:
        """Write about ``link_count`` links bucketed by ``cell``, summing duplicates' ``weight``.

        Each cell is written in slices of bounded size. A target's links share one slice for better
        compression, unless ``is_skewed`` flags them as too many for one task.
        """
        spark = links.sparkSession
        num_cells = len(self.labels)
        num_slices = max(
            _MIN_SLICES, math.ceil(estimate_task_count(spark, link_count) / num_cells)
        )
        slice_id = pmod(
            xxhash64(self.target, when(is_skewed, col(self.source))), lit(num_slices)
        )
        task_id = self._position() * num_slices + slice_id
        key_cols = [column for column in links.columns if column != "weight"]
        aggregated = (
            links.withColumn("_task", task_id.cast("int"))
            .repartitionById(num_cells * num_slices, "_task")
            .groupBy("_task", *key_cols)
            .agg(F.sum("weight").alias("weight"))
            .select(self._cell(expr(f"_task div {num_slices}")), *key_cols, "weight")
        )
        scratch = Warehouse(spark)
        replace_bucketed(
            scratch, "links", aggregated, ["cell"], num_cells, [self.target]
        )
        return read_bucketed(
            Warehouse(clone_session(spark, _JOIN_BY_CELL_SETTINGS), scratch.root),
            "links",
        )

    def join(self, stored: DataFrame, nodes: DataFrame, end: str) -> DataFrame:
        """Join stored links on source or target to ``nodes``, which has at most one row per node."""
        num_replicas = self.columns if end == self.source else self.rows
        replicated_nodes = (
            nodes.withColumn("_copy", explode(lit(list(range(num_replicas)))))
            .select(self._cell(self._position(end)), *nodes.columns)
            .repartition(len(self.labels), "cell")
        )
        return stored.join(replicated_nodes.hint("shuffle_hash"), ["cell", end])

    def deal(self, df: DataFrame, end: str | None = None) -> DataFrame:
        """Partition links by ``cell`` index, so joins whose key includes it need no shuffle."""
        with_cell = df.withColumn("cell", self._position(end))
        return with_cell.repartitionById(len(self.labels), "cell")

    def deal_ends(
        self, df: DataFrame, end: str, other_df: DataFrame, on: str
    ) -> DataFrame:
        """Like ``deal``, but replicate each unjoined endpoint to the cells of all its matches."""
        stripe = self._column() if end == self.source else self._row()
        stripes_by_key = other_df.groupBy(on).agg(collect_set(stripe).alias("_copy"))
        replicated = join_dimension(df, stripes_by_key, on).withColumn(
            "_copy", explode("_copy")
        )
        return self.deal(replicated, end).drop("_copy")

    def _position(self, end: str | None = None) -> Column:
        """Return the cell index of a link, or of the endpoint replica identified by ``_copy``."""
        row = col("_copy") if end == self.target else self._row()
        column = col("_copy") if end == self.source else self._column()
        return row * self.columns + column

    def _row(self) -> Column:
        return pmod(F.hash(self.source), lit(self.rows))

    def _column(self) -> Column:
        return pmod(F.hash(self.target), lit(self.columns))

    def _cell(self, cell_index: Column) -> Column:
        return lit(self.labels)[cell_index.cast("int")].cast("long").alias("cell")
