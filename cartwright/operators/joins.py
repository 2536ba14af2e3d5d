"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Queries that only need totals should aggregate by the join key first and use a plain join.
``join_dimension`` is for queries that need every row.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from cartwright.operators.sizing import (
    fits_broadcast,
    materialize_unless_broadcastable,
    shuffle_partitions,
    estimate_task_count,
)
from cartwright.sources.buckets import read_bucketed, replace_bucketed
from cartwright.sources.warehouse import Warehouse

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 8
_MAX_HOT_KEYS = 1000
_MIN_SALTS = 32
_SALT = "_salt"
_MAX_ID_BLOCKS = 4096
_MAX_ID_RANGES = 48


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that would overload a task, and the number of salts to split them by."""

    on: Sequence[str]
    hashes: Sequence[int]
    salts: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def salt(self, *spread_by: Column | str) -> Column:
        """Return a row's salt. It is hashed, not random, so task retries are deterministic."""
        salt = pmod(F.hash(*spread_by), lit(self.salts))
        return when(self.is_hot(), salt).otherwise(0)

    def all_salts(self) -> Column:
        """Return an array of all possible salts for the row's key."""
        return sequence(lit(0), when(self.is_hot(), self.salts - 1).otherwise(0))

    def is_hot(self, *key: str) -> Column:
        """Return whether a row's key is hot. ``key`` defaults to the sampled columns."""
        return xxhash64(*(key or self.on)).isin(list(self.hashes))


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Sample for keys, including null, that fill at least half a shuffle partition.

    The sample only affects partitioning. A hot key that it misses is still joined in full,
    and is left to adaptive query execution (AQE) to split.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sample = (
        df.select(*on)
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*on).alias("key"))
    )
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    sample_size = counts.pop(None, 0)
    threshold = max(_MIN_SAMPLED_ROWS, sample_size / num_partitions / 2)
    shares = {
        key: count / sample_size for key, count in counts.items() if count >= threshold
    }
    num_salts = math.ceil(4 * num_partitions * max(shares.values(), default=0))
    return HotKeys(on, sorted(shares), max(_MIN_SALTS, num_salts))


def preaggregate_hot_keys(
    df: DataFrame, is_hot: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Group hot rows by ``group_cols`` and sum their other columns, leaving the rest unchanged.

    The result is safe to shuffle by that key, and map tasks hold only the hot groups in memory.
    """
    sums = [
        F.sum(column).alias(column) for column in df.columns if column not in group_cols
    ]
    return df.filter(~is_hot).unionByName(
        df.filter(is_hot).groupBy(*group_cols).agg(*sums)
    )


def streamed_join(
    facts: DataFrame, dimension: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run a shuffle hash join with the dimension as the build side and the facts streamed.

    The hash table cannot spill, so the partition count is sized from the dimension's row count.
    """
    spark = facts.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), estimate_task_count(spark, dimension.count())
    )
    build_side = dimension.repartition(num_partitions, *on).hint("shuffle_hash")
    return facts.repartition(num_partitions, *on).join(build_side, on, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    spread_by: Sequence[Column | str] = (),
    streamed: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts the facts of hot keys and replicates their dimension rows."""
    join = streamed_join if streamed else DataFrame.join
    if not hot_keys:
        return join(facts, dimension, list(hot_keys.on), how)
    salted = facts.withColumn(_SALT, hot_keys.salt(*(spread_by or facts.columns)))
    replicated = dimension.withColumn(_SALT, explode(hot_keys.all_salts()))
    return join(salted, replicated, [*hot_keys.on, _SALT], how).drop(_SALT)


def prepare_salted_join(
    facts: DataFrame, on: Sequence[str], sort_by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Bucket the facts once and return a reusable ``salted_join`` that shuffles only the dimension."""
    hot_keys = find_hot_keys(facts, on)
    salted_key = [*on, _SALT]
    scratch = Warehouse(facts.sparkSession)
    num_buckets = shuffle_partitions(facts.sparkSession)
    salted = facts.withColumn(_SALT, hot_keys.salt(*facts.columns)).repartition(
        num_buckets, *salted_key
    )
    replace_bucketed(scratch, "facts", salted, salted_key, num_buckets, sort_by)
    bucketed_facts = read_bucketed(scratch, "facts")

    def join(dimension: DataFrame) -> DataFrame:
        replicated = dimension.withColumn(_SALT, explode(hot_keys.all_salts()))
        build_side = replicated.repartition(num_buckets, *salted_key).hint(
            "shuffle_hash"
        )
        return bucketed_facts.join(build_side, salted_key).drop(_SALT)

    return join


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    costly: bool = False,
    spread_by: Sequence[str] = (),
    repeats: bool = False,
    streamed: bool = False,
) -> DataFrame:
    """Join facts with potentially skewed keys to a dimension.

    A side within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled, with the hot keys salted.

    Args:
        facts: The many side of the join, projected to the required columns.
        dimension: The side with few rows per key.
        on: The join key columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: A cheaper-to-read proxy that has every key of ``facts``, at similar frequencies.
        costly: Materialize the facts before sampling to avoid computing them twice.
        spread_by: Columns hashed into the salt to distinguish a key's facts. Defaults to all.
        repeats: Also salt by partition id, for facts with many duplicates in those columns.
            This prevents Spark from pushing later filters down to the facts.
        streamed: Stream the shuffled facts without sorting, so that task memory does not grow
            with them. Intended for a narrow dimension that is cheap to count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched dimension rows: {how!r}")
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), on, how)
    if costly:
        facts = materialize_unless_broadcastable(facts)
    keys_df = facts if keys_like is None else keys_like
    if fits_broadcast(keys_df):
        return facts.join(
            dimension if how == "inner" else prefilter_by_keys(dimension, keys_df, on),
            on,
            how,
        )
    extra_salt_cols = [spark_partition_id()] if repeats else []
    salt_cols = [*(spread_by or facts.columns), *extra_salt_cols]
    return salted_join(
        facts, dimension, find_hot_keys(keys_df, on), how, salt_cols, streamed
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``keys_df`` with a broadcast semi join, if they fit.

    Spark cannot broadcast the preserved side of an outer or anti join, so checking a small batch
    against a stored table would shuffle the whole table. The batch's keys can still be broadcast.
    """
    if fits_broadcast(table) or not fits_broadcast(join_keys := keys_df.select(*on)):
        return table
    return table.join(broadcast(join_keys.distinct()), list(on), "left_semi")


def prune_to_id_bounds(table: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Filter a large table to the min/max id range of ``ids_df``, using predicate pushdown.

    Ids increase over time, so a report on one period can skip other periods' order lines even
    when the period has far too many orders to broadcast.
    """
    if fits_broadcast(table):
        return table
    min_id, max_id = ids_df.agg(F.min(id_col), F.max(id_col)).first()
    return table.filter(col(id_col).between(min_id, max_id))


def prune_to_id_ranges(table: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Filter a table to at most a few dozen ranges covering all ids in ``ids_df``, however many.

    The predicate is pushed down, so files sorted by id are read only around these ranges.
    """
    ids = ids_df.select(id_col).dropna()
    for shift in range(6, 64, 8):
        blocks = ids.groupBy(shiftright(id_col, shift)).agg(
            F.min(id_col), F.max(id_col)
        )
        if (
            len(block_bounds := sorted(blocks.take(_MAX_ID_BLOCKS + 1)))
            <= _MAX_ID_BLOCKS
        ):
            break
    if not block_bounds:
        return table.filter(lit(False))
    _, min_ids, max_ids = zip(*block_bounds)
    widest_gaps = sorted(
        range(1, len(block_bounds)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )
    split_points = [0, *sorted(widest_gaps[: _MAX_ID_RANGES - 1]), len(block_bounds)]
    ranges = (
        (min_ids[start], max_ids[stop - 1]) for start, stop in pairwise(split_points)
    )
    predicates = (
        f"`{id_col}` >= {low}L AND `{id_col}` <= {high}L" for low, high in ranges
    )
    return table.filter(" OR ".join(predicates))


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``keys_df``. The first key column must be an id."""
    pruned = prune_to_id_ranges(table, keys_df, key[0])
    return pruned.join(keys_df.select(*key).distinct(), list(key), "left_semi").select(
        table.columns
    )
