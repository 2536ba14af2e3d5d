"""Exact market basket analysis that avoids quadratic pair expansion for large orders.

A basket is the set of distinct products in one order. Only small baskets are expanded into all
pairs, which produces a bounded number of rows per line. A basket of a million products would have
half a trillion pairs, so each operator uses its own exact method to avoid enumerating them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import top_per_group
from cartwright.operators.sizing import shuffle_partitions, repartition_across_cores
from cartwright.parallel import run_concurrently
from cartwright.sources.scratch import materialize

# For orders with up to this many lines, enumerating all pairs is cheaper than pruning them.
MAX_SMALL_BASKET_SIZE = 32

_PAIR_COLUMNS = ["product_a", "product_b"]


@dataclass(frozen=True)
class Baskets:
    """All baskets, split by size into two representations.

    Attributes:
        small: One row per order of up to ``limit`` lines: ``order_id`` and its ``products``.
        large: One row per product in each remaining order: ``order_id``, ``product_id`` and the
            ``size`` of the basket.
    """

    small: DataFrame
    large: DataFrame
    limit: int

    @classmethod
    def of(cls, lines: DataFrame, limit: int = MAX_SMALL_BASKET_SIZE) -> "Baskets":
        lines = lines.select("order_item_id", "order_id", "product_id")
        large_orders = lines.groupBy("order_id").count().filter(col("count") > limit)
        large_orders = materialize(large_orders.select("order_id"))
        small = (
            join_dimension(lines, large_orders, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(collect_set("product_id").alias("products"))
        )
        large_order_lines = join_dimension(lines, large_orders, "order_id", "left_semi")

        def materialize_large() -> DataFrame:
            members = materialize(
                large_order_lines.select("order_id", "product_id").distinct()
            )
            sizes = members.groupBy("order_id").agg(F.count("*").alias("size"))
            return materialize(join_dimension(members, sizes, "order_id"))

        materialized = run_concurrently(
            lines.sparkSession, lambda: materialize(small), materialize_large
        )
        return cls(*materialized, limit)

    def count(self) -> int:
        return self.small.count() + self.large.select("order_id").distinct().count()

    def members(self) -> DataFrame:
        """Return one row per product in every basket, with the same schema as ``large``."""
        product = explode("products").alias("product_id")
        size = F.size("products").alias("size")
        return union_all([self.small.select("order_id", product, size), self.large])

    def small_pairs(self) -> DataFrame:
        """Return one row per product pair in each small basket, with ``product_a < product_b``."""
        return (
            repartition_across_cores(self.small, "order_id")
            .select("products", explode("products").alias("product_a"))
            .select("product_a", explode("products").alias("product_b"))
            .filter(col("product_a") < col("product_b"))
        )

    def meet(
        self, left: DataFrame, left_key: str, right: DataFrame, right_key: str
    ) -> DataFrame:
        """Join two subsets of the large baskets, salting each basket across a grid of tasks."""
        partitions = shuffle_partitions(left.sparkSession)
        n_salts = least(ceil(col("size") / self.limit), lit(partitions)).cast("int")
        join_keys = ["order_id", "_row", "_column"]

        def add_salt(
            df: DataFrame, key: str, salt_column: str, replica_column: str
        ) -> DataFrame:
            salted = df.withColumn(salt_column, pmod(F.hash(key), n_salts))
            salted = salted.withColumn(
                replica_column, explode(sequence(lit(0), n_salts - 1))
            )
            return salted.drop("size").repartition(partitions, *join_keys)

        salted_left = add_salt(left, left_key, "_row", "_column")
        salted_right = add_salt(right, right_key, "_column", "_row")
        return salted_left.join(salted_right.hint("merge"), join_keys).drop(
            "_row", "_column"
        )


def frequent_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Find the product pairs that co-occur in at least ``min_orders`` baskets.

    Uses prefix filtering (Chaudhuri et al., ICDE 2006). For each product, up to ``min_orders - 1``
    of its largest baskets are deferred. A frequent pair must still co-occur in a basket deferred
    for neither product, and its count is completed with lookups in the deferred baskets.

    Returns:
        ``product_a`` and ``product_b`` (with ``product_a < product_b``), ``pair_orders``, the
        per-product basket counts ``orders_a`` and ``orders_b``, and the pair's ``lift``.
    """
    if min_orders < 1:
        raise ValueError("a pair needs at least one order")
    members = baskets.members()

    def join_product_attribute(
        pairs: DataFrame, products: DataFrame, attribute: str
    ) -> DataFrame:
        for side in "ab":
            key = f"product_{side}"
            keys = members.select(col("product_id").alias(key))
            attributes = products.toDF(key, f"{attribute}_{side}")
            pairs = join_dimension(pairs, attributes, key, "left", keys_like=keys)
        return pairs

    deferred = materialize(
        top_per_group(
            baskets.large, ["product_id"], [desc("size"), "order_id"], min_orders - 1
        )
        .groupBy("product_id")
        .agg(collect_list("order_id").alias("aside"))
    )
    partial_counts = (
        union_all([baskets.small_pairs(), _generate_candidate_pairs(baskets, deferred)])
        .groupBy(_PAIR_COLUMNS)
        .count()
    )
    max_deferred_matches = least(
        *(zeroifnull(array_size(f"aside_{side}")) for side in "ab")
    )
    lookup_keys = concat(
        _membership_keys(col("aside_a"), "product_b"),
        _membership_keys(array_except("aside_b", "aside_a"), "product_a"),
    )
    candidates = materialize(
        join_product_attribute(partial_counts, deferred, "aside")
        .filter(col("count") + max_deferred_matches >= min_orders)
        .select(*_PAIR_COLUMNS, "count", lookup_keys.alias("questions"))
    )

    lookups = candidates.select(*_PAIR_COLUMNS, inline("questions"))
    deferred_matches = join_dimension(
        lookups, baskets.large, ["order_id", "product_id"], "left_semi"
    )
    frequent = (
        union_all(
            [
                candidates.drop("questions"),
                deferred_matches.select(*_PAIR_COLUMNS, lit(1).alias("count")),
            ]
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("count").alias("pair_orders"))
        .filter(col("pair_orders") >= min_orders)
    )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    lift = col("pair_orders") * float(baskets.count()) / lift_denominator
    return join_product_attribute(
        frequent, members.groupBy("product_id").count(), "orders"
    ).select(*_PAIR_COLUMNS, "pair_orders", "orders_a", "orders_b", lift.alias("lift"))


def _generate_candidate_pairs(baskets: Baskets, deferred: DataFrame) -> DataFrame:
    """Generate the pairs in each large basket, skipping products for which it is deferred."""
    excluded = deferred.select("product_id", explode("aside").alias("order_id"))
    members = baskets.large.join(excluded, ["order_id", "product_id"], "left_anti")
    left, right = (
        members.withColumnRenamed("product_id", name) for name in _PAIR_COLUMNS
    )
    pairs = baskets.meet(left, "product_a", right, "product_b")
    return pairs.filter(col("product_a") < col("product_b")).select(_PAIR_COLUMNS)


def _membership_keys(order_ids: Column, product_column: str) -> Column:
    """Build an (``order_id``, ``product_id``) lookup key for each order."""
    product_id = col(product_column).alias("product_id")
    return transform(
        order_ids, lambda order_id: struct(order_id.alias("order_id"), product_id)
    )
