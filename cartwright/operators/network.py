"""Product co-purchase graph, with links weighted by the number of baskets containing both products.

Small baskets are expanded into direct links. A large basket becomes a hub node instead: its
products link to the hub, the hub propagates the sum back to each, and a negative self-loop cancels
each product's own contribution. This represents the same graph with a linear number of rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartwright.operators.baskets import Baskets
from cartwright.operators.frames import union_all
from cartwright.operators.grid import Grid
from cartwright.operators.idsets import bitmap_bit_mask, id_count, bitmap_word_index
from cartwright.operators.joins import (
    preaggregate_hot_keys,
    find_hot_keys,
    join_dimension,
    prepare_salted_join,
)
from cartwright.operators.sizing import broadcast_limit, fits_broadcast
from cartwright.sources.scratch import checkpoint, materialize

# Hubs are split into parts of about this many products, so their fan-out can run in parallel.
HUB_PART = 10_000

_CHECKPOINT_INTERVAL = 2
_SCORE_BYTES = 16


@dataclass(frozen=True)
class ProductNetwork:
    """The materialized co-purchase graph.

    Attributes:
        products: Every ``product_id`` that has a neighbour, with its ``total_weight``.
        links: Directed links from ``product_id`` to ``target`` with their ``weight``, partitioned
            by ``grid``. The target is a product id if ``parts`` is 0, and otherwise the order id
            of a hub.
    """

    baskets: Baskets
    products: DataFrame
    links: DataFrame
    grid: Grid

    @classmethod
    def of(cls, baskets: Baskets) -> "ProductNetwork":
        members = baskets.members().filter(col("size") > 1)
        total_weight = F.sum(col("size") - 1).alias("total_weight")
        products = materialize(members.groupBy("product_id").agg(total_weight))
        hot_keys = find_hot_keys(members, ["product_id"])

        key_cols = ["product_id", "target", "parts"]
        stack_aliases = "(product_id, target, parts, weight)"
        pairs = baskets.small_pairs().toDF("a", "b")
        direct_links = pairs.selectExpr(
            f"stack(2, a, b, 0, 1L, b, a, 0, 1L) AS {stack_aliases}"
        )
        if len(hot_keys.hashes) > 1:
            direct_links = preaggregate_hot_keys(
                direct_links,
                hot_keys.is_hot("product_id") & hot_keys.is_hot("target"),
                key_cols,
            )
        hub_members = _hub_members(baskets)
        hub_links = hub_members.select(
            "product_id", "order_id", _hub_part_count(), lit(1)
        )
        hub_counts = hub_members.groupBy("product_id").count()
        self_loops = hub_counts.selectExpr("product_id", "product_id", "0", "-count")

        basket_size = size("products")
        (direct_link_count,) = baskets.small.agg(
            zeroifnull(F.sum(basket_size * (basket_size - 1)))
        ).first()
        grid = Grid.of(products.sparkSession, "product_id", "target", products.count())
        is_skewed = hot_keys.is_hot("target") | (col("parts") > 1)
        links = direct_links.union(hub_links).union(self_loops)
        return cls(
            baskets,
            products,
            grid.store(links, direct_link_count + hub_members.count(), is_skewed),
            grid,
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute each product's weighted PageRank ``score``."""
        product_count = max(self.products.count(), 1)
        join_links = self._sender(product_count)
        expand_hubs = self._receivers()
        part = explode_outer(when(col("parts") > 0, sequence(lit(0), col("parts") - 1)))
        normalized_score = (col("score") / col("weight")).alias("score")
        flow = F.sum(col("score") * col("weight")).alias("flow")
        # Link weights are symmetric, so a product's total weight can be summed along with its flow.
        weight = F.sum("weight").alias("weight")
        receiver_id = coalesce("member", "target").alias("product_id")
        score = ((1 - damping) / product_count + damping * F.sum("flow")).alias("score")

        scores = self.products.toDF("product_id", "weight").withColumn(
            "score", lit(1 / product_count)
        )
        for remaining in reversed(range(iterations)):
            messages = join_links(scores.select("product_id", normalized_score))
            flows = (
                messages.groupBy("target", "parts")
                .agg(flow, weight)
                .withColumn("part", part)
            )
            scores = expand_hubs(flows).groupBy(receiver_id).agg(score, weight)
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores = checkpoint(scores)
        return scores.select("product_id", "score")

    def _sender(self, products: int) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins scores to outgoing links without shuffling the links."""
        if products * _SCORE_BYTES <= broadcast_limit(self.products.sparkSession):
            return lambda scores: self.links.join(broadcast(scores), "product_id")
        return lambda scores: self.grid.join(self.links, scores, "product_id")

    def _receivers(self) -> Callable[[DataFrame], DataFrame]:
        """Return a function that fans hub flows out to each ``member`` without shuffling members."""
        hub_members = _hub_members(self.baskets).select(
            col("order_id").alias("target"),
            pmod(F.hash("product_id"), _hub_part_count()).alias("part"),
            col("product_id").alias("member"),
        )
        join_keys = ["target", "part"]
        is_direct = col("parts") == 0
        if fits_broadcast(hub_members):
            return lambda flows: flows.join(broadcast(hub_members), join_keys, "left")
        join_members = prepare_salted_join(hub_members, join_keys, sort_by=["member"])
        return lambda flows: union_all(
            [flows.filter(is_direct), join_members(flows.filter(~is_direct))]
        )

    def neighbour_counts(self) -> DataFrame:
        """Compute each product's exact ``neighbour_count``.

        Products with the same set of hubs form a group (``circle``), whose hub neighbours are
        counted once: the largest hub by its size, and the other hubs as 64-bit bitmaps of product
        ids, minus those in the largest hub. Direct neighbours not yet counted are then added.
        Groups and bitmap words are co-partitioned on a grid, so their many pairs need no shuffle.
        """
        members = _hub_members(self.baskets)
        largest_hub = F.max(struct("size", "order_id"))
        digests = (
            bit_xor(xxhash64(lit(seed), "order_id")).alias(seed) for seed in "ab"
        )
        product_summaries = materialize(
            members.groupBy("product_id").agg(
                struct(*digests).alias("digest"),
                largest_hub["order_id"].alias("hub"),
                (largest_hub["size"] - 1).alias("count"),
                count("*").alias("hubs"),
                expr("bit_or(1L << (hash(order_id) & 63))").alias("signature"),
            )
        )
        # Identify each group by its lowest product id, which is much more compact than its digest.
        group_ids = product_summaries.groupBy("digest").agg(
            F.min("product_id").alias("circle")
        )
        product_groups = materialize(
            join_dimension(product_summaries, group_ids, "digest").drop("digest")
        )
        hub_bitmaps = materialize(
            members.select("order_id", *_bitmap_columns("product_id"))
            .groupBy("order_id", "word")
            .agg(bit_or("bits").alias("bits"))
        )
        representatives = product_groups.filter("product_id = circle AND hubs > 1")
        group_hubs = join_dimension(
            members, representatives.select("product_id", "circle", "hub"), "product_id"
        )
        group_hubs = materialize(group_hubs.drop("product_id"))
        other_hubs = group_hubs.filter("order_id != hub")

        (pair_count,) = other_hubs.agg(zeroifnull(F.sum("size"))).first()
        grid = Grid.of(
            hub_bitmaps.sparkSession,
            "circle",
            "word",
            hub_bitmaps.count(),
            held_links=pair_count,
        )
        other_hubs = grid.deal_ends(
            other_hubs.drop("size"), "circle", hub_bitmaps, "order_id"
        )
        partitioned_bitmaps = grid.deal_ends(
            hub_bitmaps, "word", group_hubs, "order_id"
        )
        joined = other_hubs.join(
            partitioned_bitmaps.hint("merge"), ["cell", "order_id"]
        )
        group_bitmaps = joined.groupBy("cell", "circle", "hub", "word").agg(
            bit_or("bits").alias("bits")
        )
        outside_largest_hub = _subtract_bitmaps(
            group_bitmaps,
            partitioned_bitmaps.withColumnRenamed("order_id", "hub"),
            "hub",
        )
        group_counts = outside_largest_hub.groupBy("circle").agg(
            id_count().alias("count")
        )

        direct_links = self.links.filter((col("parts") == 0) & (col("weight") > 0))
        overlap_candidates = materialize(
            self._perhaps_in_one_hub(direct_links, product_groups)
        )
        false_positives = _subtract_bitmaps(
            overlap_candidates, hub_bitmaps.withColumnRenamed("order_id", "hub"), "hub"
        )
        false_positives = _subtract_bitmaps(
            grid.deal(false_positives), group_bitmaps.drop("hub"), "circle"
        )
        counts = [
            product_groups,
            join_dimension(product_groups.drop("count"), group_counts, "circle"),
            direct_links.groupBy(col("target").alias("product_id")).count(),
            overlap_candidates.groupBy("product_id").agg((-count("*")).alias("count")),
            false_positives.groupBy("product_id").count(),
        ]
        return (
            union_all(counts)
            .groupBy("product_id")
            .agg(F.sum("count").alias("neighbour_count"))
        )

    def _perhaps_in_one_hub(
        self, direct_links: DataFrame, product_groups: DataFrame
    ) -> DataFrame:
        """Return links whose endpoints may share a hub, each as a product and a neighbour bitmap.

        Each hub sets one bit in its products' ``signature``, so there are no false negatives.
        """
        sources = product_groups.select("product_id", col("signature").alias("other"))
        targets = product_groups.drop("count", "hubs").withColumnRenamed(
            "product_id", "target"
        )
        joined = self.grid.join(
            self.grid.join(direct_links, targets, "target"), sources, "product_id"
        )
        return joined.filter("signature & other != 0").select(
            col("target").alias("product_id"),
            "circle",
            "hub",
            *_bitmap_columns("product_id"),
        )


def _subtract_bitmaps(
    bitmaps: DataFrame, excluded: DataFrame, key_col: str
) -> DataFrame:
    """Clear the bits set in ``excluded`` for the same ``key_col``, and drop empty bitmaps.

    Grid-partitioned bitmaps are joined within their ``cell``.
    """
    excluded = excluded.withColumnRenamed("bits", "known")
    if "cell" in bitmaps.columns:
        joined = bitmaps.join(excluded.hint("merge"), ["cell", key_col, "word"], "left")
    else:
        joined = join_dimension(bitmaps, excluded, [key_col, "word"], "left")
    remaining_bits = expr("bits & ~coalesce(known, 0L)")
    return joined.withColumn("bits", remaining_bits).drop("known").filter("bits != 0")


def _hub_members(baskets: Baskets) -> DataFrame:
    return baskets.large.filter(col("size") > 1)


def _hub_part_count() -> Column:
    return ceil(col("size") / HUB_PART).cast("int")


def _bitmap_columns(id_col: str) -> list[Column]:
    return [bitmap_word_index(id_col), bitmap_bit_mask(id_col).alias("bits")]
