"""Co-purchase analysis: frequent product pairs, product ranking and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from cartwright.functions.dates import instant
from cartwright.operators.baskets import Baskets, frequent_pairs
from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension
from cartwright.operators.network import ProductNetwork
from cartwright.operators.ranking import number_rows, top_per_group
from cartwright.operators.sizing import shuffle_partitions
from cartwright.parallel import run_concurrently
from cartwright.sources.readers import read_table
from cartwright.sources.schema import ORDER_ITEM, ORDERS
from cartwright.sources.scratch import materialize

# Association rule thresholds: support (as an order count), confidence and lift.
_MIN_RULE_SUPPORT = 3
_MIN_RULE_CONFIDENCE = 0.1
_MIN_RULE_LIFT = 2.0
# Added to denominators to shrink ratios estimated from few observations.
_SMOOTHING = 10
# Weight of a customer's purchase history relative to overall popularity.
_PREFERENCE_WEIGHT = 0.25
_RANKS_PER_ROW = 1024


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that frequently appear in the same order, with their lift.

    A lift above 1 means the pair co-occurs more often than expected from popularity alone.
    """
    return frequent_pairs(
        Baskets.of(read_table(spark, data_dir, ORDER_ITEM)), min_orders
    )


def rank_products_by_copurchase(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by their PageRank in the co-purchase network."""
    network = ProductNetwork.of(Baskets.of(read_table(spark, data_dir, ORDER_ITEM)))
    neighbour_counts, scores = run_concurrently(
        spark,
        lambda: materialize(network.neighbour_counts()),
        lambda: network.page_rank(iterations, damping),
    )
    return neighbour_counts.join(scores, "product_id")


def recommend_products(
    spark: SparkSession, data_dir: str, *, learn_before: str = "2025-01-01", k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` products that each customer has not purchased yet.

    A product's score is its share of all purchases plus the confidence of the association rules
    that imply it, weighted by how often the customer bought each rule's antecedent.
    Only orders before ``learn_before`` are used.
    """
    orders = read_table(spark, data_dir, ORDERS).filter(
        col("order_date") < instant(learn_before)
    )
    lines = read_table(spark, data_dir, ORDER_ITEM)[
        "order_item_id", "order_id", "product_id"
    ]
    history = materialize(
        join_dimension(lines, orders.select("order_id", "customer_id"), "order_id")
    )
    (purchased, popularity), rules = run_concurrently(
        spark,
        lambda: _compute_preferences_and_popularity(history),
        lambda: _mine_association_rules(history),
    )

    shares = popularity.select(col("product_id").alias("implied"), "share")
    rules = materialize(join_dimension(rules, shares, "implied"))
    rule_candidates = join_dimension(
        purchased["customer_id", "product_id", "weight"], rules, "product_id"
    ).select(
        "customer_id",
        col("implied").alias("product_id"),
        "share",
        (col("weight") * col("confidence")).alias("affinity"),
    )
    popular_candidates = join_dimension(
        _candidate_ranks(purchased, k), popularity, "position", costly=True
    ).drop("position")
    excluded = purchased.select(
        "customer_id", "product_id", lit(True).alias("is_owned")
    )
    score = F.max("share") + _PREFERENCE_WEIGHT * zeroifnull(F.sum("affinity"))
    scored = (
        union_all([rule_candidates, popular_candidates, excluded])
        .groupBy("customer_id", "product_id")
        .agg(score.alias("score"), count("is_owned").alias("owned"))
        .filter(col("owned") == 0)
    )
    top_k = top_per_group(scored, ["customer_id"], [desc("score"), "product_id"], k)
    return top_k.select("customer_id", "position", "product_id")


def _compute_preferences_and_popularity(
    history: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's purchased products and each product's popularity.

    Each purchased product has a ``weight`` (smoothed share of the customer's order lines), a
    ``position`` (rank by number of buyers) and ``owns`` (the customer's distinct product count).
    """
    purchase_counts = materialize(history.groupBy("customer_id", "product_id").count())
    buyer_counts = purchase_counts.groupBy("product_id").agg(count("*").alias("buyers"))
    share = (col("buyers") / max(purchase_counts.count(), 1)).alias("share")
    ranked = number_rows(buyer_counts, [desc("buyers"), "product_id"])
    popularity = materialize(ranked.select("product_id", "position", share))

    customer_totals = purchase_counts.groupBy("customer_id").agg(
        count("*").alias("owns"), F.sum("count").alias("lines")
    )
    weight = (col("count") / (col("lines") + _SMOOTHING)).alias("weight")
    purchased = join_dimension(purchase_counts, popularity.drop("share"), "product_id")
    purchased = join_dimension(
        purchased, customer_totals, "customer_id", keys_like=purchase_counts
    )
    purchased = purchased.select(
        "customer_id", "product_id", weight, "position", "owns"
    )
    return materialize(purchased), popularity


def _mine_association_rules(history: DataFrame) -> DataFrame:
    """Return ``product_id`` -> ``implied`` association rules with their smoothed ``confidence``."""
    pairs = frequent_pairs(Baskets.of(history), _MIN_RULE_SUPPORT).filter(
        col("lift") > _MIN_RULE_LIFT
    )
    directed_pairs = pairs.selectExpr(
        "pair_orders",
        "stack(2, product_a, product_b, orders_a, product_b, product_a, orders_b)"
        " AS (product_id, implied, orders)",
    )
    pair_orders = col("pair_orders")
    antecedent_orders = col("orders")
    confidence = (pair_orders / (antecedent_orders + _SMOOTHING)).alias("confidence")
    rules = directed_pairs.filter(
        pair_orders >= _MIN_RULE_CONFIDENCE * antecedent_orders
    )
    return materialize(rules.select("product_id", "implied", confidence))


def _candidate_ranks(purchased: DataFrame, k: int) -> DataFrame:
    """Generate enough top popularity ranks per customer to cover ``k`` unpurchased products.

    For a customer with n purchased products, the top n + k contain at least ``k`` unpurchased
    ones, so only purchases within that range extend the list. Long ranges are split across tasks.
    """
    depth = k + count_if(col("position") <= col("owns") + k)
    chunk_start = col("first")
    max_rank = col("depth")
    chunk_ranks = sequence(
        chunk_start, least(chunk_start + (_RANKS_PER_ROW - 1), max_rank)
    )
    return (
        purchased.groupBy("customer_id")
        .agg(depth.alias("depth"))
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition(shuffle_partitions(purchased.sparkSession), "customer_id", "first")
        .select("customer_id", explode(chunk_ranks).alias("position"))
    )
