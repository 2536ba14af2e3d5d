import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from cartwright.operators import grid, network
from cartwright.operators.baskets import Baskets, frequent_pairs
from cartwright.operators.components import connected_components
from cartwright.operators.frames import compare_rows
from cartwright.operators.idsets import (
    id_count,
    intersect_keys,
    subtract_keys,
    pack_bitmaps,
)
from cartwright.operators.intervals import following_events
from cartwright.operators.joins import (
    find_hot_keys,
    join_dimension,
    prepare_salted_join,
)
from cartwright.operators.network import ProductNetwork
from cartwright.operators.ranking import (
    exact_percentiles,
    nth_smallest,
    number_rows,
    top_per_group,
)
from cartwright.operators.sizing import estimated_bytes
from cartwright.operators.sizing import materialize_unless_broadcastable
from tests import brute_force
from tests.metrics import recorded_work
from tests.support import collect_multiset, make_df, get_query_plan, collect_rows

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    return spark.range(60_000).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(1, 5000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_builtin_join(facts, dimension, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = join_dimension(facts, dimension, "key", how)
    assert "_salt" in get_query_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("kept", ["true", "id % 3 = 1"])
def test_streamed_join_matches_builtin_join(
    spark, facts, dimension, configure, kept, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    dirty_dim_df = dimension.union(
        make_df(spark, "key long, value long", [(7, -7), (13, 0), (None, 1)])
    )
    joined_df = join_dimension(
        facts.filter(kept), dirty_dim_df, "key", how, streamed=True
    )
    assert "Sort" not in get_query_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        facts.filter(kept).join(dirty_dim_df, "key", how)
    )


def test_streamed_join_memory_does_not_grow_with_dimension_size(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    peaks = []
    for size in (60_000, 600_000):
        df = spark.range(size).selectExpr("string(id) AS key")
        with recorded_work(spark) as metrics:
            assert join_dimension(df, df, "key", streamed=True).count() == size
        peaks.append(metrics.peak_task_heap)
    assert peaks[1] < 1.5 * peaks[0]


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_fact_table_is_broadcast_to_filter_large_dimension(
    spark, dimension, configure, how
):
    small_facts_df = make_df(
        spark, "id long, key long", [(1, 7), (2, 7), (3, 8), (4, None)]
    )
    configure("spark.sql.autoBroadcastJoinThreshold", estimated_bytes(small_facts_df))
    joined_df = join_dimension(small_facts_df, dimension, "key", how)
    assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        small_facts_df.join(dimension, "key", how)
    )


def test_join_dimension_spreads_hot_and_null_keys_across_partitions(
    facts, dimension, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    assert len(find_hot_keys(facts, ["key"]).hashes) == 2
    partition_counts_df = (
        join_dimension(facts, dimension, "key", "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 60_000 / 6


@pytest.mark.parametrize("kept", ["true", "id % 3 = 1"])
def test_prepared_join_shuffles_only_the_dimension(facts, dimension, configure, kept):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = prepare_salted_join(facts.filter(kept), ["key"], sort_by=["id"])(
        dimension
    )
    assert get_query_plan(joined_df).count("Exchange") == 1
    assert collect_multiset(joined_df) == collect_multiset(
        facts.filter(kept).join(dimension, "key")
    )


def test_join_dimension_rejects_join_types_that_duplicate_dimension_rows(
    facts, dimension
):
    with pytest.raises(ValueError):
        join_dimension(facts, dimension, "key", "full")


def test_id_bitmaps_are_exact_at_word_boundaries(spark):
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    left_rows = [(n, "a") for n in (*boundary_ids, 5, 5, 700)] + [(5, "b")]
    right_rows = [(n, "a") for n in (*boundary_ids[1::2], 5, 6, None)]
    dfs = [
        make_df(spark, "id long, tag string", rows)
        for rows in ([*left_rows, (None, "a")], right_rows)
    ]
    assert collect_multiset(intersect_keys(*dfs, ["id", "tag"])) == Counter(
        set(left_rows) & set(right_rows)
    )
    assert collect_multiset(subtract_keys(*dfs, ["id", "tag"])) == Counter(
        set(left_rows) - set(right_rows)
    )
    assert collect_rows(pack_bitmaps(dfs[0], ["id"]).agg(id_count())) == [(10,)]


def test_top_per_group_limits_rows_before_the_shuffle(facts):
    plan = get_query_plan(top_per_group(facts, ["key"], ["id"], 20))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_number_rows_is_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = number_rows(spark.range(5000), [desc("id")])
    assert collect_multiset(numbered_df) == Counter(
        (value, 5000 - value) for value in range(5000)
    )


def test_nth_smallest_is_exact_over_full_int64_range(spark):
    values = sorted([-(2**63), 2**63 - 1, -1, 0, 5, 5, 5, 6, 2**40, 2**40 + 1])
    df = make_df(spark, "id long", [(value,) for value in values])
    for n in (1, 3, 5, 7, 9, 10):
        assert nth_smallest(df, "id", n) == values[n - 1]
    with pytest.raises(ValueError):
        nth_smallest(df, "id", 11)


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(1)
    groups = {
        "one": [5],
        "ties": [3] * 10 + [-(2**24)] * 10,
        "dense": [rng.randrange(-50, 50) for _ in range(501)],
        "wide": [rng.randrange(-(2**28), 2**28) for _ in range(400)],
    }
    counts = [
        (name, *pair)
        for name, values in groups.items()
        for pair in Counter(values).items()
    ]
    df = make_df(
        spark, "name string, value long, count long", [*counts, ("none", None, 4)]
    )
    percentiles = {f"p{percentile}": percentile for percentile in (1, 50, 95, 100)}
    assert collect_multiset(
        exact_percentiles(df, ["name"], "value", percentiles)
    ) == Counter(
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    )


def test_compare_rows_counts_duplicates_and_is_null_safe(spark):
    left_df = make_df(spark, "count long", [(1,), (1,), (1,), (None,)])
    right_df = make_df(spark, "count long", [(1,), (None,), (2,)])
    assert collect_rows(compare_rows(left_df, right_df)) == [(4, 3, 2, 1, False)]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(range(130), range(1, 131)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (-5, -5),
    ]
    edges += [(9000, spoke) for spoke in range(2000, 2200)] * 2
    expected_roots = brute_force.lowest_connected(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(make_df(spark, "node long, root long", edges))
    assert collect_multiset(result) == Counter(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("unit", [1, 2**23, 2**39])
def test_following_events_matches_range_join(spark, unit):
    rng, window_size = random.Random(3), 6 * unit
    window_starts = [
        (rng.randrange(3), rng.randrange(-60, 60) * unit) for _ in range(200)
    ]
    events = [
        (rng.randrange(1, 4), rng.randrange(6), rng.randrange(-40, 40) * unit)
        for _ in range(90)
    ]
    expected = Counter()
    for key, time in set(window_starts):
        matches = [
            event
            for event in events
            if event[0] == key and time <= event[2] <= time + window_size
        ]
        first_time = min((event[2] for event in matches), default=None)
        expected[key, time, len({event[1] for event in matches}), first_time] = 1
    result = following_events(
        make_df(spark, "key long, time long", window_starts),
        make_df(spark, "key long, event_id long, time long", events),
        "key",
        window_size,
    )
    assert collect_multiset(result) == expected


@pytest.fixture(scope="module")
def mixed_baskets(spark):
    """Return baskets above and below the size limit, and their co-occurrence counts.

    Large and small baskets overlap in every combination.
    """
    rng = random.Random(4)
    products = [-65, -64, -1, 2**40, *range(0, 150, 3)]
    sizes = [1, 1, 60, 60, 40, 25, *(rng.randrange(1, 10) for _ in range(90))]
    items = [
        (order, p)
        for order, size in enumerate(sizes)
        for p in rng.choices(products, k=size)
    ]
    items += [(500, 999)] * 9 + [(501, 1001), (501, 1002), (502, 1003), (502, 3)]
    rows = [(n, *item) for n, item in enumerate(items)]
    baskets = Baskets.of(
        make_df(spark, "order_item_id long, order_id long, product_id long", rows), 6
    )
    return baskets, brute_force.count_cooccurrences(items)


@pytest.mark.parametrize("min_orders", [1, 3, 5])
def test_frequent_pairs_match_brute_force_counts(mixed_baskets, min_orders):
    baskets, weights = mixed_baskets
    result = frequent_pairs(baskets, min_orders).select(
        "product_a", "product_b", "pair_orders"
    )
    assert collect_multiset(result) == Counter(
        (a, b, n)
        for a in weights
        for b, n in weights[a].items()
        if a < b and n >= min_orders
    )


@pytest.mark.parametrize("large", [False, True])
def test_network_matches_brute_force_graph(mixed_baskets, request, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(network, "HUB_PART", 7)
    baskets, weights = mixed_baskets
    graph = ProductNetwork.of(baskets)
    assert dict(collect_rows(graph.neighbour_counts())) == {
        p: len(n) for p, n in weights.items()
    }
    scores = dict(collect_rows(graph.page_rank(3, 0.85)))
    assert scores == pytest.approx(brute_force.page_rank(weights, 3), rel=1e-12)


def test_large_basket_avoids_quadratic_pair_expansion(spark):
    """Enumerating the basket's five billion pairs would exceed the test's time limit."""
    size = 100_000
    large_df = spark.range(size).selectExpr("id", "0L", "id")
    small_df = spark.range(4).selectExpr("-1 - id", "1 + id div 2", "id % 2")
    baskets = Baskets.of(
        large_df.union(small_df).toDF("order_item_id", "order_id", "product_id")
    )
    assert collect_rows(frequent_pairs(baskets, 3)) == [(0, 1, 3, 3, 3, 1.0)]
    counts_df = (
        ProductNetwork.of(baskets).neighbour_counts().groupBy("neighbour_count").count()
    )
    assert collect_rows(counts_df) == [(size - 1, size)]


def test_overlapping_large_baskets_count_neighbours_with_bounded_shuffle(spark):
    size, offset = 40_000, 10_000
    first_df = spark.range(size).selectExpr("id", "0L", "id * 64")
    second_df = spark.range(offset, size + offset).selectExpr("-id", "1L", "id * 64")
    items_df = first_df.union(second_df).toDF("order_item_id", "order_id", "product_id")
    graph = ProductNetwork.of(Baskets.of(items_df))
    with recorded_work(spark) as metrics:
        counts = collect_multiset(graph.neighbour_counts().select("neighbour_count"))
    assert counts == {(size - 1,): 2 * offset, (size + offset - 1,): size - offset}
    assert metrics.rows_shuffled < 50 * size


def random_lines(spark, num_orders, basket_size, num_products):
    product_expr = f"pmod(xxhash64(id), {num_products}) * 64 AS product_id"
    items_df = spark.range(num_orders * basket_size)
    return items_df.selectExpr(
        "id AS order_item_id", f"id div {basket_size} AS order_id", product_expr
    )


def test_page_rank_shuffle_scales_with_products_not_edges(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    num_products = 1000
    graph = ProductNetwork.of(Baskets.of(random_lines(spark, 5000, 8, num_products)))
    with recorded_work(spark) as metrics:
        assert graph.page_rank(2, 0.85).count() == num_products
    assert metrics.rows_shuffled < 2 * 8 * num_products


def test_neighbour_counts_do_not_shuffle_hub_pairs(spark, as_if_large):
    items_df = random_lines(spark, 20, 400, 4000)
    weights = brute_force.count_cooccurrences(row[1:] for row in collect_rows(items_df))
    graph = ProductNetwork.of(Baskets.of(items_df))
    with recorded_work(spark) as metrics:
        counts = dict(collect_rows(graph.neighbour_counts()))
    assert counts == {p: len(n) for p, n in weights.items()}
    assert metrics.rows_shuffled < 30 * items_df.count()


def test_network_with_hot_pair_matches_brute_force_on_finer_grid(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(grid, "STRIPE_NODES", 50)
    skewed_product_id = expr("if(order_item_id % 4 < 2, order_item_id % 4, product_id)")
    items_df = random_lines(spark, 4000, 4, 200).withColumn(
        "product_id", skewed_product_id
    )
    weights = brute_force.count_cooccurrences(row[1:] for row in collect_rows(items_df))
    graph = ProductNetwork.of(Baskets.of(items_df))
    assert (graph.grid.rows, graph.grid.columns) == (5, 5)
    assert dict(collect_rows(graph.neighbour_counts())) == {
        p: len(n) for p, n in weights.items()
    }
    scores = dict(collect_rows(graph.page_rank(2, 0.85)))
    assert scores == pytest.approx(brute_force.page_rank(weights, 2), rel=1e-12)
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_scores_are_broadcast_only_within_broadcast_threshold(mixed_baskets, configure):
    graph = ProductNetwork.of(mixed_baskets[0])
    scores_df = graph.products.selectExpr("product_id", "1.0D AS score")
    configure("spark.sql.autoBroadcastJoinThreshold", 160)
    assert "Broadcast" in get_query_plan(graph._sender(products=10)(scores_df))
    assert "Broadcast" not in get_query_plan(graph._sender(products=11)(scores_df))


def test_materialize_unless_broadcastable_works_without_shared_storage(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("cartwright.sources.scratch.is_local", lambda _: False)
    monkeypatch.setattr("cartwright.sources.scratch._named_folder", lambda _: None)
    assert materialize_unless_broadcastable(spark.range(3)).count() == 3
