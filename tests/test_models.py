import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

import cartwright
from cartwright.plans.models import forecast
from cartwright.plans.models.forecast import forecast_series
from cartwright.sources.schema import CUSTOMER, ORDER_ITEM, ORDERS, PAYMENT
from tests import brute_force
from tests.support import (
    collect_multiset,
    write_exports,
    read_exports,
    collect_rows,
    utc,
)

CUT, ONE = utc("2025-01-01"), Decimal("1.00")

parametrize_shops = pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
parametrize_scale_factors = pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])


@parametrize_shops
def test_linked_accounts_match_pairwise_comparison(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    if shop == "awkward_dir":
        request.getfixturevalue("as_if_large")
    expected = brute_force.linked_accounts(read_exports(data_dir, CUSTOMER)[CUSTOMER])
    assert collect_multiset(
        cartwright.link_customer_accounts(spark, data_dir)
    ) == Counter(expected)


def test_product_ranks_match_brute_force_page_rank(spark, sample_dir):
    items = read_exports(sample_dir, ORDER_ITEM)[ORDER_ITEM]
    weights = brute_force.count_cooccurrences(row[1:3] for row in items)
    result = collect_rows(cartwright.rank_products_by_copurchase(spark, sample_dir))
    assert Counter(row[:2] for row in result) == Counter(
        (p, len(n)) for p, n in weights.items()
    )
    scores = {product: score for product, _, score in result}
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-10)


def test_segment_clusters_are_compact_and_converged(spark, sample_dir):
    orders_by_buyer = defaultdict(list)
    for order in read_exports(sample_dir, ORDERS)[ORDERS]:
        orders_by_buyer[order[1]].append(order)
    last_order_dates = {
        buyer: max(order[2].date() for order in orders)
        for buyer, orders in orders_by_buyer.items()
    }
    as_of_date = max(last_order_dates.values())
    result = collect_rows(cartwright.segment_customers(spark, sample_dir))
    assert Counter(row[:4] for row in result) == Counter(
        (
            buyer,
            (as_of_date - last_order_dates[buyer]).days,
            len(orders),
            sum(order[4] for order in orders),
        )
        for buyer, orders in orders_by_buyer.items()
    )
    features = np.log1p(np.array([row[1:4] for row in result], float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    nearest = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("buyers", [1, 3])
def test_identical_buyers_share_a_segment(spark, tmp_path, buyers):
    data_dir = write_exports(
        tmp_path, {ORDERS: [(n, n, CUT, "PAID", -ONE) for n in range(buyers)]}
    )
    result = cartwright.segment_customers(spark, data_dir)
    assert collect_multiset(result) == Counter(
        (n, 0, 1, -ONE, 0) for n in range(buyers)
    )


@parametrize_scale_factors
def test_approval_model_beats_payment_method_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    payments = read_exports(data_dir, PAYMENT)[PAYMENT]
    attempts = Counter(row[3] for row in payments if row[2] < CUT)
    approved = Counter(
        row[3] for row in payments if row[2] < CUT and row[4] == "APPROVED"
    )
    holdout = {row[0]: row for row in payments if row[2] >= CUT}
    result = collect_rows(cartwright.predict_payment_approval(spark, data_dir))
    labels = Counter((n, row[4] == "APPROVED") for n, row in holdout.items())
    assert Counter(row[:2] for row in result) == labels

    def log_loss(label, probability):
        return -math.log(probability if label else 1 - probability)

    baseline_rates = {
        n: (approved[row[3]] + 1) / (attempts[row[3]] + 2) for n, row in holdout.items()
    }
    baseline_loss = sum(log_loss(label, baseline_rates[n]) for n, label, _ in result)
    assert (
        sum(log_loss(label, probability) for _, label, probability in result)
        < baseline_loss
    )


def test_saved_model_scores_without_retraining_or_label_leakage(
    spark, tmp_path, sample_dir, warehouse
):
    def predict_probabilities(data_dir, **options):
        result = cartwright.predict_payment_approval(spark, data_dir, **options)
        return dict(collect_rows(result.drop("approved")))

    tables = read_exports(sample_dir, ORDERS, PAYMENT)
    predictions = predict_probabilities(sample_dir, store_dir=warehouse.root)
    assert len(set(predictions.values())) > 100 and all(
        0 < probability < 1 for probability in predictions.values()
    )
    holdout_rows = [(*row[:4], "DECLINED") for row in tables[PAYMENT] if row[2] >= CUT]
    train_rows = [row for row in tables[PAYMENT] if row[2] < CUT]
    relabelled_dir = write_exports(
        tmp_path / "relabelled", tables | {PAYMENT: train_rows + holdout_rows}, files=3
    )
    assert predict_probabilities(relabelled_dir) == predictions
    no_history_dir = write_exports(
        tmp_path / "no_history", tables | {PAYMENT: holdout_rows}
    )
    assert (
        predict_probabilities(no_history_dir, store_dir=warehouse.root, retrain=False)
        == predictions
    )
    assert set(predict_probabilities(no_history_dir).values()) == {0.5}


def test_scores_only_holdout_payments_with_matching_orders(
    spark, awkward, awkward_dir, as_if_large
):
    order_ids = {order[0] for order in awkward[ORDERS]}
    result = collect_rows(cartwright.predict_payment_approval(spark, awkward_dir))
    expected = [
        row[0] for row in awkward[PAYMENT] if row[2] >= CUT and row[1] in order_ids
    ]
    assert sorted(row[0] for row in result) == expected
    assert all(0 < probability < 1 for *_, probability in result)


@pytest.mark.parametrize("status", ["APPROVED", "DECLINED"])
def test_small_training_set_falls_back_to_smoothed_rate(spark, tmp_path, status):
    payments = [(n, 1, CUT - timedelta(days=n), "CARD", status) for n in range(3)]
    data_dir = write_exports(
        tmp_path, {ORDERS: [(1, 1, CUT, "PAID", ONE)], PAYMENT: payments}
    )
    ((_, approved, probability),) = collect_rows(
        cartwright.predict_payment_approval(spark, data_dir)
    )
    assert probability == pytest.approx(0.75 if approved else 0.25)


def split_purchases(data_dir):
    tables = read_exports(data_dir, ORDERS, ORDER_ITEM)
    orders = {row[0]: row for row in tables[ORDERS]}
    train = defaultdict(set)
    holdout = defaultdict(set)
    for _, order_id, product, *_ in tables[ORDER_ITEM]:
        if order := orders.get(order_id):
            (train if order[2] < CUT else holdout)[order[1]].add(product)
    return train, holdout


def checked_recommendations(spark, data_dir, train_purchases):
    candidates = set().union(*train_purchases.values())
    recommendations = defaultdict(list)
    for buyer, position, product in sorted(
        collect_rows(cartwright.recommend_products(spark, data_dir))
    ):
        recommendations[buyer].append(product)
        assert position == len(recommendations[buyer])
    assert recommendations.keys() <= train_purchases.keys()
    for buyer, purchased in train_purchases.items():
        assert (
            len(set(recommendations[buyer]))
            == len(recommendations[buyer])
            == min(10, len(candidates) - len(purchased))
        )
        assert all(
            product in candidates and product not in purchased
            for product in recommendations[buyer]
        )
    return recommendations


def test_recommends_all_candidates_when_fewer_than_k_remain(
    spark, awkward_dir, as_if_large
):
    train_purchases, _ = split_purchases(awkward_dir)
    assert (
        min(
            map(
                len,
                checked_recommendations(spark, awkward_dir, train_purchases).values(),
            )
        )
        < 10
    )


@parametrize_scale_factors
def test_recommendations_are_diverse_with_hit_rate_near_popularity_baseline(
    spark, data_root, size
):
    data_dir = str(data_root / size)
    train_purchases, holdout_purchases = split_purchases(data_dir)
    recommendations = checked_recommendations(spark, data_dir, train_purchases)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        buyer: [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        for buyer, purchased in train_purchases.items()
    }

    def count_hits(recommended):
        return sum(
            not holdout_purchases[buyer].isdisjoint(products)
            for buyer, products in recommended.items()
        )

    assert count_hits(recommendations) >= 0.9 * count_hits(baseline)
    assert len(set().union(*recommendations.values())) > 2 * len(
        set().union(*baseline.values())
    )


@parametrize_scale_factors
def test_forecast_beats_weekday_mean_baseline(spark, tmp_path, data_root, size):
    data_dir = str(data_root / size)
    start = date(2025, 12, 1)
    tables = read_exports(data_dir, CUSTOMER, ORDERS)
    city_by_customer = {row[0]: row[3] for row in tables[CUSTOMER]}
    counts = Counter(
        (city_by_customer[row[1]], row[2].date()) for row in tables[ORDERS]
    )
    result = sorted(collect_rows(cartwright.forecast_daily_orders(spark, data_dir)))
    days = [start + timedelta(n) for n in range(28)]
    train_cities = sorted({city for city, day in counts if day < start})
    assert [row[:3] for row in result] == [
        (c, day, counts[c, day]) for c in train_cities for day in days
    ]

    def weekday_mean(city, day):
        offset = (day - start).days % 7
        return (
            sum(counts[city, start + timedelta(offset - 7 * n)] for n in range(1, 9))
            / 8
        )

    baseline_sse = sum(
        (actual - weekday_mean(city, day)) ** 2 for city, day, actual, _ in result
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in result)
        < baseline_sse
    )

    train_tables = tables | {
        ORDERS: [row for row in tables[ORDERS] if row[2].date() < start]
    }
    train_only_result = sorted(
        collect_rows(
            cartwright.forecast_daily_orders(
                spark, write_exports(tmp_path, train_tables)
            )
        )
    )
    assert [row[3] for row in train_only_result] == pytest.approx(
        [row[3] for row in result], abs=1e-12
    )


@pytest.mark.parametrize(
    "week", [[100, 90, 90, 90, 120, 70, 40], [0, 0, 0, 0, 0, 700, 0], [0] * 7]
)
def test_forecast_preserves_weekly_seasonality_and_ignores_outlier(week):
    history = np.array(week * 216, float)
    history[-16] += 5 * sum(week)
    assert forecast_series(history, 14) == pytest.approx(
        np.array(week * 2), rel=0.02, abs=0.5
    )


def test_aggregate_series_includes_full_order_history(spark, tmp_path, monkeypatch):
    def spy_forecast_series(history, days):
        captured_series.append(history)
        return np.ones(days)

    captured_series = []
    start = utc("2025-12-01T12:00")
    monkeypatch.setattr(forecast, "forecast_series", spy_forecast_series)
    ages = [1, 1513, 9000]
    orders = [(age, 1, start - timedelta(age), "PAID", Decimal(1)) for age in ages]
    data_dir = write_exports(
        tmp_path, {CUSTOMER: [(1, "", "", "Aldea", start)], ORDERS: orders}
    )
    cartwright.forecast_daily_orders(spark, data_dir)
    assert sorted(len(captured_series[0]) - np.flatnonzero(captured_series[0])) == ages
    assert np.isfinite(forecast_series(captured_series[0], 364)).all()
