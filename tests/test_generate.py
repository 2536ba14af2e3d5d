from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

import cartwright
from cartwright.operators.constraints import ConstraintError
from cartwright.plans.loads import generate
from cartwright.plans.loads.generate import ShopGenerator
from cartwright.sources.schema import CUSTOMER, ORDERS, PRODUCT, STORE
from tests.support import collect_multiset, read_exports, collect_rows, utc

ROWS = 20_000
SMALL = {"customers": 50, "products": 20, "orders": 101}
# Expected categorical values in the generated data, in order.
CITIES = (
    "Medellín, Bogotá, Cali, Barranquilla, Bucaramanga, Cartagena, Manizales, Pereira, "
    "Santa Marta, Ibagué"
)
CATEGORIES = "Electrónica, Hogar, Deportes, Libros, Moda, Juguetes, Salud, Alimentos, Automotor, Ferretería"


def assert_weights(values, weights):
    counts = Counter(values)
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        expected = len(values) * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 5 * expected**0.5 + 5


def assert_endpoints_half_weighted(values, labels):
    assert_weights(values, {label: 1 + (label in labels[1:-1]) for label in labels})


def assert_uniform(values, low, high):
    assert low <= min(values) and max(values) <= high
    bin_indices = [min(9, int((value - low) / (high - low) * 10)) for value in values]
    assert_weights(bin_indices, dict.fromkeys(range(10), 1))


def columns(df):
    return zip(*sorted(collect_rows(df)))


def test_customers(spark):
    ids, names, emails, cities, signup_times = columns(
        ShopGenerator(spark).customers(ROWS)
    )
    assert ids == tuple(range(1, ROWS + 1))
    assert (names[122], emails[122]) == ("Customer 123", "customer123@example.com")
    assert_endpoints_half_weighted(cities, CITIES.split(", "))
    assert_uniform(signup_times, utc("2018-01-01"), utc("2026-01-01"))


def test_products(spark):
    _, names, categories, prices = columns(ShopGenerator(spark).products(ROWS))
    assert names[41] == "Product 42"
    assert_endpoints_half_weighted(categories, CATEGORIES.split(", "))
    assert_uniform(prices, 10, 1000)


def test_orders(spark):
    _, customer_ids, order_dates, statuses, totals = columns(
        ShopGenerator(spark).orders(ROWS, 6)
    )
    assert_endpoints_half_weighted(customer_ids, range(1, 7))
    assert_uniform(order_dates, utc("2021-01-01"), utc("2026-01-01"))
    assert_endpoints_half_weighted(
        statuses, ["CREATED", "PAID", "SHIPPED", "COMPLETED", "CANCELLED"]
    )
    assert_uniform(totals, 10, 810)


def test_each_order_has_four_independently_sampled_items(spark):
    ids, order_ids, *samples = columns(
        ShopGenerator(spark).order_items(ROWS // 4, 1000)
    )
    assert (
        order_ids == tuple((item_id + 3) // 4 for item_id in ids) and len(ids) == ROWS
    )
    assert_uniform(samples[0], 1, 1000)
    assert_endpoints_half_weighted(samples[1], range(1, 6))
    assert_uniform(samples[2], 5, 405)
    series = [
        np.array(values, float)
        for values in (ids, *samples, samples[2][1:] + samples[2][:1])
    ]
    assert all(
        abs(np.corrcoef(a, b)[0, 1]) < 5 / ROWS**0.5 for a, b in combinations(series, 2)
    )


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_payments_reference_lowest_order_ids_despite_gaps(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    orders = sorted(read_exports(data_dir, ORDERS)[ORDERS])
    ids, order_ids, payment_dates, methods, statuses = columns(
        cartwright.generate_payments(spark, data_dir)
    )
    assert (
        ids == order_ids == tuple(order[0] for order in orders[: len(orders) * 4 // 5])
    )
    delays = [
        payment_date - order[2] for payment_date, order in zip(payment_dates, orders)
    ]
    assert_uniform(delays, timedelta(0), timedelta(hours=3))
    assert_endpoints_half_weighted(
        methods, ["CARD", "PSE", "CASH_ON_DELIVERY", "TRANSFER", "WALLET"]
    )
    assert_endpoints_half_weighted(statuses, ["APPROVED", "REJECTED", "PENDING"])


def test_row_counts_default_to_source_table_sizes(spark, awkward, awkward_dir):
    assert cartwright.generate_customers(spark, awkward_dir).count() == len(
        awkward[CUSTOMER]
    )
    assert cartwright.generate_products(spark, awkward_dir).count() == len(
        awkward[PRODUCT]
    )
    assert cartwright.generate_orders(spark, awkward_dir).count() == len(
        awkward[ORDERS]
    )
    assert cartwright.generate_order_items(spark, awkward_dir).count() == 4 * len(
        awkward[ORDERS]
    )


def test_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    baseline = collect_multiset(ShopGenerator(spark).orders(500, 50))
    monkeypatch.setattr(generate, "_ROWS_PER_TASK", 37)
    assert collect_multiset(ShopGenerator(spark).orders(500, 50)) == baseline
    assert (
        not collect_multiset(ShopGenerator(spark, seed=43).orders(500, 50)) & baseline
    )


def test_rejects_invalid_sizes_and_accepts_leap_day(spark):
    with pytest.raises(ValueError):
        ShopGenerator(spark).orders(1, customers=0)
    assert ShopGenerator(spark, load_time="2024-02-29").orders(3, 1).count() == 3


def test_generated_store_is_reproducible_queryable_and_validated(
    spark, warehouse, monkeypatch
):
    def read_tables():
        return [collect_multiset(warehouse.read(table.name)) for table in STORE]

    cartwright.generate_store(spark, warehouse.root, store_dir=warehouse.root, **SMALL)
    first_run = read_tables()
    cartwright.generate_store(spark, warehouse.root, store_dir=warehouse.root)
    assert read_tables() == first_run
    assert [rows.total() for rows in first_run] == [50, 20, 101, 404, 80]
    findings = {
        row.finding
        for row in cartwright.check_time_order(spark, warehouse.root).collect()
    }
    assert findings == {"order_before_signup"}

    monkeypatch.setattr(generate, "PAYMENT_METHODS", ("BARTER",))
    with pytest.raises(ConstraintError, match="payment"):
        cartwright.generate_store(spark, warehouse.root, store_dir=warehouse.root)
    assert read_tables() == first_run
