"""Generate a small shop dataset covering edge cases and dirty data.

All names, addresses and malformed CSV lines are synthetic. The tables satisfy only the key and
not-null constraints that their source enforces. Each foreign key has a hot value covering a third
of the rows, plus some orphans. Ties are frequent, and timestamps fall around day boundaries.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from cartwright.sources import schema
from tests.support import Tables, utc

CITIES = [
    "Aldea",
    "aldea",
    "Aldea ",
    "",
    "Bahía",
    "Bahi\u0301a",
    "Ｚona",
    "🙂ville",
    "Cerro",
    "Delta",
]
CATEGORIES = [
    "Electrónica",
    "Electrónica",
    "Electro\u0301nica",
    "electrónica",
    "Hogar",
    "",
]
WORDS = [
    "lámpara",
    "LÁMPARA",
    "Talla 42",
    "４２",
    "a_b",
    "axb",
    "100%",
    "c:\\d",
    "İzmir",
    "ΟΔΟΣ",
    "🙂🙂",
    "line\nbreak",
    "abc bcd",
    "42",
    "x",
    "",
    "tetera de cobre martillado",
    "aaaaaa",
]
EMAILS = [
    "customer123@shop.test",
    "CUSTOMER123@shop.test",
    " customer1234@shop.test ",
    "",
    "  ",
    "ab",
    "customer12@shop.test",
    "ñu🙂@shop.test",
    "a_b%@shop.test",
    "omer123custom@shop.test",
]
STATUSES = [*schema.ORDER_STATUSES, *schema.ORDER_STATUSES, "paid", ""]
PAYMENT_STATUSES = [
    "APPROVED",
    "APPROVED",
    "APPROVED",
    "approved",
    "APPROVED ",
    "DECLINED",
]
BOUNDARY_TIMESTAMPS = [
    "1969-12-31",
    "2022-12-31",
    "2023-01-01",
    "2023-03-12T02:30",
    "2023-11-15",
    "2023-11-16",
    "2024-01-01",
    "2024-02-29",
    "2024-06-01",
    "2024-07-01",
    "2024-11-03T05:30",
    "2025-01-01",
    "2025-12-01",
]
DAYS = [
    "2023-12-31",
    "2024-04-30",
    "2024-05-01",
    "2024-05-31",
    "2024-06-01",
    "2024-06-15",
    "2024-06-30",
    "2024-07-01",
    "2024-07-15",
    "2024-08-14",
    "2024-08-15",
    "2024-10-02",
]
MICRO = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
TIME_OFFSETS = [
    0 * HOUR,
    0 * HOUR,
    MICRO,
    -MICRO,
    HOUR,
    3 * HOUR,
    3 * HOUR + MICRO,
    5 * HOUR,
    50 * HOUR,
]
QUANTITIES = [1, 1, 2, 3, 0, -1, 2**31 - 1]
AMOUNTS = ["0.00", "0.01", "10.00", "10.00", "20.00", "35.55", "-0.01", "99999999.99"]

CSV_IDS = [
    "",
    '""',
    "007",
    "-1",
    "+5",
    " 5",
    "１２",
    "9223372036854775807",
    "9223372036854775808",
]
CSV_TEXTS = [
    "Ana",
    '"Ana, ""la"" Sur"',
    '""',
    "",
    " ñ ",
    '"two\nlines"',
    'op"en',
    '"open',
    "🙂\t",
]
CSV_PRICES = [
    "1",
    "1.005",
    "1.00499",
    "0.995",
    "9999999999.994",
    "9999999999.995",
    "000000000000012.5",
    "1.",
    ".5",
    "-1",
    "1e3",
    '"12.30"',
    "",
    "12345678901",
    "0",
]
CSV_TIMES = [
    "2025-03-09T08:15:00-05:00",
    "2024-02-29T23:59:59Z",
    "2025-02-29T00:00:00Z",
    "",
    '""',
    "2025-01-01T24:00:00Z",
    "2025-01-01T00:00:60Z",
    "2025-01-01T00:00:00+18:00",
    "2025-01-01",
    "2025-01-01T00:00:00+18:01",
    "2025-01-01 00:00:00Z",
    "2025-01-01T00:00:00",
    '"1500-03-01T00:00:00Z"',
]


def generate_edge_case_shop(seed: int = 7) -> Tables:
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return utc(pick(BOUNDARY_TIMESTAMPS)) + pick(TIME_OFFSETS)

    def random_amount() -> Decimal:
        return Decimal(pick(AMOUNTS))

    def pick_skewed_id(ids: Sequence[int]) -> int:
        return rng.choices([ids[0], pick(ids), rng.randrange(900, 903)], [10, 19, 1])[0]

    def inject_nulls(row: tuple) -> tuple:
        return tuple(None if rng.random() < 0.04 else value for value in row)

    customer_ids = [12345, -3, 2**40, *range(1, 60)]
    product_ids = [507, 502, -70, 2**35, *range(1, 120, 2)]
    order_ids = [1000, 2**62, -(2**62), *range(1001, 1900, 3)]
    staged_order_ids = [5000, *range(5001, 5040), *order_ids[:25]]

    def make_order(order_id: int) -> tuple:
        return (
            order_id,
            pick_skewed_id(customer_ids),
            random_timestamp(),
            pick(STATUSES),
            random_amount(),
        )

    def make_order_item(item_id: int, parent_ids: Sequence[int]) -> tuple:
        price = Decimal("100000000.00") if rng.random() < 0.02 else random_amount()
        return (
            item_id,
            pick_skewed_id(parent_ids),
            pick_skewed_id(product_ids),
            pick(QUANTITIES),
            price,
        )

    def make_payment(payment_id: int, order_id: int, order_date: datetime) -> tuple:
        method = pick(["CARD", "card", "", "CASH"])
        return (
            payment_id,
            order_id,
            order_date + pick(TIME_OFFSETS),
            method,
            pick(PAYMENT_STATUSES),
        )

    def make_staged_rows(count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        rows = [inject_nulls(make_row()) for _ in range(count)]
        rows += rng.sample(rows, count // 5)
        row_ids = rng.sample(range(10 * count), len(rows))
        return [
            (n, rng.randrange(1, 6), random_timestamp(), *row)
            for n, row in zip(row_ids, rows)
        ]

    orders = [make_order(order_id) for order_id in order_ids]
    order_dates = {row[0]: row[2] for row in orders}
    payment_order_ids = [pick_skewed_id(order_ids) for _ in range(400)]
    products = [
        (
            n,
            " ".join(rng.sample(WORDS, pick([1, 2, 3]))),
            pick(CATEGORIES),
            abs(random_amount()),
        )
        for n in product_ids
    ]
    days = [date.fromisoformat(day) for day in DAYS]
    dated_keys = sorted(
        {(pick_skewed_id(order_ids[:60]), pick(days)) for _ in range(120)}
    )
    dated_items = [
        inject_nulls(
            (*make_order_item(0, order_ids[:60])[1:4], random_amount(), pick(days))
        )
        for _ in range(500)
    ]
    dated_items = [
        row[:2] + (None,) + row[3:] if row[1] == 502 else row for row in dated_items
    ]

    return {
        schema.CUSTOMER: [
            (
                n,
                pick(WORDS),
                pick([*EMAILS, *[f"user{n}@shop.test"] * 20]),
                pick(CITIES),
                random_timestamp(),
            )
            for n in customer_ids
        ],
        schema.PRODUCT: products,
        schema.ORDERS: orders,
        schema.ORDER_ITEM: [
            make_order_item(3 * 10**9 + n, order_ids) for n in range(1200)
        ],
        schema.PAYMENT: [
            make_payment(n, o, order_dates.get(o) or random_timestamp())
            for n, o in enumerate(payment_order_ids)
        ],
        schema.DATED_ORDER: [
            (
                n,
                *inject_nulls((pick(customer_ids),)),
                day,
                *inject_nulls((pick(STATUSES), random_amount())),
            )
            for n, day in dated_keys
        ],
        schema.DATED_ORDER_ITEM: dated_items + dated_items[:40],
        schema.STAGED_ORDER: make_staged_rows(
            200,
            lambda: pick([make_order(pick_skewed_id(staged_order_ids)), pick(orders)]),
        ),
        schema.STAGED_ORDER_ITEM: make_staged_rows(
            300,
            lambda: make_order_item(
                3 * 10**9 + pick_skewed_id(range(1300, 1100, -1)), staged_order_ids
            ),
        ),
        schema.STAGED_PAYMENT: make_staged_rows(
            400,
            lambda: make_payment(
                pick_skewed_id(range(500, 380, -1)),
                pick_skewed_id(staged_order_ids),
                random_timestamp(),
            ),
        ),
        schema.IMPORT_LINE: _generate_import_lines(rng, products),
        schema.SEARCH_REQUEST: _generate_search_requests(
            rng, [row[1] for row in products]
        ),
    }


def _generate_import_lines(
    rng: random.Random, products: Sequence[tuple]
) -> list[tuple]:
    def make_csv_record(trailing_values: Sequence[str], n_text_fields: int) -> str:
        fields = [rng.choice([*CSV_IDS, *map(str, range(50, 90))])]
        fields += [
            rng.choice([*CSV_TEXTS, *["plain"] * 12]) for _ in range(n_text_fields)
        ]
        return ",".join(
            fields + rng.sample(trailing_values, rng.choice([0, 1, 1, 1, 1, 1, 2]))
        )

    unchanged_product = ",".join(f'"{value}"' for value in products[0])
    lines = [("customer", make_csv_record(CSV_TIMES, 3)) for _ in range(400)]
    lines += [("product", make_csv_record(CSV_PRICES, 2)) for _ in range(300)]
    for table in ("customer", "product"):
        header = f"{table}_id,name,other,last"
        lines += [
            (table, text)
            for text in (
                None,
                "",
                header,
                unchanged_product,
                "91,a,b,1\n",
                '92,"a"b,c,1',
            )
        ]
    return [(n, table, f"{table}.csv", text) for n, (table, text) in enumerate(lines)]


def _generate_search_requests(rng: random.Random, names: Sequence[str]) -> list[tuple]:
    def make_search_term(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        part = text[start : start + rng.choice([1, 2, 3, 4, 5, 8, 11, 16, 30])]
        return rng.choice(
            [part, part, part.upper(), part[:2] + "q" + part[2:], part + "zz", text]
        )

    queries = [
        ("product_name", make_search_term(rng.choice(names))) for _ in range(200)
    ]
    queries += [
        ("customer_email", make_search_term(rng.choice(EMAILS))) for _ in range(120)
    ]
    for field in ("product_name", "customer_email", None):
        queries += [
            (field, text) for text in (None, "", "%", "_", "\\", "abcd", "aaaa", "A_B")
        ]
    requests = [
        (n, utc("2026-01-02"), field, text) for n, (field, text) in enumerate(queries)
    ]
    return requests + requests[::9]
