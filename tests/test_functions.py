from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, sort_array

from cartwright.functions import csv_fields, dates, money, text
from cartwright.functions.dates import Period
from tests import brute_force
from tests.support import make_df, collect_rows, utc


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"n int, x {data_type}", list(enumerate(values)))
    return [
        value for _, value in sorted(collect_rows(df.select("n", column_fn(col("x")))))
    ]


def test_date_parts_use_utc_regardless_of_session_time_zone(spark):
    cases = [
        "1969-12-31T23:59:59.999999",
        "2023-01-01",
        "2023-03-12T02:30",
        "2024-02-29T23:59:59",
    ]
    timestamps = [utc(value) for value in cases]
    for column_fn, reference_fn in [
        (dates.utc_day, lambda t: t.date()),
        (dates.utc_month, lambda t: t.date().replace(day=1)),
        (dates.utc_year, lambda t: t.year),
        (dates.utc_hour, lambda t: t.hour),
        (dates.utc_text, lambda t: f"{t:%Y-%m-%d %H:%M:%S.%f}"),
    ]:
        actual = evaluate(spark, column_fn, [*timestamps, None], "timestamp")
        assert actual == [*map(reference_fn, timestamps), None]


def test_timestamps_default_to_utc_without_explicit_time_zone():
    assert dates.as_utc("2024-01-01T03:00:00-05:00") == utc("2024-01-01T08:00")
    assert dates.epoch_micros(date(1970, 1, 2)) == 86_400_000_000


def test_periods_are_half_open():
    assert Period.month("2024-12") == Period(date(2024, 12, 1), date(2025, 1, 1))
    assert Period.month("2024-02").months() == ["2024-02"]
    assert Period(date(2024, 12, 31), date(2025, 1, 2)).months() == [
        "2024-12",
        "2025-01",
    ]
    assert Period(date(2024, 6, 5), date(2024, 6, 5)).months() == []
    with pytest.raises(ValueError):
        Period.month("2024-13")


def test_cents_conversion_round_trips_exactly(spark):
    amounts = [Decimal(amount) for amount in ("9999999999.99", "-0.01", "0.00", "0.29")]
    round_tripped = evaluate(
        spark, lambda x: money.from_cents(money.to_cents(x)), amounts, "decimal(12,2)"
    )
    assert round_tripped == amounts


def test_lower_case_uses_full_unicode_mapping_regardless_of_locale(spark):
    words = ["IRIS ÁMBAR", "İzmir", "ΟΔΟΣ ΣΟΦΟΣ.", "STRAẞE", ""]
    assert evaluate(spark, text.lower_case, words) == [word.lower() for word in words]


@pytest.mark.parametrize("width", [1, 3, 8])
def test_ngrams_use_code_points_and_cover_entire_text(spark, width):
    texts = [
        "",
        "ab",
        "aaaa",
        "a🙂b🙂\n🙂c🙂🙂",
        "é\r\n x",
        "x" * 50_000 + "the very end",
    ]
    actual = evaluate(spark, lambda x: sort_array(text.ngrams(x, width)), texts)
    assert actual == [
        sorted({t[i : i + width] for i in range(len(t) - width + 1)}) for t in texts
    ]


def test_split_record_matches_reference_parser(spark):
    # Synthetic input: every short string over the characters that affect parsing, plus long ones.
    records = ["".join(chars) for n in range(7) for chars in product('a",\n', repeat=n)]
    records += [None, "a\rb", '"' + 'x""' * 30_000 + '",🙂', "," * 30_000]
    actual = evaluate(spark, csv_fields.split_record, records)
    assert actual == [brute_force.split_record(record) for record in records]


def test_typed_fields_are_parsed_strictly(spark):
    ids = {
        "007": 7,
        "0" * 40 + "1": 1,
        str(2**63): None,
        " 1": None,
        "1\n": None,
        "١": None,
    }
    assert evaluate(spark, csv_fields.as_id, list(ids)) == list(ids.values())
    amounts = {
        "0.005": Decimal("0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "10000000000": None,
        "1.": None,
    }
    assert evaluate(spark, csv_fields.as_amount, list(amounts)) == list(
        amounts.values()
    )
    timestamps = {
        "2025-03-09T02:30:00Z": utc("2025-03-09T02:30"),
        "2025-01-01T00:00:00-18:00": utc("2025-01-01T18:00"),
        "2025-04-31T00:00:00Z": None,
        "2025-01-01T00:00:00+05:60": None,
        "2025-01-01T00:00:00.5Z": None,
    }
    assert evaluate(spark, csv_fields.as_instant, list(timestamps)) == list(
        timestamps.values()
    )
