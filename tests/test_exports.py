import csv
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

import cartwright
from cartwright.operators.constraints import ConstraintError
from cartwright.plans.loads import exports
from cartwright.sources.schema import CUSTOMER, PRODUCT, STORE
from tests.support import collect_multiset, write_exports, utc


def as_text(value):
    return (
        f"{value:%Y-%m-%dT%H:%M:%S.%fZ}" if isinstance(value, datetime) else str(value)
    )


def test_special_characters_round_trip_through_external_csv_reader(
    spark, tmp_path, awkward
):
    texts = list(
        map(
            "".join,
            product(["", " ", ",", '"', "\\", "\n", "\r", "\t", "é🙂"], repeat=3),
        )
    )
    timestamp = utc("1969-12-31T23:59:59.000001")
    tables = awkward | {
        CUSTOMER: [(-n, text, "", text, timestamp) for n, text in enumerate(texts)],
        PRODUCT: [
            (n, "null", text, Decimal(-n).scaleb(-2)) for n, text in enumerate(texts)
        ],
    }
    data_dir = write_exports(tmp_path / "in", tables, files=2)
    export_dir = str(tmp_path / "out")
    result_df = cartwright.export_store_csv(spark, data_dir, export_dir=export_dir)

    expected = Counter()
    for table in STORE:
        table_dir, records = (
            exports.get_latest_export_folders(spark, export_dir)[table.export_name],
            [],
        )
        for file in Path(table_dir.removeprefix("file:")).glob("*.csv"):
            with file.open(newline="", encoding="utf-8") as csv_file:
                header, *data_rows = csv.reader(csv_file, strict=True)
            assert header == table.columns
            records += map(tuple, data_rows)
        assert Counter(records) == Counter(
            tuple(map(as_text, row)) for row in tables[table]
        )
        expected.update(
            (table.export_name, int(key), *fields, None)[:6] for key, *fields in records
        )
    assert collect_multiset(result_df) == expected


def test_lossy_export_does_not_replace_previous_export(spark, tmp_path, monkeypatch):
    data_dir = write_exports(
        tmp_path / "in", {PRODUCT: [(1, " padded", "", Decimal(1))]}
    )
    export_dir = str(tmp_path / "out")
    cartwright.export_store_csv(spark, data_dir, export_dir=export_dir)
    previous_dirs = exports.get_latest_export_folders(spark, export_dir)
    monkeypatch.setitem(exports._CSV_OPTIONS, "ignoreLeadingWhiteSpace", True)
    with pytest.raises(ConstraintError, match="product"):
        cartwright.export_store_csv(spark, data_dir, export_dir=export_dir)
    assert exports.get_latest_export_folders(spark, export_dir) == previous_dirs
