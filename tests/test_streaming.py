from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

import cartwright
from cartwright.plans.layouts.upkeep import compact_table
from cartwright.sources.schema import CUSTOMER, DATED_ORDER_ITEM, FEEDS, STAGED_ORDER
from cartwright.sources.warehouse import WriteStep
from cartwright.streaming import runner
from tests.metrics import recorded_work
from tests.support import (
    assert_matches_reference_sql,
    collect_multiset,
    data_files,
    append_exports,
    write_exports,
    utc,
)

# Maps each streaming job to the last table it writes in a micro-batch.
STREAMS = {
    cartwright.stream_current_orders: "current_orders",
    cartwright.stream_orders_per_day: "daily_orders",
    cartwright.stream_sales_by_city: "counted_orders",
    cartwright.stream_order_payments: "order_payment_matches",
    cartwright.stream_validate_lines: "quarantined_lines",
    cartwright.stream_top_products: "partition_best_sellers",
    cartwright.stream_email_trigrams: "live_email_trigrams",
}


@pytest.mark.parametrize("job", STREAMS)
def test_results_are_unaffected_by_batching_restarts_and_late_files(
    spark, tmp_path, awkward, warehouse, stop_before, monkeypatch, job
):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 2)
    source_tables = (
        [CUSTOMER]
        if job is cartwright.stream_email_trigrams
        else [*FEEDS, DATED_ORDER_ITEM]
    )
    initial_rows = {table: awkward[table][20:] for table in source_tables}
    data_dir = write_exports(tmp_path / "in", awkward | initial_rows, files=3)

    def run_stream():
        return job(spark, data_dir, store_dir=warehouse.root, files_per_batch=1)

    stop_before(STREAMS[job], after=1)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_stream()
    assert_matches_reference_sql(job, run_stream(), data_dir)
    append_exports(data_dir, {table: awkward[table][:20] for table in source_tables})
    assert_matches_reference_sql(job, run_stream(), data_dir)
    files_before = data_files(warehouse.root)
    assert_matches_reference_sql(job, run_stream(), data_dir)
    assert data_files(warehouse.root) == files_before

    if job is cartwright.stream_email_trigrams:
        postings_df = warehouse.read("live_email_trigrams")
        assert_matches_reference_sql(
            cartwright.email_trigram_table, postings_df, data_dir
        )
    if job is cartwright.stream_top_products:
        order_items_df = warehouse.read("live_dated_order_item_by_month").drop(
            "partition_name"
        )
        assert collect_multiset(order_items_df) == Counter(awkward[DATED_ORDER_ITEM])


@pytest.mark.parametrize("job", STREAMS)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, job):
    data_dir = write_exports(tmp_path, {}, files=0)
    assert job(spark, data_dir).isEmpty()


def test_incremental_table_still_deduplicates_after_compaction(spark, warehouse):
    table = runner.IncrementalTable(
        warehouse, "seen", spark.range(0).schema, lambda df: df.distinct()
    )
    for batch_id in range(3):
        table.add(spark.range(2), WriteStep("feed", batch_id))
    compact_table(spark, warehouse.root, table="seen")
    assert collect_multiset(table.read()) == {(0,): 1, (1,): 1}


def test_incremental_table_rewrites_each_row_at_most_once_per_tier(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 4)
    table = runner.IncrementalTable(
        warehouse, "seen", spark.range(0).schema, lambda df: df.distinct()
    )
    with recorded_work(spark) as metrics:
        for batch_id in range(12):
            table.add(
                spark.range(10 * batch_id, 10 * batch_id + 10),
                WriteStep("feed", batch_id),
            )
    assert table.read().count() == 120 and metrics.rows_written < 2 * 120
    assert len(warehouse.version("seen").folders) == 3


@pytest.mark.parametrize(
    "job", [cartwright.stream_sales_by_city, cartwright.stream_order_payments]
)
def test_small_micro_batch_skips_most_historical_rows(spark, tmp_path, warehouse, job):
    def make_orders(order_ids, batch_no):
        return [
            (
                batch_no * history_size + n,
                batch_no,
                noon,
                n,
                1,
                noon,
                "PAID",
                Decimal(batch_no),
            )
            for n in order_ids
        ]

    history_size = 40_000
    noon = utc("2026-01-01T12:00")
    tables = {
        CUSTOMER: [(1, "", "", "Aldea", noon)],
        STAGED_ORDER: make_orders(range(history_size), 1),
    }
    data_dir = write_exports(tmp_path / "in", tables)
    job(spark, data_dir, store_dir=warehouse.root)
    append_exports(
        data_dir,
        {STAGED_ORDER: make_orders([777, *range(history_size, history_size + 100)], 2)},
    )
    with recorded_work(spark) as metrics:
        result_df = job(spark, data_dir, store_dir=warehouse.root)
    assert metrics.rows_read < history_size / 4 and metrics.rows_written < 1000
    assert_matches_reference_sql(job, result_df, data_dir)


def test_io_stays_stable_across_equal_sized_micro_batches(spark, tmp_path, warehouse):
    batch_size, noon = 200, utc("2026-01-01T12:00")
    data_dir = write_exports(tmp_path / "in", {CUSTOMER: [(1, "", "", "Aldea", noon)]})

    def process_batches(batch_numbers):
        for batch_no in batch_numbers:
            order_ids = range(batch_no * batch_size, (batch_no + 1) * batch_size)
            orders = [
                (n, batch_no, noon, n, 1, noon, "PAID", Decimal(1)) for n in order_ids
            ]
            append_exports(data_dir, {STAGED_ORDER: orders})
        with recorded_work(spark) as metrics:
            sales_df = cartwright.stream_sales_by_city(
                spark, data_dir, store_dir=warehouse.root, files_per_batch=1
            )
        assert_matches_reference_sql(
            cartwright.stream_sales_by_city, sales_df, data_dir
        )
        return metrics

    early_metrics = process_batches(range(20))
    late_metrics = process_batches(range(20, 40))
    assert late_metrics.rows_read < 1.25 * early_metrics.rows_read
    assert late_metrics.rows_written < 1.25 * early_metrics.rows_written
