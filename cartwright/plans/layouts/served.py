"""Run and verify the six reports that can be served from the access tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwright.functions.dates import Period
from cartwright.functions.money import TOTAL_TYPE
from cartwright.operators.frames import compare_rows, union_with_source
from cartwright.operators.ranking import (
    SEQUENCE_COLUMN,
    sequence_to_position,
    with_sequence,
)
from cartwright.parallel import map_concurrently
from cartwright.plans.layouts import access
from cartwright.plans.reports.orders import latest_orders, orders_in_year, orders_on_day
from cartwright.plans.reports.payments import payments_by_order_status
from cartwright.plans.reports.sales import sales_by_city, top_cities_by_category
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse

# Maps each report to the sorted access tables it reads.
_ACCESS_TABLES_BY_REPORT = {
    orders_in_year: [access.ORDERS_BY_DATE],
    orders_on_day: [access.ORDERS_BY_DATE],
    top_cities_by_category: [access.ORDERS_BY_DATE_CUSTOMER, access.LINES_BY_PRODUCT],
    sales_by_city: [access.ORDERS_BY_DATE_CUSTOMER],
    latest_orders: [access.ORDERS_BY_CUSTOMER],
    payments_by_order_status: [access.ORDERS_BY_ID, access.PAYMENTS_BY_STATUS],
}
SERVED_REPORTS = {report.__name__: report for report in _ACCESS_TABLES_BY_REPORT}

# The common output schema, and the report-specific column names that map to it.
_COMMON_COLUMN_TYPES = {
    "city": "string",
    "order_id": "long",
    "customer_id": "long",
    "order_date": "timestamp",
    "status": "string",
    "amount": TOTAL_TYPE,
    "row_count": "long",
}
_COLUMN_ALIASES = dict.fromkeys(
    ["total_revenue", "total_sales", "total_amount"], "amount"
)
_COLUMN_ALIASES |= dict.fromkeys(["count", "n"], "row_count")


def serve_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    reports: Sequence[str] = tuple(SERVED_REPORTS),
    parameters: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Run reports on the access tables without reading the source orders, lines or payments.

    Missing or stale access tables are built or refreshed first.

    Args:
        reports: Names of the reports to run.
        parameters: Options by report, such as ``{"latest_orders": {"customer_id": 7}}``.

    Returns:
        One row per report row, with its ``position``. Columns that a report lacks are null.
    """
    results = _run_served_reports(
        Warehouse(spark, store_dir), data_dir, reports, parameters or {}
    )
    combined = union_with_source(
        {name: _to_common_schema(df) for name, df in results.items()}, "report"
    )
    return sequence_to_position(materialize(combined), ["report"]).select(
        "report", "position", *_COMMON_COLUMN_TYPES
    )


def verify_access_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: str = "2023-11-15",
    customer_id: int = 12345,
    category: str = access.FEATURED_CATEGORY,
) -> DataFrame:
    """Run each served report on both the access tables and the source, and compare the results.

    Run this before switching readers to rebuilt tables. Yearly reports use the year of ``day``.
    """
    year_options = {"year": Period.day(day).start.year}
    parameters = {
        "orders_in_year": year_options,
        "orders_on_day": {"day": day},
        "top_cities_by_category": {"category": category, **year_options},
        "sales_by_city": year_options,
        "latest_orders": {"customer_id": customer_id},
    }
    served_results = _run_served_reports(
        Warehouse(spark, store_dir), data_dir, tuple(SERVED_REPORTS), parameters
    )
    comparisons = {
        name: compare_rows(
            report(spark, data_dir, **parameters.get(name, {})), served_results[name]
        )
        for name, report in SERVED_REPORTS.items()
    }
    return union_with_source(comparisons, "report")


def _run_served_reports(
    warehouse: Warehouse,
    data_dir: str,
    reports: Sequence[str],
    parameters: Mapping[str, Mapping[str, Any]],
) -> dict[str, DataFrame]:
    if not reports or not SERVED_REPORTS.keys() >= {*reports, *parameters}:
        raise ValueError(
            f"choose one or more of these reports: {', '.join(SERVED_REPORTS)}"
        )
    spark = warehouse.spark
    # Refresh tables up front, since reports share them and each table allows only one writer.
    tables = {
        table
        for name in reports
        for table in _ACCESS_TABLES_BY_REPORT[SERVED_REPORTS[name]]
    }
    map_concurrently(spark, lambda table: table.open(warehouse, data_dir), tables)
    return {
        name: SERVED_REPORTS[name](
            spark, data_dir, store_dir=warehouse.root, **parameters.get(name, {})
        )
        for name in reports
    }


def _to_common_schema(report_df: DataFrame) -> DataFrame:
    df = with_sequence(report_df).withColumnsRenamed(_COLUMN_ALIASES)
    columns = [
        (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in _COMMON_COLUMN_TYPES.items()
    ]
    return df.select(SEQUENCE_COLUMN, *columns)
