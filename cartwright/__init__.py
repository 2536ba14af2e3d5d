"""Analytics for an online shop on PySpark: ingestion, data quality, layout, search and reporting.

Every name exported here is a job. It takes a SparkSession, the data directory and keyword
options, and returns a DataFrame.
"""

from cartwright.plans.layouts.access import build_access_tables
from cartwright.plans.layouts.additions import append_to_access_tables
from cartwright.plans.layouts.copies import (
    category_product_subset,
    cluster_orders_by_customer,
    cluster_orders_by_date,
    colocate_orders_and_payments,
    covering_lines_by_product,
    covering_orders_by_date,
)
from cartwright.plans.layouts.partitions import (
    build_dated_facts,
    partition_by_month,
    read_month_range,
    split_default_partition,
)
from cartwright.plans.layouts.served import serve_reports, verify_access_tables
from cartwright.plans.layouts.upkeep import archive_staged_orders
from cartwright.plans.loads.batches import append_batches
from cartwright.plans.loads.exports import export_store_csv
from cartwright.plans.loads.feed import (
    append_to_month_partitions,
    load_with_quarantine,
    upsert_orders,
)
from cartwright.plans.loads.generate import (
    generate_customers,
    generate_order_items,
    generate_orders,
    generate_payments,
    generate_products,
    generate_store,
)
from cartwright.plans.loads.imports import import_customers_csv, import_products_csv
from cartwright.plans.loads.rebuild import rebuild_store, sample_store
from cartwright.plans.loads.summaries import refresh_city_sales
from cartwright.plans.models.approval import predict_payment_approval
from cartwright.plans.models.copurchase import (
    products_bought_together,
    rank_products_by_copurchase,
    recommend_products,
)
from cartwright.plans.models.customers import link_customer_accounts, segment_customers
from cartwright.plans.models.forecast import forecast_daily_orders
from cartwright.plans.quality.consistency import (
    check_dated_lines,
    check_time_order,
    reconcile_order_totals,
)
from cartwright.plans.quality.profiles import (
    approx_distinct_values,
    approx_histogram_bounds,
    most_common_values,
    profile_tables,
)
from cartwright.plans.quality.staged import (
    check_foreign_keys,
    check_not_null,
    check_primary_keys,
    check_ranges,
    check_status_domain,
)
from cartwright.plans.reports.orders import (
    latest_orders,
    latest_orders_all_customers,
    order_facts,
    orders_in_year,
    orders_in_year_extract,
    orders_on_day,
    orders_on_day_trunc,
    orders_per_day,
)
from cartwright.plans.reports.payments import (
    payment_approval_by_method,
    payment_exceptions,
    payments_by_order_status,
)
from cartwright.plans.reports.products import (
    approx_best_sellers,
    top_product_names,
    top_products,
    top_products_each_month,
    top_products_in_month,
    top_products_in_month_partitioned,
)
from cartwright.plans.reports.revenue import (
    compare_revenue_forms,
    revenue_by_status,
    revenue_by_status_partitioned,
)
from cartwright.plans.reports.sales import (
    approx_buyers_by_city,
    customer_cohorts,
    revenue_cube,
    sales_by_city,
    top_cities_all_categories,
    top_cities_by_category,
)
from cartwright.plans.reports.suite import run_report_suite, verify_rewrites
from cartwright.plans.search.indexed import (
    batch_email_search,
    batch_product_search,
    customers_by_email_indexed,
    email_trigram_table,
    fuzzy_product_search,
    product_trigram_table,
    search_products_indexed,
)
from cartwright.plans.search.scans import (
    customers_by_email,
    search_products,
    search_products_ilike,
)
from cartwright.streaming.customers import stream_email_trigrams
from cartwright.streaming.lines import stream_top_products, stream_validate_lines
from cartwright.streaming.orders import (
    stream_current_orders,
    stream_order_payments,
    stream_orders_per_day,
    stream_sales_by_city,
)

__all__ = [
    "append_batches",
    "append_to_access_tables",
    "append_to_month_partitions",
    "approx_best_sellers",
    "approx_buyers_by_city",
    "approx_distinct_values",
    "archive_staged_orders",
    "batch_email_search",
    "batch_product_search",
    "build_access_tables",
    "build_dated_facts",
    "category_product_subset",
    "check_dated_lines",
    "check_foreign_keys",
    "check_not_null",
    "check_primary_keys",
    "check_ranges",
    "check_status_domain",
    "check_time_order",
    "cluster_orders_by_customer",
    "cluster_orders_by_date",
    "colocate_orders_and_payments",
    "compare_revenue_forms",
    "covering_lines_by_product",
    "covering_orders_by_date",
    "customer_cohorts",
    "customers_by_email",
    "customers_by_email_indexed",
    "email_trigram_table",
    "export_store_csv",
    "forecast_daily_orders",
    "fuzzy_product_search",
    "generate_customers",
    "generate_order_items",
    "generate_orders",
    "generate_payments",
    "generate_products",
    "generate_store",
    "import_customers_csv",
    "import_products_csv",
    "latest_orders",
    "latest_orders_all_customers",
    "link_customer_accounts",
    "load_with_quarantine",
    "most_common_values",
    "order_facts",
    "orders_in_year",
    "orders_in_year_extract",
    "orders_on_day",
    "orders_on_day_trunc",
    "orders_per_day",
    "partition_by_month",
    "payment_approval_by_method",
    "payment_exceptions",
    "payments_by_order_status",
    "predict_payment_approval",
    "product_trigram_table",
    "products_bought_together",
    "profile_tables",
    "rank_products_by_copurchase",
    "read_month_range",
    "rebuild_store",
    "recommend_products",
    "reconcile_order_totals",
    "refresh_city_sales",
    "revenue_by_status",
    "revenue_by_status_partitioned",
    "revenue_cube",
    "run_report_suite",
    "sales_by_city",
    "sample_store",
    "search_products",
    "search_products_ilike",
    "search_products_indexed",
    "segment_customers",
    "serve_reports",
    "split_default_partition",
    "stream_current_orders",
    "stream_email_trigrams",
    "stream_order_payments",
    "stream_orders_per_day",
    "stream_sales_by_city",
    "stream_top_products",
    "stream_validate_lines",
    "top_cities_all_categories",
    "top_cities_by_category",
    "top_product_names",
    "top_products",
    "top_products_each_month",
    "top_products_in_month",
    "top_products_in_month_partitioned",
    "upsert_orders",
    "verify_access_tables",
    "verify_rewrites",
]
