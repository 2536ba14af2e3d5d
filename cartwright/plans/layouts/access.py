"""Access tables: sorted copies whose Parquet statistics let selective reports skip data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, count_distinct, desc

from cartwright.functions.text import lower_case
from cartwright.operators.frames import union_with_source
from cartwright.operators.trigrams import build_postings
from cartwright.parallel import map_concurrently
from cartwright.sources.readers import SourceSnapshot, read_table
from cartwright.sources.schema import (
    CUSTOMER,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    PRODUCT,
    Table,
)
from cartwright.sources.warehouse import Version, Warehouse

# Default product category for reports.
FEATURED_CATEGORY = "Electrónica"


def additions_table(table: Table) -> Table:
    """Return the table definition for rows appended to access tables but not to their source."""
    return replace(table, name=f"added_{table.name}")


@dataclass(frozen=True, eq=False)
class AccessTable:
    """A sorted table derived from one source table.

    The source's key is appended to the sort columns, so rows with a hot key can be spread across
    several tasks and adjacent files.

    Attributes:
        sort_by: Sort columns, ascending unless listed in ``descending``. Empty for tables that
            are only used in joins.
        include: Additional columns required by the reports that read the table.
        derive: Transformation applied to the source rows. Defaults to the identity.
        variant: The parameters of ``derive``. Changing them triggers a full rebuild.
    """

    name: str
    source: Table
    sort_by: Sequence[str]
    include: Sequence[str] = ()
    descending: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    variant: str = ""

    def rows(
        self, spark: SparkSession, data_dir: str, store_dir: str | None
    ) -> DataFrame:
        """Open the table in ``store_dir`` if given; otherwise derive its rows from the source."""
        if store_dir is None:
            return self.derive(read_table(spark, data_dir, self.source))
        return self.open(Warehouse(spark, store_dir), data_dir)

    def open(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Refresh the stored table from its source and any additions, then return it.

        New rows are sorted separately and appended incrementally. Any other change to a source
        rebuilds all entries derived from it.
        """
        spark = warehouse.spark
        version = warehouse.version(self.name)
        snapshots = {"source": SourceSnapshot(spark, data_dir, self.source)}
        if warehouse.exists(additions_table(self.source).name):
            snapshots["additions"] = SourceSnapshot(
                spark, warehouse.root, additions_table(self.source)
            )
        stored_properties = (
            version.properties
            if version.properties.get("variant") == self.variant
            else {}
        )
        pending_rows = {
            role: snapshot.added_since(stored_properties.get(role))
            for role, snapshot in snapshots.items()
            if snapshot.state != stored_properties.get(role)
        }
        if not pending_rows:
            return warehouse.read(self.name, version)

        retained_folders, addition_folders = version.folders, stored_properties.get(
            "of_additions", []
        )
        stale_roles = {role for role, df in pending_rows.items() if df is None}
        if (
            "source" in stale_roles
            or stale_roles
            and not set(addition_folders) <= set(retained_folders)
        ):
            retained_folders, addition_folders, stale_roles = [], [], snapshots.keys()
        elif stale_roles:
            retained_folders, addition_folders = [
                path for path in retained_folders if path not in addition_folders
            ], []
        pending_rows |= {role: snapshots[role].rows for role in stale_roles}
        drafts = {role: self._draft(warehouse, df) for role, df in pending_rows.items()}

        properties = {role: snapshot.state for role, snapshot in snapshots.items()}
        properties |= dict(
            variant=self.variant, sort_by=self.sort_by, descending=self.descending
        )
        properties["of_additions"] = (
            addition_folders + drafts.get("additions", Version()).folders
        )
        new_folders = [folder for draft in drafts.values() for folder in draft.folders]
        combined_draft = replace(next(iter(drafts.values())), folders=new_folders)
        warehouse.publish(
            self.name,
            combined_draft,
            keep=retained_folders,
            properties=properties,
            after=version,
        )
        return warehouse.read(self.name)

    def _draft(self, warehouse: Warehouse, source_df: DataFrame) -> Version:
        df, output_columns = self.derive(source_df), {*self.sort_by, *self.include}
        if self.sort_by:
            tiebreakers = [column for column in self.source.key if column in df.columns]
            df = df.orderBy(sort_order([*self.sort_by, *tiebreakers], self.descending))
        entries = df.select(
            [column for column in df.columns if column in output_columns]
        )
        return warehouse.draft(self.name, entries, seekable=bool(self.sort_by))


def sort_order(columns: Sequence[str], descending: Sequence[str]) -> list[Column]:
    """Return sort expressions for the columns, ignoring duplicates."""
    return [
        desc(name) if name in descending else asc(name)
        for name in dict.fromkeys(columns)
    ]


def product_ids_in_category(products: DataFrame, category: str) -> DataFrame:
    """Return the ids of the products in a category."""
    return products.filter(col("category") == category).select("product_id")


def email_texts(customers: DataFrame) -> DataFrame:
    """Return each customer's unmodified email as the searchable ``text``."""
    return customers.select("customer_id", col("email").alias("text"))


def name_texts(products: DataFrame) -> DataFrame:
    """Return each product's lowercased name as the searchable ``text``."""
    return products.select("product_id", lower_case("name").alias("text"))


def category_products(category: str = FEATURED_CATEGORY) -> AccessTable:
    """Define an access table of one category's product ids, equivalent to a partial index."""
    return AccessTable(
        "category_products",
        PRODUCT,
        ["product_id"],
        derive=lambda products: product_ids_in_category(products, category),
        variant=category,
    )


ORDERS_BY_DATE = AccessTable("orders_by_date", ORDERS, ["order_date"], ["order_id"])
ORDERS_BY_DATE_CUSTOMER = AccessTable(
    "orders_by_date_customer",
    ORDERS,
    ["order_date", "customer_id"],
    ["order_id", "total_amount"],
)
ORDERS_BY_CUSTOMER = AccessTable(
    "orders_by_customer",
    ORDERS,
    ["customer_id", "order_date"],
    ORDERS.columns,
    descending=["order_date"],
)
ORDERS_BY_ID = AccessTable("orders_by_id", ORDERS, ["order_id", "status"])
LINES_BY_PRODUCT = AccessTable(
    "lines_by_product",
    ORDER_ITEM,
    ["product_id"],
    ["order_id", "quantity", "unit_price"],
)
PAYMENTS_BY_STATUS = AccessTable(
    "payments_by_status", PAYMENT, ["payment_status", "order_id"]
)
SORTED_COPIES = (
    LINES_BY_PRODUCT,
    ORDERS_BY_DATE,
    ORDERS_BY_DATE_CUSTOMER,
    ORDERS_BY_CUSTOMER,
    ORDERS_BY_ID,
    PAYMENTS_BY_STATUS,
)
EMAIL_TRIGRAMS = AccessTable(
    "email_trigrams",
    CUSTOMER,
    ["trigram", "customer_id"],
    derive=lambda customers: build_postings(email_texts(customers), "customer_id"),
)
NAME_TRIGRAMS = AccessTable(
    "name_trigrams",
    PRODUCT,
    ["trigram", "product_id"],
    derive=lambda products: build_postings(name_texts(products), "product_id"),
)


def default_access_tables(category: str) -> list[AccessTable]:
    """Return the nine access tables that act as database indexes."""
    return [EMAIL_TRIGRAMS, NAME_TRIGRAMS, *SORTED_COPIES, category_products(category)]


def build_access_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    tables: Sequence[str] | None = None,
    category: str = FEATURED_CATEGORY,
) -> DataFrame:
    """Build or incrementally refresh the access tables after a load.

    Returns:
        Each table's ``row_count`` and ``leading_values``, the cardinality of its leading sort
        column, which indicates lookup selectivity.
    """
    available_tables = default_access_tables(category)
    available_names = [table.name for table in available_tables]
    requested_names = set(available_names if tables is None else tables)
    if not requested_names or not requested_names.issubset(available_names):
        raise ValueError(
            f"choose one or more of these tables: {', '.join(available_names)}"
        )
    warehouse = Warehouse(spark, store_dir)

    def build_and_summarize(table: AccessTable) -> tuple[str, DataFrame]:
        return table.name, table.open(warehouse, data_dir).agg(
            count("*").alias("row_count"),
            count_distinct(table.sort_by[0]).alias("leading_values"),
        )

    selected_tables = [
        table for table in available_tables if table.name in requested_names
    ]
    return union_with_source(
        dict(map_concurrently(spark, build_and_summarize, selected_tables))
    )
