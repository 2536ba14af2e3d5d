"""Schemas for the shop's tables and the constraints enforced on load."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartwright.functions.dates import MICROS_PER_HOUR
from cartwright.functions.money import AMOUNT_TYPE

# The allowed order statuses, one per lifecycle stage.
ORDER_STATUSES = ("CREATED", "PAID", "SHIPPED", "COMPLETED", "CANCELLED")
# The status of a successful payment, and the window after an order in which one is expected.
APPROVED = "APPROVED"
PAYMENT_WINDOW_MICROS = 3 * MICROS_PER_HOUR

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DAY = DateType()
_INSTANT = TimestampType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Attributes:
        name: The table name in a warehouse.
        export_name: The table name in a folder of Parquet exports.
        types: The data type of each column, in schema order.
        key: The primary key columns.
        optional: The nullable columns.
        stamped: The columns that default to the load timestamp when omitted from an insert.
        minimums: The minimum allowed value, by column.
        labels: The allowed values, by column.
        parents: The parent table of each foreign key, referenced on the column of the same name.
    """

    name: str
    export_name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    stamped: tuple[str, ...] = ()
    minimums: Mapping[str, int] = field(default_factory=dict)
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


CUSTOMER = Table(
    "customer",
    "shop_customer",
    dict(customer_id=_ID, name=_TEXT, email=_TEXT, city=_TEXT, created_at=_INSTANT),
    key=("customer_id",),
    stamped=("created_at",),
)
PRODUCT = Table(
    "product",
    "shop_product",
    dict(product_id=_ID, name=_TEXT, category=_TEXT, price=AMOUNT_TYPE),
    key=("product_id",),
    minimums={"price": 0},
)
ORDERS = Table(
    "orders",
    "shop_order",
    dict(
        order_id=_ID,
        customer_id=_ID,
        order_date=_INSTANT,
        status=_TEXT,
        total_amount=AMOUNT_TYPE,
    ),
    key=("order_id",),
    minimums={"total_amount": 0},
    labels={"status": ORDER_STATUSES},
    parents={"customer_id": CUSTOMER},
)
ORDER_ITEM = Table(
    "order_item",
    "shop_order_item",
    dict(
        order_item_id=_ID,
        order_id=_ID,
        product_id=_ID,
        quantity=_INT,
        unit_price=AMOUNT_TYPE,
    ),
    key=("order_item_id",),
    minimums={"quantity": 1, "unit_price": 0},
    parents={"order_id": ORDERS, "product_id": PRODUCT},
)
PAYMENT = Table(
    "payment",
    "shop_payment",
    dict(
        payment_id=_ID,
        order_id=_ID,
        payment_date=_INSTANT,
        payment_method=_TEXT,
        payment_status=_TEXT,
    ),
    key=("payment_id",),
    parents={"order_id": ORDERS},
)
# The constrained tables in dependency order, parents first.
STORE = (CUSTOMER, PRODUCT, ORDERS, ORDER_ITEM, PAYMENT)

DATED_ORDER = Table(
    "dated_order",
    "dated_order",
    dict(
        order_id=_ID,
        customer_id=_ID,
        order_date=_DAY,
        status=_TEXT,
        total_amount=AMOUNT_TYPE,
    ),
    key=("order_id", "order_date"),
    optional=("customer_id", "status", "total_amount"),
)
DATED_ORDER_ITEM = Table(
    "dated_order_item",
    "dated_order_item",
    dict(
        order_id=_ID,
        product_id=_ID,
        quantity=_INT,
        unit_price=DecimalType(10, 2),
        order_date=_DAY,
    ),
    optional=("order_id", "product_id", "quantity", "unit_price", "order_date"),
)
# The loosely constrained tables that are partitioned by month.
DATED = (DATED_ORDER, DATED_ORDER_ITEM)


def _staged(name: str, target: Table) -> Table:
    """Define a staging table for unvalidated ``target`` rows, with ingestion metadata first."""
    types = dict(row_id=_ID, batch_no=_INT, received_at=_INSTANT, **target.types)
    return Table(name, name, types, key=("row_id",))


STAGED_ORDER = _staged("staged_order", ORDERS)
STAGED_ORDER_ITEM = _staged("staged_order_item", ORDER_ITEM)
STAGED_PAYMENT = _staged("staged_payment", PAYMENT)
# Maps each staging table to its target table, parents first.
FEEDS = {STAGED_ORDER: ORDERS, STAGED_ORDER_ITEM: ORDER_ITEM, STAGED_PAYMENT: PAYMENT}
# The columns that sort staged rows in arrival order.
ARRIVAL = ("received_at", "row_id")

IMPORT_LINE = Table(
    "import_line",
    "import_line",
    dict(line_id=_ID, target_table=_TEXT, file_name=_TEXT, raw_text=_TEXT),
    key=("line_id",),
    optional=("raw_text",),
)
SEARCH_REQUEST = Table(
    "search_request",
    "search_request",
    dict(request_id=_ID, requested_at=_INSTANT, search_field=_TEXT, needle=_TEXT),
    optional=("search_field", "needle"),
)

ALL_TABLES = (*STORE, *DATED, *FEEDS, IMPORT_LINE, SEARCH_REQUEST)
