"""Table specs of the nine raw marketplace tables.

A spec is plain data: the columns in file order with their declared
types and nullability, the primary key, and the foreign keys. The loaders,
the quality checks and the profiles are all driven by these definitions, so
adding a column means editing one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared type names. "char2" is a two-character code stored as a string,
# blank-padded on the right; "money" is decimal(10,2).
STRING = "string"
CHAR2 = "char2"
INT = "int"
SMALLINT = "smallint"
DOUBLE = "double"
MONEY = "money"
TIMESTAMP = "timestamp_ntz"
DATE = "date"

SPARK_TYPES = {
    STRING: T.StringType(),
    CHAR2: T.StringType(),
    INT: T.IntegerType(),
    SMALLINT: T.ShortType(),
    DOUBLE: T.DoubleType(),
    MONEY: T.DecimalType(10, 2),
    TIMESTAMP: T.TimestampNTZType(),
    DATE: T.DateType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    nullable: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSchema:
    """One raw table: its name, the source file it loads from and its rules."""

    name: str
    source: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    generated_id: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def spark_schema(self, with_generated: bool = True) -> T.StructType:
        fields = []
        if with_generated and self.generated_id:
            fields.append(T.StructField(self.generated_id, T.LongType(), False))
        fields += [T.StructField(c.name, SPARK_TYPES[c.kind], c.nullable) for c in self.columns]
        return T.StructType(fields)


C = Column

CUSTOMERS = TableSchema(
    "customers",
    "shop_customers",
    (
        C("customer_id", STRING),
        C("customer_unique_id", STRING),
        C("customer_zip_code_prefix", INT),
        C("customer_city", STRING),
        C("customer_state", CHAR2),
    ),
    key=("customer_id",),
)

GEOLOCATION = TableSchema(
    "geolocation",
    "geo_points",
    (
        C("geolocation_zip_code_prefix", INT),
        C("geolocation_lat", DOUBLE),
        C("geolocation_lng", DOUBLE),
        C("geolocation_city", STRING),
        C("geolocation_state", CHAR2),
    ),
    generated_id="geolocation_id",
)

CATEGORIES = TableSchema(
    "categories",
    "shop_categories",
    (
        C("product_category_name", STRING),
        C("product_category_name_english", STRING, True),
    ),
    key=("product_category_name",),
)

SELLERS = TableSchema(
    "sellers",
    "shop_sellers",
    (
        C("seller_id", STRING),
        C("seller_zip_code_prefix", INT),
        C("seller_city", STRING),
        C("seller_state", CHAR2),
    ),
    key=("seller_id",),
)

PRODUCTS = TableSchema(
    "products",
    "shop_products",
    (
        C("product_id", STRING),
        C("product_category_name", STRING, True),
        C("product_name_lenght", INT, True),
        C("product_description_lenght", INT, True),
        C("product_photos_qty", INT, True),
        C("product_weight_g", DOUBLE, True),
        C("product_length_cm", DOUBLE, True),
        C("product_height_cm", DOUBLE, True),
        C("product_width_cm", DOUBLE, True),
    ),
    key=("product_id",),
    foreign_keys=(ForeignKey("product_category_name", "categories", "product_category_name"),),
)

ORDERS = TableSchema(
    "orders",
    "shop_orders",
    (
        C("order_id", STRING),
        C("customer_id", STRING),
        C("order_status", STRING),
        C("order_purchase_timestamp", TIMESTAMP),
        C("order_approved_at", TIMESTAMP, True),
        C("order_delivered_carrier_date", TIMESTAMP, True),
        C("order_delivered_customer_date", TIMESTAMP, True),
        C("order_estimated_delivery_date", DATE),
    ),
    key=("order_id",),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

ITEMS = TableSchema(
    "items",
    "order_lines",
    (
        C("order_id", STRING),
        C("order_item_id", SMALLINT),
        C("product_id", STRING),
        C("seller_id", STRING),
        C("shipping_limit_date", TIMESTAMP),
        C("price", MONEY),
        C("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    foreign_keys=(
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("seller_id", "sellers", "seller_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

PAYMENTS = TableSchema(
    "payments",
    "order_payments",
    (
        C("order_id", STRING),
        C("payment_sequential", SMALLINT),
        C("payment_type", STRING),
        C("payment_installments", SMALLINT),
        C("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
)

REVIEWS = TableSchema(
    "reviews",
    "order_reviews",
    (
        C("review_id", STRING),
        C("order_id", STRING),
        C("review_score", SMALLINT),
        C("review_comment_title", STRING, True),
        C("review_comment_message", STRING, True),
        C("review_creation_date", DATE),
        C("review_answer_timestamp", TIMESTAMP),
    ),
    key=("order_id", "review_id"),
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
)

# Load order: parents before children.
RAW_TABLES: tuple[TableSchema, ...] = (
    CUSTOMERS,
    GEOLOCATION,
    CATEGORIES,
    SELLERS,
    PRODUCTS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)

BY_NAME = {t.name: t for t in RAW_TABLES}
BY_SOURCE = {t.source: t for t in RAW_TABLES}


def spec(name: str) -> TableSchema:
    """Look a spec up by raw table name or by source file name."""
    if name in BY_NAME:
        return BY_NAME[name]
    return BY_SOURCE[name]


def all_foreign_keys() -> list[tuple[TableSchema, ForeignKey]]:
    """The seven declared foreign keys, in load order of the child."""
    return [(t, fk) for t in RAW_TABLES for fk in t.foreign_keys]
