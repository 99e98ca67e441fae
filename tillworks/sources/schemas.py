"""Schemas, unique keys and foreign keys of the shop's tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(12, 2)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a file or has the wrong type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_REVIEW_SCHEMA = _build_schema(
    review_id=BIGINT,
    customer_id=BIGINT,
    product_id=BIGINT,
    rating=INT,
    review_text=STRING,
    review_ts=TIMESTAMP_NTZ,
)

SCHEMAS = {
    # Stored tables.
    "lookup_codes": _build_schema(code_id=BIGINT, code_kind=STRING, code_name=STRING),
    "customers": _build_schema(
        customer_id=BIGINT,
        full_name=STRING,
        email=STRING,
        phone=STRING,
        date_of_birth=DATE,
        country=STRING,
        registered_on=DATE,
        is_active=BooleanType(),
        deactivated_on=DATE,
    ),
    "suppliers": _build_schema(
        supplier_id=BIGINT, supplier_name=STRING, contact_email=STRING, country=STRING
    ),
    "products": _build_schema(
        product_id=BIGINT,
        product_name=STRING,
        category_id=BIGINT,
        supplier_id=BIGINT,
        price=MONEY,
        description=STRING,
    ),
    "inventory": _build_schema(product_id=BIGINT, stock_qty=BIGINT),
    "customer_orders": _build_schema(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_ts=TIMESTAMP_NTZ,
        status_id=BIGINT,
        payment_method_id=BIGINT,
    ),
    "order_items": _build_schema(
        order_id=BIGINT, line_no=INT, product_id=BIGINT, quantity=INT, unit_price=MONEY
    ),
    "reviews": _REVIEW_SCHEMA,
    # Feeds. Delivery is at-least-once: rows with the same first column are exact duplicates.
    "status_changes": _build_schema(
        change_id=BIGINT,
        order_id=BIGINT,
        new_status_id=BIGINT,
        change_ts=TIMESTAMP_NTZ,
        received_ts=TIMESTAMP_NTZ,
    ),
    "review_submissions": _REVIEW_SCHEMA,
    "service_requests": _build_schema(
        request_id=BIGINT,
        request_type=STRING,
        requested_ts=TIMESTAMP_NTZ,
        customer_id=BIGINT,
        order_id=BIGINT,
        supplier_id=BIGINT,
        search_term=STRING,
        patch=_build_schema(supplier_name=STRING, contact_email=STRING, country=STRING),
    ),
    # Legacy system exports.
    "legacy_customers": _build_schema(
        record_id=BIGINT,
        source_system=STRING,
        customer_id=BIGINT,
        full_name=STRING,
        email=STRING,
        phone=STRING,
        date_of_birth=DATE,
        plain_password=STRING,
        salt=STRING,
        updated_ts=TIMESTAMP_NTZ,
    ),
    "legacy_order_lines": _build_schema(
        order_id=BIGINT,
        line_no=INT,
        order_time=STRING,
        status_name=STRING,
        method_name=STRING,
        customer_id=BIGINT,
        customer_name=STRING,
        customer_email=STRING,
        product_id=BIGINT,
        product_name=STRING,
        category_name=STRING,
        supplier_id=BIGINT,
        supplier_name=STRING,
        quantity_text=STRING,
        price_text=STRING,
    ),
    # Authentication and moderation.
    "account_credentials": _build_schema(
        customer_id=BIGINT, password_hash=STRING, salt=STRING, iterations=INT
    ),
    "login_attempts": _build_schema(
        attempt_id=BIGINT,
        customer_id=BIGINT,
        attempted_ts=TIMESTAMP_NTZ,
        plain_password=STRING,
    ),
    "review_verdicts": _build_schema(
        review_id=BIGINT, is_fake=BooleanType(), decided_ts=TIMESTAMP_NTZ
    ),
}

FEED_TABLES = ("status_changes", "review_submissions", "service_requests")
LEGACY_EXPORT_TABLES = ("legacy_customers", "legacy_order_lines")
AUTH_AND_MODERATION_TABLES = (
    "account_credentials",
    "login_attempts",
    "review_verdicts",
)
# External systems append files to these tables' directories.
APPEND_ONLY_TABLES = (*FEED_TABLES, *LEGACY_EXPORT_TABLES, "login_attempts")

UNIQUE_KEYS = {
    "lookup_codes": ("code_id",),
    "customers": ("customer_id",),
    "suppliers": ("supplier_id",),
    "products": ("product_id",),
    "inventory": ("product_id",),
    "customer_orders": ("order_id",),
    "order_items": ("order_id", "line_no"),
    "reviews": ("review_id",),
}


class ForeignKey(NamedTuple):
    """A column whose values must be keys of the ``parent`` table."""

    column: str
    parent: str


FOREIGN_KEYS = {
    "products": (
        ForeignKey("category_id", "lookup_codes"),
        ForeignKey("supplier_id", "suppliers"),
    ),
    "inventory": (ForeignKey("product_id", "products"),),
    "customer_orders": (
        ForeignKey("customer_id", "customers"),
        ForeignKey("status_id", "lookup_codes"),
        ForeignKey("payment_method_id", "lookup_codes"),
    ),
    "order_items": (
        ForeignKey("order_id", "customer_orders"),
        ForeignKey("product_id", "products"),
    ),
    "review_submissions": (
        ForeignKey("customer_id", "customers"),
        ForeignKey("product_id", "products"),
    ),
    "status_changes": (
        ForeignKey("order_id", "customer_orders"),
        ForeignKey("new_status_id", "lookup_codes"),
    ),
}

REQUIRED_COLUMNS = {
    "customers": ("full_name", "email", "date_of_birth"),
    "suppliers": ("supplier_name",),
    "products": ("product_name", "category_id", "supplier_id", "price"),
    "inventory": ("stock_qty",),
    "customer_orders": ("customer_id", "payment_method_id"),
    "order_items": ("unit_price",),
}


def get_id_column(table: str) -> str:
    """Return the name of a table's first column, which foreign keys reference."""
    return SCHEMAS[table].names[0]


def validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` unless ``actual`` has every expected column with the expected type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
