"""Declared schemas of the input tables. None has key or NOT NULL constraints."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class MissingColumnsError(ValueError):
    """Raised when data is missing columns declared in its schema."""


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by `columns`, with all fields nullable."""
    column_types = {field.name: field.dataType for field in base_fields} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    ).toNullable()


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `MissingColumnsError` if an expected column is missing. Spark would otherwise fill it with nulls."""
    if missing := [name for name in expected.names if name not in actual.names]:
        raise MissingColumnsError(f"no column {', '.join(missing)} in {source}")


def get_varchar_lengths(schema: StructType) -> dict[str, int]:
    """Return the maximum length, in characters, of each VARCHAR column."""
    return {
        field.name: field.dataType.length
        for field in schema
        if isinstance(field.dataType, VarcharType)
    }


def replace_varchar_with_string(schema: StructType) -> StructType:
    """Return the schema with VARCHAR replaced by STRING, matching the type stored in data files."""
    return build_schema(*schema, **dict.fromkeys(get_varchar_lengths(schema), TEXT))


# Column names, types and lengths of the shop's five base tables.
BASE_TABLE_SCHEMAS = {
    "raw_customers": build_schema(
        customer_id=VarcharType(50),
        name=VarcharType(100),
        email=VarcharType(100),
        signup_date=DATE,
        country=VarcharType(50),
        segment=VarcharType(20),
    ),
    "raw_events": build_schema(
        event_id=VarcharType(50),
        customer_id=VarcharType(50),
        event_type=VarcharType(20),
        event_date=DATE,
        revenue=DecimalType(10, 2),
        source=VarcharType(50),
        device=VarcharType(20),
        location=VarcharType(100),
    ),
    "raw_products": build_schema(
        product_id=VarcharType(50),
        name=VarcharType(100),
        category=VarcharType(50),
        price=DecimalType(10, 2),
        inventory=IntegerType(),
        supplier_id=VarcharType(50),
    ),
    "raw_orders": build_schema(
        order_id=VarcharType(50),
        customer_id=VarcharType(50),
        order_date=DATE,
        status=VarcharType(20),
        total_amount=DecimalType(10, 2),
        payment_method=VarcharType(20),
        shipping_address=VarcharType(200),
    ),
    "raw_order_items": build_schema(
        order_id=VarcharType(50),
        product_id=VarcharType(50),
        quantity=IntegerType(),
        unit_price=DecimalType(10, 2),
        discount=DecimalType(5, 2),
    ),
}

ORDERS_SCHEMA = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_ts=TIMESTAMP,
    order_status=TEXT,
    order_amount=DecimalType(18, 2),
    currency_code=TEXT,
    country_code=TEXT,
)
ORDER_VERSIONS_SCHEMA = build_schema(*ORDERS_SCHEMA, updated_at=TIMESTAMP)
CLICKSTREAM_SCHEMA = build_schema(
    event_id=TEXT, user_id=TEXT, event_ts=TIMESTAMP, event_type=TEXT, event_payload=TEXT
)
CUSTOMER_CHANGES_SCHEMA = build_schema(
    change_id=LongType(),
    customer_id=TEXT,
    change_type=TEXT,
    changed_at=TIMESTAMP,
    name=TEXT,
    country=TEXT,
    segment=TEXT,
)

INPUT_SCHEMAS = BASE_TABLE_SCHEMAS | {
    "bi_orders": ORDERS_SCHEMA,
    "bi_fx_rates": build_schema(
        currency_code=TEXT, rate_date=DATE, rate_to_usd=DecimalType(12, 6)
    ),
    "bi_raw_events": CLICKSTREAM_SCHEMA,
    "src_orders": ORDER_VERSIONS_SCHEMA,
    "migrated_orders": build_schema(
        **dict.fromkeys([*BASE_TABLE_SCHEMAS["raw_orders"].names, "is_gift"], TEXT)
    ),
    "customer_changes": CUSTOMER_CHANGES_SCHEMA,
    "customer_referrals": build_schema(customer_id=TEXT, referrer_id=TEXT),
}
