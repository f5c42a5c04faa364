"""Explicit schemas for every table read from or written to files. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_COUNT = LongType()
_DAY = DateType()
_INSTANT = TimestampType()
_FLAG = BooleanType()


def _table_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _feed_schema(record_schema: StructType) -> StructType:
    return StructType(
        [
            StructField("message_id", _COUNT),
            *record_schema,
            StructField("sent_at", _INSTANT),
        ]
    )


def to_ddl(schema: StructType) -> str:
    """Convert a flat schema to a DDL string, to which more columns can be appended."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


RAW_CUSTOMERS = _table_schema(
    customer_id=_TEXT, name=_TEXT, email=_TEXT, region=_TEXT, signup_date=_TEXT
)
RAW_ORDERS = _table_schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    product=_TEXT,
    amount=_NUMBER,
    order_date=_TEXT,
    status=_TEXT,
)
RAW_PRODUCTS = _table_schema(
    product_id=_TEXT, product_name=_TEXT, category=_TEXT, unit_price=_NUMBER
)

INPUT_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_products": RAW_PRODUCTS,
    "customer_feed": _feed_schema(RAW_CUSTOMERS),
    "order_feed": _feed_schema(RAW_ORDERS),
    "csv_files": _table_schema(
        file_id=_COUNT, dataset=_TEXT, file_path=_TEXT, received_at=_INSTANT
    ),
    "csv_lines": _table_schema(file_id=_COUNT, line_no=_COUNT, line_text=_TEXT),
}

CLEAN_CUSTOMERS = _table_schema(
    customer_id=_TEXT,
    name=_TEXT,
    email=_TEXT,
    region=_TEXT,
    signup_date=_DAY,
    is_valid_email=_FLAG,
)
CLEAN_ORDERS = _table_schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    product=_TEXT,
    amount=_NUMBER,
    order_date=_DAY,
    status=_TEXT,
    order_year_month=_TEXT,
)
CLEAN_MESSAGES = _feed_schema(CLEAN_ORDERS)

DATE_REJECTS = _table_schema(table_name=_TEXT, record_id=_TEXT, date_text=_TEXT)
CLEANING_LOG = _table_schema(
    table_name=_TEXT, entry=_TEXT, detail=_TEXT, num_rows=_COUNT
)

# The first column of each report is its row key.
REPORTS = {
    "monthly_revenue": _table_schema(order_year_month=_TEXT, total_revenue=_NUMBER),
    "top_customers": _table_schema(
        customer_id=_TEXT, name=_TEXT, region=_TEXT, total_spend=_NUMBER, churned=_FLAG
    ),
    "category_performance": _table_schema(
        category=_TEXT,
        total_revenue=_NUMBER,
        avg_order_value=_NUMBER,
        num_orders=_COUNT,
    ),
    "regional_analysis": _table_schema(
        region=_TEXT,
        num_orders=_COUNT,
        total_revenue=_NUMBER,
        num_customers=_COUNT,
        avg_revenue_per_customer=_NUMBER,
    ),
}
