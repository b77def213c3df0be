"""Schemas for the input tables and the two exported tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are timezone-naive shop-local time, so results don't depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
_ALL_TEXT = dict.fromkeys(RAW_COLUMNS, TEXT)

RAW_TRANSACTIONS = struct(**_ALL_TEXT)

TRANSACTION_FEED = struct(record_id=BIGINT, sent_at=TIMESTAMP, **_ALL_TEXT)

INVOICE_REVISIONS = struct(
    revision_id=BIGINT,
    revised_at=TIMESTAMP,
    revision_kind=TEXT,
    invoice_no=TEXT,
    invoice_date=TEXT,
    customer_id=TEXT,
    country=TEXT,
    new_lines=ArrayType(
        struct(stock_code=TEXT, description=TEXT, quantity=TEXT, unit_price=TEXT)
    ),
)

LANDING_FILES = struct(
    file_id=BIGINT, file_name=TEXT, landed_at=TIMESTAMP, csv_text=TEXT
)

SEGMENT_RULES = struct(
    rule_id=BIGINT,
    rule_set=TEXT,
    rule_rank=INT,
    r_min=INT,
    r_max=INT,
    f_min=INT,
    f_max=INT,
    m_min=INT,
    m_max=INT,
    segment_label=TEXT,
)

REPORT_FILTERS = struct(
    filter_id=BIGINT,
    countries=ArrayType(TEXT),
    stock_codes=ArrayType(TEXT),
    segments=ArrayType(TEXT),
    date_from=DATE,
    date_to=DATE,
)

CAMPAIGN_CONTACTS = struct(
    contact_id=BIGINT,
    customer_id=BIGINT,
    campaign=TEXT,
    contacted_at=TIMESTAMP,
    in_control=BOOLEAN,
)

CLEAN_TRANSACTIONS = struct(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=INT,
    invoice_date=TIMESTAMP,
    unit_price=DOUBLE,
    customer_id=INT,
    country=TEXT,
    total_price=DOUBLE,
)

CUSTOMER_MASTER = struct(
    customer_id=INT,
    recency=BIGINT,
    frequency=BIGINT,
    monetary=DOUBLE,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_segment_code=TEXT,
    segment=TEXT,
    aov=DOUBLE,
    monthly_purchase_rate=DOUBLE,
    predicted_clv=DOUBLE,
    tenure_days=BIGINT,
    churn_status=TEXT,
)
