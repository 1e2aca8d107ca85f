"""Schemas for the sales export, the warehouse table and related tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_RAW_TYPES = {
    "property_id": StringType(),
    "micro_market": StringType(),
    "project_name": StringType(),
    "developer_name": StringType(),
    "unit_size_sqft": DoubleType(),
    "configuration": StringType(),
    "ticket_price_cr": StringType(),
    "transaction_type": StringType(),
    "buyer_type": StringType(),
    "purchase_quarter": StringType(),
    "connectivity_score": DoubleType(),
    "amenity_score": DoubleType(),
    "possession_status": StringType(),
    "sales_channel": StringType(),
    "nri_buyer": StringType(),
    "locality_infra_score": DoubleType(),
    "avg_traffic_time_min": IntegerType(),
    "buyer_comments": StringType(),
}

# Export columns that are renamed in the warehouse.
WAREHOUSE_COLUMN_MAPPING = {
    "property_id": "project_id",
    "developer_name": "builder",
    "transaction_type": "booking_status",
}

# Export columns that arrive as free text and are parsed before storage.
_PARSED_TYPES = {"ticket_price_cr": DoubleType(), "purchase_quarter": DateType()}

_DERIVED_TYPES = {
    "price_per_sqft_l": DoubleType(),
    "year": IntegerType(),
    "quarter_number": IntegerType(),
    "quarter_label": StringType(),
    "booking_flag": IntegerType(),
    "nri_buyer_flag": IntegerType(),
    "amenity_tier": StringType(),
    "price_segment": StringType(),
}

_SALES_TYPES = (
    {
        WAREHOUSE_COLUMN_MAPPING.get(name, name): dtype
        for name, dtype in _RAW_TYPES.items()
    }
    | _PARSED_TYPES
    | _DERIVED_TYPES
)

# The ledger is the database representation of the warehouse table, with amounts stored as decimals.
_LEDGER_TYPES = _SALES_TYPES | {
    "ticket_price_cr": DecimalType(10, 4),
    "amenity_score": DecimalType(6, 4),
    "price_per_sqft_l": DecimalType(10, 4),
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


RAW_SCHEMA = _build_schema(**_RAW_TYPES)
SALES_SCHEMA = _build_schema(**_SALES_TYPES)
LEDGER_SCHEMA = _build_schema(**_LEDGER_TYPES)
FEED_SCHEMA = _build_schema(
    event_id=LongType(),
    recorded_at=TimestampType(),
    received_at=TimestampType(),
    **_RAW_TYPES
)
DELIVERY_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    delivered_at=TimestampType(),
    csv_text=StringType(),
)
VIEW_SCHEMA = _build_schema(
    view_id=LongType(),
    view_name=StringType(),
    builders=ArrayType(StringType()),
    markets=ArrayType(StringType()),
    quarters=ArrayType(StringType()),
    configurations=ArrayType(StringType()),
)


def get_columns_of_type(schema: StructType, dtype: DataType) -> list[str]:
    """Return the names of the columns in ``schema`` with type ``dtype``."""
    return [field.name for field in schema if field.dataType == dtype]
