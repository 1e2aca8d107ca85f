"""Helpers for building small test tables and comparing results."""

import itertools
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deedbook.schema import FEED_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA

# All names and figures in the tests are synthetic.
_DEFAULT_RECORD = {
    "property_id": "P1",
    "micro_market": "North",
    "project_name": "Grove",
    "developer_name": "Acme",
    "unit_size_sqft": 2000.0,
    "configuration": "3BHK",
    "ticket_price_cr": "6",
    "transaction_type": "Primary",
    "buyer_type": "HNI",
    "purchase_quarter": "2024-03-31",
    "connectivity_score": 5.0,
    "amenity_score": 7.0,
    "possession_status": "Launch",
    "sales_channel": "Broker",
    "nri_buyer": "No",
    "locality_infra_score": 5.0,
    "avg_traffic_time_min": 30,
    "buyer_comments": "ok",
}
_DEFAULT_SALE = _DEFAULT_RECORD | {
    "project_id": "P1",
    "builder": "Acme",
    "ticket_price_cr": 6,
    "booking_status": "Primary",
    "buyer_type": "Hni",
    "purchase_quarter": date(2024, 3, 31),
    "price_per_sqft_l": 0.3,
    "year": 2024,
    "quarter_number": 1,
    "quarter_label": "Q1-2024",
    "booking_flag": 1,
    "nri_buyer_flag": 0,
    "amenity_tier": "Standard",
    "price_segment": "Premium (5-10Cr)",
}


def record(**overrides):
    """Return a default raw record with ``overrides`` applied."""
    return _DEFAULT_RECORD | overrides


def event(event_id, recorded_at, received_at=None, **overrides):
    time_columns = {
        "recorded_at": recorded_at,
        "received_at": received_at or recorded_at,
    }
    return record(event_id=event_id, **time_columns, **overrides)


def sale(**overrides):
    """Return a default ledger row with ``overrides`` applied; decimal columns accept any numeric type."""
    row = _DEFAULT_SALE | overrides
    decimal_columns = ("ticket_price_cr", "amenity_score", "price_per_sqft_l")
    return row | {
        name: Decimal(f"{row[name]:.4f}")
        for name in decimal_columns
        if row[name] is not None
    }


def make_quarter_columns(year, quarter):
    """Return the calendar column values for a sale in the given quarter."""
    purchase_date = date(year, 3 * quarter, 28)
    return {
        "purchase_quarter": purchase_date,
        "year": year,
        "quarter_number": quarter,
        "quarter_label": f"Q{quarter}-{year}",
    }


def utc(month, day, hour=0, minute=0, second=0):
    return datetime(2025, month, day, hour, minute, second, tzinfo=timezone.utc)


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def raw(spark, *rows):
    return create_dataframe(spark, RAW_SCHEMA, rows)


def ledger(spark, *rows):
    return create_dataframe(spark, LEDGER_SCHEMA, rows)


def feed(spark, *rows):
    return create_dataframe(spark, FEED_SCHEMA, rows)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def read_parquet(path):
    return pq.read_table(path).to_pylist()


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to ``values`` and return the results as a list."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return [row[0] for row in df.select(function(df["value"])).collect()]


def run_sql(data_dir, statement):
    """Run ``statement`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result):
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual_df, expected):
    """Assert that the DataFrame matches the Arrow table's columns, types and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected)
    actual, expected = (
        Counter(tuple(map(_normalize_nan, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra_rows, missing_rows = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner, method, at_call=1, afterwards=False):
    """Raise ``SimulatedJobFailure`` before call ``at_call`` of ``owner.method``, or after it if ``afterwards``."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedJobFailure

    with mock.patch.object(owner, method, inject_failure):
        yield


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table):
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row):
    exact_values = [
        str(value) for value in row if not isinstance(value, (float, datetime))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
