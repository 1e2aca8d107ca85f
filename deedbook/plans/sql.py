"""DuckDB reference queries for the expected output of each load, used by tests to verify the Spark jobs."""

from deedbook.cleaning.sql import build_cleaned_query, label, build_standardized_query
from deedbook.reports import sql as reports
from deedbook.reports.sql import (
    BOOKINGS,
    conversion,
    count_where,
    mean,
    revenue,
    union_all,
)
from deedbook.schema import SALES_SCHEMA

LATEST_EVENTS = """(
    SELECT * FROM property_feed
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY recorded_at DESC NULLS LAST, event_id DESC) = 1
)"""

_LEDGER_AS_DOUBLES = """
SELECT * REPLACE (
    ticket_price_cr::DOUBLE AS ticket_price_cr,
    amenity_score::DOUBLE AS amenity_score,
    price_per_sqft_l::DOUBLE AS price_per_sqft_l
) FROM property_ledger"""
_UNCORRECTED = f"({_LEDGER_AS_DOUBLES} WHERE project_id NOT IN (SELECT property_id FROM property_feed))"

FULL_REFRESH = build_cleaned_query("property_raw")

APPEND_LOAD = f"{_LEDGER_AS_DOUBLES} UNION ALL SELECT * FROM ({FULL_REFRESH})"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({column}, '') AS {column}"
    for column in (
        "project_id",
        "micro_market",
        "project_name",
        "builder",
        "configuration",
        "booking_status",
        "buyer_type",
        "possession_status",
        "sales_channel",
        "nri_buyer",
        "buyer_comments",
    )
)
CSV_BACKUP = f"""
SELECT * REPLACE (purchase_quarter::VARCHAR AS purchase_quarter, {_EMPTY_AS_NULL}) FROM ({FULL_REFRESH})
"""

RUN_SUMMARY = f"""
WITH sales AS MATERIALIZED ({FULL_REFRESH})
SELECT count(*) AS row_count, 26 AS column_count,
    26 * count(*) - (
        SELECT list_sum(list_value(*COLUMNS(*)))::BIGINT FROM (SELECT count(COLUMNS(*)) FROM sales)
    ) AS null_cells,
    count(DISTINCT builder) AS builders, count(DISTINCT micro_market) AS markets,
    count(DISTINCT configuration) AS configurations, count(DISTINCT booking_status) AS booking_statuses,
    count(DISTINCT quarter_label) AS quarter_labels, min(year) AS first_year, max(year) AS last_year
FROM sales
"""

UPSERT_CORRECTIONS = f"""
SELECT *, 'kept' AS origin FROM {_UNCORRECTED}
UNION ALL
SELECT *, if(project_id IN (SELECT project_id FROM property_ledger), 'updated', 'inserted')
FROM ({build_cleaned_query(LATEST_EVENTS)})
"""

_COLUMN_CHANGES = union_all(
    f"""
    SELECT '{column}' AS column_name, {count_where(f"stored.{column} <> corrected.{column}")} AS changed_values,
        count(corrected.{column}) FILTER (stored.{column} IS NULL) AS filled_values,
        count(stored.{column}) FILTER (corrected.{column} IS NULL) AS wiped_values, count(*) AS replaced_rows
    FROM stored JOIN corrected USING (project_id)"""
    for column in SALES_SCHEMA.names[1:]
)
CORRECTION_PREVIEW = f"""
WITH stored AS ({_LEDGER_AS_DOUBLES}), corrected AS MATERIALIZED ({build_cleaned_query(LATEST_EVENTS)})
{_COLUMN_CHANGES}
"""

RELOAD_QUARTER = f"""
SELECT quarter_label, {count_where("was_there")} AS units_before, {count_where("is_there")} AS units_after,
    sum(ticket_price_cr) FILTER (was_there) AS revenue_before_cr,
    sum(ticket_price_cr) FILTER (is_there) AS revenue_after_cr
FROM (
    SELECT *, true AS was_there, quarter_label != 'Q1-2025' AS is_there FROM ({_LEDGER_AS_DOUBLES})
    UNION ALL
    SELECT *, false, true FROM ({FULL_REFRESH}) WHERE quarter_label = 'Q1-2025'
) GROUP BY quarter_label
"""

CONSTRAINED_LOAD = """
SELECT project_id, micro_market, builder, configuration, ticket_price_cr, copies,
    CASE WHEN count(*) OVER (PARTITION BY project_id) > 1 THEN 'duplicate_key'
         WHEN micro_market IS NULL OR builder IS NULL THEN 'missing_required'
         WHEN greatest(length(project_id), length(configuration), length(quarter_label)) > 20
            OR length(booking_status) > 50
            OR greatest(length(micro_market), length(builder)) > 100 THEN 'too_long'
         ELSE 'loaded' END AS outcome
FROM (SELECT *, count(*) AS copies FROM property_ledger GROUP BY ALL)
"""

CLUSTERED_LAYOUT = union_all(
    f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS column_value, count(*) AS units,
        sum(ticket_price_cr)::DOUBLE AS revenue_cr
    FROM property_ledger GROUP BY {column}"""
    for column in (
        "builder",
        "micro_market",
        "quarter_label",
        "booking_flag",
        "configuration",
        "sales_channel",
    )
)

INCREMENTAL_BUILDER_SUMMARY = f"""
SELECT builder, quarter_label, count(*) AS units, sum(ticket_price_cr) AS revenue_cr
FROM (
    SELECT builder, quarter_label, ticket_price_cr FROM {_UNCORRECTED}
    UNION ALL
    SELECT developer_name, {label("purchase_quarter")}, ticket_price_cr FROM ({build_standardized_query(LATEST_EVENTS)})
) GROUP BY ALL
"""

DATABASE_LOAD = f"""
SELECT micro_market, builder, count(*) AS units, sum(ticket_price_cr)::DOUBLE AS revenue_cr,
    max(purchase_quarter) AS last_purchase, {count_where("ticket_price_cr IS NULL")} AS null_prices,
    sum(length(buyer_comments))::BIGINT AS comment_chars
FROM property_ledger GROUP BY ALL
"""

_JDBC_DATE = "if(purchase_quarter BETWEEN '1582-10-05' AND '1582-10-14', DATE '1582-10-15', purchase_quarter)"
DATABASE_APPEND = f"""
SELECT micro_market, builder, {count_where("was_there")} AS units_before, count(*) - units_before AS units_added,
    count(*) AS units, sum(ticket_price_cr) AS revenue_cr, max({_JDBC_DATE}) AS last_purchase,
    {count_where("ticket_price_cr IS NULL")} AS null_prices, sum(length(buyer_comments))::BIGINT AS comment_chars
FROM (SELECT *, true AS was_there FROM ({_LEDGER_AS_DOUBLES}) UNION ALL SELECT *, false FROM ({FULL_REFRESH}))
GROUP BY micro_market, builder
"""

SALE_HISTORY = f"""
WITH versions AS MATERIALIZED (
    SELECT project_id, 0 AS version, NULL::BIGINT AS event_id, NULL AS valid_from,
        ticket_price_cr::DOUBLE AS price_cr, booking_flag
    FROM property_ledger
    UNION ALL
    SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY recorded_at NULLS FIRST, event_id)::INT,
        event_id, recorded_at, ticket_price_cr, (transaction_type = 'Primary')::INT
    FROM ({build_standardized_query("(SELECT DISTINCT * FROM property_feed)")}))
SELECT own.project_id, own.version, own.event_id, own.valid_from, later.valid_from AS valid_to,
    later.version IS NULL AS is_current, own.price_cr, own.booking_flag
FROM versions own LEFT JOIN versions later ON later.project_id = own.project_id AND later.version = own.version + 1
"""

REPORT_PACK = union_all(
    f"""
    SELECT '{report}' AS report, count(*) AS report_rows,
        {f"coalesce(sum({units_column}), 0)" if units_column else "NULL"}::BIGINT AS units
    FROM ({getattr(reports, report.upper())})"""
    for report, units_column in {
        "total_records": "total_records",
        "records_by_status": "records",
        "builder_average_price": "total_units",
        "quarterly_market_bookings": "booking_count",
        "builder_performance": "units_sold",
        "amenity_conversion": "total_units",
        "market_conversion": "total_inquiries",
        "configuration_demand": "total_units",
        "channel_efficiency": "total_leads",
        "builder_quarter_revenue": None,
        "possession_buyer_status": "units",
        "project_concentration": "unit_count",
        "top_builders": "total_units",
        "market_price_per_sqft": None,
        "nri_breakdown": "units",
    }.items()
)

_DATASETS = (
    ("kpis", "NULL", "NULL"),
    ("qtrends", "quarter_label", "NULL"),
    ("builders", "builder", "NULL"),
    ("markets", "micro_market", "NULL"),
    ("config", "configuration", "NULL"),
    ("channels", "sales_channel", "booking_status"),
    ("amenity", "amenity_tier", "NULL"),
    ("possession", "possession_status", "buyer_type"),
    ("buyers", "buyer_type", "NULL"),
)
_DETAIL_DATASETS = (
    ("market_quarters", "micro_market", "quarter_label"),
    ("builder_quarters", "builder", "quarter_label"),
    ("channel_nri", "sales_channel", "nri_buyer_flag"),
    ("possession_booking", "possession_status", "booking_status"),
)


def _dataset_metrics(dataset: str, key1: str, key2: str) -> str:
    return f"""
    '{dataset}' AS dataset, {key1}::VARCHAR AS key1, {key2}::VARCHAR AS key2, count(project_id) AS units,
    {revenue(0)} AS revenue_cr, {mean("ticket_price_cr", 2)} AS avg_price_cr, {BOOKINGS} AS primary_count,
    if(units = 0, NULL, {conversion(2 if dataset == "amenity" else 1)}) AS conversion_pct,
    {mean("amenity_score", 2)} AS avg_amenity"""


DASHBOARD_EXTRACT = union_all(
    f"SELECT {_dataset_metrics(name, *keys)} FROM property_ledger {'' if name == 'kpis' else 'GROUP BY key1, key2'}"
    for name, *keys in _DATASETS
)

SLICED_DASHBOARD = union_all(f"""
    SELECT view_id, {_dataset_metrics(name, *keys)}
    FROM slicer_views {"LEFT" if name == "kpis" else "INNER"} JOIN property_ledger ON {reports.IN_VIEW}
    GROUP BY view_id, key1, key2""" for name, *keys in _DATASETS + _DETAIL_DATASETS)

MEASURE_CUBE = """
SELECT grouping(builder, micro_market, quarter_label, configuration)::INT AS grain,
    builder, micro_market, quarter_label, configuration, count(*) AS units,
    sum(ticket_price_cr)::DOUBLE AS total_revenue_cr, avg((booking_flag = 1)::INT) AS conversion_rate,
    avg(price_per_sqft_l) AS avg_price_per_sqft,
    avg((booking_flag = 1)::INT) FILTER (amenity_tier = 'Premium') AS high_amenity_conversion
FROM property_ledger GROUP BY CUBE (builder, micro_market, quarter_label, configuration) HAVING units > 0
"""
