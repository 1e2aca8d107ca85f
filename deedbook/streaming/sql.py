"""DuckDB reference queries that recompute each feed job's final result, used to test the streaming output."""

from deedbook.cleaning.sql import (
    date,
    known,
    label,
    medians,
    price,
    build_standardized_query,
)
from deedbook.plans.sql import LATEST_EVENTS
from deedbook.reports.sql import count_where

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM property_feed)"
_IS_PRIMARY = "transaction_type = 'Primary'"

STREAM_CLEAN_APPEND = f"""
SELECT event_id, property_id AS project_id, micro_market, developer_name AS builder, configuration,
    {label("purchase_quarter")} AS quarter_label,
    coalesce(ticket_price_cr, prices.median) AS ticket_price_cr,
    coalesce(unit_size_sqft, sizes.median) AS unit_size_sqft,
    coalesce(amenity_score, scores.median) AS amenity_score
FROM ({build_standardized_query(_DISTINCT_EVENTS)})
LEFT JOIN {medians("property_ledger", "micro_market", "ticket_price_cr")} prices ON prices.key = micro_market
LEFT JOIN {medians("property_ledger", "micro_market", "amenity_score")} scores ON scores.key = micro_market
LEFT JOIN {medians("property_ledger", "configuration", known("unit_size_sqft"))} sizes
    ON sizes.key = configuration
"""

STREAM_LATEST_STATE = f"""
SELECT property_id, event_id, recorded_at, ticket_price_cr AS price_cr, ({_IS_PRIMARY})::INT AS booking_flag,
    versions, first_received_at
FROM ({build_standardized_query(LATEST_EVENTS)}) JOIN (
    SELECT property_id, count(DISTINCT event_id) AS versions, min(received_at) AS first_received_at
    FROM property_feed GROUP BY ALL
) USING (property_id)
"""

STREAM_MARKET_CONVERSION = f"""
SELECT micro_market, {label("purchase_quarter")} AS quarter_label, count(*) AS units,
    {count_where(_IS_PRIMARY)} AS primary_bookings, 100 * primary_bookings / units AS conversion_pct,
    sum(ticket_price_cr) AS revenue_cr
FROM ({build_standardized_query(LATEST_EVENTS)}) GROUP BY micro_market, quarter_label
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT (coalesce(recorded_at, received_at) AT TIME ZONE 'UTC')::DATE AS event_day, sales_channel,
    count(*) AS event_count, {count_where(_IS_PRIMARY)} AS primary_events,
    {count_where("epoch(received_at) - epoch(recorded_at) > 24 * 3600")} AS late_events
FROM ({build_standardized_query(_DISTINCT_EVENTS)}) GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day, count(*) AS event_count,
    sum(copies - 1)::BIGINT AS redeliveries, {count_where("ticket_price_cr IS NULL")} AS missing_price,
    count(ticket_price_cr) - count({price("ticket_price_cr")}) AS unreadable_price,
    count(*) - count({date("purchase_quarter")}) AS bad_date,
    count(*) - count({known("unit_size_sqft")}) AS missing_size,
    count(*) - count({known("amenity_score")}) AS missing_amenity,
    {count_where("micro_market IS NULL OR developer_name IS NULL")} AS missing_required
FROM (SELECT *, count(*) AS copies FROM property_feed GROUP BY ALL) GROUP BY arrival_day
"""
