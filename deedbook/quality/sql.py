"""DuckDB SQL reference implementations of the quality checks, used by tests to verify the Spark results."""

from deedbook.cleaning.sql import (
    build_cleaned_query,
    build_derived_columns,
    known,
    medians,
    build_standardized_query,
)
from deedbook.quality import drift
from deedbook.reports.sql import (
    BOOKINGS,
    conversion,
    count_where,
    mean,
    revenue,
    rounded_quotient,
    union_all,
)


def _null_counts(stage: str, source_query: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, column_name, total_rows - filled AS null_count, total_rows
    FROM (
        UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ({source_query}))
        ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE filled
    ) WHERE filled < total_rows"""


_DOUBLE_COLUMNS = (
    "unit_size_sqft",
    "connectivity_score",
    "amenity_score",
    "locality_infra_score",
)
_WITHOUT_NAN = ", ".join(f"{known(column)} AS {column}" for column in _DOUBLE_COLUMNS)
NULL_PROFILE = union_all(
    [
        _null_counts("raw", f"SELECT * REPLACE ({_WITHOUT_NAN}) FROM property_raw"),
        _null_counts("clean", build_cleaned_query("property_raw")),
    ]
)

POST_LOAD_VALIDATION = f"""
SELECT 'total' AS check_name, NULL::VARCHAR AS item, count(*) AS row_count FROM property_ledger
UNION ALL BY NAME (
    SELECT 'market' AS check_name, micro_market AS item, count(*) AS row_count,
        {BOOKINGS} AS primary_bookings, {conversion(2)} AS pct
    FROM property_ledger GROUP BY micro_market
    ORDER BY primary_bookings / row_count DESC, item NULLS LAST LIMIT 5
)
UNION ALL BY NAME
SELECT 'status' AS check_name, booking_status AS item, count(*) AS row_count,
    {rounded_quotient("100 * count(*)", "(SELECT count(*) FROM property_ledger)", 2)} AS pct
FROM property_ledger GROUP BY booking_status
UNION ALL BY NAME
SELECT 'builder' AS check_name, builder AS item, count(*) AS row_count,
    {mean("ticket_price_cr", 3)} AS avg_price_cr, {revenue(2)} AS revenue_cr
FROM property_ledger GROUP BY builder
UNION ALL BY NAME
SELECT 'nulls' AS check_name,
    unnest(['ticket_price_cr', 'amenity_score', 'unit_size_sqft', 'buyer_comments']) AS item,
    count(*) - unnest(
        [count(ticket_price_cr), count(amenity_score), count(unit_size_sqft), count(buyer_comments)]
    ) AS row_count
FROM property_ledger
"""

REQUIRED_NULLS = union_all(f"""
    SELECT '{column}' AS column_name, {count_where(f"{column} IS NULL")} AS null_count, count(*) AS total_rows
    FROM property_ledger""" for column in ("micro_market", "builder"))

DUPLICATE_IDS = """
SELECT * FROM (
    SELECT property_id, count(*) AS raw_rows, count(DISTINCT record) AS distinct_rows,
        (SELECT count(*) FROM property_ledger WHERE project_id = property_id) AS ledger_rows
    FROM property_raw AS record GROUP BY property_id
) WHERE raw_rows > 1 OR ledger_rows > 0
"""

DOMAIN_VIOLATIONS = union_all(
    f"""
    SELECT '{column}' AS column_name, {count_where(f"{column} IS NULL")} AS null_rows,
        {count_where(rule)} AS valid_rows, {count_where(f"NOT ({rule})")} AS violations
    FROM property_ledger"""
    for column, rule in {
        "configuration": "configuration IN ('3BHK', '4BHK', '5BHK+')",
        "booking_status": "booking_status IN ('Primary', 'Secondary')",
        "possession_status": "possession_status IN ('Launch', 'Under Construction', 'Ready To Move')",
        "sales_channel": "sales_channel IN ('Broker', 'Direct', 'Nri Desk', 'Online')",
        "buyer_type": "buyer_type IN ('Hni', 'Nri', 'Cxo', 'Startup Founder', 'Other')",
        "nri_buyer": "lower(nri_buyer) IN ('yes', 'no')",
        "amenity_score": "amenity_score BETWEEN 0 AND 10",
        "ticket_price_cr": "ticket_price_cr > 0",
        "unit_size_sqft": "unit_size_sqft > 0 AND isfinite(unit_size_sqft)",
    }.items()
)

_IMPLIED_PER_SQFT = f"100 * ticket_price_cr / nullif({known('unit_size_sqft')}, 0)"
_STALE_COLUMNS = ", ".join(
    f"CASE WHEN stored.{column} IS DISTINCT FROM {column} THEN '{column}' END"
    for column in (
        "year",
        "quarter_number",
        "quarter_label",
        "booking_flag",
        "nri_buyer_flag",
        "amenity_tier",
        "price_segment",
    )
)
DERIVED_COLUMN_AUDIT = f"""
WITH implied AS (
    SELECT stored, {_IMPLIED_PER_SQFT} AS exact, {build_derived_columns("booking_status")} FROM property_ledger AS stored
),
stale AS (
    SELECT stored.project_id, unnest([
        {_STALE_COLUMNS},
        CASE WHEN (exact IS NULL) != (stored.price_per_sqft_l IS NULL)
            OR round(abs(exact - stored.price_per_sqft_l), 12) > 0.0001 THEN 'price_per_sqft_l' END
    ]) AS column_name
    FROM implied
)
SELECT *, count(*) AS stale_rows FROM stale WHERE column_name IS NOT NULL GROUP BY ALL
"""

# Scaling by 10,000 makes every value an integer, so the quartiles and bounds are exact as doubles.
PRICE_OUTLIERS = """
SELECT project_id, micro_market, ticket_price_cr, unit_size_sqft, price_per_sqft_l,
    low / 10000 AS lower_quartile, high / 10000 AS upper_quartile, if(whole < low, 'low', 'high') AS side
FROM (
    SELECT *, (price_per_sqft_l * 10000)::BIGINT AS whole,
        quantile_cont(whole, 0.25) OVER market AS low, quantile_cont(whole, 0.75) OVER market AS high
    FROM property_ledger WHERE micro_market IS NOT NULL WINDOW market AS (PARTITION BY micro_market)
) WHERE whole < low - 3 * (high - low) OR whole > high + 3 * (high - low)
"""

IMPUTATION_IMPACT = f"""
WITH standard AS MATERIALIZED ({build_standardized_query("property_raw")})
SELECT micro_market, count(*) AS units, {count_where("ticket_price_cr IS NULL")} AS missing_prices,
    count(typed.median) FILTER (ticket_price_cr IS NULL) AS filled_prices,
    coalesce(sum(ticket_price_cr), 0) AS stated_revenue_cr,
    coalesce(sum(typed.median) FILTER (ticket_price_cr IS NULL), 0) AS filled_revenue_cr,
    coalesce(sum(respelled.median) FILTER (ticket_price_cr IS NULL), 0) AS filled_if_standardised_cr
FROM standard
LEFT JOIN {medians("standard", "typed_market", "ticket_price_cr")} typed ON typed.key = typed_market
LEFT JOIN {medians("standard", "micro_market", "ticket_price_cr")} respelled ON respelled.key = micro_market
GROUP BY micro_market
"""


def _drift(column: str, is_categorical: bool) -> str:
    window_spec = "PARTITION BY value" if is_categorical else "ORDER BY value"
    shares = (
        f"sum(sum({side})) OVER ({window_spec}) / nullif(sum(sum({side})) OVER (), 0)"
        for side in "el"
    )
    value = column if is_categorical else known(f"{column}::DOUBLE")
    union_query = f"(SELECT {value} AS value, 1 AS e, 0 AS l FROM export UNION ALL SELECT {value}, 0, 1 FROM property_ledger)"
    diff_query = f"""(
        SELECT abs({" - ".join(shares)}) AS gap, if(sum(l) = 0, sum(e), 0) AS unseen
        FROM {union_query} WHERE value IS NOT NULL GROUP BY value)"""
    metrics = (
        "sum(gap) / 2, coalesce(sum(unseen), 0)::BIGINT"
        if is_categorical
        else "max(gap), NULL::BIGINT"
    )
    return f"""
    SELECT '{column}' AS column_name, * FROM (
        SELECT avg((value IS NULL)::INT) FILTER (e = 1) AS export_null_share,
            avg((value IS NULL)::INT) FILTER (l = 1) AS ledger_null_share FROM {union_query}
    ), (SELECT {metrics} FROM {diff_query}) AS figures(distance, unseen_rows)"""


EXPORT_DRIFT = f"""
WITH export AS MATERIALIZED ({build_cleaned_query("property_raw")})
{union_all(_drift(column, column in drift.CATEGORIES) for column in drift.CATEGORIES + drift.NUMERIC_COLUMNS)}
"""
