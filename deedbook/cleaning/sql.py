"""DuckDB SQL reference implementation of the cleaning rules, used in tests to verify the Spark code."""

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def name(text: str) -> str:
    tokens = f"regexp_extract_all({strip_whitespace(text)}, '[{_CASED}]+|[^{_CASED}]+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({title_cased}, '') END"


def category(text: str) -> str:
    return f"coalesce({name(text)}, 'Nan')"


def configuration(text: str) -> str:
    return rf"regexp_replace(replace(upper({strip_whitespace(text)}), ' ', ''), '5BHK\+?', '5BHK+', 'g')"


def number(text: str) -> str:
    trimmed = strip_whitespace(text)
    is_numeric = rf"regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"


def price(text: str) -> str:
    return number(
        f"regexp_replace(regexp_replace({text}, '[₹,]', '', 'g'), '{_SPACE}*cr{_SPACE}*', '', 'gi')"
    )


def date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def label(date_expr: str) -> str:
    return f"coalesce('Q' || quarter({date_expr}) || '-' || year({date_expr}), 'Q<NA>-<NA>')"


def known(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def round_half_even(value: str, scale: int = 10_000) -> str:
    return f"round_even(({value}) * {scale}, 0) / {scale}"


def medians(table: str, key: str, value: str) -> str:
    """Build a subquery for the exact ``median`` per ``key``, averaging the two middle values for even counts."""
    return f"""(
        SELECT key, (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS median
        FROM (
            SELECT {key} AS key, list({value}::DOUBLE ORDER BY {value}) AS sorted
            FROM {table} WHERE {value} IS NOT NULL GROUP BY ALL
        )
    )"""


def build_standardized_query(table: str) -> str:
    """Build a query that parses and normalizes ``table``, keeping the source column names."""
    return f"""
    SELECT * REPLACE (
        {name("micro_market")} AS micro_market,
        {category("developer_name")} AS developer_name,
        {category("transaction_type")} AS transaction_type,
        {category("buyer_type")} AS buyer_type,
        {category("possession_status")} AS possession_status,
        {category("sales_channel")} AS sales_channel,
        {configuration("configuration")} AS configuration,
        {price("ticket_price_cr")} AS ticket_price_cr,
        {date("purchase_quarter")} AS purchase_quarter,
        {known("unit_size_sqft")} AS unit_size_sqft,
        {known("connectivity_score")} AS connectivity_score,
        {known("amenity_score")} AS amenity_score,
        {known("locality_infra_score")} AS locality_infra_score
    ), source.micro_market AS typed_market
    FROM {table} AS source"""


def build_derived_columns(status_col: str) -> str:
    """Build the select list for the eight derived columns; ``status_col`` names the booking status column."""
    return f"""
        {round_half_even("ticket_price_cr * 100 / nullif(unit_size_sqft, 0)")} AS price_per_sqft_l,
        year(purchase_quarter)::INT AS year,
        quarter(purchase_quarter)::INT AS quarter_number,
        {label("purchase_quarter")} AS quarter_label,
        if(lower({status_col}) = 'primary', 1, 0) AS booking_flag,
        if(lower(nri_buyer) = 'yes', 1, 0) AS nri_buyer_flag,
        CASE WHEN amenity_score >= 8 THEN 'Premium'
             WHEN amenity_score >= 5 THEN 'Standard'
             ELSE 'Basic' END AS amenity_tier,
        CASE WHEN ticket_price_cr >= 15 THEN 'Ultra Luxury (15Cr+)'
             WHEN ticket_price_cr >= 10 THEN 'Luxury (10-15Cr)'
             WHEN ticket_price_cr >= 5 THEN 'Premium (5-10Cr)'
             ELSE 'Affordable (<5Cr)' END AS price_segment"""


def build_cleaned_query(table: str) -> str:
    """Build a query that cleans ``table`` and returns the 26 warehouse columns."""
    return f"""
    WITH standard AS MATERIALIZED ({build_standardized_query(table)}),
    filled AS (
        SELECT property_id AS project_id, micro_market, project_name, developer_name AS builder,
            {round_half_even("coalesce(unit_size_sqft, sizes.median)", 1)} AS unit_size_sqft,
            configuration,
            {round_half_even("coalesce(ticket_price_cr, prices.median)")} AS ticket_price_cr,
            transaction_type AS booking_status, buyer_type, purchase_quarter, connectivity_score,
            {round_half_even("coalesce(amenity_score, scores.median)")} AS amenity_score,
            possession_status, sales_channel, nri_buyer, locality_infra_score, avg_traffic_time_min,
            coalesce(buyer_comments, 'No Comment') AS buyer_comments
        FROM standard
        LEFT JOIN {medians("standard", "typed_market", "ticket_price_cr")} prices ON prices.key = typed_market
        LEFT JOIN {medians("standard", "configuration", "unit_size_sqft")} sizes ON sizes.key = configuration
        LEFT JOIN {medians("standard", "micro_market", "amenity_score")} scores ON scores.key = micro_market
    )
    SELECT *, {build_derived_columns("booking_status")} FROM filled"""


PARSE_PRICE = f"""
SELECT property_id, ticket_price_cr AS price_text, {price("ticket_price_cr")} AS price_cr FROM property_raw
"""

IMPUTE_PRICE = f"""
WITH stated AS (SELECT property_id, micro_market, {price("ticket_price_cr")} AS price FROM property_raw)
SELECT property_id, micro_market, {round_half_even("coalesce(price, median)")} AS price_cr,
    price IS NULL AND median IS NOT NULL AS was_filled
FROM stated LEFT JOIN {medians("stated", "micro_market", "price")} ON key = micro_market
"""

NORMALIZE_TEXT = f"""
SELECT column_name, raw_value,
    CASE column_name WHEN 'configuration' THEN {configuration("raw_value")}
                     WHEN 'micro_market' THEN {name("raw_value")}
                     ELSE {category("raw_value")} END AS clean_value,
    count(*) AS row_count
FROM property_raw UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    micro_market, developer_name, transaction_type, buyer_type, possession_status, sales_channel,
    configuration
))
GROUP BY column_name, raw_value
"""

FILL_MISSING_VALUES = f"""
SELECT project_id AS property_id, micro_market, configuration, unit_size_sqft, amenity_score, buyer_comments
FROM ({build_cleaned_query("property_raw")})
"""

QUARTER_FEATURES = f"""
SELECT property_id, purchase_quarter AS date_text, {date("purchase_quarter")} AS purchase_date,
    year(purchase_date)::INT AS year, quarter(purchase_date)::INT AS quarter_number,
    {label("purchase_date")} AS quarter_label
FROM property_raw
"""

SALE_FEATURES = f"""
SELECT * EXCLUDE (year, quarter_number, quarter_label) FROM (
    SELECT property_id, ticket_price_cr AS price_cr, {build_derived_columns("transaction_type")}
    FROM ({build_standardized_query("property_raw")})
)
"""
