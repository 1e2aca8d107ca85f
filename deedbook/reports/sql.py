"""DuckDB SQL reference implementations of the reports, used by tests to verify the Spark results.

These queries are written to be easy to verify on small tables, not to be fast on large ones.
"""

from collections.abc import Iterable

from deedbook.cleaning.sql import build_cleaned_query


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def rounded_quotient(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL to divide a four-decimal amount by a count, rounding half away from zero in integer arithmetic."""
    dividend = f"(abs({numerator}) * 10000)::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT * 10000"
    scale = 10**digits
    return f"(sign({numerator}) * ((2 * {scale} * {dividend} + {divisor}) // (2 * {divisor})))::DOUBLE / {scale}"


def mean(column: str, digits: int) -> str:
    return rounded_quotient(f"sum({column})", f"count({column})", digits)


def revenue(digits: int, condition: str = "true") -> str:
    return f"round(sum(ticket_price_cr) FILTER ({condition}), {digits})::DOUBLE"


def conversion(digits: int) -> str:
    return rounded_quotient(f"100 * {BOOKINGS}", "count(*)", digits)


def _slicer_predicate(slicer: str, column: str) -> str:
    return f"(coalesce(len({slicer}), 0) = 0 OR coalesce(list_contains({slicer}, {column}), false))"


def _top_builders(sales: str) -> str:
    return f"""
    SELECT builder, row_number() OVER ({_BY_REVENUE})::INT AS position, {_BUILDER_FIGURES}
    FROM {sales} GROUP BY builder QUALIFY position <= 5"""


BOOKINGS = count_where("booking_flag = 1")

_BY_REVENUE = "ORDER BY sum(ticket_price_cr) DESC NULLS LAST, builder"
_BUILDER_FIGURES = f"""
    {revenue(2)} AS total_revenue_cr, {conversion(2)} AS booking_success_pct, count(*) AS total_units"""
_STATUS_UNITS = f"""
    {count_where("booking_status = 'Primary'")} AS primary_units,
    {count_where("booking_status = 'Secondary'")} AS secondary_units"""
_IN_VIEW_AT_ANY_TIME = f"""
    {_slicer_predicate("builders", "builder")} AND {_slicer_predicate("markets", "micro_market")}
    AND {_slicer_predicate("configurations", "configuration")}"""
IN_VIEW = f"{_IN_VIEW_AT_ANY_TIME} AND {_slicer_predicate('quarters', 'quarter_label')}"
_GROWTH = "(coalesce(revenue_cr, 0) - prior_revenue_cr) / nullif(prior_revenue_cr, 0) AS yoy_growth"
_DATED = """dated AS (
    SELECT * REPLACE (year(purchase_quarter)::INT AS year, quarter(purchase_quarter)::INT AS quarter_number),
        date_trunc('quarter', purchase_quarter)::DATE AS quarter_start
    FROM property_ledger WHERE purchase_quarter IS NOT NULL
)"""

TOTAL_RECORDS = "SELECT count(*) AS total_records FROM property_ledger"

RECORDS_BY_STATUS = (
    "SELECT booking_status, count(*) AS records FROM property_ledger GROUP BY ALL"
)

BUILDER_AVERAGE_PRICE = f"""
SELECT builder, {mean("ticket_price_cr", 2)} AS avg_price_cr, count(*) AS total_units
FROM property_ledger GROUP BY builder
"""

QUARTERLY_MARKET_BOOKINGS = f"""
SELECT quarter_label, micro_market, count(*) AS booking_count, {BOOKINGS} AS primary_bookings
FROM property_ledger GROUP BY ALL
"""

BUILDER_PERFORMANCE = f"""
SELECT builder, {revenue(2)} AS total_revenue_cr, {mean("ticket_price_cr", 2)} AS avg_ticket_size_cr,
    count(*) AS units_sold
FROM property_ledger GROUP BY builder
"""

AMENITY_CONVERSION = f"""
SELECT round(amenity_score::DECIMAL(10, 4), 1)::DECIMAL(4, 1) AS amenity_score_bucket,
    count(*) AS total_units, {BOOKINGS} AS primary_bookings, {conversion(2)} AS conversion_rate_pct,
    count(DISTINCT project_name) AS project_count
FROM property_ledger GROUP BY amenity_score_bucket
"""

MARKET_CONVERSION = f"""
SELECT micro_market, count(*) AS total_inquiries, {BOOKINGS} AS booked, {conversion(2)} AS conversion_rate_pct
FROM property_ledger GROUP BY micro_market
"""

CONFIGURATION_DEMAND = f"""
SELECT configuration, count(*) AS total_units, {BOOKINGS} AS bookings, {conversion(2)} AS booking_rate_pct
FROM property_ledger GROUP BY configuration
"""

CHANNEL_EFFICIENCY = f"""
SELECT sales_channel, count(*) AS total_leads, {BOOKINGS} AS conversions,
    {conversion(2)} AS conversion_rate_pct
FROM property_ledger GROUP BY sales_channel
"""

BUILDER_QUARTER_REVENUE = f"""
SELECT builder, quarter_label, {revenue(2)} AS revenue_cr FROM property_ledger GROUP BY ALL
"""

POSSESSION_BUYER_STATUS = """
SELECT possession_status, buyer_type, booking_status, count(*) AS units FROM property_ledger GROUP BY ALL
"""

PROJECT_CONCENTRATION = f"""
SELECT micro_market, count(DISTINCT project_name) AS project_count, count(*) AS unit_count,
    {mean("ticket_price_cr", 2)} AS avg_price_cr
FROM property_ledger GROUP BY micro_market
"""

TOP_BUILDERS = _top_builders("property_ledger")

RAW_TO_TOP_BUILDERS = _top_builders(
    f"(SELECT * REPLACE (ticket_price_cr::DECIMAL(24, 4) AS ticket_price_cr) FROM ({build_cleaned_query('property_raw')}))"
)

MARKET_PRICE_PER_SQFT = f"""
SELECT micro_market, {mean("price_per_sqft_l", 2)} AS avg_price_per_sqft_l,
    round(min(ticket_price_cr)::DECIMAL(18, 4), 2)::DOUBLE AS min_price_cr,
    round(max(ticket_price_cr)::DECIMAL(18, 4), 2)::DOUBLE AS max_price_cr
FROM property_ledger GROUP BY micro_market
"""

NRI_BREAKDOWN = f"""
SELECT buyer_type, nri_buyer, count(*) AS units, {mean("ticket_price_cr", 2)} AS avg_price_cr
FROM property_ledger GROUP BY buyer_type, nri_buyer
"""

KPI_CARDS = f"""
SELECT count(*) AS total_units, {revenue(0)} AS total_revenue_cr,
    {mean("ticket_price_cr", 2)} AS avg_price_cr, {BOOKINGS} AS primary_sales,
    {conversion(1)} AS conversion_pct, {mean("amenity_score", 2)} AS avg_amenity,
    count(DISTINCT builder) AS builders, count(DISTINCT micro_market) AS markets
FROM property_ledger
"""

QUARTER_TRENDS = f"""
SELECT year, quarter_number, quarter_label,
    row_number() OVER (ORDER BY year NULLS LAST, quarter_number NULLS LAST, quarter_label)::INT AS position,
    count(*) AS bookings, {revenue(0)} AS revenue_cr, {BOOKINGS} AS primary_count,
    {conversion(1)} AS primary_pct
FROM property_ledger GROUP BY year, quarter_number, quarter_label
"""

MARKET_SHARE = f"""
SELECT micro_market, count(*) AS units, {BOOKINGS} AS primary_count, units - primary_count AS secondary_count,
    100 * units / (SELECT count(*) FROM property_ledger) AS unit_share_pct,
    100 * sum(ticket_price_cr)::DOUBLE
        / (SELECT nullif(sum(ticket_price_cr), 0) FROM property_ledger) AS revenue_share_pct
FROM property_ledger GROUP BY micro_market
"""

STATUS_SHARES = union_all(
    f"""
    SELECT '{column}' AS dimension, {column} AS member, booking_status, count(*) AS units,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY {column}) AS share_pct
    FROM property_ledger GROUP BY {column}, booking_status"""
    for column in ("micro_market", "sales_channel")
)

_NINE_QUARTERS = tuple(f"Q{offset % 4 + 1}-{2023 + offset // 4}" for offset in range(9))
_QUARTER_CELLS = ", ".join(
    revenue(2, f"quarter_label = '{label}'") + f" AS {label.lower().replace('-', '_')}"
    for label in _NINE_QUARTERS
)
BUILDER_QUARTER_MATRIX = f"""
SELECT builder, {_QUARTER_CELLS}, {revenue(2, f"quarter_label NOT IN {_NINE_QUARTERS}")} AS other_cr,
    {revenue(2)} AS total_cr
FROM property_ledger GROUP BY builder
"""

CHANNEL_STATUS_MATRIX = f"""
SELECT sales_channel, {_STATUS_UNITS}, count(*) AS total_units FROM property_ledger GROUP BY ALL
"""

BUYER_POSSESSION_MATRIX = f"""
SELECT buyer_type, {count_where("possession_status = 'Launch'")} AS launch,
    {count_where("possession_status = 'Under Construction'")} AS under_construction,
    {count_where("possession_status = 'Ready To Move'")} AS ready_to_move,
    {count_where("possession_status NOT IN ('Launch', 'Under Construction', 'Ready To Move')")} AS other_stage
FROM property_ledger GROUP BY ALL
"""

POSSESSION_STAGES = f"""
SELECT possession_status, count(*) AS units, {_STATUS_UNITS}, {revenue(0)} AS revenue_cr
FROM property_ledger GROUP BY ALL
"""

CHANNEL_NRI_SPLIT = f"""
SELECT sales_channel, {count_where("nri_buyer_flag = 1")} AS nri_buyers,
    count(*) - nri_buyers AS resident_buyers, 100 * nri_buyers / count(*) AS nri_share_pct
FROM property_ledger GROUP BY sales_channel
"""

BUILDER_AMENITY = f"""
SELECT builder, count(amenity_score) AS scored_units, {mean("amenity_score", 2)} AS avg_amenity
FROM property_ledger GROUP BY builder
"""

SLICER_OPTIONS = """
SELECT field, option_value, row_number() OVER (PARTITION BY field ORDER BY option_value)::INT AS position
FROM property_ledger
UNPIVOT (option_value FOR field IN (builder, micro_market, quarter_label, configuration, booking_status))
GROUP BY field, option_value
"""

SLICED_KPIS = f"""
SELECT view_id, count(project_id) AS units, sum(ticket_price_cr)::DOUBLE AS total_revenue_cr,
    avg(ticket_price_cr) AS avg_price_cr, avg(price_per_sqft_l) AS avg_price_per_sqft,
    avg((booking_flag = 1)::INT) AS conversion_rate,
    avg((booking_flag = 1)::INT) FILTER (amenity_tier = 'Premium') AS high_amenity_conversion
FROM slicer_views LEFT JOIN property_ledger ON {IN_VIEW} GROUP BY view_id
"""

SLICED_TOP_BUILDERS = f"""
SELECT view_id, row_number() OVER (PARTITION BY view_id {_BY_REVENUE})::INT AS position, builder,
    {_BUILDER_FIGURES}
FROM slicer_views JOIN property_ledger ON {IN_VIEW} GROUP BY view_id, builder QUALIFY position <= 5
"""

SLICED_YOY_GROWTH = f"""
WITH {_DATED},
matching AS (SELECT * FROM slicer_views JOIN dated ON {IN_VIEW}),
earlier AS (
    SELECT * FROM (SELECT * FROM slicer_views JOIN dated ON {_IN_VIEW_AT_ANY_TIME}) AS candidate
    SEMI JOIN matching ON matching.view_id = candidate.view_id
        AND matching.quarter_start = candidate.quarter_start + INTERVAL 1 YEAR
)
SELECT *, {_GROWTH} FROM (
    SELECT view_id,
        (SELECT sum(ticket_price_cr)::DOUBLE FROM matching WHERE view_id = saved.view_id) AS revenue_cr,
        (SELECT sum(ticket_price_cr)::DOUBLE FROM earlier WHERE view_id = saved.view_id) AS prior_revenue_cr
    FROM slicer_views AS saved
)
"""

EXACT_PROJECTS_PER_VIEW = f"""
SELECT view_id, count(project_id) AS units, count(DISTINCT project_name) AS projects
FROM slicer_views LEFT JOIN property_ledger ON {IN_VIEW} GROUP BY view_id
"""

YOY_GROWTH_QUARTER = f"""
WITH {_DATED},
sums AS (
    SELECT builder, year, quarter_number, sum(ticket_price_cr)::DOUBLE AS revenue_cr FROM dated
    GROUP BY GROUPING SETS ((builder, year, quarter_number), (year, quarter_number))
)
SELECT *, {_GROWTH} FROM (
    SELECT now.*, earlier.revenue_cr AS prior_revenue_cr
    FROM sums AS now LEFT JOIN sums AS earlier ON earlier.builder IS NOT DISTINCT FROM now.builder
        AND earlier.year = now.year - 1 AND earlier.quarter_number = now.quarter_number
)
"""

YOY_GROWTH_YEAR = f"""
WITH {_DATED},
sums AS (SELECT micro_market, year, quarter_number, sum(ticket_price_cr) AS revenue FROM dated GROUP BY ALL)
SELECT *, {_GROWTH} FROM (
    SELECT now.micro_market, now.year, count(*)::INT AS quarters, sum(now.revenue)::DOUBLE AS revenue_cr,
        sum(earlier.revenue)::DOUBLE AS prior_revenue_cr
    FROM sums AS now LEFT JOIN sums AS earlier ON earlier.micro_market IS NOT DISTINCT FROM now.micro_market
        AND earlier.year = now.year - 1 AND earlier.quarter_number = now.quarter_number
    GROUP BY ALL
)
"""

HIGH_AMENITY_CONVERSION = """
SELECT micro_market, amenity_tier, count(*) AS units, avg((booking_flag = 1)::INT) AS conversion_rate,
    (SELECT avg((booking_flag = 1)::INT) FROM property_ledger
     WHERE amenity_tier = 'Premium' AND micro_market IS NOT DISTINCT FROM sale.micro_market
    ) AS high_amenity_conversion
FROM property_ledger AS sale GROUP BY micro_market, amenity_tier
"""

MEASURES_ON_REQUEST = f"""
WITH {_DATED},
periods AS (SELECT DISTINCT builder, year, date_trunc('quarter', purchase_quarter) AS start FROM property_ledger),
earlier AS (
    SELECT periods.builder, periods.year, sum(ticket_price_cr)::DOUBLE AS revenue
    FROM periods JOIN dated ON dated.builder = periods.builder AND quarter_start + INTERVAL 1 YEAR = start
    GROUP BY ALL
),
now AS (
    SELECT builder, year, count(*) AS units, sum(ticket_price_cr)::DOUBLE AS total_revenue_cr,
        avg((booking_flag = 1)::INT) AS conversion_rate, avg(price_per_sqft_l) AS avg_price_per_sqft,
        avg((booking_flag = 1)::INT) FILTER (amenity_tier = 'Premium') AS high_amenity_conversion,
        sum(ticket_price_cr) FILTER (purchase_quarter IS NOT NULL) AS dated_revenue
    FROM property_ledger GROUP BY ALL
)
SELECT now.* EXCLUDE dated_revenue, (coalesce(dated_revenue, 0) - revenue) / nullif(revenue, 0) AS yoy_growth
FROM now LEFT JOIN earlier ON now.builder = earlier.builder AND now.year IS NOT DISTINCT FROM earlier.year
"""

_CORRELATION = """
    count(*) AS units,
    CASE WHEN count(DISTINCT amenity_score) > 1 AND count(DISTINCT booking_flag) > 1
         THEN corr(amenity_score, booking_flag) END AS correlation
FROM property_ledger WHERE amenity_score IS NOT NULL"""
AMENITY_CORRELATION = f"""
SELECT 'all' AS scope, NULL::VARCHAR AS micro_market, {_CORRELATION}
UNION ALL
SELECT 'market', micro_market, {_CORRELATION} GROUP BY micro_market
"""

_HEADLINE_VALUES = union_all(
    f"""
    SELECT '{column}' AS dimension, '{metric}' AS metric, {column} AS member, ({value})::DOUBLE AS value
    FROM property_ledger GROUP BY {column}"""
    for metric, value, columns in (
        ("units", "count(*)", ("micro_market", "configuration")),
        (
            "conversion_pct",
            f"100 * {BOOKINGS} / count(*)",
            ("micro_market", "sales_channel", "amenity_tier"),
        ),
        ("revenue_cr", "sum(ticket_price_cr)", ("builder", "quarter_label")),
        ("avg_price_cr", "avg(ticket_price_cr)", ("builder",)),
    )
    for column in columns
)
INSIGHT_EXTREMES = f"""
SELECT dimension, metric,
    first(member ORDER BY value DESC, member) AS highest_member, max(value) AS highest_value,
    first(member ORDER BY value, member) AS lowest_member, min(value) AS lowest_value,
    max(value) - min(value) AS spread
FROM ({_HEADLINE_VALUES}) WHERE member IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

QUARTER_LEADERS = f"""
SELECT quarter_label, row_number() OVER (PARTITION BY quarter_label {_BY_REVENUE})::INT AS position, builder,
    sum(ticket_price_cr)::DOUBLE AS revenue_cr,
    100 * revenue_cr / nullif(sum(sum(ticket_price_cr)) OVER (PARTITION BY quarter_label), 0) AS share_pct
FROM property_ledger WHERE ticket_price_cr IS NOT NULL GROUP BY quarter_label, builder QUALIFY position <= 3
"""

_EVERY_QUARTER = "unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE"
MARKET_MOMENTUM = f"""
WITH {_DATED},
calendar AS (
    SELECT micro_market, {_EVERY_QUARTER} AS quarter_start
    FROM dated WHERE micro_market IS NOT NULL GROUP BY micro_market
),
sums AS (
    SELECT micro_market, quarter_start, count(project_id) AS units,
        coalesce(sum(ticket_price_cr), 0)::DOUBLE AS revenue_cr
    FROM calendar LEFT JOIN dated USING (micro_market, quarter_start) GROUP BY ALL
)
SELECT *, units / nullif(lag(units) OVER in_time, 0) - 1 AS units_growth,
    sum(revenue_cr) OVER (in_time ROWS 3 PRECEDING) AS trailing_revenue_cr
FROM sums WINDOW in_time AS (PARTITION BY micro_market ORDER BY quarter_start)
"""

SEASONALITY = f"""
WITH {_DATED},
counted AS (SELECT * FROM dated WHERE micro_market IS NOT NULL),
calendar AS (SELECT {_EVERY_QUARTER} AS quarter_start FROM counted),
seasons AS (SELECT quarter(quarter_start)::INT AS season, count(*)::INT AS periods FROM calendar GROUP BY ALL)
SELECT micro_market, season AS quarter_number, periods,
    {count_where("counted.quarter_number = season")} AS units,
    (units / periods) / (count(*) / (SELECT count(*) FROM calendar)) AS seasonal_index
FROM counted, seasons GROUP BY micro_market, season, periods
"""

PRICE_BENCHMARKS = """
SELECT micro_market, configuration, count(*) AS priced_units,
    quantile_cont(ticket_price_cr::DOUBLE, 0.1) AS p10_price_cr,
    quantile_cont(ticket_price_cr::DOUBLE, 0.5) AS median_price_cr,
    quantile_cont(ticket_price_cr::DOUBLE, 0.9) AS p90_price_cr,
    quantile_cont(price_per_sqft_l::DOUBLE, 0.5) AS median_price_per_sqft_l
FROM property_ledger WHERE ticket_price_cr IS NOT NULL GROUP BY ALL
"""

CONFIGURATION_VALUE = f"""
SELECT configuration, count(*) AS units, 100 * count(*) / sum(count(*)) OVER () AS unit_share_pct,
    {mean("ticket_price_cr", 2)} AS avg_price_cr, {mean("price_per_sqft_l", 4)} AS avg_price_per_sqft_l
FROM property_ledger GROUP BY configuration
"""

PRICE_SEGMENT_MIX = f"""
SELECT builder, configuration, price_segment, count(*) AS units,
    {count_where("ticket_price_cr IS NULL")} AS unpriced_units, sum(ticket_price_cr)::DOUBLE AS revenue_cr,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY builder, configuration) AS share_pct
FROM property_ledger GROUP BY builder, configuration, price_segment
"""

_FAVOURITES = ", ".join(
    f"""(
    SELECT {column} FROM property_ledger WHERE buyer_type = sale.buyer_type AND {column} IS NOT NULL
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS {alias}"""
    for alias, column in (
        ("top_market", "micro_market"),
        ("top_configuration", "configuration"),
        ("top_channel", "sales_channel"),
        ("top_possession", "possession_status"),
    )
)
BUYER_PERSONAS = f"""
SELECT buyer_type, count(*) AS units, median(ticket_price_cr::DOUBLE) AS median_price_cr,
    100 * {BOOKINGS} / count(*) AS conversion_pct,
    100 * {count_where("nri_buyer_flag = 1")} / count(*) AS nri_pct, {_FAVOURITES}
FROM property_ledger AS sale GROUP BY buyer_type
"""

TOP_PROJECTS_BY_MARKET = f"""
SELECT micro_market,
    row_number() OVER (PARTITION BY micro_market {_BY_REVENUE}, project_name)::INT AS position,
    builder, project_name, count(*) AS units, sum(ticket_price_cr)::DOUBLE AS revenue_cr,
    100 * count(*) / min(market_units) AS unit_share_pct
FROM (SELECT *, count(*) OVER (PARTITION BY micro_market) AS market_units FROM property_ledger)
WHERE project_name IS NOT NULL GROUP BY micro_market, builder, project_name QUALIFY position <= 10
"""

BUILDER_PRICE_PREMIUM = f"""
WITH {_DATED},
counted AS (SELECT * FROM dated WHERE price_per_sqft_l > 0 AND micro_market || configuration IS NOT NULL)
SELECT builder, count(*) AS units, count(ratio) AS compared_units, avg(ratio) AS price_ratio
FROM (
    SELECT builder, price_per_sqft_l / (
        SELECT avg(price_per_sqft_l) FROM counted
        WHERE micro_market = sale.micro_market AND configuration = sale.configuration
            AND quarter_start = sale.quarter_start AND builder != sale.builder
    ) AS ratio
    FROM counted AS sale
) GROUP BY builder
"""

CONVERSION_SIGNIFICANCE = union_all(
    f"""
    SELECT '{column}' AS dimension, count(*) AS members,
        CASE WHEN count(*) > 1 AND min(rate) > 0 AND min(rate) < 1 THEN sum(
            pow(booked - units * rate, 2) / (units * rate)
            + pow(units - booked - units * (1 - rate), 2) / (units * (1 - rate))
        ) END AS chi_square,
        sqrt(chi_square / sum(units)) AS cramers_v
    FROM (
        SELECT count(*) AS units, {BOOKINGS} AS booked,
            (SELECT {BOOKINGS} / count(*) FROM property_ledger) AS rate
        FROM property_ledger GROUP BY {column}
    )"""
    for column in (
        "micro_market",
        "builder",
        "configuration",
        "sales_channel",
        "possession_status",
        "buyer_type",
        "amenity_tier",
        "price_segment",
    )
)
