"""Standard reports: three table sanity checks and twelve analytical reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import round_amount, to_fixed_point_sql
from deedbook.reports.totals import (
    conversion_pct,
    mean_price,
    mean_price_per_sqft,
    totals,
)

TOP_BUILDER_COUNT = 5


def total_records(sales: DataFrame) -> DataFrame:
    """Count the rows in the table."""
    return totals(sales).selectExpr("units AS total_records")


def records_by_status(sales: DataFrame) -> DataFrame:
    """Count the rows per booking status."""
    return totals(sales, "booking_status").selectExpr(
        "booking_status", "units AS records"
    )


def builder_average_price(sales: DataFrame) -> DataFrame:
    """Return the mean ticket price and row count per builder, highest price first."""
    return (
        totals(sales, "builder")
        .select(
            "builder",
            mean_price(2).alias("avg_price_cr"),
            F.col("units").alias("total_units"),
        )
        .orderBy(F.desc_nulls_last("avg_price_cr"), "builder")
    )


def quarterly_market_bookings(sales: DataFrame) -> DataFrame:
    """Count sales and primary bookings per quarter and market, sorted lexicographically by quarter label."""
    return (
        totals(sales, "quarter_label", "micro_market")
        .selectExpr(
            "quarter_label",
            "micro_market",
            "units AS booking_count",
            "bookings AS primary_bookings",
        )
        .orderBy("quarter_label", F.asc_nulls_last("micro_market"))
    )


def builder_performance(sales: DataFrame) -> DataFrame:
    """Return revenue, mean ticket size and units sold per builder, highest revenue first."""
    return (
        totals(sales, "builder")
        .select(
            "builder",
            round_amount("revenue", 2).alias("total_revenue_cr"),
            mean_price(2).alias("avg_ticket_size_cr"),
            F.col("units").alias("units_sold"),
        )
        .orderBy(F.desc_nulls_last("total_revenue_cr"), "builder")
    )


def amenity_conversion(sales: DataFrame) -> DataFrame:
    """Return the conversion rate per 0.1 amenity score bucket, with a distinct project count to size plot markers."""
    bucket = F.expr(f"{to_fixed_point_sql('amenity_score')} * 0.0001").try_cast(
        "decimal(4,1)"
    )
    return (
        _with_project_count(sales, bucket.alias("amenity_score_bucket"))
        .select(
            "amenity_score_bucket",
            *_conversion_columns(
                "total_units", "primary_bookings", "conversion_rate_pct"
            ),
            "project_count",
        )
        .orderBy(F.asc_nulls_last("amenity_score_bucket"))
    )


def market_conversion(sales: DataFrame) -> DataFrame:
    """Return the primary booking rate per market, highest first."""
    return (
        totals(sales, "micro_market")
        .select(
            "micro_market",
            *_conversion_columns("total_inquiries", "booked", "conversion_rate_pct"),
        )
        .orderBy(F.desc("conversion_rate_pct"), "micro_market")
    )


def configuration_demand(sales: DataFrame) -> DataFrame:
    """Return units and primary bookings per unit configuration, most booked first."""
    return (
        totals(sales, "configuration")
        .select(
            "configuration",
            *_conversion_columns("total_units", "bookings", "booking_rate_pct"),
        )
        .orderBy(F.desc("bookings"), "configuration")
    )


def channel_efficiency(sales: DataFrame) -> DataFrame:
    """Return leads and primary bookings per sales channel, highest conversion rate first."""
    return (
        totals(sales, "sales_channel")
        .select(
            "sales_channel",
            *_conversion_columns("total_leads", "conversions", "conversion_rate_pct"),
        )
        .orderBy(F.desc("conversion_rate_pct"), "sales_channel")
    )


def builder_quarter_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per builder and quarter, with one row for each pair that has sales."""
    keys = ("builder", "quarter_label")
    return (
        totals(sales, *keys)
        .select(*keys, round_amount("revenue", 2).alias("revenue_cr"))
        .orderBy(*keys)
    )


def possession_buyer_status(sales: DataFrame) -> DataFrame:
    """Count units per possession status, buyer type and booking status."""
    keys = ("possession_status", "buyer_type", "booking_status")
    return totals(sales, *keys).select(*keys, "units").orderBy(*keys)


def project_concentration(sales: DataFrame) -> DataFrame:
    """Return the distinct project count, unit count and mean price per market, most units first."""
    return (
        _with_project_count(sales, "micro_market")
        .select(
            "micro_market",
            "project_count",
            F.col("units").alias("unit_count"),
            mean_price(2).alias("avg_price_cr"),
        )
        .orderBy(F.desc("unit_count"), "micro_market")
    )


def top_builders(sales: DataFrame, count: int = TOP_BUILDER_COUNT) -> DataFrame:
    """Return the top ``count`` builders by revenue, with their primary booking rates."""
    sort_order = builder_ranking()
    return (
        totals(sales, "builder")
        .orderBy(*sort_order)
        .limit(count)
        .select(
            "builder",
            F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
            *builder_metrics(),
        )
    )


def builder_ranking() -> list[Column]:
    """Return the builder sort order: unrounded revenue descending, nulls last, with ties broken by name."""
    return [F.desc_nulls_last("revenue"), F.asc("builder")]


def builder_metrics() -> list[Column]:
    """Return the metric columns shown in top-builder reports."""
    return [
        round_amount("revenue", 2).alias("total_revenue_cr"),
        conversion_pct(2).alias("booking_success_pct"),
        F.col("units").alias("total_units"),
    ]


def market_price_per_sqft(sales: DataFrame) -> DataFrame:
    """Return the mean price per square foot and the ticket price range per market, highest mean first."""
    return (
        totals(sales, "micro_market")
        .select(
            "micro_market",
            mean_price_per_sqft(2).alias("avg_price_per_sqft_l"),
            round_amount("lowest_price", 2).alias("min_price_cr"),
            round_amount("highest_price", 2).alias("max_price_cr"),
        )
        .orderBy(F.desc_nulls_last("avg_price_per_sqft_l"), "micro_market")
    )


def nri_breakdown(sales: DataFrame) -> DataFrame:
    """Return units and mean price per buyer type and raw ``nri_buyer`` (non-resident buyer) value."""
    keys = ("buyer_type", "nri_buyer")
    return (
        totals(sales, *keys)
        .select(*keys, "units", mean_price(2).alias("avg_price_cr"))
        .orderBy(*keys)
    )


def _conversion_columns(
    units_alias: str, bookings_alias: str, rate_alias: str
) -> list[Column]:
    return [
        F.col("units").alias(units_alias),
        F.col("bookings").alias(bookings_alias),
        conversion_pct(2).alias(rate_alias),
    ]


def _with_project_count(sales: DataFrame, key: Column | str) -> DataFrame:
    return totals(
        sales, key, also=[F.count_distinct("project_name").alias("project_count")]
    )
