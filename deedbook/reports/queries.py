"""Entry points that run each report against the ledger in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedbook.cleaning.medians import PRICE_BY_SPELLING
from deedbook.cleaning.steps import CleaningRules, clean_sales
from deedbook.operators.sizing import repartition_if_small
from deedbook.reports import (
    dashboard,
    growth,
    insights,
    pricing,
    saved_views,
    slicers,
    standard,
)
from deedbook.reports.measures import MEASURES, evaluate
from deedbook.sources.tables import LEDGER, RAW, VIEWS


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the ledger."""
    return standard.total_records(LEDGER.read(spark, data_dir))


def records_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by booking status."""
    return standard.records_by_status(LEDGER.read(spark, data_dir))


def builder_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ticket price per builder."""
    return standard.builder_average_price(LEDGER.read(spark, data_dir))


def quarterly_market_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per quarter and market."""
    return standard.quarterly_market_bookings(LEDGER.read(spark, data_dir))


def builder_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and mean ticket price per builder."""
    return standard.builder_performance(LEDGER.read(spark, data_dir))


def amenity_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate by amenity score."""
    return standard.amenity_conversion(LEDGER.read(spark, data_dir))


def market_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per market."""
    return standard.market_conversion(LEDGER.read(spark, data_dir))


def configuration_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, bookings and booking rate per configuration."""
    return standard.configuration_demand(LEDGER.read(spark, data_dir))


def channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary bookings and conversion rate per sales channel."""
    return standard.channel_efficiency(LEDGER.read(spark, data_dir))


def builder_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per builder and quarter."""
    return standard.builder_quarter_revenue(LEDGER.read(spark, data_dir))


def possession_buyer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units by possession stage, buyer type and booking status."""
    return standard.possession_buyer_status(LEDGER.read(spark, data_dir))


def project_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct project count, units and mean price per market."""
    return standard.project_concentration(LEDGER.read(spark, data_dir))


def top_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five builders by revenue, with their conversion rates."""
    return standard.top_builders(LEDGER.read(spark, data_dir))


def market_price_per_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per square foot in each market."""
    return standard.market_price_per_sqft(LEDGER.read(spark, data_dir))


def nri_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and mean price by buyer type and non-resident (NRI) status."""
    return standard.nri_breakdown(LEDGER.read(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs."""
    return dashboard.kpi_cards(LEDGER.read(spark, data_dir))


def quarter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and primary share per quarter."""
    return dashboard.quarter_trends(LEDGER.read(spark, data_dir))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's share of total units and revenue."""
    return dashboard.market_share(LEDGER.read(spark, data_dir))


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking status distribution within each market and each channel."""
    return dashboard.status_shares(LEDGER.read(spark, data_dir))


def builder_quarter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per builder, pivoted by quarter."""
    return dashboard.builder_quarter_matrix(LEDGER.read(spark, data_dir))


def channel_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per channel, pivoted into primary and secondary sales."""
    return dashboard.channel_status_matrix(LEDGER.read(spark, data_dir))


def buyer_possession_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per buyer type, pivoted by possession stage."""
    return dashboard.buyer_possession_matrix(LEDGER.read(spark, data_dir))


def possession_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per possession stage."""
    return dashboard.possession_stages(LEDGER.read(spark, data_dir))


def channel_nri_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split between NRI and resident buyers per sales channel."""
    return dashboard.channel_nri_split(LEDGER.read(spark, data_dir))


def builder_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amenity score per builder."""
    return dashboard.builder_amenity(LEDGER.read(spark, data_dir))


def slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable values for each slicer."""
    return slicers.slicer_options(LEDGER.read(spark, data_dir))


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved view."""
    return saved_views.sliced_kpis(
        LEDGER.read(spark, data_dir), VIEWS.read(spark, data_dir)
    )


def sliced_top_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five builders for each saved view."""
    return saved_views.sliced_top_builders(
        LEDGER.read(spark, data_dir), VIEWS.read(spark, data_dir)
    )


def sliced_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth for each saved view."""
    return saved_views.sliced_yoy_growth(
        LEDGER.read(spark, data_dir), VIEWS.read(spark, data_dir)
    )


def yoy_growth_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth per builder and quarter."""
    return growth.yoy_growth_quarter(LEDGER.read(spark, data_dir))


def yoy_growth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth per market and year."""
    return growth.yoy_growth_year(LEDGER.read(spark, data_dir))


def market_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter unit growth and trailing revenue per market."""
    return growth.market_momentum(LEDGER.read(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal demand index per market and quarter of the year."""
    return growth.seasonality(LEDGER.read(spark, data_dir))


def amenity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between amenity score and primary bookings."""
    return insights.amenity_correlation(LEDGER.read(spark, data_dir))


def insight_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-ranked market, builder, configuration, channel, tier and quarter."""
    return insights.insight_extremes(LEDGER.read(spark, data_dir))


def quarter_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three builders by revenue in each quarter."""
    return insights.quarter_leaders(LEDGER.read(spark, data_dir))


def buyer_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the median price and purchase preferences of each buyer type."""
    return insights.buyer_personas(LEDGER.read(spark, data_dir))


def top_projects_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten projects by revenue in each market."""
    return insights.top_projects_by_market(LEDGER.read(spark, data_dir))


def conversion_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each dimension's association with conversion using chi-square and Cramer's V."""
    return insights.conversion_significance(LEDGER.read(spark, data_dir))


def price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price percentiles per market and configuration."""
    return pricing.price_benchmarks(LEDGER.read(spark, data_dir))


def configuration_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit share, mean price and mean price per square foot for each configuration."""
    return pricing.configuration_value(LEDGER.read(spark, data_dir))


def price_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price segment distribution per builder and configuration."""
    return pricing.price_segment_mix(LEDGER.read(spark, data_dir))


def builder_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each builder's price per square foot relative to competitors."""
    return pricing.builder_price_premium(LEDGER.read(spark, data_dir))


def high_amenity_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per market and amenity tier, along with that market's top-tier rate."""
    measures = ["conversion_rate", "high_amenity_conversion"]
    return evaluate(
        LEDGER.read(spark, data_dir), measures, by=["micro_market", "amenity_tier"]
    )


def measures_on_request(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("builder", "year"),
    setting: slicers.SlicerSelection = slicers.SlicerSelection(),
) -> DataFrame:
    """Evaluate measures for any grouping and slicer selection; defaults to all five per builder and year."""
    return evaluate(LEDGER.read(spark, data_dir), measures, by, setting)


def raw_to_top_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five builders directly from the raw export, cleaning only what the ranking needs."""
    raw = repartition_if_small(RAW.read(spark, data_dir))
    return standard.top_builders(
        clean_sales(raw, CleaningRules(fills=(PRICE_BY_SPELLING,)))
    )
