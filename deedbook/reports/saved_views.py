"""Reports computed for all saved views at once, each in a single pass over the sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.shaping import top_per_group, union_all
from deedbook.reports.dashboard import DATASETS, DETAIL_DATASETS, dataset_metrics
from deedbook.reports.growth import prior_year_value, dated, growth_metrics
from deedbook.reports.slicers import (
    SLICED_COLUMNS,
    add_unmatched_views,
    match_views,
    passes,
)
from deedbook.reports.standard import (
    TOP_BUILDER_COUNT,
    builder_metrics,
    builder_ranking,
)
from deedbook.reports.totals import (
    aggregate_breakdowns,
    conversion_rate,
    mean_price,
    mean_price_per_sqft,
    top_tier_conversion_rate,
    totals,
)


def sliced_kpis(sales: DataFrame, views: DataFrame) -> DataFrame:
    """Return the KPIs and measures for each view, including views with no matching sales."""
    matched = match_views(totals(sales, *SLICED_COLUMNS.values()), views)
    return add_unmatched_views(views, totals(matched, "view_id")).select(
        "view_id",
        "units",
        F.col("revenue").cast("double").alias("total_revenue_cr"),
        mean_price().alias("avg_price_cr"),
        mean_price_per_sqft().alias("avg_price_per_sqft"),
        conversion_rate().alias("conversion_rate"),
        top_tier_conversion_rate().alias("high_amenity_conversion"),
    )


def sliced_dashboard(sales: DataFrame, views: DataFrame) -> DataFrame:
    """Return all dashboard datasets for each view; a view with no matching sales gets only ``kpis``."""
    aggregates = aggregate_breakdowns(
        sales, DATASETS | DETAIL_DATASETS, within=list(SLICED_COLUMNS.values())
    )
    kpi_rows = views.select("view_id", F.lit("kpis").alias("breakdown"))
    grouped = totals(
        union_all([match_views(aggregates, views), kpi_rows]),
        "view_id",
        "breakdown",
        "key1",
        "key2",
    )
    return grouped.select("view_id", *dataset_metrics())


def sliced_top_builders(
    sales: DataFrame, views: DataFrame, count: int = TOP_BUILDER_COUNT
) -> DataFrame:
    """Return the top ``count`` builders by revenue for each view."""
    matched = match_views(totals(sales, *SLICED_COLUMNS.values()), views)
    top_builders = top_per_group(
        totals(matched, "view_id", "builder"), ["view_id"], builder_ranking(), count
    )
    return top_builders.select("view_id", "position", "builder", *builder_metrics())


def sliced_yoy_growth(sales: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's year-over-year revenue growth for the quarters in which it has sales.

    The quarter filter is applied last because prior-year quarters may fall outside the view's selection.
    """
    aggregates = totals(dated(sales), *SLICED_COLUMNS.values(), "period")
    view_totals = (
        match_views(
            aggregates,
            views,
            [slicer for slicer in SLICED_COLUMNS if slicer != "quarters"],
        )
        .groupBy("view_id", "period")
        .agg(
            F.expr(f"sum(units) FILTER (WHERE {passes('quarters')})").alias("units"),
            F.expr(f"sum(revenue) FILTER (WHERE {passes('quarters')})").alias(
                "revenue"
            ),
            F.sum("revenue").alias("any_quarter_revenue"),
        )
        .withColumn(
            "prior_revenue", prior_year_value("any_quarter_revenue", ["view_id"])
        )
        .filter("units > 0")
        .groupBy("view_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("units", "revenue", "prior_revenue"))
        )
    )
    return add_unmatched_views(views, view_totals).select("view_id", *growth_metrics())
