"""Aggregations for the dashboard's KPI cards and charts."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import round_amount
from deedbook.operators.shaping import union_all
from deedbook.reports.totals import (
    aggregate_breakdowns,
    conversion_pct,
    mean_amenity,
    mean_price,
    nri_pct,
    share_pct,
    totals,
)
from deedbook.vocabulary import POSSESSION_STATUSES

# Dataset names used by the dashboard, mapped to their grouping keys.
DATASETS = {
    "kpis": (),
    "qtrends": ("quarter_label",),
    "builders": ("builder",),
    "markets": ("micro_market",),
    "config": ("configuration",),
    "channels": ("sales_channel", "booking_status"),
    "amenity": ("amenity_tier",),
    "possession": ("possession_status", "buyer_type"),
    "buyers": ("buyer_type",),
}
# Additional datasets for the matrices and stacked charts on the dashboard's pages.
DETAIL_DATASETS = {
    "market_quarters": ("micro_market", "quarter_label"),
    "builder_quarters": ("builder", "quarter_label"),
    "channel_nri": ("sales_channel", "nri_buyer_flag"),
    "possession_booking": ("possession_status", "booking_status"),
}

# Default quarters shown in the revenue matrix.
MATRIX_QUARTERS = (
    *(f"Q{quarter}-{year}" for year in (2023, 2024) for quarter in (1, 2, 3, 4)),
    "Q1-2025",
)

_BUILDER_MARKET_QUARTER_KEYS = {"builder", "micro_market", "quarter_label"}
_STATUS_COLUMNS = {"primary_units": "Primary", "secondary_units": "Secondary"}


def build_datasets(sales: DataFrame) -> DataFrame:
    """Build all ``DATASETS`` as one long-format table, pre-aggregating sales before computing the breakdowns."""
    builder_market_quarter = {
        name: keys
        for name, keys in DATASETS.items()
        if set(keys) <= _BUILDER_MARKET_QUARTER_KEYS
    }
    other_datasets = {
        name: keys
        for name, keys in DATASETS.items()
        if name not in builder_market_quarter
    }
    breakdown_dfs = (
        aggregate_breakdowns(
            totals(sales, *sorted(set().union(*datasets.values()))), datasets
        )
        for datasets in (builder_market_quarter, other_datasets)
    )
    return union_all(breakdown_dfs).select(*dataset_metrics())


def dataset_metrics() -> list[Column]:
    """Return the dataset columns to select from the output of ``aggregate_breakdowns``."""
    # Conversion rates are nearly equal across amenity tiers, so their chart needs two decimal places.
    conversion = F.when(F.col("breakdown") == "amenity", conversion_pct(2)).otherwise(
        conversion_pct(1)
    )
    return [
        F.col("breakdown").alias("dataset"),
        "key1",
        "key2",
        "units",
        round_amount("revenue", 0).alias("revenue_cr"),
        mean_price(2).alias("avg_price_cr"),
        F.col("bookings").alias("primary_count"),
        conversion.alias("conversion_pct"),
        mean_amenity(2).alias("avg_amenity"),
    ]


def kpi_cards(sales: DataFrame) -> DataFrame:
    """Return the headline KPIs across all sales as a single row."""
    # Pre-aggregate, since two distinct counts directly on sales would expand every row into three.
    builder_market_df = totals(sales, "builder", "micro_market")
    distinct_counts = [
        F.count_distinct("builder").alias("builders"),
        F.count_distinct("micro_market").alias("markets"),
    ]
    return totals(builder_market_df, also=distinct_counts).select(
        F.col("units").alias("total_units"),
        round_amount("revenue", 0).alias("total_revenue_cr"),
        mean_price(2).alias("avg_price_cr"),
        F.col("bookings").alias("primary_sales"),
        conversion_pct(1).alias("conversion_pct"),
        mean_amenity(2).alias("avg_amenity"),
        "builders",
        "markets",
    )


def quarter_trends(sales: DataFrame) -> DataFrame:
    """Return sales, revenue and primary share per stored quarter, numbered chronologically with nulls last."""
    keys = ("year", "quarter_number", "quarter_label")
    quarter_window = Window.orderBy(*map(F.asc_nulls_last, keys))
    return (
        totals(sales, *keys)
        .withColumn("position", F.row_number().over(quarter_window))
        .select(
            *keys,
            "position",
            F.col("units").alias("bookings"),
            round_amount("revenue", 0).alias("revenue_cr"),
            F.col("bookings").alias("primary_count"),
            conversion_pct(1).alias("primary_pct"),
        )
    )


def market_share(sales: DataFrame) -> DataFrame:
    """Return each market's share of total units and revenue. All non-primary sales count as secondary."""
    return totals(sales, "micro_market").select(
        "micro_market",
        "units",
        F.col("bookings").alias("primary_count"),
        F.expr("units - bookings").alias("secondary_count"),
        share_pct("units").alias("unit_share_pct"),
        share_pct("revenue").alias("revenue_share_pct"),
    )


def status_shares(
    sales: DataFrame, dimensions: Sequence[str] = ("micro_market", "sales_channel")
) -> DataFrame:
    """Return booking status percentages within each member of ``dimensions``, for stacked charts."""
    return aggregate_breakdowns(
        sales, {name: (name, "booking_status") for name in dimensions}
    ).select(
        F.col("breakdown").alias("dimension"),
        F.col("key1").alias("member"),
        F.col("key2").alias("booking_status"),
        "units",
        share_pct("units", "breakdown", "key1").alias("share_pct"),
    )


def builder_quarter_matrix(
    sales: DataFrame, quarters: Sequence[str] = MATRIX_QUARTERS
) -> DataFrame:
    """Pivot each builder's revenue by ``quarters``, with extra columns for all other quarters and the total."""
    label = F.col("quarter_label")
    revenue = F.col("revenue")
    conditions = {_column_name(quarter): label == quarter for quarter in quarters}
    conditions |= {"other_cr": ~label.isin(*quarters), "total_cr": F.lit(True)}
    agg_exprs = [
        round_amount(F.sum(F.when(condition, revenue)), 2).alias(name)
        for name, condition in conditions.items()
    ]
    return totals(sales, "builder", "quarter_label").groupBy("builder").agg(*agg_exprs)


def channel_status_matrix(sales: DataFrame) -> DataFrame:
    """Return primary and secondary unit counts per channel, plus the channel's total across all statuses."""
    status_counts = _pivot_units("booking_status", _STATUS_COLUMNS)
    return totals(sales, "sales_channel", also=status_counts).selectExpr(
        "sales_channel", *_STATUS_COLUMNS, "units AS total_units"
    )


def buyer_possession_matrix(sales: DataFrame) -> DataFrame:
    """Pivot each buyer type's units by possession stage, with an extra column for all other stages."""
    stages = {_column_name(stage): stage for stage in POSSESSION_STATUSES}
    return totals(
        sales, "buyer_type", also=_pivot_units("possession_status", stages)
    ).selectExpr("buyer_type", *stages, f"units - {' - '.join(stages)} AS other_stage")


def possession_stages(sales: DataFrame) -> DataFrame:
    """Return total, primary and secondary unit counts and revenue per possession stage."""
    return totals(
        sales, "possession_status", also=_pivot_units("booking_status", _STATUS_COLUMNS)
    ).select(
        "possession_status",
        "units",
        *_STATUS_COLUMNS,
        round_amount("revenue", 0).alias("revenue_cr"),
    )


def channel_nri_split(sales: DataFrame) -> DataFrame:
    """Count non-resident (NRI) and resident buyers per sales channel, using the stored flag."""
    return totals(sales, "sales_channel").select(
        "sales_channel",
        F.col("nri_units").alias("nri_buyers"),
        F.expr("units - nri_units").alias("resident_buyers"),
        nri_pct().alias("nri_share_pct"),
    )


def builder_amenity(sales: DataFrame) -> DataFrame:
    """Return the mean amenity score and the number of scored units per builder."""
    return totals(sales, "builder").select(
        "builder", "scored_units", mean_amenity(2).alias("avg_amenity")
    )


def _pivot_units(pivot_col: str, values_by_alias: Mapping[str, str]) -> list[Column]:
    """Build a sum of units for each given value of ``pivot_col``. Unmatched values yield 0 rather than null."""
    return [
        F.sum(F.when(F.col(pivot_col) == value, F.col("units")).otherwise(0)).alias(
            name
        )
        for name, value in values_by_alias.items()
    ]


def _column_name(label: str) -> str:
    return re.sub(r"\W+", "_", label.lower())
