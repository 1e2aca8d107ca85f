"""Revenue and demand trends. Quarters are derived from the purchase date, so undated sales are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.dates import QUARTERS_PER_YEAR, quarter_index, quarter_start
from deedbook.functions.numbers import ratio
from deedbook.reports.totals import totals


def dated(sales: DataFrame) -> DataFrame:
    """Filter to sales with a purchase date and add the sequential quarter index as ``period``."""
    return sales.dropna(subset="purchase_quarter").withColumn(
        "period", quarter_index(F.col("purchase_quarter"))
    )


def prior_year_value(value_col: str, keys: Sequence[str]) -> Column:
    """Return ``value_col`` for the same ``keys`` exactly four quarters earlier, given rows aggregated by period.

    Uses a range frame rather than a row frame, so quarters without sales do not shift the comparison.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rangeBetween(-QUARTERS_PER_YEAR, -QUARTERS_PER_YEAR)
    )
    return F.max(value_col).over(window)


def yoy_growth(revenue_col: str = "revenue") -> Column:
    """Return growth from ``prior_revenue`` to ``revenue_col`` as a fraction, or null if the base is null or 0."""
    return ratio(
        F.expr(f"coalesce({revenue_col}, 0) - prior_revenue"), F.col("prior_revenue")
    )


def growth_metrics() -> list[Column]:
    """Return the report columns for revenue, prior-year revenue and year-over-year growth."""
    return [
        F.col("revenue").cast("double").alias("revenue_cr"),
        F.col("prior_revenue").cast("double").alias("prior_revenue_cr"),
        yoy_growth().alias("yoy_growth"),
    ]


def yoy_growth_quarter(sales: DataFrame) -> DataFrame:
    """Return year-over-year revenue growth per builder and quarter. A null builder marks the overall total."""
    with_overall_df = totals(dated(sales), "builder", "period").withColumn(
        "builder", F.explode(F.array("builder", F.lit(None)))
    )
    return (
        totals(with_overall_df, "builder", "period")
        .withColumn("prior_revenue", prior_year_value("revenue", ["builder"]))
        .select("builder", _year(), _quarter_number(), *growth_metrics())
    )


def yoy_growth_year(sales: DataFrame) -> DataFrame:
    """Return year-over-year revenue growth per market and year, comparing only quarters with sales that year."""
    return (
        totals(dated(sales), "micro_market", "period")
        .withColumn("prior_revenue", prior_year_value("revenue", ["micro_market"]))
        .groupBy("micro_market", _year())
        .agg(
            F.count("*").cast("int").alias("quarters"),
            F.sum("revenue").alias("revenue"),
            F.sum("prior_revenue").alias("prior_revenue"),
        )
        .select("micro_market", "year", "quarters", *growth_metrics())
    )


def market_momentum(sales: DataFrame) -> DataFrame:
    """Return quarterly totals, unit growth and trailing four-quarter revenue for each non-null market.

    Missing quarters between a market's first and last sale are filled with zeros.
    """
    market_window = Window.partitionBy("micro_market").orderBy("period")
    # Fill gaps by exploding each quarter with sales into all quarters up to the next one with sales.
    gap_filled_df = (
        _market_quarter_totals(sales)
        .withColumn(
            "until", F.coalesce(F.lead("period").over(market_window) - 1, "period")
        )
        .withColumn("covered", F.explode(F.sequence("period", "until")))
        .selectExpr(
            "micro_market",
            "covered AS period",
            "IF(covered = period, units, 0) AS units",
            "IF(covered = period, coalesce(revenue, 0), 0) AS revenue",
        )
    )
    previous_units = F.lag("units").over(market_window)
    trailing_year_window = market_window.rowsBetween(
        1 - QUARTERS_PER_YEAR, Window.currentRow
    )
    return gap_filled_df.select(
        "micro_market",
        quarter_start(F.col("period")).alias("quarter_start"),
        "units",
        F.col("revenue").cast("double").alias("revenue_cr"),
        F.try_divide(F.col("units") - previous_units, previous_units).alias(
            "units_growth"
        ),
        F.sum("revenue")
        .over(trailing_year_window)
        .cast("double")
        .alias("trailing_revenue_cr"),
    )


def seasonality(sales: DataFrame) -> DataFrame:
    """Compute a seasonal demand index per non-null market and quarter of the year.

    The index is relative to the market's mean quarterly units, so 1 means no seasonal effect. Each
    season is normalized by the number of times it occurs in the data's date range.
    """
    units_by_season = [
        F.expr(f"sum(IF(period % 4 = {season}, units, 0))")
        for season in range(QUARTERS_PER_YEAR)
    ]
    global_window = Window.partitionBy()
    markets_df = (
        _market_quarter_totals(sales)
        .groupBy("micro_market")
        .agg(
            F.array(*units_by_season).alias("by_season"),
            F.sum("units").alias("market_units"),
            F.min(F.min("period")).over(global_window).alias("earliest"),
            F.max(F.max("period")).over(global_window).alias("latest"),
        )
    )
    return (
        markets_df.select("*", F.posexplode("by_season").alias("season", "units"))
        .withColumn(
            "periods",
            F.expr(
                "size(filter(sequence(earliest, latest), period -> period % 4 = season))"
            ),
        )
        .filter("periods > 0")
        .selectExpr(
            "micro_market",
            "season + 1 AS quarter_number",
            "periods",
            "units",
            "(units / periods) / (market_units / (latest - earliest + 1)) AS seasonal_index",
        )
    )


def _market_quarter_totals(sales: DataFrame) -> DataFrame:
    return totals(dated(sales).dropna(subset="micro_market"), "micro_market", "period")


def _year() -> Column:
    return F.floor(F.col("period") / QUARTERS_PER_YEAR).cast("int").alias("year")


def _quarter_number() -> Column:
    return (F.col("period") % QUARTERS_PER_YEAR + 1).alias("quarter_number")
