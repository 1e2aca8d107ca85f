"""Reports on property prices and builder price positioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import ratio
from deedbook.operators.quantiles import exact_quantiles
from deedbook.operators.shaping import stack_variants
from deedbook.reports.growth import dated
from deedbook.reports.totals import mean_price, mean_price_per_sqft, share_pct, totals


def price_benchmarks(sales: DataFrame) -> DataFrame:
    """Return the exact median, 10th and 90th percentile prices per market and configuration."""
    keys = ["micro_market", "configuration"]
    amounts = stack_variants(
        {"ticket": ["ticket_price_cr"], "per_sqft": ["price_per_sqft_l"]},
        "kind",
        "amount",
    )
    priced = sales.dropna(subset="ticket_price_cr").select(*keys, amounts)
    quantiles = exact_quantiles(
        priced, [*keys, "kind"], "amount", {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    return quantiles.groupBy(*keys).agg(
        F.expr("max(value_count) FILTER (WHERE kind = 'ticket')").alias("priced_units"),
        F.expr("max(double(p10)) FILTER (WHERE kind = 'ticket')").alias("p10_price_cr"),
        F.expr("max(double(p50)) FILTER (WHERE kind = 'ticket')").alias(
            "median_price_cr"
        ),
        F.expr("max(double(p90)) FILTER (WHERE kind = 'ticket')").alias("p90_price_cr"),
        F.expr("max(double(p50)) FILTER (WHERE kind = 'per_sqft')").alias(
            "median_price_per_sqft_l"
        ),
    )


def configuration_value(sales: DataFrame) -> DataFrame:
    """Return the unit share, mean price and mean price per square foot for each configuration."""
    return totals(sales, "configuration").select(
        "configuration",
        "units",
        share_pct("units").alias("unit_share_pct"),
        mean_price(2).alias("avg_price_cr"),
        mean_price_per_sqft(4).alias("avg_price_per_sqft_l"),
    )


def price_segment_mix(sales: DataFrame) -> DataFrame:
    """Return the distribution of units across the stored price segments per builder and configuration."""
    keys = ("builder", "configuration", "price_segment")
    return totals(sales, *keys).select(
        *keys,
        "units",
        F.expr("units - priced_units").alias("unpriced_units"),
        F.col("revenue").cast("double").alias("revenue_cr"),
        share_pct("units", "builder", "configuration").alias("share_pct"),
    )


def builder_price_premium(sales: DataFrame) -> DataFrame:
    """Return each builder's price per square foot relative to competitors; a ratio above 1 is a premium.

    Each sale is compared with other builders' sales in the same market, configuration and quarter. Their
    mean is derived by subtracting the builder's own totals from the group totals, which avoids a self-join.
    """
    keys = ("micro_market", "configuration", "period")
    comparable = (
        dated(sales)
        .filter("price_per_sqft_l > 0")
        .dropna(subset=["micro_market", "configuration"])
    )
    competitor_price_sum, competitor_units = (
        F.sum(name).over(Window.partitionBy(*keys)) - F.col(name)
        for name in ("sqft_price_sum", "units")
    )
    return (
        totals(comparable, *keys, "builder")
        .withColumn("rivals_mean", ratio(competitor_price_sum, competitor_units))
        .groupBy("builder")
        .agg(
            F.sum("units").alias("units"),
            F.expr("sum(IF(rivals_mean IS NULL, 0, units))").alias("compared_units"),
            F.expr("sum(try_divide(double(sqft_price_sum), rivals_mean))").alias(
                "ratio_sum"
            ),
        )
        .selectExpr(
            "builder",
            "units",
            "compared_units",
            "try_divide(ratio_sum, compared_units) AS price_ratio",
        )
    )
