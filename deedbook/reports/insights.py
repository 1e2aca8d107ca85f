"""Rankings, buyer personas and statistical significance tests for conversion rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import ratio
from deedbook.operators.quantiles import exact_quantiles
from deedbook.operators.shaping import (
    join_null_safe,
    stack_variants,
    top_per_group,
    union_all,
)
from deedbook.reports.standard import builder_ranking
from deedbook.reports.totals import (
    aggregate_breakdowns,
    totals_by_dimension,
    conversion_pct,
    mean_price,
    nri_pct,
    share_pct,
    totals,
)

# Metrics used to compare the members of each dimension in the headline insights.
HEADLINE_METRICS = {
    "micro_market": ("units", "conversion_pct"),
    "builder": ("revenue_cr", "avg_price_cr"),
    "configuration": ("units",),
    "sales_channel": ("conversion_pct",),
    "amenity_tier": ("conversion_pct",),
    "quarter_label": ("revenue_cr",),
}

TESTED_DIMENSIONS = (
    "micro_market",
    "builder",
    "configuration",
    "sales_channel",
    "possession_status",
    "buyer_type",
    "amenity_tier",
    "price_segment",
)

_PREFERENCES = {
    "top_market": "micro_market",
    "top_configuration": "configuration",
    "top_channel": "sales_channel",
    "top_possession": "possession_status",
}


def insight_extremes(sales: DataFrame) -> DataFrame:
    """Return the highest and lowest non-null member per headline metric, breaking ties by ascending name."""
    metrics = {
        "units": [F.col("units").cast("double")],
        "conversion_pct": [conversion_pct()],
        "revenue_cr": [F.col("revenue").cast("double")],
        "avg_price_cr": [mean_price()],
    }
    metric_keys = [
        f"{dimension}.{metric}"
        for dimension, names in HEADLINE_METRICS.items()
        for metric in names
    ]
    return (
        totals_by_dimension(sales, list(HEADLINE_METRICS))
        .select("dimension", "member", stack_variants(metrics, "metric", "value"))
        .filter(F.concat_ws(".", "dimension", "metric").isin(metric_keys))
        .dropna()
        .groupBy("dimension", "metric")
        .agg(
            F.min_by("member", F.struct(-F.col("value"), "member")).alias(
                "highest_member"
            ),
            F.max("value").alias("highest_value"),
            F.min_by("member", F.struct("value", "member")).alias("lowest_member"),
            F.min("value").alias("lowest_value"),
        )
        .withColumn("spread", F.expr("highest_value - lowest_value"))
    )


def quarter_leaders(sales: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` builders by revenue in each quarter, with their share of the quarter's revenue."""
    builders_df = totals(
        sales.dropna(subset="ticket_price_cr"), "quarter_label", "builder"
    )
    shares_df = builders_df.withColumn(
        "share_pct", share_pct("revenue", "quarter_label")
    )
    return top_per_group(
        shares_df, ["quarter_label"], builder_ranking(), count
    ).selectExpr(
        "quarter_label",
        "position",
        "builder",
        "CAST(revenue AS DOUBLE) AS revenue_cr",
        "share_pct",
    )


def top_projects_by_market(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` named projects by revenue in each market, with their share of its total units."""
    projects_df = totals(
        sales.dropna(subset="project_name"), "micro_market", "builder", "project_name"
    )
    top_projects_df = top_per_group(
        projects_df,
        ["micro_market"],
        [*builder_ranking(), F.asc("project_name")],
        count,
    )
    # Join the market totals: a window would send all of a market's projects, which grow with the data, to one task.
    market_totals_df = totals(sales, "micro_market").selectExpr(
        "micro_market", "units AS market_units"
    )
    return join_null_safe(top_projects_df, market_totals_df, ["micro_market"]).select(
        "micro_market",
        "position",
        "builder",
        "project_name",
        "units",
        F.col("revenue").cast("double").alias("revenue_cr"),
        ratio(100 * F.col("units"), F.col("market_units")).alias("unit_share_pct"),
    )


def buyer_personas(sales: DataFrame) -> DataFrame:
    """Return the median price, conversion rate, NRI share and most frequent preferences per buyer type."""
    preferences_df = aggregate_breakdowns(
        sales, {name: ("buyer_type", column) for name, column in _PREFERENCES.items()}
    )
    mode_exprs = [
        F.expr(
            f"min_by(key2, struct(-units, key2)) FILTER (WHERE breakdown = '{name}' AND key2 IS NOT NULL)"
        )
        for name in _PREFERENCES
    ]
    # Each sale is counted once per breakdown, which inflates the unit count but does not affect the shares.
    personas_df = totals(
        preferences_df,
        F.col("key1").alias("buyer_type"),
        also=[
            mode_expr.alias(name) for name, mode_expr in zip(_PREFERENCES, mode_exprs)
        ],
    )
    medians_df = exact_quantiles(
        sales, ["buyer_type"], "ticket_price_cr", {"median_price": 0.5}
    )
    return personas_df.join(medians_df, "buyer_type", "left").select(
        "buyer_type",
        F.expr(f"units div {len(_PREFERENCES)}").alias("units"),
        F.col("median_price").cast("double").alias("median_price_cr"),
        conversion_pct().alias("conversion_pct"),
        nri_pct().alias("nri_pct"),
        *_PREFERENCES,
    )


def amenity_correlation(sales: DataFrame) -> DataFrame:
    """Compute the row-level Pearson correlation of amenity score and booking flag, overall and per market."""
    scopes = stack_variants(
        {"all": [F.lit(None).cast("string")], "market": ["micro_market"]},
        "scope",
        "micro_market",
    )
    scored_df = sales.dropna(subset="amenity_score").select(
        scopes, F.col("amenity_score").cast("double").alias("score"), "booking_flag"
    )
    overall_placeholder_df = sales.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("scope")
    )
    has_variance = F.expr(
        "min(score) < max(score) AND min(booking_flag) < max(booking_flag)"
    )
    pearson = F.expr(
        "try_divide(covar_pop(score, booking_flag), stddev_pop(score) * stddev_pop(booking_flag))"
    )
    return (
        union_all([scored_df, overall_placeholder_df])
        .groupBy("scope", "micro_market")
        .agg(
            F.count("score").alias("units"),
            F.when(
                has_variance, F.least(F.greatest(pearson, F.lit(-1.0)), F.lit(1.0))
            ).alias("correlation"),
        )
    )


def conversion_significance(sales: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square for each dimension against booking, with Cramer's V as the effect size."""
    dimension_window = Window.partitionBy("dimension")
    overall_rate = F.sum("bookings").over(dimension_window) / F.sum("units").over(
        dimension_window
    )
    members_df = totals_by_dimension(sales, TESTED_DIMENSIONS).withColumn(
        "rate", overall_rate
    )
    # With a binary outcome, a member's two contingency table cells reduce to this single term.
    # It is null if either outcome never occurs.
    chi_square_term = F.expr(
        "try_divide(pow(bookings - units * rate, 2), units * rate * (1 - rate))"
    )
    stats_df = members_df.groupBy("dimension").agg(
        F.count("*").alias("members"),
        F.when(F.count("*") > 1, F.sum(chi_square_term)).alias("chi_square"),
        F.sum("units").alias("units"),
    )
    dimensions_df = sales.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(TESTED_DIMENSIONS))).alias("dimension")
    )
    return dimensions_df.join(stats_df, "dimension", "left").selectExpr(
        "dimension",
        "coalesce(members, 0) AS members",
        "chi_square",
        "sqrt(IF(chi_square > units, 1, chi_square / units)) AS cramers_v",
    )
