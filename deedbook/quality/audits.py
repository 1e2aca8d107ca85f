"""Data quality audits for values that load successfully but may be incorrect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook import vocabulary
from deedbook.cleaning.steps import parse_values, normalize_spelling
from deedbook.functions.features import derived_columns, lakh_per_sqft
from deedbook.functions.numbers import is_finite
from deedbook.operators.quantiles import exact_quantiles
from deedbook.operators.shaping import stack_variants
from deedbook.operators.sizing import materialize_lookup, broadcast_if_small
from deedbook.sources.scratch import materialize

# Maximum absolute difference between the stored and recomputed price per square foot.
_PRICE_PER_SQFT_TOLERANCE = 0.0001
# An outlier lies more than this many interquartile ranges outside its market's quartiles.
OUTLIER_SPREAD_MULTIPLIER = 3


def domain_violations(sales: DataFrame) -> DataFrame:
    """Count null, valid and invalid values for each column with a documented value list or range."""
    price = F.col("ticket_price_cr")
    size = F.col("unit_size_sqft")
    rules = {
        "configuration": F.col("configuration").isin(*vocabulary.CONFIGURATIONS),
        "booking_status": F.col("booking_status").isin(*vocabulary.BOOKING_STATUSES),
        "possession_status": F.col("possession_status").isin(
            *vocabulary.POSSESSION_STATUSES
        ),
        "sales_channel": F.col("sales_channel").isin(*vocabulary.SALES_CHANNELS),
        "buyer_type": F.col("buyer_type").isin(*vocabulary.BUYER_TYPES),
        "nri_buyer": F.lower("nri_buyer").isin("yes", "no"),
        "amenity_score": F.col("amenity_score").between(0, 10),
        "ticket_price_cr": (price > 0) & is_finite(price),
        "unit_size_sqft": (size > 0) & is_finite(size),
    }
    counts = {name: [F.count(name), F.count_if(rule)] for name, rule in rules.items()}
    return sales.agg(
        F.count("*").alias("all_rows"),
        stack_variants(counts, "column_name", "filled_rows", "valid_rows"),
    ).selectExpr(
        "column_name",
        "all_rows - filled_rows AS null_rows",
        "valid_rows",
        "filled_rows - valid_rows AS violations",
    )


def derived_column_audit(sales: DataFrame) -> DataFrame:
    """Count rows whose stored value differs from the recomputed value, per ID and derived column."""
    match_conditions = {
        name: expected.eqNullSafe(F.col(name))
        for name, expected in derived_columns().items()
    }
    match_conditions["price_per_sqft_l"] = _nearly_equal(
        lakh_per_sqft(F.col("ticket_price_cr"), F.col("unit_size_sqft")),
        F.col("price_per_sqft_l"),
    )
    stale_columns = F.array(
        *(F.when(~is_match, name) for name, is_match in match_conditions.items())
    )
    return (
        sales.select("project_id", F.explode(stale_columns).alias("column_name"))
        .dropna(subset="column_name")
        .groupBy("project_id", "column_name")
        .agg(F.count("*").alias("stale_rows"))
    )


def price_outliers(
    sales: DataFrame, spreads: int = OUTLIER_SPREAD_MULTIPLIER
) -> DataFrame:
    """Return sales whose price per square foot is more than ``spreads`` IQRs outside their market's quartiles.

    This catches errors such as values entered in the wrong unit of measure.
    """
    priced_df = sales.dropna(subset=["micro_market", "price_per_sqft_l"])
    quartiles_df = exact_quantiles(
        priced_df, ["micro_market"], "price_per_sqft_l", {"q1": 0.25, "q3": 0.75}
    )
    bounds_df = quartiles_df.selectExpr(
        "micro_market",
        "double(q1) AS lower_quartile",
        "double(q3) AS upper_quartile",
        f"q1 - {spreads} * (q3 - q1) AS low_limit",
        f"q3 + {spreads} * (q3 - q1) AS high_limit",
    )
    return (
        priced_df.join(materialize_lookup(bounds_df, "outlier-limits"), "micro_market")
        .filter("price_per_sqft_l NOT BETWEEN low_limit AND high_limit")
        .selectExpr(
            "project_id",
            "micro_market",
            "ticket_price_cr",
            "unit_size_sqft",
            "price_per_sqft_l",
            "lower_quartile",
            "upper_quartile",
            "IF(price_per_sqft_l < low_limit, 'low', 'high') AS side",
        )
    )


def imputation_impact(raw_df: DataFrame) -> DataFrame:
    """Return each market's stated revenue and the revenue added by imputing missing prices.

    Imputation uses the median per raw market spelling. The last column shows the revenue it would add
    if market names were normalized first.
    """
    normalized_market = normalize_spelling("micro_market", F.col("spelling"))
    prices_df = parse_values(raw_df).selectExpr(
        "micro_market AS spelling", "ticket_price_cr AS price"
    )
    keys = ("spelling", "micro_market")
    groupings = stack_variants({key: [key] for key in keys}, "grouping", "name")
    stacked_df = prices_df.withColumn("micro_market", normalized_market).select(
        groupings, "price"
    )
    medians_df = materialize(
        exact_quantiles(stacked_df, ["grouping", "name"], "price", {"median": 0.5}),
        "price-medians",
    )
    spellings_df = (
        prices_df.groupBy("spelling")
        .agg(
            F.count("*").alias("units"),
            F.count("price").alias("priced"),
            F.sum("price").alias("stated"),
        )
        .withColumns(
            {"micro_market": normalized_market, "missing": F.expr("units - priced")}
        )
    )
    for key in keys:
        lookup_df = medians_df.filter(F.col("grouping") == key).selectExpr(
            f"name AS {key}", f"median AS by_{key}"
        )
        spellings_df = spellings_df.join(broadcast_if_small(lookup_df), key, "left")
    return spellings_df.groupBy("micro_market").agg(
        F.sum("units").alias("units"),
        F.sum("missing").alias("missing_prices"),
        F.expr("sum(IF(by_spelling IS NULL, 0, missing))").alias("filled_prices"),
        F.expr("zeroifnull(sum(stated))").alias("stated_revenue_cr"),
        F.expr("zeroifnull(sum(missing * by_spelling))").alias("filled_revenue_cr"),
        F.expr("zeroifnull(sum(missing * by_micro_market))").alias(
            "filled_if_standardised_cr"
        ),
    )


def _nearly_equal(expected: Column, actual: Column) -> Column:
    # Add a small epsilon so floating-point error does not reject a difference of exactly the tolerance.
    within_tolerance = F.abs(expected - actual) <= _PRICE_PER_SQFT_TOLERANCE * (
        1 + 1e-9
    )
    return F.coalesce(within_tolerance, expected.isNull() & actual.isNull())
