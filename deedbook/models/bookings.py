"""Primary booking models: odds ratios per feature and a propensity score per sale."""

import math
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.numbers import is_finite, nan_to_null
from deedbook.models.effects import AdditiveModel, Term
from deedbook.operators.shaping import create_small_df
from deedbook.operators.sizing import repartition_if_small
from deedbook.reports.growth import dated
from deedbook.sources.scratch import materialize

# Features of the explanatory model, left unscaled so that each odds ratio is per point, minute or stage.
FACTORS = {
    "amenity_score": "amenity_score",
    "connectivity_score": "connectivity_score",
    "locality_infra_score": "locality_infra_score",
    "avg_traffic_time_min": "avg_traffic_time_min",
    "log_price": "ln(ticket_price_cr)",
    "launch": "possession_status = 'Launch'",
    "under_construction": "possession_status = 'Under Construction'",
}

# Ridge penalties are expressed as pseudo-observations at p = 0.5, so their influence shrinks as the data grows.
_ROW_WEIGHT = 0.25
_PRIOR_ROWS = 20
# Features of the propensity model: categorical ones with their penalties, numeric ones with their typical ranges.
# There are many markets with similar conversion rates, so a market needs hundreds of sales to outweigh the prior.
_CATEGORY_PRIOR_ROWS = {
    "possession_status": _PRIOR_ROWS,
    "sales_channel": _PRIOR_ROWS,
    "micro_market": 500,
}
_BIN_RANGES = {"amenity_score": (4, 10), "avg_traffic_time_min": (0, 120)}
# Number of bins on each side of the midpoint of a numeric feature's range.
_NUM_BINS = 4
_NUM_SWEEPS = 2


def booking_drivers(sales: DataFrame) -> DataFrame:
    """Estimate each feature's odds ratio, controlling for the others, with an unregularized logistic regression.

    Only sales with a positive price and non-null, finite values for all other features are used.
    """
    feature_cols = (
        F.expr(sql_expr).cast("double").alias(name)
        for name, sql_expr in FACTORS.items()
    )
    all_finite = reduce(and_, (is_finite(F.col(name)) for name in FACTORS))
    features_df = materialize(
        sales.select(_booking_label().alias("label"), *feature_cols).filter(all_finite),
        "booking-factors",
    )
    rows_used, booking_rate = features_df.agg(F.count("*"), F.avg("label")).first()

    terms = ["intercept", *FACTORS]
    odds_ratios = [None] * len(terms)
    if rows_used > len(terms) and 0 < booking_rate < 1:
        train_df = repartition_if_small(features_df).select(
            "label", array_to_vector(F.array(*FACTORS)).alias("features")
        )
        model = GeneralizedLinearRegression(
            family="binomial", tol=1e-6, maxIter=50
        ).fit(train_df)
        odds_ratios = np.exp([model.intercept, *model.coefficients]).tolist()
    result_rows = [(term, ratio, rows_used) for term, ratio in zip(terms, odds_ratios)]
    return create_small_df(
        sales.sparkSession,
        result_rows,
        "term STRING, odds_ratio DOUBLE, rows_used BIGINT",
    )


def booking_propensity(sales: DataFrame) -> DataFrame:
    """Return the latest quarter's sales, each scored with the ``probability`` that it is a primary booking.

    A ridge logistic regression is trained on all earlier quarters. Sales with identical features are pre-aggregated,
    so training iterations do not rescan the sales. If there are no earlier sales, the probability is 0.5.
    """
    sales = dated(sales)
    quarterly_df = sales.groupBy("period").agg(
        F.count("*").alias("units"), F.sum(_booking_label()).alias("bookings")
    )
    train_quarters = sorted(quarterly_df.collect())
    latest_period = train_quarters.pop().period if train_quarters else None
    units = sum(row.units for row in train_quarters)
    bookings = sum(row.bookings for row in train_quarters)
    scoring_df = sales.filter(F.col("period") == latest_period).drop("period")
    if not 0 < bookings < units:
        return scoring_df.withColumn(
            "probability", F.lit(bookings / units if units else 0.5)
        )

    baseline_log_odds = F.lit(math.log(bookings / (units - bookings)))
    train_df = (
        sales.filter(F.col("period") < latest_period)
        .groupBy(
            *_CATEGORY_PRIOR_ROWS,
            *(
                binned_col.alias(name)
                for name, binned_col in _binned_features().items()
            ),
        )
        .agg(F.avg(_booking_label()).alias("label"), F.count("*").alias("units"))
        .withColumn("offset", baseline_log_odds)
    )
    terms = [
        Term((name,), prior_rows * _ROW_WEIGHT)
        for name, prior_rows in _CATEGORY_PRIOR_ROWS.items()
    ]
    terms += [Term((), _PRIOR_ROWS * _ROW_WEIGHT, name) for name in _binned_features()]
    model = AdditiveModel(terms, logistic=True).fit(
        materialize(train_df, "booking-history"), _NUM_SWEEPS
    )
    predictions_df = model.predict(
        scoring_df.withColumns({"offset": baseline_log_odds, **_binned_features()})
    )
    return predictions_df.select(
        *scoring_df.columns, F.col("prediction").alias("probability")
    )


def _booking_label() -> Column:
    return F.col("booking_flag").eqNullSafe(1).cast("double")


def _binned_features() -> dict[str, Column]:
    return {
        f"{name}_step": _step(name, *bounds) for name, bounds in _BIN_RANGES.items()
    }


def _step(name: str, lower: float, upper: float) -> Column:
    """Scale a column to [-1, 1] and bin it, clipping out-of-range values and imputing missing ones with the midpoint."""
    scaled = (nan_to_null(F.col(name).cast("double")) - (lower + upper) / 2) / (
        (upper - lower) / 2
    )
    return (
        F.rint(
            F.least(F.greatest(F.zeroifnull(scaled), F.lit(-1.0)), F.lit(1.0))
            * _NUM_BINS
        )
        / _NUM_BINS
    )
