"""Per-sale price estimates, for imputing missing prices more accurately than the market median."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.cleaning.steps import standardize_sales
from deedbook.models.effects import AdditiveModel, Term
from deedbook.sources.scratch import materialize

_FACTORS = ("micro_market", "builder", "size_band", "amenity_points", "quarter_label")
# Sizes are bucketed into bands about 8% wide, so a size entered in the wrong unit falls into its own band.
_SIZE_BANDS_PER_LOG_UNIT = 12
# Prices (in crore) are clipped to this range in both training and prediction.
_PRICE_LIMITS = (1e-4, 1e6)
# Ridge penalty, expressed as a pseudo-count of rows so that its influence shrinks as the data grows.
_PRIOR_ROWS = 0.2
_NUM_SWEEPS = 2


def estimate_prices(raw_df: DataFrame, num_folds: int = 2) -> DataFrame:
    """Return each record's stated price and an estimate from its size, market, builder, amenities and quarter.

    Log price is fitted with an additive model. Properties are hashed into ``num_folds`` folds and
    predicted out of fold, so a property's own price never leaks into its estimate. Records with identical
    features are pre-aggregated, so fitting does not rescan them. If there are no prices to train on, the
    estimate is 1.
    """
    records = materialize(_with_factors(raw_df, num_folds), "price-factors")
    training_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold"))
    ).alias("fold")
    training_df = (
        records.filter("stated_price_cr > 0")
        .select(training_folds, *_FACTORS, "stated_price_cr")
        .groupBy("fold", *_FACTORS, F.lit(0.0).alias("offset"))
        .agg(
            F.avg(_clip_log_price(F.ln("stated_price_cr"))).alias("label"),
            F.count("*").alias("units"),
        )
    )
    terms = [
        Term(("fold",), 0.0),
        *(Term(("fold", factor), _PRIOR_ROWS) for factor in _FACTORS),
    ]
    model = AdditiveModel(terms).fit(
        materialize(training_df, "price-cells"), _NUM_SWEEPS
    )
    estimate = F.exp(_clip_log_price(F.col("prediction"))).alias("estimate_cr")
    predictions = model.predict(records.withColumn("offset", F.lit(0.0)))
    return predictions.select(
        "property_id", "micro_market", "stated_price_cr", estimate
    )


def _with_factors(raw_df: DataFrame, num_folds: int) -> DataFrame:
    size_band = (
        F.rint(F.ln("unit_size_sqft") * _SIZE_BANDS_PER_LOG_UNIT)
        .try_cast("int")
        .cast("string")
    )
    return standardize_sales(raw_df).select(
        F.col("project_id").alias("property_id"),
        F.col("ticket_price_cr").alias("stated_price_cr"),
        F.pmod(F.xxhash64("project_id"), num_folds).cast("int").alias("fold"),
        "micro_market",
        "builder",
        F.coalesce(size_band, "configuration").alias("size_band"),
        F.rint("amenity_score").try_cast("int").alias("amenity_points"),
        "quarter_label",
    )


def _clip_log_price(log_price: Column) -> Column:
    lower, upper = (F.lit(math.log(limit)) for limit in _PRICE_LIMITS)
    return F.least(F.greatest(log_price, lower), upper)
