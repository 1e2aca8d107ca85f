"""Impute missing numeric values with group medians."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.numbers import nan_to_null
from deedbook.operators.quantiles import exact_quantiles
from deedbook.operators.shaping import stack_variants
from deedbook.operators.sizing import materialize_lookup, fits_broadcast
from deedbook.sources.scratch import materialize

# The relative rank error of an approximate median is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


class ImputationSpec(NamedTuple):
    """Rule that imputes nulls in ``column`` with the median of rows sharing the same non-null ``key``."""

    column: str
    key: str


# Export prices are grouped by the raw market spelling; the other grouping keys are normalized.
PRICE_BY_SPELLING = ImputationSpec("ticket_price_cr", "market_spelling")
PRICE_BY_MARKET = ImputationSpec("ticket_price_cr", "micro_market")
SIZE_BY_CONFIGURATION = ImputationSpec("unit_size_sqft", "configuration")
AMENITY_BY_MARKET = ImputationSpec("amenity_score", "micro_market")

EXPORT_IMPUTATIONS = (PRICE_BY_SPELLING, SIZE_BY_CONFIGURATION, AMENITY_BY_MARKET)
STANDARD_MARKET_IMPUTATIONS = (
    PRICE_BY_MARKET,
    SIZE_BY_CONFIGURATION,
    AMENITY_BY_MARKET,
)


def compute_exact_medians(
    sales: DataFrame, fills: Sequence[ImputationSpec]
) -> DataFrame:
    """Return ``value_count`` and ``median_value`` per ``column_name`` and ``group_key``, omitting all-null groups."""
    keys = ["column_name", "group_key"]
    return exact_quantiles(
        _unpivot_group_values(sales, fills), keys, "value", {"median_value": 0.5}
    )


def approximate_medians(sales: DataFrame, fills: Sequence[ImputationSpec]) -> DataFrame:
    """Approximate ``compute_exact_medians`` with a single-pass sketch; all-null groups get a null median."""
    return (
        _unpivot_group_values(sales, fills)
        .groupBy("column_name", "group_key")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", 0.5, _RANK_ACCURACY).alias("median_value"),
        )
    )


def impute_with_medians(
    sales: DataFrame, medians: DataFrame, fills: Sequence[ImputationSpec]
) -> DataFrame:
    """Impute nulls in ``sales`` from a materialized medians table; groups with no median keep their nulls."""
    for column, key in fills:
        lookup = medians.filter(F.col("column_name") == column).select(
            "group_key", "median_value"
        )
        # If one key has high cardinality, the other lookups may still be small enough to broadcast individually.
        lookup = (
            F.broadcast(lookup)
            if fits_broadcast(medians)
            else materialize_lookup(lookup, "medians")
        )
        sales = (
            sales.join(lookup, F.col(key) == F.col("group_key"), "left")
            .withColumn(column, F.coalesce(column, "median_value"))
            .drop("group_key", "median_value")
        )
    return sales


def fill_from_own_medians(
    sales: DataFrame, fills: Sequence[ImputationSpec], approximate: bool = False
) -> DataFrame:
    """Impute nulls in ``sales`` with its own group medians, which are computed eagerly."""
    medians = (
        approximate_medians(sales, fills)
        if approximate
        else compute_exact_medians(sales, fills)
    )
    return impute_with_medians(sales, materialize(medians, "medians"), fills)


def _unpivot_group_values(
    sales: DataFrame, fills: Sequence[ImputationSpec]
) -> DataFrame:
    variants = {
        column: (key, nan_to_null(F.col(column).cast("double")))
        for column, key in fills
    }
    return sales.select(
        stack_variants(variants, "column_name", "group_key", "value")
    ).dropna(subset="group_key")
