"""Row-level expressions for the eight derived sales columns."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook import vocabulary
from deedbook.functions.dates import quarter_label
from deedbook.functions.numbers import nan_to_null, round_half_even


def lakh_per_sqft(price: Column, size: Column) -> Column:
    """Return the unrounded price per square foot in lakh, or null if either input is missing or size is 0."""
    return nan_to_null(F.try_divide(price * vocabulary.LAKH_PER_CRORE, size))


def equals_flag(text: Column, target: str) -> Column:
    """Return 1 if lowercased ``text`` equals ``target``, otherwise 0 (including for null)."""
    return F.lower(text).eqNullSafe(target).cast("int")


def bucketize(
    value: Column, thresholds: Mapping[float, str], default_label: str
) -> Column:
    """Return the label of the highest threshold ``value`` meets, or ``default_label`` if null or below them all."""
    cases = (
        F.when(value >= threshold, thresholds[threshold])
        for threshold in sorted(thresholds, reverse=True)
    )
    return F.coalesce(*cases, F.lit(default_label))


@cache
def derived_columns() -> Mapping[str, Column]:
    """Map each derived warehouse column to its expression over the source columns."""
    price = F.col("ticket_price_cr")
    purchase_date = F.col("purchase_quarter")
    score = F.col("amenity_score")
    return {
        "price_per_sqft_l": round_half_even(
            lakh_per_sqft(price, F.col("unit_size_sqft")), 4
        ),
        "year": F.year(purchase_date),
        "quarter_number": F.quarter(purchase_date),
        "quarter_label": quarter_label(purchase_date),
        "booking_flag": equals_flag(F.col("booking_status"), "primary"),
        "nri_buyer_flag": equals_flag(F.col("nri_buyer"), "yes"),
        "amenity_tier": bucketize(
            score, vocabulary.AMENITY_TIERS, vocabulary.LOWEST_AMENITY_TIER
        ),
        "price_segment": bucketize(
            price, vocabulary.PRICE_SEGMENTS, vocabulary.LOWEST_PRICE_SEGMENT
        ),
    }
