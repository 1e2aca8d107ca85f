"""Queries that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.models import (
    bookings,
    name_clusters,
    price_index,
    prices,
    segments,
    themes,
)
from deedbook.operators.sizing import repartition_if_small
from deedbook.sources.tables import LEDGER, RAW


def project_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each project name in the ledger to its likely canonical spelling."""
    return name_clusters.project_name_clusters(LEDGER.read(spark, data_dir))


def market_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each market name in the ledger to its likely canonical spelling."""
    return name_clusters.market_name_clusters(LEDGER.read(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly index of price per square foot, controlling for project mix."""
    return price_index.mix_adjusted_price_index(LEDGER.read(spark, data_dir))


def booking_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how amenities, location, price and possession stage affect the odds of a primary booking."""
    return bookings.booking_drivers(LEDGER.read(spark, data_dir))


def booking_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a primary booking for each sale in the ledger's latest quarter."""
    return bookings.booking_propensity(LEDGER.read(spark, data_dir)).select(
        "project_id",
        "possession_status",
        "sales_channel",
        "booking_flag",
        "probability",
    )


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stated and estimated price for each record in the raw export."""
    return prices.estimate_prices(repartition_if_small(RAW.read(spark, data_dir)))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale in the ledger to one of five segments."""
    return segments.buyer_segments(LEDGER.read(spark, data_dir)).select(
        "project_id",
        "buyer_type",
        "ticket_price_cr",
        "unit_size_sqft",
        "amenity_score",
        "connectivity_score",
        "segment",
    )


def comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the ledger's comment themes by buyer type and by builder."""
    return themes.comment_themes(LEDGER.read(spark, data_dir))
