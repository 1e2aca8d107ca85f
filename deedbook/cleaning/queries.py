"""Queries for inspecting each cleaning step in isolation on a data directory's raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.cleaning import medians, steps
from deedbook.functions.numbers import round_half_even
from deedbook.operators.shaping import stack_variants
from deedbook.operators.sizing import repartition_if_small
from deedbook.sources.tables import RAW


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string with its parsed value."""
    raw = RAW.read(spark, data_dir).withColumn("price_text", F.col("ticket_price_cr"))
    return steps.parse_values(raw).selectExpr(
        "property_id", "price_text", "ticket_price_cr AS price_cr"
    )


def impute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's price after median imputation by raw market name, flagging imputed values."""
    parsed = steps.parse_values(repartition_if_small(RAW.read(spark, data_dir)))
    flagged = parsed.withColumn("was_missing", F.isnull("ticket_price_cr"))
    return medians.fill_from_own_medians(flagged, [medians.PRICE_BY_MARKET]).select(
        "property_id",
        "micro_market",
        round_half_even(
            F.col("ticket_price_cr"), steps.STORAGE_SCALES["ticket_price_cr"]
        ).alias("price_cr"),
        F.expr("was_missing AND ticket_price_cr IS NOT NULL").alias("was_filled"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the normalized columns, with its normalized value and row count."""
    unpivot_expr = stack_variants(
        {name: [name] for name in steps.NORMALIZED_COLUMNS}, "column_name", "raw_value"
    )
    column = F.col("column_name")
    raw_value = F.col("raw_value")
    clean_values = (
        F.when(column == name, steps.normalize_spelling(name, raw_value))
        for name in steps.NORMALIZED_COLUMNS
    )
    return (
        RAW.read(spark, data_dir)
        .select(unpivot_expr)
        .groupBy(column, raw_value)
        .agg(F.count("*").alias("row_count"))
        .select(
            column,
            raw_value,
            F.coalesce(*clean_values).alias("clean_value"),
            "row_count",
        )
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's size, amenity score and comment after imputation, with the grouping keys used."""
    return (
        repartition_if_small(RAW.read(spark, data_dir))
        .transform(steps.parse_values)
        .transform(steps.respell)
        .transform(
            medians.fill_from_own_medians,
            [medians.SIZE_BY_CONFIGURATION, medians.AMENITY_BY_MARKET],
        )
        .transform(steps.fill_comments)
        .transform(steps.round_for_storage)
        .select(
            "property_id",
            "micro_market",
            "configuration",
            "unit_size_sqft",
            "amenity_score",
            "buyer_comments",
        )
    )


def quarter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw purchase date string with its parsed date, year, quarter and quarter label."""
    raw = RAW.read(spark, data_dir).withColumn("date_text", F.col("purchase_quarter"))
    return steps.standardize_sales(raw).selectExpr(
        "project_id AS property_id",
        "date_text",
        "purchase_quarter AS purchase_date",
        "year",
        "quarter_number",
        "quarter_label",
    )


def sale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's price per square foot, flags, amenity tier and price segment, without imputation."""
    return steps.standardize_sales(RAW.read(spark, data_dir)).selectExpr(
        "project_id AS property_id",
        "ticket_price_cr AS price_cr",
        "price_per_sqft_l",
        "booking_flag",
        "nri_buyer_flag",
        "amenity_tier",
        "price_segment",
    )


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians for price, size and amenity score in a single pass over the export."""
    sales = steps.standardize(repartition_if_small(RAW.read(spark, data_dir)))
    return medians.approximate_medians(sales, medians.EXPORT_IMPUTATIONS)
