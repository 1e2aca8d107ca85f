"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.cleaning.steps import clean_sales
from deedbook.operators.sizing import repartition_if_small
from deedbook.quality import audits, constraints, drift, validation
from deedbook.sources.tables import LEDGER, RAW


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the cleaned export and the ledger."""
    return drift.export_drift(
        clean_sales(repartition_if_small(RAW.read(spark, data_dir))),
        LEDGER.read(spark, data_dir),
    )


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five post-load validation checks on the ledger."""
    return validation.post_load_validation(LEDGER.read(spark, data_dir))


def required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the ledger's required columns."""
    return constraints.required_nulls(LEDGER.read(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw export IDs that are duplicated or already exist in the ledger."""
    return constraints.duplicate_ids(
        RAW.read(spark, data_dir), LEDGER.read(spark, data_dir)
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger values outside the documented value list or range for each column."""
    return audits.domain_violations(LEDGER.read(spark, data_dir))


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger IDs with stale derived columns."""
    return audits.derived_column_audit(LEDGER.read(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger sales whose price per square foot is an outlier for their market."""
    return audits.price_outliers(LEDGER.read(spark, data_dir))


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each market's revenue in the raw export would come from imputed prices."""
    return audits.imputation_impact(repartition_if_small(RAW.read(spark, data_dir)))
