"""Primary key, not-null and text length constraints for the warehouse table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.hashing import fingerprint
from deedbook.operators.sizing import materialize_lookup, fits_broadcast
from deedbook.quality.profile import null_counts
from deedbook.sources.scratch import materialize

KEY = "project_id"
REQUIRED_COLUMNS = ("micro_market", "builder")
# Maximum length, in characters, of each length-limited column.
TEXT_LIMITS = {
    "project_id": 20,
    "micro_market": 100,
    "builder": 100,
    "configuration": 20,
    "booking_status": 50,
    "quarter_label": 20,
}

LOADED = "loaded"


def required_nulls(sales: DataFrame) -> DataFrame:
    """Count the nulls in each required column."""
    return null_counts(sales.select(*REQUIRED_COLUMNS))


def duplicate_ids(raw_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return IDs that would violate the primary key: duplicated in the export or already in ``sales``.

    ``distinct_rows`` is 1 when all rows for an ID are exact duplicates. Row fingerprints are shuffled
    instead of full rows.
    """
    versions_df = raw_df.groupBy("property_id", *fingerprint(*raw_df.columns)).count()
    export_df = versions_df.selectExpr(
        "property_id", "count AS raw_rows", "1L AS distinct_rows", "0L AS ledger_rows"
    )
    ledger_df = sales.selectExpr(KEY, "0L", "0L", "1L")
    return (
        export_df.union(ledger_df)
        .groupBy("property_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("raw_rows", "distinct_rows", "ledger_rows")
            )
        )
        .filter("raw_rows > 1 OR (raw_rows = 1 AND ledger_rows > 0)")
    )


def check_constraints(sales: DataFrame) -> DataFrame:
    """Deduplicate ``sales`` and add each row's number of ``copies`` and constraint ``outcome``.

    The outcome is the first match among duplicate_key, missing_required, too_long and loaded. Distinct
    rows that share an ID all fail with duplicate_key, since there is no way to tell which is correct.
    Only rows with a duplicate ID are compared with each other.
    """
    duplicate_ids_df = _find_duplicate_ids(sales, "repeats")
    flagged_df = sales.join(duplicate_ids_df, KEY, "left")
    if not fits_broadcast(duplicate_ids_df):
        flagged_df = materialize(flagged_df, "marked-rows")

    unique_df = flagged_df.filter("repeats IS NULL").selectExpr(
        *sales.columns, "1L AS copies", "false AS contested"
    )
    versions_df = (
        flagged_df.filter("repeats")
        .groupBy(*sales.columns)
        .agg(F.count("*").alias("copies"))
    )
    versions_df = materialize(versions_df, "repeated-rows")
    checked_df = versions_df.join(
        _find_duplicate_ids(versions_df, "contested"), KEY, "left"
    )
    return unique_df.unionByName(checked_df).select(
        *sales.columns, "copies", _constraint_outcome().alias("outcome")
    )


def _find_duplicate_ids(df: DataFrame, flag_col: str) -> DataFrame:
    """Return a lookup of the IDs that occur more than once in ``df``, with ``flag_col`` set to true."""
    return materialize_lookup(
        df.groupBy(KEY).agg((F.count("*") > 1).alias(flag_col)).filter(flag_col),
        "repeated-ids",
    )


def _constraint_outcome() -> Column:
    missing_required = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in TEXT_LIMITS.items()
    )
    return (
        F.when(F.col("contested"), "duplicate_key")
        .when(F.expr(missing_required), "missing_required")
        .when(F.expr(too_long), "too_long")
        .otherwise(LOADED)
    )
