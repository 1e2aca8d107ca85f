"""End-to-end load from the offices' CSV files to a validated warehouse table."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deedbook.cleaning.steps import DEFAULT_CLEANING_RULES, CleaningRules, clean_sales
from deedbook.operators.concurrency import run_concurrently
from deedbook.operators.shaping import create_small_df
from deedbook.plans.loads import warn_of_lost_dates
from deedbook.plans.publishing import publish_run_report
from deedbook.quality.profile import null_counters
from deedbook.quality.validation import post_load_validation
from deedbook.sources import csv_records
from deedbook.sources.backup import write_backup
from deedbook.sources.csv_folder import parse_folder
from deedbook.sources.scratch import COMPRESSION_OPTIONS, materialize, scratch_scope
from deedbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "csv_quarantine"
REMAINING_NULLS_TABLE = "remaining_nulls"
VALIDATION_TABLE = "validation"


def load_csv_folder(
    spark: SparkSession,
    input_folder: str,
    backup_folder: str,
    table_path: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    append_load_id: str | None = None,
) -> Warehouse:
    """Load all CSV files under ``input_folder`` into the warehouse at ``table_path``. See ``load_records``."""
    with scratch_scope(spark):
        return load_records(
            parse_folder(spark, input_folder),
            backup_folder,
            table_path,
            rules,
            append_load_id,
        )


def load_records(
    parsed_df: DataFrame,
    backup_folder: str,
    table_path: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    append_load_id: str | None = None,
) -> Warehouse:
    """Quarantine rejected records, then clean, back up, load and validate the rest as one batch.

    Overwrites the table, or appends idempotently if ``append_load_id`` is given. The backup is written
    first, so it exists even if the load fails. ``QUARANTINE_TABLE``, ``REMAINING_NULLS_TABLE``, the run
    report and ``VALIDATION_TABLE`` are saved in the warehouse's store and describe the latest load.
    """
    spark = parsed_df.sparkSession
    warehouse = Warehouse(spark, table_path)
    if append_load_id is not None and warehouse.has_appended(append_load_id):
        log.info("Load %s is in the table already", append_load_id)
        return _validate_warehouse(warehouse)
    parsed_df, parse_metrics = _materialize_with_metrics(
        parsed_df, "parsed-records", [F.expr("count_if(reason IS NULL) AS accepted")]
    )
    cleaned_df = clean_sales(csv_records.accepted(parsed_df), rules)
    cleaned_df, null_counts = _materialize_with_metrics(
        cleaned_df, "cleaned-sales", null_counters(cleaned_df)
    )
    accepted_count = parse_metrics["accepted"]
    null_counts_df = create_small_df(
        spark, null_counts.items(), "column_name STRING, null_count LONG"
    )
    warn_of_lost_dates(null_counts, accepted_count, rules)

    with warehouse.store.commit() as commit:
        run_concurrently(
            spark,
            lambda: write_backup(cleaned_df, backup_folder),
            lambda: commit.replace(
                QUARANTINE_TABLE, csv_records.get_rejected_content(parsed_df)
            ),
            lambda: commit.replace(
                REMAINING_NULLS_TABLE, null_counts_df.filter("null_count > 0")
            ),
            lambda: publish_run_report(commit, cleaned_df),
        )
    if append_load_id is None:
        warehouse.replace(cleaned_df, clustered=True, expected_rows=accepted_count)
    else:
        warehouse.append(cleaned_df, append_load_id)
    log.info("Loaded %s rows into %s", accepted_count, table_path)
    return _validate_warehouse(warehouse)


def _materialize_with_metrics(
    df: DataFrame, label: str, metrics: list[Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and return it with the values of ``metrics`` observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *metrics), label, COMPRESSION_OPTIONS),
        observation.get,
    )


def _validate_warehouse(warehouse: Warehouse) -> Warehouse:
    with warehouse.store.commit() as commit:
        commit.replace(VALIDATION_TABLE, post_load_validation(warehouse.read()))
    return warehouse
