"""Trial runs of the load and publish jobs against the tables in a data folder.

Each run writes to new folders under ``spark.checkpoint.dir`` and returns its output, so the data folder
is never modified. Loads that need an existing warehouse start from a copy of the ledger.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from deedbook.cleaning.steps import clean_sales
from deedbook.operators.sizing import repartition_if_small
from deedbook.plans import csv_load, file_loads, history, publishing, summaries
from deedbook.reports.totals import totals_by_dimension
from deedbook.sources import csv_records
from deedbook.sources.backup import read_backup, write_backup
from deedbook.sources.scratch import materialize, scratch_path
from deedbook.sources.store import Store
from deedbook.sources.tables import DELIVERIES, FEED, LEDGER, RAW, VIEWS


def csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records from the delivered CSV files, typed but not cleaned."""
    return csv_records.accepted(
        csv_records.parse_deliveries(DELIVERIES.read(spark, data_dir))
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected files and records from the deliveries, and return them with their rejection reasons."""
    rejected_df = csv_records.get_rejected_content(
        csv_records.parse_deliveries(DELIVERIES.read(spark, data_dir))
    )
    with Store(spark, scratch_path(spark, "quarantine")).commit() as commit:
        return csv_records.get_rejects(
            commit.replace(csv_load.QUARANTINE_TABLE, rejected_df)
        )


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files end to end and return the warehouse table."""
    parsed_df = csv_records.parse_deliveries(DELIVERIES.read(spark, data_dir))
    return csv_load.load_records(
        parsed_df, scratch_path(spark, "backup"), scratch_path(spark, "warehouse")
    ).read()


def resumable_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered files in monthly batches and return the load log."""
    load_log_df = file_loads.load_by_month(
        DELIVERIES.read(spark, data_dir), Store(spark, scratch_path(spark, "staging"))
    )
    return load_log_df.select("file_id", "file_name", "status", "rows_loaded")


def incremental_builder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger summary per builder and quarter after applying the feed in monthly batches."""
    sales_df = LEDGER.read(spark, data_dir)
    feed_df = FEED.read(spark, data_dir)
    store = Store(spark, scratch_path(spark, "builder-summary"))
    return summaries.refresh_summary(
        sales_df, feed_df, store, ("builder", "quarter_label")
    ).drop("bookings")


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each sale in the ledger and the feed, with its validity period."""
    store = Store(spark, scratch_path(spark, "history"))
    return history.update_history(
        LEDGER.read(spark, data_dir), FEED.read(spark, data_dir), store
    ).selectExpr(
        *("project_id", "version", "event_id", "valid_from", "valid_to", "is_current"),
        *("ticket_price_cr AS price_cr", "booking_flag"),
    )


def csv_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned raw export to a CSV backup and read it back."""
    backup_folder = scratch_path(spark, "backup")
    write_backup(
        clean_sales(repartition_if_small(RAW.read(spark, data_dir))), backup_folder
    )
    return read_backup(spark, backup_folder)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run report for the cleaned raw export and return its one-row summary."""
    cleaned_df = clean_sales(repartition_if_small(RAW.read(spark, data_dir)))
    with Store(spark, scratch_path(spark, "run-report")).commit() as commit:
        return publishing.publish_run_report(commit, cleaned_df)


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fifteen standard reports from the ledger and return their manifest."""
    return publishing.publish_report_pack(
        spark, LEDGER.require(spark, data_dir), scratch_path(spark, "reports")
    )


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the nine dashboard datasets built from the ledger."""
    return publishing.publish_dashboard_extract(
        LEDGER.read(spark, data_dir), scratch_path(spark, "dashboard")
    )


def sliced_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return all thirteen dashboard page datasets for each saved view, built from the ledger."""
    sales_df = LEDGER.read(spark, data_dir)
    views_df = VIEWS.read(spark, data_dir)
    return publishing.publish_sliced_dashboard(
        sales_df, views_df, scratch_path(spark, "dashboard")
    )


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ledger's measures for every combination of the four slicers."""
    return publishing.publish_measure_cube(
        LEDGER.read(spark, data_dir), scratch_path(spark, "cube")
    )
