"""CLI command handlers. Each returns a DataFrame to display, or None."""

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from deedbook.catalog import FEED_JOBS, REPORTS, discover_queries
from deedbook.cleaning.medians import EXPORT_IMPUTATIONS, STANDARD_MARKET_IMPUTATIONS
from deedbook.cleaning.steps import CleaningRules, clean_sales
from deedbook.plans import csv_load, loads, publishing
from deedbook.plans.history import update_history
from deedbook.plans.mixed_layouts import load_mixed_folder
from deedbook.quality.drift import export_drift
from deedbook.quality.validation import post_load_validation
from deedbook.reports.measures import evaluate
from deedbook.reports.slicers import SLICED_COLUMNS, SlicerSelection
from deedbook.sources.database import DatabaseTable
from deedbook.sources.sales import as_sales, read_database_sales, read_sales
from deedbook.sources.store import Store
from deedbook.sources.tables import FEED, RAW, VIEWS
from deedbook.sources.warehouse import Warehouse
from deedbook.streaming.deliveries import ingest_folder
from deedbook.streaming.feed import clean_and_append

# Database credentials are read from environment variables to keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "DEEDBOOK_DB_USER", "password": "DEEDBOOK_DB_PASSWORD"}


def load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Clean, back up, load and validate a folder of CSV files, optionally publishing to a database."""
    warehouse = csv_load.load_csv_folder(
        spark,
        given.csv_folder,
        given.backup_folder,
        given.warehouse,
        _build_cleaning_rules(given),
        given.append_as,
    )
    if given.url is None:
        return warehouse.store.read(csv_load.VALIDATION_TABLE)
    target = _build_database_table(spark, given, given.url)
    publishing.publish_to_database(warehouse.read(), target)
    return post_load_validation(read_database_sales(target))


def gather(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load CSV files with mixed column orders and date formats, and show counts by date format."""
    return (
        load_mixed_folder(spark, given.csv_folder, given.warehouse)
        .groupBy("date_format")
        .count()
    )


def refresh(spark: SparkSession, given: Namespace) -> None:
    """Replace the warehouse table with a cleaned export."""
    loads.full_refresh(
        RAW.read_at(spark, given.export),
        Warehouse(spark, given.warehouse),
        _build_cleaning_rules(given),
    )


def append(spark: SparkSession, given: Namespace) -> None:
    """Append a cleaned export to the warehouse table; idempotent per load ID."""
    export = RAW.read_at(spark, given.export)
    loads.append_export(
        export,
        Warehouse(spark, given.warehouse),
        given.load_id,
        _build_cleaning_rules(given),
    )


def reload(spark: SparkSession, given: Namespace) -> DataFrame:
    """Reload one quarter of the warehouse table from an export."""
    export = RAW.read_at(spark, given.export)
    return loads.reload_quarter(
        export,
        Warehouse(spark, given.warehouse),
        given.quarter,
        _build_cleaning_rules(given),
    )


def upsert(spark: SparkSession, given: Namespace) -> DataFrame:
    """Merge a feed of new sales and corrections into the warehouse table."""
    merged = loads.upsert_corrections(
        FEED.read_at(spark, given.feed),
        Warehouse(spark, given.warehouse),
        _build_cleaning_rules(given),
    )
    return merged.groupBy("origin").count()


def history(spark: SparkSession, given: Namespace) -> DataFrame:
    """Apply feed events to the version history, which is initialized from the loaded sales."""
    return update_history(
        _load_sales(spark, given),
        FEED.read_at(spark, given.feed),
        Store(spark, given.store),
    )


def drift(spark: SparkSession, given: Namespace) -> DataFrame:
    """Measure a cleaned export's per-column drift from the existing sales before loading it."""
    return export_drift(
        clean_sales(RAW.read_at(spark, given.export), _build_cleaning_rules(given)),
        _load_sales(spark, given),
    )


def enforce(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load sales that satisfy the key, not-null and length constraints; quarantine the rest."""
    return (
        loads.constrained_load(
            _load_sales(spark, given), Warehouse(spark, given.warehouse)
        )
        .groupBy("outcome")
        .count()
    )


def cluster(spark: SparkSession, given: Namespace) -> None:
    """Write sales to a warehouse table clustered for filtering; source and target may be the same folder."""
    Warehouse(spark, given.warehouse).replace(_load_sales(spark, given), clustered=True)


def watch(spark: SparkSession, given: Namespace) -> None:
    """Stage or quarantine each new CSV file in a folder, and record daily ingestion statistics."""
    ingest_folder(
        given.csv_folder, Store(spark, given.store), given.every
    ).awaitTermination()


def follow(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a streaming job to update its results with new feed events."""
    job = FEED_JOBS[given.job]
    store = Store(spark, given.store)
    job.start(FEED.stream_at(spark, given.feed), store, given.every).awaitTermination()
    return job.read(store)


def archive(spark: SparkSession, given: Namespace) -> None:
    """Clean new feed events, impute missing values with the loaded sales' medians, and append each event once."""
    events = FEED.stream_at(spark, given.feed)
    clean_and_append(
        events, _load_sales(spark, given), Store(spark, given.store), given.every
    ).awaitTermination()


def report(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a report, check or model on the sales that match the slicer filters."""
    return REPORTS[given.report](_load_filtered_sales(spark, given))


def measure(spark: SparkSession, given: Namespace) -> DataFrame:
    """Evaluate measures with the given grouping columns and slicer filters."""
    return evaluate(
        _load_sales(spark, given), given.measures, given.by, _build_slicers(given)
    )


def sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a Spark SQL statement on the sales."""
    _load_sales(spark, given).createOrReplaceTempView(given.view)
    return spark.sql(given.statement)


def pack(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish the fifteen standard reports for the sales that match the slicer filters."""
    return publishing.publish_report_pack(
        spark, given.warehouse, given.store, _build_slicers(given)
    )


def dashboard(spark: SparkSession, given: Namespace) -> DataFrame:
    """Publish the dashboard datasets and measure cube for the sales that match the slicer filters."""
    sales = _load_filtered_sales(spark, given)
    if given.views:
        publishing.publish_sliced_dashboard(
            sales, VIEWS.read_at(spark, given.views), given.store
        )
    publishing.publish_measure_cube(sales, given.store)
    return publishing.publish_dashboard_extract(sales, given.store)


def database(spark: SparkSession, given: Namespace) -> DataFrame:
    """Copy the sales to an indexed database table and show its control totals."""
    target = _build_database_table(spark, given, given.url)
    should_append = given.append or given.append_as is not None
    return publishing.publish_to_database(
        _load_sales(spark, given), target, should_append, given.append_as
    )


def register(spark: SparkSession, given: Namespace) -> None:
    """Register the warehouse table as a Spark catalog view that later loads keep up to date."""
    Warehouse(spark, given.warehouse).register(given.view)


def show(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show a table from a store, such as a quarantine table or a saved report."""
    return Store(spark, given.store).read(given.table)


def folders(spark: SparkSession, given: Namespace) -> None:
    """Print the current data folders of a store table, for external tools to read."""
    print(*Store(spark, given.store).folders(given.table), sep="\n")


def superseded(spark: SparkSession, given: Namespace) -> None:
    """Print the folders of a store that are no longer in use."""
    print(*Store(spark, given.store).superseded(), sep="\n")


def run(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a named query on the tables in a data folder without modifying them."""
    return discover_queries()[given.query](spark, given.data_folder)


def _load_filtered_sales(spark: SparkSession, given: Namespace) -> DataFrame:
    return _build_slicers(given).apply(_load_sales(spark, given, given.quarters))


def _load_sales(
    spark: SparkSession, given: Namespace, quarters: list[str] | None = None
) -> DataFrame:
    if given.sales.startswith("jdbc:"):
        return read_database_sales(_build_database_table(spark, given, given.sales))
    if given.sales.startswith("table:"):
        return as_sales(spark.table(given.sales.removeprefix("table:")))
    return read_sales(spark, given.sales, quarters)


def _build_database_table(
    spark: SparkSession, given: Namespace, url: str
) -> DatabaseTable:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseTable(
        spark,
        url,
        given.db_schema,
        given.db_table,
        credentials,
        given.db_connections,
        given.db_long_texts,
    )


def _build_cleaning_rules(given: Namespace) -> CleaningRules:
    imputations = (
        STANDARD_MARKET_IMPUTATIONS if given.standard_markets else EXPORT_IMPUTATIONS
    )
    return CleaningRules(
        given.date_format,
        given.missing_category,
        imputations,
        given.approximate_medians,
    )


def _build_slicers(given: Namespace) -> SlicerSelection:
    return SlicerSelection(
        **{slicer: getattr(given, slicer) for slicer in SLICED_COLUMNS}
    )
