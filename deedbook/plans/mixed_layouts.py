"""Load exports with arbitrary column order and any of the common date formats."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deedbook.cleaning.date_formats import detect_date_formats, normalize_dates
from deedbook.cleaning.steps import clean_sales
from deedbook.operators.sizing import materialize_lookup
from deedbook.plans.csv_load import QUARANTINE_TABLE
from deedbook.sources import csv_records
from deedbook.sources.csv_folder import parse_folder
from deedbook.sources.scratch import materialize, scratch_scope
from deedbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PROVENANCE_COLUMNS = ("file_id", "date_format")


def load_mixed_folder(
    spark: SparkSession, input_folder: str, table_path: str
) -> DataFrame:
    """Load all CSV files under ``input_folder``, matching columns by name. See ``load_mixed_records``."""
    with scratch_scope(spark):
        return load_mixed_records(
            parse_folder(spark, input_folder, any_order=True), table_path
        )


def load_mixed_records(parsed_df: DataFrame, table_path: str) -> DataFrame:
    """Quarantine rejected records, then clean the rest and overwrite the table.

    Dates are parsed using the format detected for each file. Returns the table's rows with their
    ``file_id`` and ``date_format``.
    """
    parsed_df, warehouse = materialize(parsed_df, "parsed-records"), Warehouse(
        parsed_df.sparkSession, table_path
    )
    with warehouse.store.commit() as commit:
        commit.replace(QUARANTINE_TABLE, csv_records.get_rejected_content(parsed_df))

    date_formats_df = materialize_lookup(
        detect_date_formats(parsed_df.filter("reason IS NULL")), "date-formats"
    )
    for file_stats in date_formats_df.filter("2 * read < stated").toLocalIterator():
        log.warning(
            "Only %s of the %s dates in %s could be read",
            file_stats.read,
            file_stats.stated,
            file_stats.file_name,
        )
    records_df = normalize_dates(
        csv_records.accepted(parsed_df).join(
            date_formats_df.select(*_PROVENANCE_COLUMNS), "file_id"
        )
    )
    written_df = warehouse.replace(
        clean_sales(records_df, keep=_PROVENANCE_COLUMNS), notes=_PROVENANCE_COLUMNS
    )
    return written_df.select(
        *_PROVENANCE_COLUMNS, *written_df.drop(*_PROVENANCE_COLUMNS).columns
    )
