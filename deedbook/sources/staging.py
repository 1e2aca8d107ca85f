"""Staging and quarantine storage for parsed CSV records: valid records are staged, rejected ones quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.sources import csv_records
from deedbook.sources.store import Store, with_partition_key

RECORDS_TABLE = "csv_records"
_STAGED, _QUARANTINED = "staged", "quarantined"


def partition_by_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add a partition key so a single write to ``RECORDS_TABLE`` populates both staging and quarantine."""
    return with_partition_key(
        parsed_df, F.when(F.isnull("reason"), _STAGED).otherwise(_QUARANTINED)
    )


def staged(store: Store) -> DataFrame:
    """Return the accepted records with their source file IDs."""
    return csv_records.accepted(store.read(RECORDS_TABLE, [_STAGED]))


def quarantined(store: Store) -> DataFrame:
    """Return the rejected files and records with their rejection reason and content."""
    return csv_records.get_rejected_content(store.read(RECORDS_TABLE, [_QUARANTINED]))
