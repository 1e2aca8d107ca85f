"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedbook.functions.dates import utc_day
from deedbook.plans.file_loads import load_new_files, load_new_paths
from deedbook.sources.csv_folder import watch_folder, find_zero_byte_files
from deedbook.sources.merging import merge_deltas
from deedbook.sources.store import Commit, Store
from deedbook.streaming.batches import start_stream

DAILY_STATS_TABLE = "daily_account"


def ingest_files(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Stage or quarantine each file in ``deliveries`` exactly once and update ``DAILY_STATS_TABLE`` by UTC day."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        _update_daily_stats(commit, load_new_files(commit, batch_df, skip_resent=False))

    return start_stream(deliveries, store, process_batch, every)


def ingest_folder(
    input_dir: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest existing and new CSV files from a directory, like ``ingest_files``. Only file paths are streamed."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        _update_daily_stats(
            commit,
            load_new_paths(
                commit, batch_df, find_zero_byte_files(batch_df.sparkSession, input_dir)
            ),
        )

    return start_stream(
        watch_folder(store.spark, input_dir), store, process_batch, every
    )


def _update_daily_stats(commit: Commit, load_log_df: DataFrame) -> None:
    deltas_df = load_log_df.select(
        utc_day(F.col("delivered_at")).alias("delivery_day"),
        F.lit(1).alias("files"),
        F.expr("int(status = 'rejected')").alias("rejected_files"),
        F.col("rows_loaded").alias("accepted_records"),
        F.col("rows_refused").alias("rejected_records"),
    )
    merge_deltas(commit, DAILY_STATS_TABLE, deltas_df, ["delivery_day"])
