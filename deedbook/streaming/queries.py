"""Queries that run each streaming job over all available input in a data directory and return its result.

The jobs write to new directories under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedbook.sources.scratch import scratch_path
from deedbook.sources.store import Store
from deedbook.sources.tables import DELIVERIES, FEED, LEDGER
from deedbook.streaming import deliveries


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of files, rejected files, and accepted and rejected records per delivery day."""
    return _run_stream_to_completion(
        deliveries.ingest_files, DELIVERIES.stream(spark, data_dir)
    ).read(deliveries.DAILY_STATS_TABLE)


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery], stream_df: DataFrame, *other_inputs: DataFrame
) -> Store:
    store = Store(
        stream_df.sparkSession, scratch_path(stream_df.sparkSession, job.__name__)
    )
    job(stream_df, *other_inputs, store).awaitTermination()
    return store
