"""Incremental loading of delivered CSV files into a staging table, with a log of processed files.

Records and log entries are committed atomically, so an interrupted run leaves each file either fully
loaded and logged, or not loaded at all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.months import split_by_month
from deedbook.operators.shaping import union_all
from deedbook.operators.sizing import broadcast_if_small
from deedbook.sources import staging
from deedbook.sources.csv_folder import parse_files
from deedbook.sources.csv_records import parse_deliveries
from deedbook.sources.csv_syntax import file_rejection_reason
from deedbook.sources.merging import compact
from deedbook.sources.scratch import materialize
from deedbook.sources.store import Commit, Store

LOAD_LOG_TABLE = "load_log"


def load_by_month(deliveries_df: DataFrame, store: Store) -> DataFrame:
    """Load unprocessed files in one batch per UTC delivery month and return the full load log."""
    for batch_df in split_by_month(deliveries_df, "delivered_at"):
        with store.commit() as commit:
            load_new_files(commit, batch_df, skip_resent=True)
    return store.read(LOAD_LOG_TABLE)


def load_new_files(
    commit: Commit, deliveries_df: DataFrame, skip_resent: bool
) -> DataFrame:
    """Stage or quarantine the content of files not yet in the load log, and return their new log entries.

    A file's ``status`` is ``rejected`` (no records or a bad header), ``resent`` (content identical to an
    earlier file; only with ``skip_resent``) or ``loaded``.
    """
    files_df = _get_delivery_metadata(deliveries_df)
    load_log_df = (
        commit.store.read(LOAD_LOG_TABLE)
        if LOAD_LOG_TABLE in commit.store
        else files_df.limit(0)
    )
    files_df = materialize(
        files_df.join(load_log_df, "file_id", "left_anti"), "new-files"
    )
    if skip_resent:
        files_df = materialize(_mark_resent(files_df, load_log_df), "new-files")

    ids_to_load_df = broadcast_if_small(
        files_df.filter("status != 'resent'").select("file_id")
    )
    contents_df = deliveries_df.join(ids_to_load_df, "file_id", "left_semi")
    # Deduplicating shuffles the full file contents, so only do it if the batch has duplicate deliveries.
    if not files_df.filter("copies > 1").isEmpty():
        contents_df = contents_df.dropDuplicates(["file_id"])
    return _stage_files(commit, files_df.drop("copies"), parse_deliveries(contents_df))


def load_new_paths(
    commit: Commit, listed_files_df: DataFrame, empty_files_df: DataFrame
) -> DataFrame:
    """Stage or quarantine unprocessed files from a file listing, and return their new log entries.

    Files in ``listed_files_df`` are read by ``path``, and large ones are split across tasks. Empty files
    are passed separately in ``empty_files_df``.
    """
    files_df = union_all([listed_files_df, empty_files_df])
    if LOAD_LOG_TABLE in commit.store:
        files_df = files_df.join(
            commit.store.read(LOAD_LOG_TABLE), "file_id", "left_anti"
        )
    files_df = materialize(files_df, "new-files")
    paths = [row.path for row in files_df.select("path").dropna().collect()]
    log_entries_df = files_df.drop("path").withColumns(
        {"digest": F.lit(None).cast("string"), "status": F.lit("loaded")}
    )
    return _stage_files(
        commit,
        log_entries_df,
        parse_files(files_df.sparkSession, paths, files_df.filter("path IS NULL")),
    )


def _stage_files(
    commit: Commit, files_df: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    for table in (staging.RECORDS_TABLE, LOAD_LOG_TABLE):
        compact(commit, table)
    staged_df = commit.append(
        staging.RECORDS_TABLE, staging.partition_by_outcome(parsed_df)
    )
    file_stats_df = staged_df.groupBy("file_id").agg(
        F.expr("count_if(reason IS NULL)").alias("rows_loaded"),
        F.expr("count_if(reason IN ('too_many_fields', 'bad_number'))").alias(
            "rows_refused"
        ),
        F.expr("any(reason IN ('empty_file', 'bad_header'))").alias("is_rejected"),
    )
    log_entries_df = files_df.join(file_stats_df, "file_id", "left").withColumn(
        "status", F.expr("IF(is_rejected, 'rejected', status)")
    )
    return commit.append(
        LOAD_LOG_TABLE,
        log_entries_df.drop("is_rejected").fillna(0, ["rows_loaded", "rows_refused"]),
    )


def _get_delivery_metadata(deliveries_df: DataFrame) -> DataFrame:
    """Return the metadata of each distinct delivery, with its occurrence count in ``copies``."""
    csv_text = F.col("csv_text")
    status = F.when(file_rejection_reason(csv_text).isNull(), "loaded").otherwise(
        "rejected"
    )
    return deliveries_df.groupBy(
        "file_id",
        "file_name",
        "delivered_at",
        F.sha2(csv_text, 256).alias("digest"),
        status.alias("status"),
    ).agg(F.count("*").alias("copies"))


def _mark_resent(files_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    # Join back on file_id rather than digest to avoid skew when the same content is resent many times.
    originals_df = (
        files_df.groupBy("digest")
        .agg(F.min_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id"))
        .join(load_log_df, "digest", "left_anti")
        .select("file_id", F.lit(True).alias("is_original"))
    )
    return (
        files_df.join(originals_df, "file_id", "left")
        .withColumn(
            "status",
            F.expr("IF(status = 'loaded' AND is_original IS NULL, 'resent', status)"),
        )
        .drop("is_original")
    )
