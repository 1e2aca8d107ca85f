"""Test that streams match a full recomputation despite out-of-order batches and restarts at commit boundaries."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from deedbook.plans.summaries import read_summary
from deedbook.sources import csv_folder, staging
from deedbook.sources.filesystem import Location
from deedbook.sources.store import Store
from deedbook.sources.tables import DELIVERIES
from deedbook.streaming import deliveries, queries, sql
from tests.event_log import collect_task_metrics
from tests.odd_tables import csv_text
from tests.plain_csv import FILE_REJECTION_REASONS, read_file
from tests.support import (
    assert_same_rows,
    read_parquet,
    record,
    collect_rows,
    spark_settings,
    stopping,
    utc,
    write_parquet,
)


def run_with_restarts(spark, base_dir, table, rows, job):
    """Stream ``rows`` in three shuffled batches, injecting a failure just before one commit and just after another."""
    rows = random.Random(1).sample(rows, len(rows))

    def run_job():
        job(
            table.stream(spark, str(base_dir)),
            store=Store(spark, str(base_dir / "store")),
        ).awaitTermination()

    for batch_id in range(3):
        write_parquet(
            Path(table.path(base_dir)) / f"{batch_id}.parquet",
            table.schema,
            rows[batch_id::3],
        )
        if batch_id:
            with stopping(
                Location, "create_text", afterwards=batch_id == 2
            ), pytest.raises(StreamingQueryException):
                run_job()
        run_job()
    return Store(spark, str(base_dir / "store"))


def compute_expected_daily_counts(files):
    counts_by_day = {}
    for file in files:
        accepted, rejections = read_file(file["csv_text"])
        rejected_files = sum(
            reason in FILE_REJECTION_REASONS for _, reason in rejections
        )
        counts = counts_by_day.setdefault(file["delivered_at"].date(), Counter())
        counts.update(
            files=1,
            rejected=rejected_files,
            accepted=len(accepted),
            refused=len(rejections) - rejected_files,
        )
    return [(day, *counts.values()) for day, counts in counts_by_day.items()]


def test_daily_stats_match_python_reference(spark, any_dir):
    expected = compute_expected_daily_counts(read_parquet(DELIVERIES.path(any_dir)))

    assert_same_rows(collect_rows(queries.stream_file_ingest(spark, any_dir)), expected)


def test_ingests_each_file_id_exactly_once_across_restarts(spark, odd_dir, tmp_path):
    files = read_parquet(DELIVERIES.path(odd_dir))

    store = run_with_restarts(
        spark, tmp_path, DELIVERIES, files + files, deliveries.ingest_files
    )

    expected = compute_expected_daily_counts(files)
    assert_same_rows(collect_rows(store.read(deliveries.DAILY_STATS_TABLE)), expected)
    assert staging.staged(store).count() == sum(day[3] for day in expected)
    assert staging.quarantined(store).count() == sum(
        day[2] + day[4] for day in expected
    )


def test_ingest_folder_loads_new_files_while_running(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    store = Store(spark, str(tmp_path / "store"))
    query = deliveries.ingest_folder(str(inbox), store, every="0 seconds")
    try:
        for count in (1, 2):
            (partial_path := inbox / f"{count}.partial").write_text(
                csv_text([record()])
            )
            partial_path.rename(inbox / f"{count}.csv")
            query.processAllAvailable()
            assert staging.staged(store).count() == count
    finally:
        query.stop()


def test_ingest_folder_splits_large_file_across_tasks_and_rejects_empty_file(
    spark, tmp_path, monkeypatch
):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "large [1].csv").write_text(
        csv_text([record(buyer_comments="one\ntwo")] * 10_000)
    )
    (inbox / "failed.csv").touch()
    store = Store(spark, str(tmp_path / "store"))
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 1000)

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        tasks = collect_task_metrics(
            spark,
            lambda: deliveries.ingest_folder(str(inbox), store).awaitTermination(),
        )

    assert collect_rows(
        store.read(deliveries.DAILY_STATS_TABLE).drop("delivery_day").groupBy().sum()
    ) == [(2, 1, 10_000, 0)]
    assert (
        max(task["Input Metrics"]["Bytes Read"] for task in tasks)
        < (inbox / "large [1].csv").stat().st_size / 3
    )
