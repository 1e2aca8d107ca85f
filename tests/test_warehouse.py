"""Test that warehouse table loads are atomic, idempotent and leave unrelated data unchanged."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deedbook.operators.concurrency import run_concurrently
from deedbook.operators.shaping import create_small_df
from deedbook.plans import publishing, summaries
from deedbook.plans import sql as plans_sql
from deedbook.sources import scratch
from deedbook.sources.filesystem import Location
from deedbook.sources.merging import KeyedTable
from deedbook.sources.store import Store
from deedbook.sources.tables import FEED, LEDGER
from tests.support import (
    SimulatedJobFailure,
    assert_same_table,
    event,
    feed,
    ledger,
    raw,
    record,
    collect_rows,
    run_sql,
    sale,
    stopping,
    utc,
)

INITIAL_ROWS = [
    ("A", "Q1-2023", 6.0),
    ("B", "Q1-2024", 6.0),
    ("B", "Q1-2024", 6.0),
    ("C", "soon", 6.0),
]


def export(spark):
    return raw(spark, record(property_id="N", ticket_price_cr="9", nri_buyer=None))


def make_correction_feed(spark):
    return feed(
        spark,
        event(
            1,
            utc(1, 1),
            property_id="B",
            ticket_price_cr="9",
            purchase_quarter="2025-01-05",
        ),
    )


NEW_ROW = ("N", "Q1-2024", 9.0)


def test_conflicting_commit_fails_and_its_files_are_listed_as_superseded(
    spark, tmp_path
):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    with first_writer.commit() as commit:
        commit.replace("numbers", spark.range(1))

    with pytest.raises(FileExistsError), stale_writer.commit() as commit:
        commit.replace("numbers", spark.range(2))

    reopened = Store(spark, str(tmp_path))
    assert reopened.read("numbers").count() == 1
    assert [spark.read.parquet(folder).count() for folder in reopened.superseded()] == [
        2
    ]


def test_keyed_table_compaction_preserves_results(spark, tmp_path):
    table = KeyedTable(
        "sums",
        "key",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        most_batches=3,
    )
    store = Store(spark, str(tmp_path))

    for batch_id in range(1, 6):
        with store.commit() as commit:
            table.upsert(
                commit,
                create_small_df(spark, [(0, 1), (batch_id, 1)], "key INT, n LONG"),
            )
        assert dict(collect_rows(table.read(store))) == {0: batch_id} | dict.fromkeys(
            range(1, batch_id + 1), 1
        )
        assert len(store.folders("sums")) <= 3


def test_summary_refresh_matches_full_recompute_after_restart(spark, odd_dir, tmp_path):
    def run_refresh():
        inputs = LEDGER.read(spark, odd_dir), FEED.read(spark, odd_dir)
        return summaries.refresh_summary(
            *inputs, Store(spark, str(tmp_path)), ("builder", "quarter_label")
        )

    with stopping(Location, "create_text", at_call=4), pytest.raises(
        SimulatedJobFailure
    ):
        run_refresh()

    assert_same_table(
        run_refresh().drop("bookings"),
        run_sql(odd_dir, plans_sql.INCREMENTAL_BUILDER_SUMMARY),
    )


def test_corrected_extreme_price_does_not_affect_summary(spark, tmp_path):
    events = feed(
        spark,
        event(1, utc(1, 1), ticket_price_cr="1e300"),
        event(2, utc(2, 1), ticket_price_cr="0.1"),
    )
    initial_sales = ledger(spark, sale(project_id="other", ticket_price_cr=0.2))

    summary = summaries.refresh_summary(
        initial_sales, events, Store(spark, str(tmp_path)), ["builder"]
    )

    assert collect_rows(summary) == [("Acme", 2, 2, 0.3)]


def test_published_reports_match_standalone_runs(spark, odd_dir, tmp_path):
    publishing.publish_report_pack(spark, LEDGER.path(odd_dir), str(tmp_path))

    for name, report in publishing.REPORT_PACK.items():
        expected = report.build(LEDGER.read(spark, odd_dir)).toArrow()
        assert_same_table(Store(spark, str(tmp_path)).read(name), expected)


def test_scratch_scope_removes_only_tables_written_inside_it(spark):
    def write_scratch_table():
        [file, *_] = scratch.materialize(spark.range(1), "numbers").inputFiles()
        return Location(spark, file.rpartition("/")[0])

    unscoped_folder = write_scratch_table()
    with pytest.raises(SimulatedJobFailure), scratch.scratch_scope(spark):
        scoped_folders = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
        assert all(folder.exists() for folder in scoped_folders)
        raise SimulatedJobFailure

    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert scratch.scratch_path(spark, "numbers").startswith(str(tmp_path))

    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "numbers")
