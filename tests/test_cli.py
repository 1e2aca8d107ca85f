"""End-to-end CLI tests that read and write files on disk."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from deedbook.catalog import FEED_JOBS, REPORTS, discover_queries
from deedbook.cli import main
from deedbook.schema import FEED_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA, VIEW_SCHEMA
from deedbook.sources.scratch import shared_folder
from tests.odd_tables import csv_text
from tests.support import (
    event,
    make_quarter_columns,
    ledger,
    read_parquet,
    record,
    sale,
    utc,
    write_parquet,
)

SALES = [
    sale(project_id="A", ticket_price_cr=4, **make_quarter_columns(2023, 1)),
    sale(project_id="B", ticket_price_cr=6),
    sale(
        project_id="C",
        ticket_price_cr=9,
        builder="Zed",
        micro_market=None,
        booking_flag=0,
    ),
]


def call(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Provide a function that runs a command and returns the given columns of its result, sorted."""

    def run_command(*args, columns):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        call(*args, "--output", output_path)
        return sorted(
            (
                tuple(row[name] for name in columns.split())
                for row in read_parquet(output_path)
            ),
            key=str,
        )

    return run_command


@pytest.fixture
def warehouse(spark, tmp_path):
    write_parquet(tmp_path / "ledger.parquet", LEDGER_SCHEMA, SALES)
    call("cluster", tmp_path / "ledger.parquet", tmp_path / "warehouse")
    return str(tmp_path / "warehouse")


@pytest.fixture
def feed_file(tmp_path):
    events = [
        event(1, utc(1, 1), property_id="B"),
        event(2, utc(1, 2), property_id="N", ticket_price_cr=None),
    ]
    write_parquet(tmp_path / "feed.parquet", FEED_SCHEMA, events)
    return tmp_path / "feed.parquet"


def test_feed_jobs_process_all_available_events(ask, warehouse, feed_file, tmp_path):
    call("archive", feed_file, warehouse, tmp_path / "archive")

    assert ask(
        "show", tmp_path / "archive", "events", columns="project_id ticket_price_cr"
    ) == [("B", 6.0), ("N", 5.0)]
    for job, expected_count in zip(FEED_JOBS, (2, 1, 2, 2), strict=True):
        assert (
            len(ask("follow", job, feed_file, tmp_path / job, columns=""))
            == expected_count
        )


def test_reports_and_measures_apply_slicers(ask, warehouse):
    slicers = "--builders", "Acme", "--quarters", "Q1-2024", "Q2-2024"

    assert ask(
        "report",
        "kpi_cards",
        warehouse,
        *slicers,
        columns="total_units total_revenue_cr",
    ) == [(1, 6.0)]
    assert ask(
        "measure", warehouse, "--by", "year", *slicers, columns="year yoy_growth"
    ) == [(2024, 0.5)]


def test_sql_column_names_are_case_insensitive(ask, warehouse):
    statement = "SELECT Builder AS name, SUM(Ticket_Price_Cr) AS total FROM homes GROUP BY Builder"

    assert ask(
        "sql", warehouse, statement, "--view", "homes", columns="name total"
    ) == [("Acme", 10.0), ("Zed", 9.0)]


def test_lists_current_and_superseded_table_folders(ask, warehouse, tmp_path, capsys):
    store_path = tmp_path / "published"
    assert ("total_records", 3) in ask(
        "pack", warehouse, store_path, columns="report units"
    )
    for _ in range(2):
        assert ("kpis", 3) in ask(
            "dashboard", warehouse, store_path, columns="dataset units"
        )

    call("folders", store_path, "dashboard")
    [current_folder] = capsys.readouterr().out.split()
    call("superseded", store_path)
    superseded_folders = capsys.readouterr().out.split()

    assert list(Path(current_folder).glob("*.json"))
    assert len(superseded_folders) == 2 and current_folder not in superseded_folders


def test_command_cleans_up_intermediate_tables(spark, ask, odd_dir):
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    files_before = set(scratch_dir.rglob("*.parquet"))

    assert ask("run", "run_summary", odd_dir, columns="column_count") == [(26,)]
    assert set(scratch_dir.rglob("*.parquet")) == files_before


def test_rejects_table_missing_sales_columns(spark, feed_file):
    with pytest.raises(ValueError, match="lack the columns.*builder"):
        call("report", "kpi_cards", feed_file)


def test_report_names_match_query_names():
    assert REPORTS.keys() <= discover_queries().keys()


def test_dashboard_and_report_pack_apply_slicers(ask, warehouse, tmp_path):
    store_path = tmp_path / "published"
    slicers = ("--builders", "Acme", "--quarters", "Q1-2024")
    write_parquet(
        views_path := tmp_path / "views.parquet",
        VIEW_SCHEMA,
        [{"view_id": 1, "builders": ["Zed"]}],
    )

    assert ("total_records", 1) in ask(
        "pack", warehouse, store_path, *slicers, columns="report units"
    )
    assert ("kpis", 1, 6.0) in ask(
        "dashboard", warehouse, store_path, *slicers, columns="dataset units revenue_cr"
    )
    call("dashboard", warehouse, store_path, "--views", views_path)
    assert (
        ask("show", store_path, "sliced_dashboard", columns="view_id units revenue_cr")
        == [(1, 1, 9.0)] * 13
    )


def test_drift_history_and_mixed_layout_commands(ask, warehouse, feed_file, tmp_path):
    write_parquet(
        export_path := tmp_path / "export.parquet",
        RAW_SCHEMA,
        [record(developer_name="New")],
    )
    (csv_path := tmp_path / "export.csv").write_text(
        csv_text([record(purchase_quarter="31/12/2024")])
    )

    assert ("builder", 1) in ask(
        "drift", export_path, warehouse, columns="column_name unseen_rows"
    )
    assert ("B", 1) in ask(
        "history",
        warehouse,
        feed_file,
        tmp_path / "history",
        columns="project_id version",
    )
    assert ask("gather", csv_path, warehouse, columns="date_format count") == [
        ("dd/MM/yyyy", 1)
    ]
