"""Tests for CSV files with varying column orders and common date formats."""

from datetime import date

import pytest

from deedbook.plans import csv_load
from deedbook.schema import RAW_SCHEMA
from deedbook.sources import csv_folder
from tests.support import record

COLUMN_NAMES = RAW_SCHEMA.names


def write_export(folder, name, columns, dates, last_line=""):
    records = [
        record(property_id=f"{name}{i}", purchase_quarter=date_str)
        for i, date_str in enumerate(dates)
    ]
    lines = [
        ",".join(columns).upper(),
        *(",".join(str(row.get(column, "")) for column in columns) for row in records),
    ]
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.csv").write_bytes("\r\n".join([*lines, last_line]).encode())


def test_standard_load_warns_when_most_dates_fail_to_parse(spark, tmp_path, caplog):
    write_export(tmp_path / "inbox", "day_first", COLUMN_NAMES, ["13/02/2024"])

    csv_load.load_csv_folder(
        spark, *(str(tmp_path / name) for name in ("inbox", "backup", "table"))
    )

    assert "1 of 1 sales have no date of the form yyyy-MM-dd" in caplog.text
