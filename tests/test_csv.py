"""Tests for parsing and loading CSV deliveries and folders."""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deedbook.cleaning.sql import build_cleaned_query
from deedbook.plans import csv_load, file_loads, queries
from deedbook.schema import DELIVERY_SCHEMA, RAW_SCHEMA, SALES_SCHEMA
from deedbook.sources import backup, csv_folder, csv_records, staging
from deedbook.sources.scratch import scratch_path, scratch_scope
from deedbook.sources.store import Commit, Store
from deedbook.sources.tables import DELIVERIES, RAW
from tests.event_log import collect_task_metrics
from tests.odd_tables import HEADER, csv_text
from tests.plain_csv import FILE_REJECTION_REASONS, read_file
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    assert_same_table,
    create_dataframe,
    read_parquet,
    record,
    collect_rows,
    run_sql,
    spark_settings,
    stopping,
    utc,
    write_parquet,
)


def write_files(folder, file_contents):
    folder.mkdir(exist_ok=True)
    for i, text in enumerate(file_contents):
        (folder / f"office{i}.csv").write_bytes(text.encode())
    return str(folder)


def get_intermediate_row_groups(spark, prefix):
    scratch_dir = Path(scratch_path(spark, prefix).removeprefix("file:")).parent
    footers = [
        pq.read_metadata(path) for path in scratch_dir.glob(f"{prefix}-*/*.parquet")
    ]
    return [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]


def build_expected_log(files):
    seen_contents, log = set(), []
    for file in sorted(files, key=lambda file: (file["delivered_at"], file["file_id"])):
        accepted, rejected = read_file(file["csv_text"])
        status = "resent" if file["csv_text"] in seen_contents else "loaded"
        if any(reason in FILE_REJECTION_REASONS for _, reason in rejected):
            status = "rejected"
        seen_contents.add(file["csv_text"])
        log.append(
            (
                file["file_id"],
                file["file_name"],
                status,
                len(accepted) if status == "loaded" else 0,
            )
        )
    return log


def test_accepted_and_rejected_records_match_python_reference(spark, any_dir):
    parsed_files = [
        (file, *read_file(file["csv_text"]))
        for file in read_parquet(DELIVERIES.path(any_dir))
    ]

    accepted = [
        (file["file_id"], *row) for file, rows, _ in parsed_files for row in rows
    ]
    rejected = [
        (file["file_id"], file["file_name"], *row)
        for file, _, rows in parsed_files
        for row in rows
    ]
    assert_same_rows(collect_rows(queries.csv_read(spark, any_dir)), accepted)
    assert_same_rows(collect_rows(queries.csv_rejects(spark, any_dir)), rejected)


def test_full_load_matches_cleaned_accepted_records(spark, any_dir, tmp_path):
    records = [
        row
        for file in read_parquet(DELIVERIES.path(any_dir))
        for row in read_file(file["csv_text"])[0]
    ]
    write_parquet(
        RAW.path(tmp_path),
        RAW_SCHEMA,
        [dict(zip(RAW_SCHEMA.names, row)) for row in records],
    )

    assert_same_table(
        queries.csv_to_warehouse(spark, any_dir),
        run_sql(tmp_path, build_cleaned_query("property_raw")),
    )


def test_load_log_matches_python_reference(spark, any_dir):
    expected = build_expected_log(read_parquet(DELIVERIES.path(any_dir)))

    assert_same_rows(
        collect_rows(queries.resumable_file_load(spark, any_dir)), expected
    )


def test_interrupted_file_load_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path
):
    deliveries_df = DELIVERIES.read(spark, odd_dir)
    expected = build_expected_log(read_parquet(DELIVERIES.path(odd_dir)))
    # Fail on the fourth write: the second month's log, which is written after that month's records.
    with stopping(Commit, "append", at_call=4), pytest.raises(SimulatedJobFailure):
        file_loads.load_by_month(deliveries_df, Store(spark, str(tmp_path)))

    for _ in range(2):
        store = Store(spark, str(tmp_path))
        log_df = file_loads.load_by_month(deliveries_df, store)
        assert_same_rows(
            collect_rows(
                log_df.select("file_id", "file_name", "status", "rows_loaded")
            ),
            expected,
        )
        assert staging.staged(store).count() == sum(entry[-1] for entry in expected)


def test_unclosed_quote_affects_only_its_own_record(spark):
    text = f'{HEADER}\nA,"north\nB,south\n'
    delivery = {
        "file_id": 1,
        "file_name": "a",
        "delivered_at": utc(1, 1),
        "csv_text": text,
    }
    deliveries_df = create_dataframe(spark, DELIVERY_SCHEMA, [delivery])

    accepted_df = csv_records.accepted(
        csv_records.parse_deliveries(deliveries_df)
    ).select("property_id", "micro_market")

    assert collect_rows(accepted_df) == [("A", '"north'), ("B", "south")]


@pytest.mark.parametrize("whole_file_bytes", [0, 1000, csv_folder.WHOLE_FILE_BYTES])
def test_whole_file_and_block_reads_match_python_reference(
    spark, odd_dir, tmp_path, monkeypatch, whole_file_bytes
):
    multiline_csv = csv_text(
        [record(buyer_comments='a "line",\r\n\n' * 9000), record(property_id="after")]
    )
    file_contents = [
        file["csv_text"] for file in read_parquet(DELIVERIES.path(odd_dir))
    ][2:12] + [multiline_csv]
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", whole_file_bytes)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 30_000}):
        parsed_df = csv_folder.parse_folder(spark, write_files(tmp_path, file_contents))
        accepted = collect_rows(csv_records.accepted(parsed_df).drop("file_id"))
        rejected = collect_rows(
            csv_records.get_rejects(parsed_df).select("property_id", "reason")
        )

    assert_same_rows(
        accepted, [row for text in file_contents for row in read_file(text)[0]]
    )
    assert_same_rows(
        rejected, [row for text in file_contents for row in read_file(text)[1]]
    )


@pytest.mark.parametrize("chunk_lines", [1, 2, 5])
def test_chunked_parsing_matches_whole_file_parsing_on_random_text(
    spark, tmp_path, monkeypatch, chunk_lines
):
    # Fuzz the input so that chunk boundaries fall in every quoting state, including malformed quoting.
    rng = random.Random(chunk_lines)
    tokens = ['"', '"', ',"', '",', '""', ",", "\n", "\n", "\n", "\r\n", "a", "é"]
    headers = [HEADER, HEADER, HEADER, "\n" * 7 + HEADER, "no header", ""]
    file_contents = [
        rng.choice(headers) + "\n" + "".join(rng.choices(tokens, k=80)) + '\nx"\nlast\n'
        for _ in range(60)
    ]
    file_contents += [
        f'{HEADER}\nA,"north\n' + "B,south\n" * 9,
        "\n" * 9,
        f"{HEADER}\n" * 7,
    ]
    folder = write_files(tmp_path, file_contents)

    def collect_parsed_rows():
        rows = collect_rows(csv_folder.parse_folder(spark, folder).orderBy("piece"))
        rejected_files = {}
        for *file_key, reason, _, content in rows:
            if reason in FILE_REJECTION_REASONS:
                rejected_files[(*file_key, reason)] = (
                    rejected_files.get((*file_key, reason), "") + content
                )
        return [row for row in rows if row[-3] not in FILE_REJECTION_REASONS] + [
            (*file_key, 0, text) for file_key, text in rejected_files.items()
        ]

    whole_file_rows = collect_parsed_rows()
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 0)
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_lines}
    ):
        assert_same_rows(collect_parsed_rows(), whole_file_rows)


@pytest.mark.parametrize("whole_file_bytes", [0, csv_folder.WHOLE_FILE_BYTES])
def test_reads_compressed_csv_and_ignores_non_csv_files(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(csv_text([record(property_id="A")]).encode())
    )
    (tmp_path / "B.CSV").write_text(csv_text([record(property_id="B")]))
    (tmp_path / "c.txt").write_text(csv_text([record(property_id="C")]))
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", whole_file_bytes)

    assert sorted(
        collect_rows(
            csv_folder.parse_folder(spark, str(tmp_path)).select("property_id")
        )
    ) == [("A",), ("B",)]


def test_large_file_is_split_across_tasks_without_shuffle(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path, [csv_text([record(buyer_comments="one\ntwo\nthree")] * 20_000)]
    )
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 0)

    def parse_and_verify():
        comment_counts_df = (
            csv_folder.parse_folder(spark, folder).groupBy("buyer_comments").count()
        )
        assert collect_rows(comment_counts_df) == [("one\ntwo\nthree", 20_000)]

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 200_000}):
        tasks = collect_task_metrics(spark, parse_and_verify)

    assert max(task["Input Metrics"]["Records Read"] for task in tasks) < 10_000
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 100
    )


def test_missing_input_fails_load_before_any_write(spark, tmp_path):
    (tmp_path / "nothing").mkdir()
    for folder in ("absent", "nothing"):
        with pytest.raises(FileNotFoundError, match=folder):
            csv_load.load_csv_folder(
                spark, *(str(tmp_path / name) for name in (folder, "backup", "table"))
            )
    with pytest.raises(FileNotFoundError, match="export_files"):
        queries.csv_read(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["nothing"]


def test_load_compresses_intermediate_tables_with_zstd(spark, tmp_path, monkeypatch):
    text = csv_text([record(property_id=f"P{i}") for i in range(1_000)])
    folders = (
        write_files(tmp_path / "inbox", [text]),
        str(tmp_path / "backup"),
        str(tmp_path / "table"),
    )
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 1000)

    with scratch_scope(spark):
        warehouse = csv_load.load_records(
            csv_folder.parse_folder(spark, folders[0]), *folders[1:]
        )
        for prefix in ("csv-chunks", "parsed-records", "cleaned-sales"):
            assert {
                group.column(0).compression
                for group in get_intermediate_row_groups(spark, prefix)
            } == {"ZSTD"}

    assert warehouse.read().count() == 1_000


def test_compressed_file_chunks_span_multiple_row_groups(spark, tmp_path):
    text = csv_text([record(buyer_comments="x" * 100)] * 150_000)
    (tmp_path / "office.csv.gz").write_bytes(gzip.compress(text.encode(), 1))

    with scratch_scope(spark):
        csv_folder.parse_folder(spark, str(tmp_path))
        chunk_counts = [
            group.num_rows for group in get_intermediate_row_groups(spark, "csv-chunks")
        ]

    assert max(chunk_counts) <= 8 < sum(chunk_counts)


def test_backup_files_are_standard_csv(spark, tmp_path):
    row = dict.fromkeys(SALES_SCHEMA.names) | {
        "project_id": " A\\",
        "project_name": 'x,"y"\nz',
        "builder": "",
    }

    backup.write_backup(
        create_dataframe(spark, SALES_SCHEMA, [row]).coalesce(1), str(tmp_path)
    )

    [folder] = Store(spark, str(tmp_path)).folders(backup.TABLE)
    [file] = Path(folder).glob("*.csv")
    assert (
        file.read_text()
        == ",".join(SALES_SCHEMA.names) + '\n A\\,,"x,""y""\nz"' + "," * 23 + "\n"
    )


def test_large_rejected_file_is_fully_quarantined_and_reported_once(
    spark, tmp_path, monkeypatch
):
    text = "no header\n" + "".join(f"line {i}\n" for i in range(30_000))
    monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", 1000)

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        parsed_df = csv_folder.parse_folder(spark, write_files(tmp_path, [text]))

    chunks = csv_records.get_rejected_content(parsed_df).orderBy("piece").collect()
    assert len(chunks) > 5 and "".join(chunk.content for chunk in chunks) == text
    assert collect_rows(csv_records.get_rejects(parsed_df).select("reason")) == [
        ("bad_header",)
    ]


def test_empty_files_are_reported_as_rejects(spark, tmp_path):
    for name in ("failed upload.csv", "_hidden.csv", "other.txt"):
        (tmp_path / name).touch()
    (tmp_path / "nothing.csv.gz").write_bytes(gzip.compress(b""))

    def collect_rejects(path):
        parsed_df = csv_folder.parse_folder(spark, str(path))
        return sorted(
            collect_rows(
                csv_records.get_rejects(parsed_df).select("file_name", "reason")
            )
        )

    assert collect_rejects(tmp_path) == [
        ("failed upload.csv", "empty_file"),
        ("nothing.csv.gz", "empty_file"),
    ]
    assert collect_rejects(tmp_path / "failed upload.csv") == [
        ("failed upload.csv", "empty_file")
    ]
