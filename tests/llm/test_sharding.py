"""Tests for Hilbert curve indexing, shard balance, and file skipping on filtered reads."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedbook.llm import queries, sharding
from deedbook.llm.sharding.curve import hilbert_index
from deedbook.llm.tables import DOCUMENTS
from tests.event_log import collect_task_metrics
from tests.llm.corpus import measure_max_task_shuffle_rows, make_edge_case_rows
from tests.support import assert_same_rows, read_parquet, collect_rows, write_parquet


def assert_contiguous_curve_ranges(rows):
    slots_by_shard = defaultdict(list)
    for row in (sorted_rows := sorted(rows, key=lambda row: (row.shard, row.slot))):
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    return [len(slots) for slots in slots_by_shard.values()]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))

    index = hilbert_index(cells.T, bits)

    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1)) == {1}


def test_sample_and_edge_case_rows_are_balanced_across_eight_shards(
    spark, data_dir, tmp_path
):
    rows = read_parquet(DOCUMENTS.path(data_dir)) + make_edge_case_rows()
    write_parquet(DOCUMENTS.path(tmp_path), DOCUMENTS.schema, rows)
    encoded_docs = [
        (row.get("doc_id"), (row.get("text") or "").encode()) for row in rows
    ]

    sharded_rows = queries.hilbert_shards(spark, str(tmp_path)).collect()

    shard_sizes = assert_contiguous_curve_ranges(sharded_rows)
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) <= 1
    assert_same_rows(
        [row[:3] for row in sharded_rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs],
    )


def test_weighted_shards_are_balanced_and_independent_of_input_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "IF(id % 7 = 0, NULL, date_add(DATE '2024-01-01', int(id % 90))) AS day",
        "IF(id % 11 = 0, double('nan'), sin(id)) AS score",
        "nullif(id % 100, 5) AS bytes",
    )

    result, repartitioned_result = (
        sorted(
            sharding.assign_shards(input_df, ["day", "score"], 7, "bytes")
            .drop("score")
            .collect()
        )
        for input_df in (df, df.repartition(5))
    )

    assert_contiguous_curve_ranges(result)
    shard_weights = np.bincount(
        [row.shard for row in result], [row.bytes or 0 for row in result]
    )
    assert (
        len(shard_weights) == 7
        and np.abs(shard_weights - shard_weights.mean()).max() <= 99
    )
    assert result == repartitioned_result


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "format_string('s%02d', id DIV 64) AS y"
    )
    path = str(tmp_path / "sharded")

    manifest = sharding.write_shards(
        sharding.assign_shards(df, ["x", "y"], 16), ["x", "y"], path
    )

    assert {row.rows for row in manifest.collect()} == {256}
    for range_filters, n_files in (
        ({"x": (3, 9)}, 4),
        ({"y": ("s50", "s60")}, 4),
        ({"x": (3, 9), "y": ("s50", "s60")}, 1),
    ):
        actual_df, expected_df = sharding.read_shards(spark, path, range_filters), df
        for column, bounds in range_filters.items():
            expected_df = expected_df.filter(F.col(column).between(*bounds))
        assert sorted(collect_rows(actual_df.select(*df.columns))) == collect_rows(
            expected_df
        )
        assert (
            sum(
                task["Input Metrics"]["Records Read"]
                for task in collect_task_metrics(spark, actual_df.collect)
            )
            == 256 * n_files
        )


def test_heavily_duplicated_row_does_not_cause_shuffle_skew(spark):
    df = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id"
    )
    df = df.selectExpr("doc_id", "doc_id % 50 AS source", "doc_id % 999 AS size")

    def run():
        assert set(
            assert_contiguous_curve_ranges(
                sharding.assign_shards(df, ["source", "size"], 4).collect()
            )
        ) == {7500}

    assert measure_max_task_shuffle_rows(spark, run) < 30_000 / 6


def test_handles_fewer_rows_than_shards_and_rejects_oversized_grid(spark):
    df = spark.range(3).selectExpr("id AS doc_id", "CAST(NULL AS STRING) AS lang")

    assert assert_contiguous_curve_ranges(
        sharding.assign_shards(df, ["lang"], 8).collect()
    ) == [1, 1, 1]
    with pytest.raises(ValueError, match="at most 62"):
        sharding.assign_shards(df, ["lang"] * 7, 8, bits=10)
