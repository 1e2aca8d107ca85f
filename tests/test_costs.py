"""Test that small updates and queries do not scan, shuffle or rewrite the whole table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from deedbook.operators import sizing
from deedbook.operators.membership import bloom_filter_by_keys, split_by_keys
from deedbook.plans import summaries
from deedbook.plans.history import HISTORY_TABLE, update_history
from deedbook.reports.slicers import SlicerSelection
from deedbook.sources.merging import compact
from deedbook.sources.store import Store
from tests.event_log import collect_task_metrics
from tests.support import (
    assert_same_rows,
    event,
    feed,
    ledger,
    read_parquet,
    collect_rows,
    sale,
    spark_settings,
    utc,
)

ROW_COUNT = 24_000
MANY_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.enabled": False,
}


def replicate_row(template_df, count=ROW_COUNT, **columns):
    df = template_df.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()}).drop(
        "n"
    )


def generate_sales(spark, prefix="P"):
    dimension_exprs = {
        "quarter_label": "concat('Q', n % 3 + 1, '-2024')",
        "builder": "concat('B', n % 8)",
    }
    return replicate_row(
        ledger(spark, sale()), project_id=f"concat('{prefix}', n)", **dimension_exprs
    )


def total(tasks, metric_group, metric_name):
    return sum(task[metric_group][metric_name] for task in tasks)


def test_small_batch_does_not_shuffle_stored_versions_or_sales(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    sales_df = generate_sales(spark)
    backlog_df = replicate_row(
        feed(spark, event(0, utc(1, 1))),
        event_id="bigint(n)",
        property_id="concat('E', n)",
    )
    summaries.refresh_summary(sales_df, backlog_df, store, ["builder"])
    batch_df = feed(
        spark,
        *(
            event(ROW_COUNT + i, utc(2, 1), property_id=key)
            for i, key in enumerate(["P1", "E1", "new"])
        ),
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        tasks = collect_task_metrics(
            spark,
            lambda: summaries.refresh_summary(sales_df, batch_df, store, ["builder"]),
        )

    assert total(tasks, "Shuffle Write Metrics", "Shuffle Records Written") < 100
    assert summaries.read_summary(store, []).first().units == 2 * ROW_COUNT + 1


@pytest.mark.parametrize("is_started", [False, True])
def test_multi_month_history_writes_unchanged_sales_once_without_shuffle(
    spark, tmp_path, monkeypatch, is_started
):
    store = Store(spark, str(tmp_path))
    sales_df = generate_sales(spark)
    if is_started:
        update_history(sales_df, feed(spark), store)
    events_df = feed(
        spark,
        *(
            event(month, utc(month, 1), property_id=f"P{month % 2}")
            for month in (1, 2, 3)
        ),
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        tasks = collect_task_metrics(
            spark, lambda: update_history(sales_df, events_df, store)
        )

    assert total(tasks, "Shuffle Write Metrics", "Shuffle Records Written") < 300
    assert total(tasks, "Output Metrics", "Records Written") < ROW_COUNT + 100
    assert tuple(
        store.read(HISTORY_TABLE).selectExpr("count(*)", "count_if(is_current)").first()
    ) == (ROW_COUNT + 3, ROW_COUNT)


def test_compaction_skips_large_old_folder(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_size in (ROW_COUNT, 1, 1, 1, 1, 1):
        with store.commit() as commit:
            compact(commit, "numbers", most_folders=3)
            commit.append("numbers", spark.range(batch_size))

    assert (
        store.read("numbers").count() == ROW_COUNT + 5
        and len(store.folders("numbers")) == 3
    )
    assert Path(store.folders("numbers")[0]).name.startswith("000000000001-")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = df.filter("id % 10 = 0")

    filtered_df = bloom_filter_by_keys(df, keys_df, "id")

    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 20_100


def test_split_by_keys_assigns_each_row_to_exactly_one_output(spark):
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 0) AS id")

    matched_df, unmatched_df = split_by_keys(
        df, df.filter("id % 10 = 0 OR id IS NULL"), "id"
    )

    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert_same_rows(
        collect_rows(matched_df) + collect_rows(unmatched_df), collect_rows(df)
    )
