"""Test distributed operators against brute-force results, forcing code paths normally used only for large inputs."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deedbook.cleaning import sql as cleaning_sql
from deedbook.cleaning.steps import clean_sales
from deedbook.operators import components, quantiles, sizing
from deedbook.operators.concurrency import run_concurrently
from deedbook.operators.months import split_by_month
from deedbook.operators.running import running_totals
from deedbook.operators.shaping import create_small_df, top_per_group
from deedbook.operators.versions import latest_versions
from deedbook.sources.scratch import materialize
from deedbook.sources.tables import RAW
from tests.support import (
    assert_same_rows,
    assert_same_table,
    event,
    feed,
    get_executed_plan,
    collect_rows,
    run_sql,
    spark_settings,
    utc,
)

QUANTILES = {"least": 0, "p10": 0.1, "median": 0.5, "p90": 0.9, "greatest": 1}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths: run every quantile refinement level and disable broadcast joins."""
    monkeypatch.setattr(quantiles, "SORTABLE_BYTES", 0)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 5)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("large", [False, True])
def test_quantiles_match_numpy(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    groups = {
        "spread": [rng.lognormvariate(2, 1) for _ in range(2000)],
        "signed": [
            rng.choice([-1, 0, 1]) * 10.0 ** rng.uniform(-300, 300) for _ in range(501)
        ],
        "crowded": [7 + rng.random() * 1e-9 for _ in range(1000)],
        "repeats": [rng.choice([1.0, 2.0, 2.0, 5.0]) for _ in range(300)],
        "single": [3.0],
        None: [1.0, 1024.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]

    result = quantiles.exact_quantiles(
        create_small_df(spark, rows, "key STRING, x DOUBLE"), ["key"], "x", QUANTILES
    )

    expected = [
        (key, len(x), *np.quantile(x, list(QUANTILES.values())).tolist())
        for key, x in groups.items()
    ]
    assert_same_rows(collect_rows(result), expected)


def test_quantiles_preserve_decimal_precision_and_rank_infinities(spark, as_if_large):
    decimals = create_small_df(
        spark,
        [("a", Decimal("0.0001")), ("a", Decimal("0.0002"))],
        "key STRING, x DECIMAL(10,4)",
    )
    doubles = create_small_df(
        spark, [("a", x) for x in (-math.inf, 2.0, math.inf)], "key STRING, x DOUBLE"
    )

    assert quantiles.exact_quantiles(
        decimals, ["key"], "x", {"q": 0.25}
    ).first().q == Decimal("0.000125")
    assert quantiles.exact_quantiles(doubles, ["key"], "x", {"q": 0.5}).first().q == 2.0


def test_cleaning_matches_sql_with_broadcast_disabled(spark, odd_dir, as_if_large):
    cleaned = clean_sales(RAW.read(spark, odd_dir))

    assert_same_table(
        cleaned, run_sql(odd_dir, cleaning_sql.build_cleaned_query("property_raw"))
    )
    assert "Broadcast" not in get_executed_plan(cleaned)


def test_cleaning_does_not_shuffle_records(spark, data_dir):
    plan = get_executed_plan(clean_sales(RAW.read(spark, data_dir)))

    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    chain = [(node, node + 1) for node in range(2000)]
    star = [(5000, leaf) for leaf in range(5001, 5500)]
    edges = create_small_df(
        spark,
        [*chain, *star, (7000, 7001), (7001, 7000), (9000, 9000)],
        "node LONG, neighbour LONG",
    )
    materialized = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, name: materialized.append(name) or materialize(df, name),
    )

    result = (
        components.connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )

    assert sorted(row[1:] for row in collect_rows(result)) == [
        (0, 2000, 2001),
        (5000, 5499, 500),
        (7000, 7001, 2),
    ]
    assert 0 < materialized.count("edges") < 20


def test_latest_versions_orders_by_time_then_id_with_null_time_oldest(spark):
    events = feed(
        spark,
        event(9, None, utc(3, 1), property_id="A"),
        event(1, utc(1, 1), property_id="A"),
        event(2, utc(1, 1), property_id="B"),
        event(3, utc(1, 1), property_id="B", ticket_price_cr=None),
        event(4, None, utc(1, 1), property_id="C"),
    )

    latest = latest_versions(events, "property_id").select(
        "property_id", "event_id", "ticket_price_cr"
    )

    assert sorted(collect_rows(latest)) == [
        ("A", 1, "6"),
        ("B", 3, None),
        ("C", 4, "6"),
    ]


def test_split_by_month_uses_utc_boundaries(spark):
    events = feed(
        spark,
        event(3, utc(3, 31)),
        event(2, utc(2, 1)),
        event(1, utc(1, 31, 23, 59, 59)),
    )

    monthly_dfs = split_by_month(events, "received_at")

    assert [collect_rows(df.select("event_id")) for df in monthly_dfs] == [
        [(1,)],
        [(2,)],
        [(3,)],
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") < 900)

    top_df = top_per_group(df, ["key"], [F.desc("id")], 2)

    assert sorted(collect_rows(top_df.select("id", "position"))) == [
        (898, 2),
        (899, 1),
        (998, 2),
        (999, 1),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_running_totals_match_window_when_groups_span_range_partitions(spark):
    columns = (
        "nullif(id % 9 DIV 4, 2) AS key",
        "id",
        "id % 5 AS n",
        "nullif(id % 3, 0) AS tag",
    )
    df = spark.range(3000).selectExpr(*columns)
    window = Window.partitionBy("key").orderBy("id")
    prior_sum = F.sum("n").over(window) - F.col("n")
    group_sum = F.sum("n").over(Window.partitionBy("key"))

    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        totals = running_totals(df, ["key"], ["id"], ["n"], following="tag")

    assert_same_rows(
        collect_rows(totals),
        collect_rows(df.select("*", prior_sum, group_sum, F.lead("tag").over(window))),
    )
