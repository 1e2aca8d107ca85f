"""Data skew tests: a third of the rows share one id, market, builder and project, and no task may receive them all.

Small-table optimizations are disabled so that jobs use the same code paths as on a cluster.
"""

import pytest
from pyspark.sql import functions as F

from deedbook.catalog import discover_queries
from deedbook.operators import quantiles, sizing
from deedbook.sources.tables import FEED, LEDGER, RAW
from tests.event_log import collect_task_metrics
from tests.support import event, feed, ledger, raw, record, sale, spark_settings, utc

ROW_COUNT = 30_000
_SIMULATED_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    tables = {
        RAW: (raw(spark, record()), "property_id", "developer_name"),
        FEED: (feed(spark, event(0, utc(1, 1))), "property_id", "developer_name"),
        LEDGER: (ledger(spark, sale()), "project_id", "builder"),
    }
    for table, (template_df, key_col, builder_col) in tables.items():
        cold_key_exprs = {
            key_col: "id",
            "project_name": "md5(string(id % 100))",
            "micro_market": "id % 500",
            builder_col: "id % 20",
        }
        column_exprs = {
            name: f"IF(id % 3 = 0, 'Hot', string({expr}))"
            for name, expr in cold_key_exprs.items()
        }
        column_exprs |= dict.fromkeys(
            ("ticket_price_cr", "amenity_score", "price_per_sqft_l"), "1 + id / 5000"
        )
        df = template_df.withColumn(
            "id", F.explode(F.sequence(F.lit(1), F.lit(ROW_COUNT)))
        ).repartition(8)
        df = df.withColumns(
            {
                name: F.expr(expr)
                for name, expr in (column_exprs | {"event_id": "id"}).items()
            }
        )
        df.select(
            *(F.col(f.name).cast(f.dataType) for f in table.schema)
        ).write.parquet(table.path(data_dir))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "impute_price",
        "incremental_builder_summary",
        "sale_history",
        "duplicate_ids",
        "price_outliers",
        "price_benchmarks",
        "top_projects_by_market",
        "project_concentration",
        "mix_adjusted_price_index",
    ],
)
def test_hot_key_rows_are_not_shuffled_to_a_single_task(
    spark, hot_dir, monkeypatch, name
):
    monkeypatch.setattr(quantiles, "SORTABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)

    def run_query():
        discover_queries()[name](spark, hot_dir).write.format("noop").mode(
            "overwrite"
        ).save()

    with spark_settings(spark, _SIMULATED_CLUSTER_CONFIG):
        tasks = collect_task_metrics(spark, run_query)

    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < ROW_COUNT / 6
    )
