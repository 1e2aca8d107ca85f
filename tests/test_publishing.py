"""Test outputs published for downstream tools: plain files at a fixed path and a catalog view."""

import pytest

from deedbook.plans import publishing
from deedbook.sources import backup
from tests.support import feed, utc

# Output name -> (publishing job, reader options, column containing the builder).
PUBLICATIONS = {
    "cleaned_sales": (
        backup.write_backup,
        {"format": "csv", "header": True},
        "builder",
    ),
    "dashboard": (publishing.publish_dashboard_extract, {"format": "json"}, "key1"),
    "measure_cube": (publishing.publish_measure_cube, {"format": "parquet"}, "builder"),
}


def test_large_single_partition_backup_is_read_in_parallel(spark, tmp_path):
    comment = 'two "quoted"\nlines'
    sales = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "DATE '2024-03-31' AS purchase_quarter", f"'{comment}' AS buyer_comments"
    )

    backup.write_backup(sales, str(tmp_path))

    restored = (
        backup.read_backup(spark, str(tmp_path))
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert restored.task.value_counts().max() <= 100_000
    assert sorted(restored.id) == list(range(250_000)) and set(
        restored.buyer_comments
    ) == {comment}
