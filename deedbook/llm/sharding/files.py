"""Read and write shard files, with a manifest of min/max statistics for file skipping."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], path: str
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, one file per shard, sorted by slot.

    Returns the manifest, with each shard's row count (``rows``) and the ``min_`` and ``max_`` of each dimension.
    The manifest is written last, so its presence marks the write as complete.
    """
    spark = sharded_df.sparkSession
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/shards")
    sharded_df.limit(0).write.parquet(f"{path}/schema")

    min_max_aggs = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    manifest_df = (
        _read_shards(spark, path, sharded_df.schema)
        .groupBy("shard")
        .agg(F.count("*").alias("rows"), *min_max_aggs)
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, range_filters: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows that match the inclusive ``range_filters``, using the manifest to prune shards."""
    manifest_df = spark.read.parquet(f"{path}/manifest")
    df = _read_shards(spark, path, spark.read.parquet(f"{path}/schema").schema)
    for name, (low, high) in range_filters.items():
        manifest_df = manifest_df.filter(
            (F.col(f"max_{name}") >= low) & (F.col(f"min_{name}") <= high)
        )
        df = df.filter(F.col(name).between(low, high))
    return df.filter(
        F.col("shard").isin(
            [row.shard for row in manifest_df.select("shard").collect()]
        )
    )


def _read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/shards")
