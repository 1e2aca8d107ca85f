"""Quantize the dimensions, sort rows by Hilbert index, and split them into contiguous shards."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.sharding.curve import hilbert_index
from deedbook.llm.support.tasks import make_arrow_udf
from deedbook.operators.concurrency import run_concurrently
from deedbook.operators.running import running_totals
from deedbook.sources.scratch import materialize

PLACEMENT_COLUMNS = ("curve_index", "shard", "slot")
MAX_BITS = 10
# Capped because one start offset per shard is broadcast to every executor.
MAX_SHARDS = 1 << 20


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight_col: str | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot`` (the zero-based row number within the shard).

    Each of the ``dimensions`` is split into ``2 ** bits`` buckets by exact quantiles, nulls first. Without
    ``weight_col``, shard row counts differ by at most one. With it, each shard's total weight differs from the
    mean by at most the largest row weight; null and negative weights count as 0.

    Rows in the same grid cell are ordered by ``doc_id`` and may be split across shards, so hot keys and large
    duplicate groups skew neither shards nor tasks. Duplicate rows each get their own slot. Empty input returns an
    empty DataFrame. All columns go through the sort, so drop the text first if only the assignment is needed.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
    if not 1 <= bits <= MAX_BITS or not 1 <= len(dimensions) * bits <= 62:
        raise ValueError(
            f"Sharding needs dimensions of 1 to {MAX_BITS} bits each, and at most 62 in all"
        )
    spark = rows.sparkSession
    bucket_cols = run_concurrently(
        spark, *(partial(_quantize, rows, name, bits) for name in dimensions)
    )

    def compute_curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([np.asarray(axis) for axis in coordinates], bits))

    keyed_df = rows.select(
        F.struct("*").alias("row"),
        make_arrow_udf(spark, compute_curve_index, pa.int64())(*bucket_cols).alias(
            "curve_index"
        ),
        "doc_id",
        F.spark_partition_id().alias("origin"),
        F.lit(1).alias("rows"),
        (
            F.greatest(F.col(weight_col).cast("long"), F.lit(0))
            if weight_col
            else F.lit(1)
        ).alias("weight"),
    )
    ranked_df = running_totals(
        keyed_df, [], ["curve_index", "doc_id", "origin"], ["rows", "weight"]
    )
    shard_id = F.expr(
        f"cast(weight_before AS decimal(28, 0)) * {shards} DIV greatest(all_weight, weight_before + 1)"
    )
    sharded_df = materialize(
        ranked_df.select(
            "row", "curve_index", shard_id.cast("int").alias("shard"), "rows_before"
        ),
        "runs",
    )

    shard_offsets_df = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("rows_before").alias("start"))
    )
    row = F.col("row")
    for name, value in zip(
        PLACEMENT_COLUMNS,
        (F.col("curve_index"), F.col("shard"), F.col("rows_before") - F.col("start")),
    ):
        row = row.withField(name, value)
    return (
        sharded_df.join(shard_offsets_df, "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def _quantize(rows: DataFrame, name: str, bits: int) -> Column:
    """Build an expression that maps each value to a quantile bucket based on its midrank in the column.

    Only each bucket's lower bound is collected to the driver; rows are assigned to buckets by binary search.
    """
    counts_df = rows.groupBy(F.col(name).alias("value")).agg(
        F.count("*").alias("weight")
    )
    bucket_id = F.expr(
        f"(2 * weight_before + weight) * {1 << bits} DIV (2 * all_weight)"
    ).alias("level")
    lower_bounds_df = (
        running_totals(counts_df, [], ["value"], ["weight"])
        .dropna(subset="value")
        .groupBy(bucket_id)
        .agg(F.min("value"))
    )
    value = F.col(name)
    data_type = counts_df.schema["value"].dataType

    def build_search_expr(buckets: list) -> Column:
        if len(buckets) == 1:
            return F.lit(buckets[0][0])
        mid = len(buckets) // 2
        in_upper_half = value >= F.lit(buckets[mid][1]).cast(data_type)
        return F.when(in_upper_half, build_search_expr(buckets[mid:])).otherwise(
            build_search_expr(buckets[:mid])
        )

    return build_search_expr([(0, None), *sorted(lower_bounds_df.collect())])
