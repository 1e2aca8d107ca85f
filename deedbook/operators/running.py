"""Ordered window calculations that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.shaping import join_null_safe
from deedbook.operators.sizing import materialize_lookup
from deedbook.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    following: str | None = None,
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``all_<col>`` (group total) for ``sum_cols``.

    If ``following`` is set, ``next_<following>`` holds that column's value in the group's next row. Rows are
    range-partitioned and materialized, so that the sampled boundaries cannot change. Each partition is then summed
    independently, and only one subtotal per partition is combined for each group. Rows that tie on ``order_by``
    share a partition.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    group_window = Window.partitionBy(*keys).orderBy("range")
    local_window = Window.partitionBy(*keys, "range").orderBy(*order_by)

    partition_aggs = []
    cross_partition_cols = []
    output_cols = {}
    for sum_col in sum_cols:
        before_col = f"{sum_col}_before"
        preceding_frame = (Window.unboundedPreceding, -1)
        partition_aggs.append(F.sum(sum_col).alias(sum_col))
        cross_partition_cols.append(
            F.zeroifnull(
                F.sum(sum_col).over(group_window.rowsBetween(*preceding_frame))
            ).alias(before_col)
        )
        cross_partition_cols.append(
            F.sum(sum_col).over(Window.partitionBy(*keys)).alias(f"all_{sum_col}")
        )
        output_cols[before_col] = F.col(before_col) + F.zeroifnull(
            F.sum(sum_col).over(local_window.rowsBetween(*preceding_frame))
        )
    if following:
        # Wrap in a struct to distinguish a null value from the end of a partition.
        wrapped_value = F.struct(following)
        next_col = f"next_{following}"
        partition_aggs.append(
            F.min_by(wrapped_value, F.struct(*order_by)).alias(next_col)
        )
        cross_partition_cols.append(F.lead(next_col).over(group_window).alias(next_col))
        output_cols[next_col] = F.coalesce(
            F.lead(wrapped_value).over(local_window), next_col
        )[following]

    totals = (
        materialized.groupBy(*keys, "range")
        .agg(*partition_aggs)
        .select(*keys, "range", *cross_partition_cols)
    )
    return (
        join_null_safe(
            materialized, materialize_lookup(totals, "range-totals"), [*keys, "range"]
        )
        .withColumns(output_cols)
        .drop("range")
    )
