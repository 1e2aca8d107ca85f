"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stack_variants(
    variants: Mapping[str, Sequence[Column | str]], *output_cols: str
) -> Column:
    """Build a generator that emits one row per variant, with its name and then its values in ``output_cols``.

    Grouping the result computes several groupings with one scan and one shuffle.
    """
    exprs = [
        expr for name, values in variants.items() for expr in (F.lit(name), *values)
    ]
    return F.stack(F.lit(len(variants)), *exprs).alias(*output_cols)


def compute_once(**columns: Column) -> Column:
    """Wrap expensive expressions in a single-row generator so that they are evaluated only once.

    Spark inlines a projected expression into every filter that references it, but not a generator's output.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with a 1-based ``position`` column.

    Spark applies the per-group limit in each task before the shuffle, so whole groups are not shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, that can be read without a Python worker."""
    schema = StructType.fromDDL(columns)
    rows = list(rows)
    values = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(values), schema)
