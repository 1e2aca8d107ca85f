"""Quarterly price index, adjusted for changes in the mix of projects sold."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.dates import quarter_start
from deedbook.functions.numbers import is_finite
from deedbook.operators.shaping import create_small_df
from deedbook.reports.growth import dated
from deedbook.sources.scratch import materialize

_PROJECT_KEYS = ("micro_market", "builder", "project_name")
_MAX_PAIRED_QUARTERS = 64
_PROJECT_NODE_OFFSET = 1 << 32
_TOLERANCE = 1e-28


def mix_adjusted_price_index(sales: DataFrame) -> DataFrame:
    """Compute the quarterly index of price per square foot, with the earliest quarter as base 100.

    Log price is fitted by least squares with project and quarter fixed effects. A quarter that is not
    connected to the base quarter through shared projects is not comparable and gets a null index.
    """
    price = F.col("price_per_sqft_l")
    valid_sales = (
        dated(sales)
        .dropna(subset=["micro_market", "project_name"])
        .filter((price > 0) & is_finite(price))
    )
    cells = valid_sales.groupBy(*_PROJECT_KEYS, "period").agg(
        F.count("*").alias("units"), F.sum(F.log(price)).alias("log_sum")
    )
    projects = cells.groupBy(*_PROJECT_KEYS).agg(
        F.collect_list(F.struct("period", "units", "log_sum")).alias("quarters"),
        F.sum("units").alias("project_units"),
        F.expr("sum(log_sum) / sum(units)").alias("project_mean"),
    )
    projects = materialize(
        projects.drop(*_PROJECT_KEYS).withColumn(
            "project", F.monotonically_increasing_id()
        ),
        "projects",
    )
    residual_sum = F.expr("sum(log_sum - units * project_mean)").alias("excess")
    quarters = (
        projects.select("project_mean", F.inline("quarters"))
        .groupBy("period")
        .agg(F.sum("units"), residual_sum)
    )
    quarters = sorted(quarters.collect())

    effects = (
        _solve_quarter_effects(
            _build_sparse_system(projects, len(quarters)),
            {row.period: row.excess for row in quarters},
        )
        if quarters
        else {}
    )
    rows = [
        (period, units, 100 * math.exp(effects[period]) if period in effects else None)
        for period, units, _ in quarters
    ]
    index_df = create_small_df(
        sales.sparkSession, rows, "period INT, units BIGINT, price_index DOUBLE"
    )
    return index_df.select(
        quarter_start(F.col("period")).alias("quarter_start"), "units", "price_index"
    )


def _build_sparse_system(projects: DataFrame, num_quarters: int) -> pa.Table:
    """Build the sparse normal equations as an edge list of ``node``, ``neighbour`` and ``weight``.

    A project's optimal effect is its mean residual, so project effects, whose number grows with the data, can be
    eliminated, leaving edges between quarters. The few projects with very many quarters (caused by mistyped years)
    remain as nodes if that needs fewer edges. Either way, the number of quarters bounds the edge count.
    """
    keep_as_node = F.size("quarters") > _MAX_PAIRED_QUARTERS
    if (
        projects.filter(keep_as_node).agg(F.sum(F.size("quarters"))).first()[0] or 0
    ) > num_quarters * num_quarters / 2:
        keep_as_node = F.lit(False)
    cells = projects.select("*", F.inline("quarters"))
    project_edges = cells.filter(keep_as_node).selectExpr(
        "period", f"project + {_PROJECT_NODE_OFFSET}", "double(units)"
    )
    quarter_pairs = (
        cells.filter(~keep_as_node)
        .select("*", F.explode("quarters").alias("other"))
        .filter("period < other.period")
    )
    quarter_edges = quarter_pairs.groupBy("period", "other.period").agg(
        F.expr("sum(units / project_units * other.units)")
    )
    return (
        quarter_edges.union(project_edges).toDF("node", "neighbour", "weight").toArrow()
    )


def _solve_quarter_effects(
    edges: pa.Table, residual_sums: dict[int, float]
) -> dict[int, float]:
    """Solve for the effects of quarters connected to the base quarter, using preconditioned conjugate gradients."""
    nodes = np.union1d(list(residual_sums), edges["neighbour"].to_numpy())
    src, dst = (
        np.searchsorted(nodes, edges[endpoint].to_numpy())
        for endpoint in ("node", "neighbour")
    )
    src, dst, weights = (
        np.r_[src, dst],
        np.r_[dst, src],
        np.tile(edges["weight"].to_numpy(), 2),
    )
    reachable = nodes == nodes[0]
    while (frontier := reachable[src] & ~reachable[dst]).any():
        reachable[dst[frontier]] = True

    degrees = np.bincount(src, weights, len(nodes))
    # Zero preconditioner entries fix the effects of the base quarter and any unreachable quarters at 0.
    preconditioner = np.divide(
        1, degrees, out=np.zeros(len(nodes)), where=reachable & (nodes != nodes[0])
    )
    effects = np.zeros(len(nodes))
    residual = np.array([residual_sums.get(node, 0.0) for node in nodes.tolist()])
    direction = preconditioner * residual
    error = initial_error = residual @ direction
    while error > _TOLERANCE * initial_error:
        matvec = degrees * direction - np.bincount(
            src, weights * direction[dst], len(nodes)
        )
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / prev_error * direction
    return dict(zip(nodes[reachable].tolist(), effects[reachable].tolist()))
