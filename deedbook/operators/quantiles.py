"""Exact quantiles per group, without shuffling a whole group to a single task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer. Here the first scan
counts values in narrow buckets, so only a histogram is shuffled. Its cumulative counts identify the buckets
containing the target ranks, and a second scan keeps only the values in those buckets. If there are still too
many to sort, they are materialized and narrowed again, so the input is scanned at most twice.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.shaping import join_null_safe
from deedbook.operators.sizing import broadcast_if_small, fits_broadcast, input_bytes
from deedbook.sources.scratch import materialize

# Inputs up to this size have few enough distinct values to sort in a single task.
SORTABLE_BYTES = 16 << 20
# Buckets with more rows than this are subdivided.
SORTABLE_ROWS = 1_000_000
# Buckets per log unit at each level. The finest buckets hold at most about ten thousand distinct doubles.
_RESOLUTIONS = (2.0**6, 2.0**23, 2.0**39)
# Upper bound on abs(ln(x)) for any positive finite double.
_LOG_RANGE = 750.0


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and a quantile column per entry of ``probabilities`` for each group.

    Rows with a null ``value`` are dropped first. Quantile p is linearly interpolated at zero-based position
    p*(n-1) among the n sorted values. Null keys form a group. Decimal values give exact decimal quantiles.
    """
    decimal_probs = {
        name: Decimal(str(probability)) for name, probability in probabilities.items()
    }
    candidates = rows.dropna(subset=value).selectExpr(
        *keys,
        f"{value} AS value",
        "1L AS copies",
        "0L AS below",
        "CAST(NULL AS BIGINT) AS total",
    )
    if input_bytes(rows) > SORTABLE_BYTES:
        candidates = _narrow_candidates(candidates, keys, decimal_probs.values())
    quantiles = [
        _interpolate_quantile(probability).alias(name)
        for name, probability in decimal_probs.items()
    ]
    return (
        _find_target_buckets(candidates, keys, F.col("value"), decimal_probs.values())
        .groupBy(*keys)
        .agg(F.max("total").alias("value_count"), *quantiles)
    )


def _narrow_candidates(
    candidates: DataFrame, keys: Sequence[str], probabilities: Iterable[Decimal]
) -> DataFrame:
    """Keep the values near the quantiles, with their group's ``total`` and the row count ``below`` their bucket."""
    for resolution in _RESOLUTIONS:
        bucket = _log_bucket(F.col("value").cast("double"), resolution)
        target_buckets = materialize(
            _find_target_buckets(candidates, keys, bucket, probabilities),
            "quantile-bands",
        )
        if not fits_broadcast(target_buckets):
            # Pre-aggregate duplicate values, which compress too well for AQE to detect the skew in the join.
            candidates = _count_by_bucket(candidates, keys, F.col("value"))
        bucketed = candidates.select(*keys, "value", "copies", bucket.alias("step"))
        candidates = join_null_safe(
            bucketed, broadcast_if_small(target_buckets.drop("copies")), [*keys, "step"]
        )
        if target_buckets.filter(F.col("copies") > SORTABLE_ROWS).isEmpty():
            break
        candidates = materialize(
            _count_by_bucket(candidates, keys, F.col("value")), "quantile-candidates"
        )
    return candidates


def _log_bucket(value: Column, resolution: float) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    magnitude = F.least(F.ln(F.abs(value)), F.lit(_LOG_RANGE)) + _LOG_RANGE
    return F.floor(F.signum(value) * magnitude * resolution)


def _count_by_bucket(
    candidates: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    return candidates.groupBy(*keys, "below", "total", bucket).agg(
        F.sum("copies").alias("copies")
    )


def _find_target_buckets(
    candidates: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    probabilities: Iterable[Decimal],
) -> DataFrame:
    """Find each bucket or value (``step``) holding a target rank, with row counts in it (``copies``) and ``below``."""
    window = Window.partitionBy(*keys, "below").orderBy("step")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "below": F.sum("copies").over(running_window) + F.expr("below - copies"),
        "total": F.coalesce("total", F.sum("copies").over(full_window)),
    }
    is_target = " OR ".join(
        cond
        for probability in probabilities
        for cond in _bounding_rank_conditions(probability)
    )
    return (
        _count_by_bucket(candidates, keys, bucket.alias("step"))
        .repartition(*keys)
        .withColumns(rank_cols)
        .filter(is_target)
    )


def _bounding_rank_conditions(probability: Decimal) -> list[str]:
    """Build SQL predicates for whether a bucket contains the floor and the ceiling of the quantile's rank."""
    numerator, denominator = probability.as_integer_ratio()
    ranks = (
        f"({numerator} * (total - 1) + {offset}) div {denominator}"
        for offset in (0, denominator - 1)
    )
    return [f"({rank} >= below AND {rank} < below + copies)" for rank in ranks]


def _interpolate_quantile(probability: Decimal) -> Column:
    lower, upper = (
        f"max(step) FILTER (WHERE {cond})"
        for cond in _bounding_rank_conditions(probability)
    )
    weight = f"({probability:f} * (max(total) - 1) % 1)"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
