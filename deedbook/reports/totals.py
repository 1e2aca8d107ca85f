"""Base aggregates for reports (counts and exact sums) and the metrics derived from them.

Totals can be re-aggregated, so a report accepts either sales rows or totals at any finer grain that
includes its grouping keys, and many reports can share one scan of the sales. Spark prunes the aggregates
that a report does not use, along with their source columns.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import ratio, rounded_ratio, to_fixed_point_sql
from deedbook.operators.shaping import stack_variants, union_all
from deedbook.vocabulary import TOP_AMENITY_TIER

# Maps each count column to the predicate a sale must satisfy.
_COUNTS = {
    "units": "true",
    "bookings": "booking_flag = 1",
    "nri_units": "nri_buyer_flag = 1",
    "priced_units": "ticket_price_cr IS NOT NULL",
    "sqft_priced_units": "price_per_sqft_l IS NOT NULL",
    "scored_units": "amenity_score IS NOT NULL",
    "top_tier_units": f"amenity_tier = '{TOP_AMENITY_TIER}'",
    "top_tier_bookings": f"amenity_tier = '{TOP_AMENITY_TIER}' AND booking_flag = 1",
}
# Maps each sum column to its source column.
_SUMS = {
    "revenue": "ticket_price_cr",
    "sqft_price_sum": "price_per_sqft_l",
    "amenity_sum": "amenity_score",
}
# Maps the min and max price columns to their aggregate functions.
_EXTREMES = {"lowest_price": "min", "highest_price": "max"}
# Up to 900 billion amounts below this threshold can be summed without 64-bit overflow.
_LARGE_AMOUNT_THRESHOLD = 10_000_000


def as_totals(df: DataFrame) -> DataFrame:
    """Add the totals columns to each sales row, or return ``df`` unchanged if it already has them.

    Each amount is summed as two integers: its whole part and its fraction in ten-thousandths. This is as
    exact as a decimal sum, at less than half the cost. Amounts that could overflow these integers, or any
    decimal type, are summed separately as doubles so that none is dropped.
    """
    if _COUNTS.keys() <= set(df.columns):
        return df
    exprs = [
        f"IF({condition}, 1L, 0L) AS {name}" for name, condition in _COUNTS.items()
    ]
    exprs += [f"double(ticket_price_cr) AS {name}" for name in _EXTREMES]
    for name, source_col in _SUMS.items():
        is_large = f"abs({source_col}) >= {_LARGE_AMOUNT_THRESHOLD}"
        fixed_point = to_fixed_point_sql(f"IF({is_large}, 0, {source_col})")
        exprs += [
            f"{fixed_point} div 10000 AS {name}_whole",
            f"{fixed_point} % 10000 AS {name}_parts",
            f"IF({is_large}, double({source_col}), 0) AS {name}_large",
        ]
    return df.selectExpr("*", *exprs)


@cache
def merged_totals() -> tuple[Column, ...]:
    """Return the aggregate expressions that merge partial totals. Exact sums are cast to double only at the end."""
    aggregates = [f"coalesce(sum({name}), 0L) AS {name}" for name in _COUNTS]
    for name in _SUMS:
        aggregates += [
            f"sum({name}_{suffix}) AS {name}_{suffix}"
            for suffix in ("whole", "parts", "large")
        ]
        aggregates += [
            f"double(sum({name}_whole) + sum({name}_parts) * 0.0001) + sum({name}_large) AS {name}"
        ]
    aggregates += [
        f"{agg_func}({name}) AS {name}" for name, agg_func in _EXTREMES.items()
    ]
    return tuple(map(F.expr, aggregates))


def totals(
    df: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate sales or finer-grained totals by ``keys``, including any extra aggregates in ``also``."""
    return as_totals(df).groupBy(*keys).agg(*merged_totals(), *also)


def aggregate_breakdowns(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate several named grouping sets, each also grouped by ``within``, in one scan and one shuffle.

    ``breakdown`` holds the grouping's name; ``key1``, ``key2`` and so on hold its keys as strings, padded
    with nulls. A grouping with no keys (and no ``within``) yields one row even if the input is empty.
    """
    max_keys = max(map(len, groupings.values()))
    key_names = [f"key{i}" for i in range(1, max_keys + 1)]
    variants = {
        name: [
            F.expr(f"CAST({key} AS STRING)")
            for key in (*keys, *["NULL"] * (max_keys - len(keys)))
        ]
        for name, keys in groupings.items()
    }
    dfs = [as_totals(df).select("*", stack_variants(variants, "breakdown", *key_names))]
    placeholder_df = df.sparkSession.range(1, numPartitions=1)
    global_groupings = [
        name for name, keys in groupings.items() if not keys and not within
    ]
    dfs += [
        placeholder_df.select(F.lit(name).alias("breakdown"))
        for name in global_groupings
    ]
    return totals(union_all(dfs), *within, "breakdown", *key_names)


def totals_by_dimension(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate totals by ``dimension`` (a column name) and ``member`` (that column's value as a string)."""
    grouped = aggregate_breakdowns(df, {name: [name] for name in dimensions})
    return grouped.withColumnsRenamed({"breakdown": "dimension", "key1": "member"})


def conversion_pct(digits: int | None = None) -> Column:
    """Return the percentage of units that are primary bookings, rounded only if ``digits`` is given."""
    return _quotient("100 * bookings", "units", digits)


def mean_price(digits: int | None = None) -> Column:
    """Return the mean ticket price, ignoring nulls."""
    return _quotient("revenue", "priced_units", digits)


def mean_price_per_sqft(digits: int | None = None) -> Column:
    """Return the mean of the stored prices per square foot, not weighted by unit size."""
    return _quotient("sqft_price_sum", "sqft_priced_units", digits)


def mean_amenity(digits: int | None = None) -> Column:
    """Return the mean amenity score, ignoring nulls."""
    return _quotient("amenity_sum", "scored_units", digits)


def conversion_rate() -> Column:
    """Return the fraction of units that are primary bookings."""
    return F.try_divide("bookings", "units")


def top_tier_conversion_rate() -> Column:
    """Return the conversion rate of units in the top amenity tier, or null if there are none."""
    return F.try_divide("top_tier_bookings", "top_tier_units")


def nri_pct() -> Column:
    """Return the percentage of units with a non-resident (NRI) buyer."""
    return _quotient("100 * nri_units", "units", None)


def share_pct(total_col: str, *within: str) -> Column:
    """Return ``total_col`` as a percentage of its sum over all groups with the same ``within`` keys.

    The window runs over aggregated rows, one per dimension member, never over individual sales.
    """
    return ratio(
        100 * F.col(total_col), F.sum(total_col).over(Window.partitionBy(*within))
    )


def _quotient(numerator: str, denominator: str, digits: int | None) -> Column:
    operands = F.expr(numerator), F.expr(denominator)
    return ratio(*operands) if digits is None else rounded_ratio(*operands, digits)
