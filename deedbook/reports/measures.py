"""The five measures of the reporting model, evaluated for any grouping and slicer selection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.dates import QUARTERS_PER_YEAR, quarter_index
from deedbook.operators.shaping import join_null_safe
from deedbook.reports.growth import yoy_growth
from deedbook.reports.slicers import SLICED_COLUMNS, SlicerSelection
from deedbook.reports.totals import (
    conversion_rate,
    mean_price_per_sqft,
    merged_totals,
    top_tier_conversion_rate,
    totals,
)

# Maps each measure to a function that builds its expression from a group's totals.
MEASURES = {
    "total_revenue_cr": lambda: F.col("revenue").cast("double"),
    "conversion_rate": conversion_rate,
    "avg_price_per_sqft": mean_price_per_sqft,
    "high_amenity_conversion": top_tier_conversion_rate,
    "yoy_growth": lambda: yoy_growth("dated_revenue"),
}

_CALENDAR_COLUMNS = {"purchase_quarter", "year", "quarter_number", "quarter_label"}


def evaluate(
    sales: DataFrame,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (),
    slicers: SlicerSelection = SlicerSelection(),
) -> DataFrame:
    """Filter sales by ``slicers`` and return the unit count and ``measures`` for each ``by`` group.

    Two measures use rows outside their group. ``high_amenity_conversion`` always uses the top amenity
    tier, regardless of the group's own tier. ``yoy_growth`` compares the group's dated sales with the same
    quarters of the prior year, or with the same day when grouping by date: time filters shift back one
    year, and all other filters are unchanged.
    """
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"Unknown measures {unknown}; choose from {list(MEASURES)}")
    by = [name.lower() for name in by]
    if unknown := [name for name in by if name not in sales.columns]:
        raise ValueError(f"Cannot group by {unknown}; choose from {sales.columns}")

    if "yoy_growth" in measures:
        groups = _totals_with_prior_revenue(sales, by, slicers)
    else:
        groups = totals(slicers.apply(sales), *by)
    if "amenity_tier" in by:
        all_tiers_window = Window.partitionBy(
            *(key for key in by if key != "amenity_tier")
        )
        top_tier_columns = ("top_tier_units", "top_tier_bookings")
        groups = groups.withColumns(
            {name: F.sum(name).over(all_tiers_window) for name in top_tier_columns}
        )
    return groups.select(
        *by, "units", *(MEASURES[name]().alias(name) for name in measures)
    )


def measure_cube(sales: DataFrame) -> DataFrame:
    """Compute every measure except ``yoy_growth`` over a cube of the slicer columns.

    ``grain`` is a bitmask of the rolled-up columns: builder (8), market (4), quarter (2), configuration (1).
    Sales are pre-aggregated so that the cube's 16-fold expansion applies to totals rather than individual sales.
    """
    columns = SLICED_COLUMNS.values()
    measures = (
        measure().alias(name)
        for name, measure in MEASURES.items()
        if name != "yoy_growth"
    )
    return (
        totals(sales, *columns)
        .cube(*columns)
        .agg(F.grouping_id().cast("int").alias("grain"), *merged_totals())
        .select("grain", *columns, "units", *measures)
    )


def _totals_with_prior_revenue(
    sales: DataFrame, by: Sequence[str], slicers: SlicerSelection
) -> DataFrame:
    purchase_date = F.col("purchase_quarter")
    if "purchase_quarter" in by:
        period = purchase_date
        prior_year_period = F.add_months(purchase_date, -12)
    else:
        period = quarter_index(purchase_date)
        prior_year_period = quarter_index(purchase_date) - QUARTERS_PER_YEAR
    current = totals(slicers.apply(sales), *by, prior_year_period.alias("period"))

    non_calendar_keys = [key for key in by if key not in _CALENDAR_COLUMNS]
    all_period_sales = (
        replace(slicers, quarters=None).apply(sales).filter(purchase_date.isNotNull())
    )
    prior = totals(all_period_sales, *non_calendar_keys, period.alias("period"))
    prior = prior.selectExpr(*non_calendar_keys, "period", "revenue AS prior_revenue")
    joined = join_null_safe(current, prior, [*non_calendar_keys, "period"], "left")
    dated_revenue = F.expr("sum(revenue) FILTER (WHERE period IS NOT NULL)").alias(
        "dated_revenue"
    )
    return totals(
        joined, *by, also=[dated_revenue, F.sum("prior_revenue").alias("prior_revenue")]
    )
