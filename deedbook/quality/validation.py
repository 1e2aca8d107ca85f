"""Post-load validation checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import round_amount, rounded_ratio
from deedbook.operators.shaping import union_all
from deedbook.quality.profile import null_counts
from deedbook.reports.totals import aggregate_breakdowns, conversion_pct, mean_price

# Columns whose nulls should be filled during cleaning.
FILLED_COLUMNS = (
    "ticket_price_cr",
    "amenity_score",
    "unit_size_sqft",
    "buyer_comments",
)
TOP_MARKET_COUNT = 5

_GROUPED_CHECKS = {
    "total": (),
    "status": ("booking_status",),
    "builder": ("builder",),
    "market": ("micro_market",),
}


def post_load_validation(sales: DataFrame) -> DataFrame:
    """Report the row count, status split, builder prices, nulls in filled columns and top markets by conversion.

    Returns one row per ``check_name`` and ``item``. Metrics that do not apply to a check are null.
    """
    check = F.col("breakdown")
    check_window = Window.partitionBy(check)
    rank_window = check_window.orderBy(
        conversion_pct().desc(), F.asc_nulls_last("key1")
    )
    status_pct = rounded_ratio(100 * F.col("units"), F.col("all_units"), 2)
    grouped_checks_df = (
        aggregate_breakdowns(sales, _GROUPED_CHECKS)
        .withColumns(
            {
                "all_units": F.sum("units").over(check_window),
                "place": F.row_number().over(rank_window),
            }
        )
        .filter((check != "market") | (F.col("place") <= TOP_MARKET_COUNT))
        .select(
            check.alias("check_name"),
            F.col("key1").alias("item"),
            F.col("units").alias("row_count"),
            F.when(check == "market", F.col("bookings")).alias("primary_bookings"),
            F.when(check == "market", conversion_pct(2))
            .when(check == "status", status_pct)
            .alias("pct"),
            F.when(check == "builder", mean_price(3)).alias("avg_price_cr"),
            F.when(check == "builder", round_amount("revenue", 2)).alias("revenue_cr"),
        )
    )
    null_counts_df = null_counts(sales.select(*FILLED_COLUMNS)).selectExpr(
        "'nulls' AS check_name", "column_name AS item", "null_count AS row_count"
    )
    return union_all([grouped_checks_df, null_counts_df])
