"""Per-column distribution drift between a cleaned export and the stored sales.

Detects issues that pass row-level validation, such as changed units, renamed categories and missing dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.numbers import nan_to_null
from deedbook.operators.running import running_totals
from deedbook.operators.shaping import create_small_df, stack_variants
from deedbook.operators.sizing import materialize_lookup
from deedbook.sources.scratch import materialize

CATEGORIES = (
    "micro_market",
    "builder",
    "configuration",
    "booking_status",
    "buyer_type",
    "possession_status",
    "sales_channel",
    "quarter_label",
)
NUMERIC_COLUMNS = (
    "ticket_price_cr",
    "unit_size_sqft",
    "price_per_sqft_l",
    "amenity_score",
    "connectivity_score",
    "locality_infra_score",
    "avg_traffic_time_min",
)
_SIDES = ("export", "ledger")


def export_drift(export_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each side's null rate, the distribution ``distance`` and ``unseen_rows`` for each column.

    The distance compares non-null values: total variation distance for categorical columns and the exact
    Kolmogorov-Smirnov statistic for numeric columns. It is null if either side has no values.
    ``unseen_rows`` counts export rows whose category does not appear in the ledger.
    """
    grouped = (
        _unpivot_values(export_df, "export")
        .union(_unpivot_values(ledger_df, "ledger"))
        .groupBy("column_name", "category", "number")
    )
    counts_df = materialize(
        grouped.agg(*(F.sum(side).alias(side) for side in _SIDES)), "value-counts"
    )
    has_value = F.col("category").isNotNull() | F.col("number").isNotNull()
    stats_df = counts_df.groupBy("column_name").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in _SIDES),
        *(
            F.sum(F.when(has_value, F.col(side)).otherwise(0)).alias(f"all_{side}")
            for side in _SIDES
        ),
        F.expr("sum(export) FILTER (WHERE category IS NOT NULL AND ledger = 0)").alias(
            "unseen_rows"
        ),
    )
    stats_df = materialize_lookup(stats_df, "column-sizes")

    categorical_df = counts_df.filter("category IS NOT NULL").join(
        stats_df, "column_name"
    )
    numeric_df = running_totals(
        counts_df.filter("number IS NOT NULL"), ["column_name"], ["number"], _SIDES
    )
    tvd_df = categorical_df.groupBy("column_name").agg(
        (F.sum(_share_difference("{0}")) / 2).alias("distance")
    )
    ks_df = numeric_df.groupBy("column_name").agg(
        F.max(_share_difference("{0}_before + {0}")).alias("distance")
    )

    columns_df = create_small_df(
        export_df.sparkSession, zip(CATEGORIES + NUMERIC_COLUMNS), "column_name STRING"
    )
    metrics_df = columns_df.join(stats_df, "column_name", "left").join(
        tvd_df.union(ks_df), "column_name", "left"
    )
    return metrics_df.select(
        "column_name",
        *(
            F.expr(
                f"try_divide({side}_rows - all_{side}, {side}_rows) AS {side}_null_share"
            )
            for side in _SIDES
        ),
        "distance",
        F.when(
            F.col("column_name").isin(*CATEGORIES), F.zeroifnull("unseen_rows")
        ).alias("unseen_rows"),
    )


def _unpivot_values(sales: DataFrame, source_side: str) -> DataFrame:
    variants = {name: [name, F.lit(None).cast("double")] for name in CATEGORIES}
    variants |= {
        name: [F.lit(None).cast("string"), nan_to_null(F.col(name).cast("double"))]
        for name in NUMERIC_COLUMNS
    }
    side_flags = (F.lit(int(side == source_side)).alias(side) for side in _SIDES)
    return sales.select(
        stack_variants(variants, "column_name", "category", "number"), *side_flags
    )


def _share_difference(count_template: str) -> Column:
    """Return the absolute difference between the export and ledger proportions.

    ``count_template`` is a SQL row count expression with a placeholder for the side's name.
    """
    export_share, ledger_share = (
        F.try_divide(F.expr(count_template.format(side)), f"all_{side}")
        for side in _SIDES
    )
    return F.abs(export_share - ledger_share)
