"""Filtering by the dashboard's four slicers, for a single selection or a whole table of saved views.

A sale matches a selection if every non-empty slicer contains its value. An empty slicer matches all
rows, and a null in a slicer's list matches nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.shaping import stack_variants
from deedbook.reports.totals import totals_by_dimension

# Maps each slicer's array column in a saved view to the sales column it filters.
SLICED_COLUMNS = {
    "builders": "builder",
    "markets": "micro_market",
    "quarters": "quarter_label",
    "configurations": "configuration",
}


@dataclass(frozen=True)
class SlicerSelection:
    """Selected values for the four slicers. Any report can be run on the output of ``apply``."""

    builders: Sequence[str] | None = None
    markets: Sequence[str] | None = None
    quarters: Sequence[str] | None = None
    configurations: Sequence[str] | None = None

    def apply(self, sales: DataFrame) -> DataFrame:
        """Filter sales using plain ``IN`` predicates, which are pushed down to the Parquet scan."""
        for slicer, column in SLICED_COLUMNS.items():
            if selected_values := getattr(self, slicer):
                sales = sales.filter(F.col(column).isin(list(selected_values)))
        return sales


def slicer_options(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each slicer column and booking status, numbered in code point order."""
    return (
        totals_by_dimension(sales, [*SLICED_COLUMNS.values(), "booking_status"])
        .selectExpr("dimension AS field", "member AS option_value")
        .dropna(subset="option_value")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("field").orderBy("option_value")),
        )
    )


def passes(slicer: str) -> str:
    """Build a SQL predicate that tests a row against one slicer of the saved view it is joined to."""
    return f"({_is_selection_empty(slicer)} OR array_contains({slicer}, {SLICED_COLUMNS[slicer]}))"


def match_views(
    aggregates: DataFrame,
    views: DataFrame,
    slicers: Sequence[str] = tuple(SLICED_COLUMNS),
) -> DataFrame:
    """Join each saved view to the rows of ``aggregates`` that match its ``slicers``.

    ``aggregates`` holds sales already grouped by the slicer columns. To avoid a cross join, each view is
    equi-joined on the values of its first non-empty slicer.
    """
    structs = [
        f"IF({_is_selection_empty(name)}, NULL, struct('{name}' AS slicer, {name} AS list))"
        for name in slicers
    ]
    first_selection = (
        f"coalesce({', '.join(structs)}, struct('' AS slicer, array('') AS list))"
    )
    exploded_views = views.selectExpr(
        "*",
        f"{first_selection}.slicer AS slicer",
        f"explode(array_distinct({first_selection}.list)) AS choice",
    )
    join_keys_by_slicer = {name: [SLICED_COLUMNS[name]] for name in slicers} | {
        "": [F.lit("")]
    }
    return (
        aggregates.select("*", stack_variants(join_keys_by_slicer, "slicer", "choice"))
        .join(exploded_views, ["slicer", "choice"])
        .filter(" AND ".join(map(passes, slicers)))
    )


def add_unmatched_views(views: DataFrame, results: DataFrame) -> DataFrame:
    """Add views with no matching sales to ``results``, with 0 units and nulls in the other columns."""
    return views.select("view_id").join(results, "view_id", "left").fillna({"units": 0})


def _is_selection_empty(slicer: str) -> str:
    return f"coalesce(array_size({slicer}), 0) = 0"
