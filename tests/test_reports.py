"""Test behavior not covered by SQL comparisons: row order, measure and slicer selection, plans and approximations."""

import re
from decimal import Decimal

import numpy as np
import pytest

from deedbook.cleaning import medians, steps
from deedbook.cleaning import queries as cleaning
from deedbook.cleaning.sql import build_standardized_query
from deedbook.plans import queries as plans
from deedbook.quality import audits
from deedbook.reports import dashboard, queries, sql, standard
from deedbook.reports.measures import evaluate
from deedbook.reports.slicers import SLICED_COLUMNS, SlicerSelection
from deedbook.sources.tables import LEDGER, VIEWS
from tests.support import (
    make_quarter_columns,
    ledger,
    get_executed_plan,
    raw,
    read_parquet,
    record,
    collect_rows,
    run_sql,
    sale,
)

SORT_ORDERS = {
    "quarterly_market_bookings": "quarter_label, micro_market",
    "builder_performance": "total_revenue_cr DESC",
    "builder_average_price": "avg_price_cr DESC",
    "amenity_conversion": "amenity_score_bucket",
    "market_conversion": "conversion_rate_pct DESC",
    "configuration_demand": "bookings DESC",
    "channel_efficiency": "conversion_rate_pct DESC",
    "builder_quarter_revenue": "builder, quarter_label",
    "possession_buyer_status": "possession_status, buyer_type",
    "project_concentration": "unit_count DESC",
    "market_price_per_sqft": "avg_price_per_sqft_l DESC",
    "nri_breakdown": "buyer_type",
}


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


@pytest.mark.parametrize(("name", "order"), SORT_ORDERS.items(), ids=SORT_ORDERS)
def test_report_is_sorted_with_nulls_last(spark, odd_dir, name, order):
    columns = order.replace(" DESC", "")
    expected = run_sql(
        odd_dir,
        f"SELECT {columns} FROM ({getattr(sql, name.upper())}) ORDER BY {order}",
    )

    result = (
        getattr(queries, name)(spark, odd_dir).toArrow().select(columns.split(", "))
    )

    assert collect_rows(result) == collect_rows(expected)


def test_sliced_report_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    filtered_df = SlicerSelection(markets=["North", "South"]).apply(
        LEDGER.read(spark, data_dir)
    )

    plan = get_executed_plan(standard.top_builders(filtered_df))

    assert re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan)) == [
        "micro_market,builder,ticket_price_cr,booking_flag"
    ]
    assert "PushedFilters: [In(micro_market" in plan and "TakeOrderedAndProject" in plan


def test_slicer_selection_matches_equivalent_saved_view(spark, odd_dir):
    kpis = {row.view_id: row for row in queries.sliced_kpis(spark, odd_dir).collect()}
    growth = {
        row.view_id: row.yoy_growth
        for row in queries.sliced_yoy_growth(spark, odd_dir).collect()
    }

    for view in read_parquet(VIEWS.path(odd_dir))[:12]:
        selection = SlicerSelection(
            **{slicer: view[slicer] for slicer in SLICED_COLUMNS}
        )
        measures = (
            queries.measures_on_request(spark, odd_dir, by=(), setting=selection)
            .first()
            .asDict()
        )

        expected = kpis[view["view_id"]].asDict() | {
            "yoy_growth": growth[view["view_id"]]
        }
        assert measures == {name: pytest.approx(expected[name]) for name in measures}


def test_yoy_growth_shifts_quarter_filter_and_preserves_other_filters(spark):
    sales = ledger(
        spark,
        sale(ticket_price_cr=10, **make_quarter_columns(2023, 1)),
        sale(ticket_price_cr=99, **make_quarter_columns(2023, 2)),
        sale(ticket_price_cr=99, **make_quarter_columns(2023, 1), builder="Rival"),
        sale(ticket_price_cr=15, **make_quarter_columns(2024, 1)),
    )
    selection = SlicerSelection(builders=["Acme"], quarters=["Q1-2024"])

    for group_by in (["quarter_label"], ["Year", "micro_market"], []):
        assert collect_rows(
            evaluate(sales, ["yoy_growth"], group_by, selection).select("yoy_growth")
        ) == [(0.5,)]


def test_error_names_unknown_measure_or_grouping_column(spark):
    with pytest.raises(ValueError, match="profit"):
        evaluate(ledger(spark), ["profit"])
    with pytest.raises(ValueError, match="floor"):
        evaluate(ledger(spark), by=["floor"])


def test_builders_rank_by_unrounded_revenue_then_name(spark):
    prices = {"Unpriced": None, "b": 1, "Z": 1, "Ahead": 1.0001, "Losing": -1}
    sales = ledger(
        spark,
        *(sale(builder=name, ticket_price_cr=price) for name, price in prices.items()),
    )

    assert [row.builder for row in standard.top_builders(sales).collect()] == [
        "Ahead",
        "Z",
        "b",
        "Losing",
        "Unpriced",
    ]


def test_price_at_outlier_threshold_is_not_flagged(spark):
    inliers = [0.1, 0.1, 0.1, 0.2, 0.2, 0.2]
    sales = ledger(
        spark,
        *(
            sale(price_per_sqft_l=price)
            for price in [-0.2001, -0.2, *inliers, 0.5, 0.5001]
        ),
    )

    outliers = audits.price_outliers(sales).select("price_per_sqft_l", "side")

    assert sorted(collect_rows(outliers)) == [
        (Decimal("-0.2001"), "low"),
        (Decimal("0.5001"), "high"),
    ]


def test_prices_can_be_imputed_by_raw_or_standardized_market(spark):
    prices = [("north", "2"), ("north", None), ("NORTH", "8"), ("North", "9")]
    raw_df = raw(
        spark,
        *(
            record(property_id=str(p), micro_market=m, ticket_price_cr=p)
            for m, p in prices
        ),
    )

    def get_imputed_price(**rules):
        return (
            steps.clean_sales(raw_df, steps.CleaningRules(**rules))
            .filter("project_id = 'None'")
            .first()
            .ticket_price_cr
        )

    assert (
        get_imputed_price(),
        get_imputed_price(fills=medians.STANDARD_MARKET_IMPUTATIONS),
        get_imputed_price(approximate_medians=True),
    ) == (2.0, 8.0, 2.0)


def test_approximate_medians_are_within_rank_tolerance(spark, any_dir):
    groups = {}
    for column, key in medians.EXPORT_IMPUTATIONS:
        key = key.replace("market_spelling", "typed_market")
        query = f"SELECT {key}, list({column}) FROM ({build_standardized_query('property_raw')}) GROUP BY ALL"
        for name, values in collect_rows(
            run_sql(any_dir, f"{query} HAVING {key} IS NOT NULL")
        ):
            groups[column, name] = np.array(
                [value for value in values if value is not None]
            )

    estimates = collect_rows(cleaning.approx_fill_medians(spark, any_dir))

    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for column, name, count, median in estimates:
        values = groups[column, name]
        assert (
            median is None
            if count == 0
            else max((values < median).mean(), (values > median).mean()) <= 0.505
        )
