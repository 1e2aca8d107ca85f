"""Test reports on small sales datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from deedbook.plans.history import update_history
from deedbook.quality import audits, drift
from deedbook.reports import growth, insights, pricing
from deedbook.reports.measures import evaluate
from deedbook.sources.filesystem import Location
from deedbook.sources.store import Store
from tests.support import (
    SimulatedJobFailure,
    event,
    feed,
    make_quarter_columns,
    ledger,
    raw,
    record,
    collect_rows,
    sale,
    stopping,
    utc,
)


def make_quarterly_sales(spark, units):
    return ledger(
        spark,
        *(
            sale(**make_quarter_columns(*quarter))
            for quarter, count in units.items()
            for _ in range(count)
        )
    )


def test_yoy_growth_compares_same_day_of_prior_year(spark):
    days = [date(year, *day) for year in (2023, 2024) for day in ((1, 15), (3, 31))] + [
        date(2024, 2, 1)
    ]
    sales = ledger(
        spark,
        *(
            sale(**make_quarter_columns(day.year, 1) | {"purchase_quarter": day})
            for day in days
        )
    )

    by_day, by_year = (
        sorted(collect_rows(evaluate(sales, ["yoy_growth"], [key])))
        for key in ("purchase_quarter", "year")
    )

    assert [row[-1] for row in by_day] == [None, None, 0.0, None, 0.0]
    assert by_year == [(2023, 2, None), (2024, 3, 0.5)]


def test_seasonality_averages_same_quarter_across_years(spark):
    # Ten units over five quarters average two per quarter; Q1 has six units over two occurrences.
    sales = make_quarterly_sales(
        spark, {(2023, 1): 4, (2023, 2): 3, (2023, 4): 1, (2024, 1): 2}
    )

    seasons = sorted(collect_rows(growth.seasonality(sales).drop("micro_market")))

    assert seasons == [(1, 2, 6, 1.5), (2, 1, 3, 1.5), (3, 1, 0, 0.0), (4, 1, 1, 0.5)]


def test_momentum_fills_missing_quarters_and_uses_four_quarter_window(spark):
    sales = make_quarterly_sales(
        spark, {(2023, 1): 4, (2023, 2): 3, (2023, 4): 1, (2024, 1): 2}
    )

    quarters = [row[2:] for row in sorted(collect_rows(growth.market_momentum(sales)))]

    assert quarters == [
        (4, 24, None, 24),
        (3, 18, -0.25, 42),
        (0, 0, -1, 42),
        (1, 6, None, 48),
        (2, 12, 1, 36),
    ]


def test_price_premium_baseline_excludes_builders_own_sales(spark):
    prices = [("A", 0.2), ("A", 0.4), ("B", 0.1), ("C", 0.3)]
    sales = [sale(builder=name, price_per_sqft_l=price) for name, price in prices]
    sales.append(sale(builder="B", micro_market="X"))

    premiums = sorted(
        collect_rows(pricing.builder_price_premium(ledger(spark, *sales)))
    )

    # Mean competitor prices are 0.2, 0.3 and 0.7 / 3; B has no competitor in market X.
    assert [row[:3] for row in premiums] == [("A", 2, 2), ("B", 2, 1), ("C", 1, 1)]
    assert [row[3] for row in premiums] == pytest.approx([1.5, 1 / 3, 9 / 7])


def test_chi_square_for_two_builders(spark):
    outcomes = [("A", 1)] * 30 + [("A", 0)] * 20 + [("B", 1)] * 20 + [("B", 0)] * 30
    sales = ledger(
        spark, *(sale(builder=name, booking_flag=flag) for name, flag in outcomes)
    )

    result = insights.conversion_significance(sales).filter("dimension = 'builder'")

    # Each cell of the 2x2 contingency table differs by 5 from its expected count of 25.
    assert collect_rows(result) == [("builder", 2, 4.0, 0.2)]


def test_imputed_revenue_differs_between_raw_and_standardized_markets(spark):
    raw_prices = [
        ("North", "2"),
        ("North", "4"),
        ("North", None),
        ("north", "12"),
        ("north", "n/a"),
        ("NORTH", None),
    ]
    raw_df = raw(
        spark,
        *(
            record(micro_market=market, ticket_price_cr=price)
            for market, price in raw_prices
        )
    )

    # Imputing by raw spelling gives 3, 12 and null; imputing by standardized market would give 4 for each.
    assert collect_rows(audits.imputation_impact(raw_df)) == [
        ("North", 6, 3, 2, 18.0, 15.0, 12.0)
    ]


def test_drift_detects_renamed_categories_numeric_shifts_and_missing_values(spark):
    baseline_df = ledger(
        spark,
        *(
            sale(builder=name, unit_size_sqft=float(size))
            for size, name in enumerate("AABB")
        )
    )
    sizes = {"A": 2.0, "C": 3.0, "D": math.nan}
    export_rows = (
        sale(builder=name, unit_size_sqft=size, micro_market=None)
        for name, size in sizes.items()
    )
    export_df = ledger(spark, *export_rows)

    metrics = {
        name: tuple(values)
        for name, *values in collect_rows(drift.export_drift(export_df, baseline_df))
    }

    assert len(metrics) == 15
    assert metrics["builder"] == (0, 0, pytest.approx(2 / 3), 2)
    assert metrics["unit_size_sqft"] == (pytest.approx(1 / 3), 0, 0.5, None)
    assert metrics["micro_market"] == (1, 0, None, 0)
    assert metrics["ticket_price_cr"] == (0, 0, 0, None)


def test_history_inserts_late_arriving_version_in_order_after_restart(spark, tmp_path):
    first = event(1, utc(1, 5), ticket_price_cr="7")
    last = event(2, utc(1, 20), ticket_price_cr="9")
    late = event(3, utc(1, 10), utc(2, 1), ticket_price_cr="8")
    inputs = ledger(spark, sale(), sale(), sale(project_id="quiet")), feed(
        spark, first, last, late, late
    )
    with stopping(Location, "create_text", at_call=3), pytest.raises(
        SimulatedJobFailure
    ):
        update_history(*inputs, Store(spark, str(tmp_path)))

    history = update_history(*inputs, Store(spark, str(tmp_path)))

    assert sorted(
        collect_rows(
            history.select(
                "project_id", "version", "ticket_price_cr", "valid_to", "is_current"
            )
        )
    ) == [
        *[("P1", 0, 6.0, utc(1, 5), False)] * 2,
        ("P1", 1, 7.0, utc(1, 10), False),
        ("P1", 2, 8.0, utc(1, 20), False),
        ("P1", 3, 9.0, None, True),
        ("quiet", 0, 6.0, None, True),
    ]
