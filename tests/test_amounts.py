"""Test that finite prices of any magnitude are aggregated and can be retracted without residual error."""

import pytest

from deedbook.plans import summaries
from deedbook.reports import queries
from deedbook.sources.store import Store
from tests.support import event, feed, ledger, collect_rows, utc

# A has a mistyped price that is corrected a month later; B has a large but valid price.
EVENTS = [
    event(1, utc(1, 1), property_id="A", ticket_price_cr="1e30"),
    event(2, utc(1, 2), property_id="B", ticket_price_cr="85000000"),
    event(3, utc(2, 1), property_id="A", ticket_price_cr="1"),
]


def test_monthly_summary_retracts_large_price_without_precision_loss(spark, tmp_path):
    summary_df = summaries.refresh_summary(
        ledger(spark), feed(spark, *EVENTS), Store(spark, str(tmp_path)), ["builder"]
    )

    assert collect_rows(summary_df) == [("Acme", 2, 2, 85_000_001)]
