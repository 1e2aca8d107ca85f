"""Incrementally maintained summary of units, bookings and revenue for the current version of each sale.

Alongside the summary, the store tracks the current version of each property. A newer version adds its
metrics to the summary and retracts those of the version it replaces. Events that are no newer than the
stored version are ignored, so redeliveries, late-arriving events and replayed batches are safe.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.cleaning.steps import standardize_sales
from deedbook.operators.membership import bloom_filter_by_keys
from deedbook.operators.months import split_by_month
from deedbook.operators.sizing import materialize_lookup
from deedbook.operators.versions import latest_versions, version
from deedbook.sources.merging import KeyedTable, merge_deltas
from deedbook.sources.scratch import materialize
from deedbook.sources.store import Commit, Store

KEY = "project_id"
SUMMARY_TABLE = "summary"
VERSIONS_TABLE = KeyedTable("current_versions", KEY, partial(latest_versions, key=KEY))

# Prices are summed as decimals so that reversals cancel exactly. No decimal type covers the range of a double, so
# the summary has one row per magnitude, and each price is divided by this power of two raised to its magnitude.
_MAGNITUDE_BASE = 2**20
_MAX_MAGNITUDE = 51
_AMOUNT_TYPE = "DECIMAL(38, 16)"
_METRIC_COLUMNS = ("units", "bookings", "priced_units", "revenue")


def extract_versions(feed_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Project a batch or streaming feed to its event metadata and a ``sale`` struct of the summary's input columns."""
    sale_struct = F.struct(
        *group_keys, "booking_flag", F.col("ticket_price_cr").alias("price")
    )
    return standardize_sales(feed_df).select(
        KEY, "recorded_at", "event_id", "received_at", sale_struct.alias("sale")
    )


def apply_versions(
    commit: Commit,
    events_df: DataFrame,
    group_keys: Sequence[str],
    reversals_df: DataFrame | None = None,
) -> None:
    """Update the summary with one batch of events from ``extract_versions``.

    ``reversals_df`` holds each property's negated contribution to the initial summary. A reversal is
    applied with the property's first event.
    """
    upserted_df = VERSIONS_TABLE.upsert(
        commit, _filter_newer_versions(VERSIONS_TABLE.combine(events_df), commit.store)
    )
    deltas_df = _compute_event_deltas(upserted_df, group_keys)
    if reversals_df is not None:
        deltas_df = deltas_df.unionByName(
            reversals_df.join(
                upserted_df.filter("replaced IS NULL"), KEY, "left_semi"
            ).drop(KEY)
        )
    merge_deltas(
        commit, SUMMARY_TABLE, deltas_df, [*group_keys, "magnitude"], keep="units != 0"
    )


def read_summary(store: Store, group_keys: Sequence[str]) -> DataFrame:
    """Return ``units``, ``bookings`` and ``revenue_cr`` by ``group_keys``. Revenue is null if a group has no prices."""
    revenue_expr = f"sum(double(revenue) * pow({_MAGNITUDE_BASE}, magnitude)) FILTER (WHERE priced_units > 0) AS revenue_cr"
    count_aggs = (F.sum(name).alias(name) for name in ("units", "bookings"))
    return (
        store.read(SUMMARY_TABLE)
        .groupBy(*group_keys)
        .agg(*count_aggs, F.expr(revenue_expr))
    )


def refresh_summary(
    sales_df: DataFrame, feed_df: DataFrame, store: Store, group_keys: Sequence[str]
) -> DataFrame:
    """Initialize the summary from ``sales_df`` if absent, then apply ``feed_df`` by UTC arrival month.

    ``sales_df`` is never fully re-aggregated. It is scanned once per call for the rows that the feed corrects.
    """
    if SUMMARY_TABLE not in store:
        with store.commit() as commit:
            merge_deltas(
                commit,
                SUMMARY_TABLE,
                _compute_warehouse_deltas(sales_df, group_keys, sign=1),
                [*group_keys, "magnitude"],
            )
    versions_df = extract_versions(feed_df, group_keys)
    corrected_ids_df = materialize_lookup(
        versions_df.select(KEY).distinct(), "corrected-ids"
    )
    # Pre-aggregate so that a heavily skewed ID contributes only a few rows to the join.
    deltas_by_id_df = _compute_warehouse_deltas(
        bloom_filter_by_keys(sales_df, corrected_ids_df, KEY),
        [KEY, *group_keys],
        sign=-1,
    )
    reversals_df = materialize(
        deltas_by_id_df.join(corrected_ids_df, KEY, "left_semi"), "reversals"
    )
    for batch_df in split_by_month(versions_df, "received_at"):
        with store.commit() as commit:
            apply_versions(commit, batch_df, group_keys, reversals_df)
    return read_summary(store, group_keys)


def _filter_newer_versions(latest_df: DataFrame, store: Store) -> DataFrame:
    """Return versions newer than the stored ones, with the superseded sale, if any, in ``replaced``."""
    stored_df = (
        VERSIONS_TABLE.look_up(store, latest_df)
        if VERSIONS_TABLE.name in store
        else latest_df.limit(0)
    )
    stored_df = stored_df.select(
        KEY, version().alias("held_version"), F.col("sale").alias("replaced")
    )
    is_newer = F.isnull("held_version") | (version() > F.col("held_version"))
    return latest_df.join(stored_df, KEY, "left").filter(is_newer).drop("held_version")


def _compute_event_deltas(
    versions_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute summary deltas: positive for each version's ``sale`` and negative for the sale it ``replaced``."""
    signed_df = versions_df.selectExpr(
        "stack(2, sale, 1L, replaced, -1L) AS (sale, sign)"
    ).dropna(subset="sale")
    return _compute_signed_metrics(signed_df.select("sale.*", "sign"), group_keys)


def _compute_warehouse_deltas(
    sales_df: DataFrame, group_keys: Sequence[str], sign: int
) -> DataFrame:
    """Aggregate warehouse rows into summary deltas by ``group_keys``, negated if ``sign`` is -1."""
    signed_df = sales_df.selectExpr(
        *group_keys,
        "booking_flag",
        "double(ticket_price_cr) AS price",
        f"{sign}L AS sign",
    )
    return (
        _compute_signed_metrics(signed_df, group_keys)
        .groupBy(*group_keys, "magnitude")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )


def _compute_signed_metrics(
    signed_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    magnitude = F.expr(
        f"int(least(zeroifnull(log({_MAGNITUDE_BASE}, abs(price))), {_MAX_MAGNITUDE}))"
    )
    return signed_df.withColumn("magnitude", magnitude).selectExpr(
        *group_keys,
        "magnitude",
        "sign AS units",
        "IF(booking_flag = 1, sign, 0) AS bookings",
        "IF(price IS NULL, 0, sign) AS priced_units",
        f"try_cast(sign * price / pow({_MAGNITUDE_BASE}, magnitude) AS {_AMOUNT_TYPE}) AS revenue",
    )
