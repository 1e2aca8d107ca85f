"""SCD Type 2 history of sales: each version has a validity period, so corrections preserve earlier values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.cleaning.steps import standardize_sales
from deedbook.operators.membership import bloom_filter_by_keys, split_by_keys
from deedbook.operators.months import split_by_month
from deedbook.operators.running import running_totals
from deedbook.operators.shaping import union_all
from deedbook.operators.sizing import materialize_lookup
from deedbook.operators.versions import version
from deedbook.schema import SALES_SCHEMA
from deedbook.sources.merging import detach_matching_files
from deedbook.sources.sales import as_sales
from deedbook.sources.scratch import materialize
from deedbook.sources.store import Commit, Store
from deedbook.sources.warehouse import KEY

HISTORY_TABLE = "sale_history"

# Columns needed to order an event within its sale's history.
_EVENT_KEYS = (KEY, "recorded_at", "event_id")
_INITIAL_VERSION_EXPRS = {
    "event_id": "CAST(NULL AS BIGINT)",
    "valid_from": "CAST(NULL AS TIMESTAMP)",
    "valid_to": "CAST(NULL AS TIMESTAMP)",
    "version": "0",
    "is_current": "true",
}


def update_history(sales_df: DataFrame, feed_df: DataFrame, store: Store) -> DataFrame:
    """Initialize the history with ``sales_df`` as version 0 if absent, then apply ``feed_df`` by UTC arrival month.

    Each distinct event becomes one version with its full record as reported, valid from its ``recorded_at`` until
    the next event's. Late-arriving events are inserted in event-time order, and already stored events are skipped.

    Sales that do not appear in ``feed_df`` are kept in separate files, so each call writes them at most once,
    regardless of how many months it processes.
    """
    events_df = feed_df.withColumnRenamed("property_id", KEY)
    feed_ids_df = materialize(events_df.select(KEY).distinct(), "mentioned-ids")
    if HISTORY_TABLE not in store:
        initial_df = as_sales(sales_df).withColumns(
            {name: F.expr(sql) for name, sql in _INITIAL_VERSION_EXPRS.items()}
        )
        with store.commit() as commit:
            commit.replace(
                HISTORY_TABLE, _repartition_isolating_ids(initial_df, feed_ids_df)
            )
    for batch_df in split_by_month(events_df, "received_at"):
        existing_event_ids_df = bloom_filter_by_keys(
            store.read(HISTORY_TABLE).filter("version > 0").select("event_id"),
            batch_df,
            "event_id",
        )
        new_event_keys_df = (
            batch_df.select(*_EVENT_KEYS)
            .dropDuplicates(["event_id"])
            .join(existing_event_ids_df, "event_id", "left_anti")
        )
        with store.commit() as commit:
            _add_versions(
                commit,
                batch_df,
                materialize(new_event_keys_df, "new-versions"),
                feed_ids_df,
            )
    return store.read(HISTORY_TABLE)


def _add_versions(
    commit: Commit,
    batch_df: DataFrame,
    new_event_keys_df: DataFrame,
    feed_ids_df: DataFrame,
) -> None:
    """Insert the ``batch_df`` events listed in ``new_event_keys_df``, rewriting only files that contain their sales.

    Versions are numbered using only the event keys. Other sales in those files are copied without a shuffle.
    """
    columns = commit.store.schema(HISTORY_TABLE).names
    affected_ids_df = materialize_lookup(
        new_event_keys_df.select(KEY).distinct(), "revised-ids"
    )
    candidates_df, unchanged_df = split_by_keys(
        detach_matching_files(commit, HISTORY_TABLE, KEY, affected_ids_df),
        affected_ids_df,
        KEY,
    )
    existing_events_df = candidates_df.filter("version > 0").join(
        affected_ids_df, KEY, "left_semi"
    )
    existing_events_df = existing_events_df.selectExpr(
        *SALES_SCHEMA.names, "event_id", "valid_from AS recorded_at"
    )
    event_keys_df = existing_events_df.selectExpr(
        *_EVENT_KEYS, "false AS is_new"
    ).union(new_event_keys_df.selectExpr(*_EVENT_KEYS, "true AS is_new"))
    event_keys_df = materialize(event_keys_df, "versions")

    periods_df = materialize(_compute_validity_periods(event_keys_df), "periods")
    renumbered_df = _with_validity_periods(
        existing_events_df, periods_df.filter("NOT is_new")
    )
    inserted_df = standardize_sales(
        _with_validity_periods(batch_df, periods_df.filter("is_new"))
    )

    first_events_df = materialize_lookup(
        event_keys_df.groupBy(KEY).agg(F.min(version()).alias("first")),
        "first-versions",
    )
    remaining_df = candidates_df.join(first_events_df, KEY, "left").filter(
        "first IS NULL OR version = 0"
    )
    expiry_exprs = {
        "valid_to": "IF(first IS NULL, valid_to, first.recorded_at)",
        "is_current": "is_current AND first IS NULL",
    }
    remaining_df = remaining_df.withColumns(
        {name: F.expr(sql) for name, sql in expiry_exprs.items()}
    )
    output_dfs = (
        _repartition_isolating_ids(unchanged_df, feed_ids_df),
        remaining_df,
        renumbered_df,
        inserted_df,
    )
    commit.append(HISTORY_TABLE, union_all(df.select(*columns) for df in output_dfs))


def _compute_validity_periods(event_keys_df: DataFrame) -> DataFrame:
    """Compute the version number and validity period of each ``event`` within its sale."""
    with_counter_df = event_keys_df.withColumn("n", F.lit(1))
    numbered_df = running_totals(
        with_counter_df,
        [KEY],
        ["recorded_at", "event_id"],
        ["n"],
        following="recorded_at",
    )
    return numbered_df.withColumn("event", _event_key()).selectExpr(
        "event",
        "is_new",
        "next_recorded_at AS valid_to",
        "int(n_before + 1) AS version",
        "n_before + 1 = all_n AS is_current",
    )


def _with_validity_periods(records_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Deduplicate ``records_df`` by event key and join it to ``periods_df``. Both steps share one shuffle."""
    deduplicated_df = (
        records_df.withColumn("event", _event_key())
        .drop(*_EVENT_KEYS)
        .dropDuplicates(["event"])
    )
    return deduplicated_df.join(periods_df, "event").selectExpr(
        "*", "event.*", "event.recorded_at AS valid_from"
    )


def _event_key() -> Column:
    # Struct fields are compared null-safely, so an event with a null timestamp still joins to its period.
    return F.struct(*_EVENT_KEYS)


def _repartition_isolating_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return ``df`` with rows matching ``ids_df`` in separate partitions (and thus files) from nearly all others."""
    return union_all(split_by_keys(df, ids_df, KEY))
