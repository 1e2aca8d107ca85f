"""Publish reports, dashboard datasets and a database copy from the warehouse table.

Each dataset is stored at the fixed path ``<folder>/<name>``, which contains only its current files.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.concurrency import run_concurrently
from deedbook.operators.shaping import join_null_safe, create_small_df, union_all
from deedbook.quality import profile
from deedbook.reports import dashboard, measures, saved_views, sketches, standard
from deedbook.reports.slicers import SlicerSelection
from deedbook.reports.totals import totals
from deedbook.sources.database import DatabaseTable
from deedbook.sources.filesystem import Location
from deedbook.sources.sales import read_sales
from deedbook.sources.scratch import materialize
from deedbook.sources.store import JSON_LINES_OPTIONS, PARQUET_OPTIONS, Commit, Store
from deedbook.sources.warehouse import FILTER_COLUMNS, Warehouse


class ReportSpec(NamedTuple):
    """A report's build function, input rollup keys (empty to read sales directly) and unit count column."""

    build: Callable[[DataFrame], DataFrame]
    rollup: tuple[str, ...]
    units_column: str | None


_CONTROL_KEYS = ("micro_market", "builder")
_BUILDER_MARKET_QUARTER_KEYS = ("builder", "micro_market", "quarter_label")
_BUYER_TRANSACTION_KEYS = (
    "possession_status",
    "buyer_type",
    "booking_status",
    "nri_buyer",
    "sales_channel",
)

REPORT_PACK = {
    "total_records": ReportSpec(
        standard.total_records, _BUILDER_MARKET_QUARTER_KEYS, "total_records"
    ),
    "records_by_status": ReportSpec(
        standard.records_by_status, _BUYER_TRANSACTION_KEYS, "records"
    ),
    "builder_average_price": ReportSpec(
        standard.builder_average_price, _BUILDER_MARKET_QUARTER_KEYS, "total_units"
    ),
    "quarterly_market_bookings": ReportSpec(
        standard.quarterly_market_bookings,
        _BUILDER_MARKET_QUARTER_KEYS,
        "booking_count",
    ),
    "builder_performance": ReportSpec(
        standard.builder_performance, _BUILDER_MARKET_QUARTER_KEYS, "units_sold"
    ),
    "amenity_conversion": ReportSpec(standard.amenity_conversion, (), "total_units"),
    "market_conversion": ReportSpec(
        standard.market_conversion, _BUILDER_MARKET_QUARTER_KEYS, "total_inquiries"
    ),
    "configuration_demand": ReportSpec(
        standard.configuration_demand, (), "total_units"
    ),
    "channel_efficiency": ReportSpec(
        standard.channel_efficiency, _BUYER_TRANSACTION_KEYS, "total_leads"
    ),
    "builder_quarter_revenue": ReportSpec(
        standard.builder_quarter_revenue, _BUILDER_MARKET_QUARTER_KEYS, None
    ),
    "possession_buyer_status": ReportSpec(
        standard.possession_buyer_status, _BUYER_TRANSACTION_KEYS, "units"
    ),
    "project_concentration": ReportSpec(
        standard.project_concentration, (), "unit_count"
    ),
    "top_builders": ReportSpec(
        standard.top_builders, _BUILDER_MARKET_QUARTER_KEYS, "total_units"
    ),
    "market_price_per_sqft": ReportSpec(
        standard.market_price_per_sqft, _BUILDER_MARKET_QUARTER_KEYS, None
    ),
    "nri_breakdown": ReportSpec(
        standard.nri_breakdown, _BUYER_TRANSACTION_KEYS, "units"
    ),
}


def publish_report_pack(
    spark: SparkSession,
    table_path: str,
    output_folder: str,
    slicers: SlicerSelection = SlicerSelection(),
) -> DataFrame:
    """Publish all ``REPORT_PACK`` reports filtered by ``slicers``, and return the row and unit counts written for each.

    Creates an empty warehouse at ``table_path`` if the path does not exist.
    """
    if not Location(spark, table_path).exists():
        Warehouse(spark, table_path).create_if_absent()
    sales_df = slicers.apply(read_sales(spark, table_path, slicers.quarters))
    rollup_keys = (_BUILDER_MARKET_QUARTER_KEYS, _BUYER_TRANSACTION_KEYS)
    rollup_dfs = run_concurrently(
        spark,
        *(
            partial(materialize, totals(sales_df, *keys), "rollup")
            for keys in rollup_keys
        ),
    )
    inputs_by_rollup = {(): sales_df, **dict(zip(rollup_keys, rollup_dfs))}

    def publish_report(name: str, report: ReportSpec) -> None:
        commit.publish(name, report.build(inputs_by_rollup[report.rollup]))

    def read_report_counts(name: str, units_expr: str) -> DataFrame:
        return store.read(name).selectExpr(
            f"'{name}' AS report", "1L AS report_rows", f"{units_expr} AS units"
        )

    store = Store(spark, output_folder)
    with store.commit() as commit:
        run_concurrently(
            spark,
            *(
                partial(publish_report, name, report)
                for name, report in REPORT_PACK.items()
            ),
        )
    count_dfs = [
        read_report_counts(name, report.units_column or "NULL")
        for name, report in REPORT_PACK.items()
    ]
    default_counts = [
        (name, 0, 0 if report.units_column else None)
        for name, report in REPORT_PACK.items()
    ]
    count_dfs.append(
        create_small_df(
            spark, default_counts, "report STRING, report_rows BIGINT, units BIGINT"
        )
    )
    return (
        union_all(count_dfs)
        .groupBy("report")
        .agg(*(F.sum(name).alias(name) for name in ("report_rows", "units")))
    )


def publish_run_report(commit: Commit, cleaned_df: DataFrame) -> DataFrame:
    """Write a cleaning run's dimension values and summary, computed in one pass, and return the summary."""
    profile_df = materialize(profile.run_profile(cleaned_df), "run-profile")
    commit.replace("dimension_values", profile.dimension_values(profile_df))
    return commit.replace(
        "run_summary", profile.run_summary(profile_df, len(cleaned_df.columns))
    )


def publish_dashboard_extract(sales: DataFrame, folder: str) -> DataFrame:
    """Atomically overwrite the dashboard datasets as JSON Lines and return the written rows."""
    return _publish(
        dashboard.build_datasets(sales), folder, "dashboard", JSON_LINES_OPTIONS
    )


def publish_sliced_dashboard(
    sales: DataFrame, views: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the datasets for every dashboard page and saved view as JSON Lines and return the written rows."""
    return _publish(
        saved_views.sliced_dashboard(sales, views),
        folder,
        "sliced_dashboard",
        JSON_LINES_OPTIONS,
    )


def publish_measure_cube(sales: DataFrame, folder: str) -> DataFrame:
    """Overwrite the reporting tool's table of measures per slicer combination and return the written rows."""
    return _publish(measures.measure_cube(sales), folder, "measure_cube")


def publish_project_sketches(sales: DataFrame, folder: str) -> DataFrame:
    """Overwrite the sketches used to count distinct projects per view and return the written rows."""
    return _publish(sketches.project_sketches(sales), folder, "project_sketches")


def publish_to_database(
    sales: DataFrame,
    target: DatabaseTable,
    append: bool = False,
    load_id: str | None = None,
) -> DataFrame:
    """Overwrite the database table or ``append`` once per ``load_id``, then index it and return its control totals."""
    target.check_connection()
    if append:
        target.append(sales, load_id)
    else:
        target.replace(sales)
    target.create_indexes(FILTER_COLUMNS)
    return control_totals(target)


def append_to_database(
    sales: DataFrame, target: DatabaseTable, load_id: str
) -> DataFrame:
    """Idempotently append ``sales`` to an existing table and return control totals with prior and added unit counts."""
    target.check_connection()
    before_df = materialize(
        control_totals(target).selectExpr(*_CONTROL_KEYS, "units AS units_before"),
        "control-totals",
    )
    after_df = publish_to_database(sales, target, append=True, load_id=load_id)
    comparison_df = join_null_safe(after_df, before_df, _CONTROL_KEYS, "left").fillna(
        {"units_before": 0}
    )
    metric_columns = after_df.drop(*_CONTROL_KEYS).columns
    return comparison_df.selectExpr(
        *_CONTROL_KEYS,
        "units_before",
        "units - units_before AS units_added",
        *metric_columns,
    )


def control_totals(target: DatabaseTable) -> DataFrame:
    """Compute control totals from the table, grouping in Spark because some databases ignore case or padding."""
    return (
        target.read(split_by="purchase_quarter")
        .groupBy(*_CONTROL_KEYS)
        .agg(
            F.count("*").alias("units"),
            F.sum("ticket_price_cr").cast("double").alias("revenue_cr"),
            F.max("purchase_quarter").alias("last_purchase"),
            F.count_if(F.isnull("ticket_price_cr")).alias("null_prices"),
            F.sum(F.length("buyer_comments")).alias("comment_chars"),
        )
    )


def _publish(
    df: DataFrame,
    folder: str,
    table_name: str,
    format_options: Mapping[str, str] = PARQUET_OPTIONS,
) -> DataFrame:
    store = Store(df.sparkSession, folder)
    with store.commit() as commit:
        commit.publish(table_name, df, format_options)
    return store.read(table_name)
