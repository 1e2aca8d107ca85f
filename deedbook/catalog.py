"""Registry for looking up reports, feed jobs and queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedbook.cleaning import queries as cleaning_queries
from deedbook.models import bookings, name_clusters, price_index, segments, themes
from deedbook.models import queries as model_queries
from deedbook.plans import queries as plan_queries
from deedbook.plans.publishing import REPORT_PACK
from deedbook.quality import audits, constraints, validation
from deedbook.quality import queries as quality_queries
from deedbook.reports import dashboard, growth, insights, pricing, sketches, slicers
from deedbook.reports import queries as report_queries
from deedbook.sources.store import Store
from deedbook.streaming import feed
from deedbook.streaming import queries as stream_queries

_OTHER_REPORTS = (
    validation.post_load_validation,
    constraints.required_nulls,
    audits.domain_violations,
    audits.derived_column_audit,
    audits.price_outliers,
    dashboard.kpi_cards,
    dashboard.quarter_trends,
    dashboard.market_share,
    dashboard.status_shares,
    dashboard.builder_quarter_matrix,
    dashboard.channel_status_matrix,
    dashboard.buyer_possession_matrix,
    dashboard.possession_stages,
    dashboard.channel_nri_split,
    dashboard.builder_amenity,
    slicers.slicer_options,
    growth.yoy_growth_quarter,
    growth.yoy_growth_year,
    growth.market_momentum,
    growth.seasonality,
    insights.insight_extremes,
    insights.quarter_leaders,
    insights.top_projects_by_market,
    insights.buyer_personas,
    insights.amenity_correlation,
    insights.conversion_significance,
    pricing.price_benchmarks,
    pricing.configuration_value,
    pricing.price_segment_mix,
    pricing.builder_price_premium,
    sketches.approx_project_counts,
    name_clusters.project_name_clusters,
    name_clusters.market_name_clusters,
    price_index.mix_adjusted_price_index,
    bookings.booking_drivers,
    bookings.booking_propensity,
    segments.buyer_segments,
    themes.comment_themes,
)

# All reports whose only input is the loaded sales DataFrame.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    **{name: report.build for name, report in REPORT_PACK.items()},
    **{report.__name__: report for report in _OTHER_REPORTS},
}


class FeedJob(NamedTuple):
    """Callables to start a streaming job on the feed and to read its results."""

    start: Callable[[DataFrame, Store, str | None], StreamingQuery]
    read: Callable[[Store], DataFrame]


FEED_JOBS = {
    "latest_state": FeedJob(feed.keep_latest_state, feed.LATEST_STATE.read),
    "market_conversion": FeedJob(
        feed.keep_market_conversion, feed.read_market_conversion
    ),
    "daily_activity": FeedJob(
        feed.count_daily_activity, lambda store: store.read(feed.DAILY_ACTIVITY)
    ),
    "quality": FeedJob(
        feed.monitor_quality, lambda store: store.read(feed.DAILY_QUALITY)
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules by name; each takes a session and a data directory."""
    return {
        name: function
        for module in (
            cleaning_queries,
            quality_queries,
            report_queries,
            plan_queries,
            stream_queries,
            model_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
