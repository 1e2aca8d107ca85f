"""Select the latest version of each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version() -> Column:
    """Return the sort key for a property's events: ``recorded_at`` (nulls first), then ``event_id``."""
    return F.struct("recorded_at", "event_id")


def latest_versions(
    events: DataFrame, key: str, **across_versions: Column
) -> DataFrame:
    """Return the latest event per ``key``, with the ``across_versions`` columns aggregated over all versions.

    Uses an aggregation rather than a window, so each task shuffles only one version of a frequently updated record.
    """
    payload_cols = [
        name for name in events.columns if name != key and name not in across_versions
    ]
    latest = F.max_by(F.expr(f"struct({', '.join(payload_cols)})"), version()).alias(
        "latest"
    )
    agg_exprs = (expr.alias(name) for name, expr in across_versions.items())
    return (
        events.groupBy(key)
        .agg(latest, *agg_exprs)
        .select(key, "latest.*", *across_versions)
    )
