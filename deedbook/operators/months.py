"""Split a backlog into monthly batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.dates import SECONDS_PER_DAY, utc_month


def split_by_month(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split ``df`` into one batch per UTC month of ``timestamp_col``, oldest first. Always return at least one.

    Each batch uses a simple timestamp range filter, which is pushed down to the Parquet scan.
    """
    month_start = utc_month(F.col(timestamp_col))
    months = df.select(
        F.unix_date(month_start), F.unix_date(F.add_months(month_start, 1))
    ).distinct()
    batches = []
    for bounds in sorted(months.collect()):
        start, end = (
            F.timestamp_seconds(F.lit(epoch_day * SECONDS_PER_DAY))
            for epoch_day in bounds
        )
        batches.append(
            df.filter((F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end))
        )
    return batches or [df]
