"""Infer each file's date format from its values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.dates import parse_date

# In priority order: ties resolve to the earlier format.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")

_FIELDS = ("yyyy", "MM", "dd")


def detect_date_formats(records: DataFrame) -> DataFrame:
    """Return the ``date_format`` that parses the most dates in each file, or null if none matches.

    ``stated`` counts the file's non-null dates and ``read`` counts those parsed by that format.
    """
    scores = [
        F.struct(
            F.count(_parse_with_format(pattern)).alias("read"),
            F.lit(-index),
            F.lit(pattern).alias("pattern"),
        )
        for index, pattern in enumerate(DATE_FORMATS)
    ]
    file_stats = records.groupBy("file_id", "file_name").agg(
        F.count("purchase_quarter"), F.greatest(*scores)
    )
    return file_stats.toDF("file_id", "file_name", "stated", "best").selectExpr(
        "file_id",
        "file_name",
        "IF(best.read > 0, best.pattern, NULL) AS date_format",
        "stated",
        "best.read",
    )


def normalize_dates(records: DataFrame) -> DataFrame:
    """Convert dates from each row's ``date_format`` to ISO strings; unparseable dates become null."""
    parsed_dates = (
        F.when(F.col("date_format") == pattern, _parse_with_format(pattern))
        for pattern in DATE_FORMATS
    )
    return records.withColumn(
        "purchase_quarter", F.coalesce(*parsed_dates).cast("string")
    )


def _parse_with_format(pattern: str) -> Column:
    text = F.col("purchase_quarter")
    fields = (
        F.substring(text, pattern.index(field) + 1, len(field)) for field in _FIELDS
    )
    like_pattern = "".join("_" if char.isalpha() else char for char in pattern)
    return F.when(text.like(like_pattern), parse_date(F.concat_ws("-", *fields)))
