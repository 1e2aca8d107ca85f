"""Helpers for purchase dates, calendar quarters and UTC dates, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.vocabulary import UNDATED_QUARTER

QUARTERS_PER_YEAR = 4
SECONDS_PER_DAY = 86_400
ISO_FORMAT = "yyyy-MM-dd"

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Parse ``text`` with the Spark pattern ``date_format``; return null unless the whole string is a valid date."""
    if date_format != ISO_FORMAT:
        return F.try_to_date(text, date_format)
    # A cast is faster than a formatter, but without the regex it would also accept "2024-1-5" and timestamps.
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def quarter_label(day: Column) -> Column:
    """Return a quarter label such as "Q2-2024", or ``UNDATED_QUARTER`` for a null date."""
    return F.coalesce(
        F.concat(F.lit("Q"), F.quarter(day), F.lit("-"), F.year(day)),
        F.lit(UNDATED_QUARTER),
    )


def quarter_index(day: Column) -> Column:
    """Return a sequential quarter index that increases by 1 per quarter and 4 per year."""
    return F.year(day) * QUARTERS_PER_YEAR + F.quarter(day) - 1


def quarter_start(index: Column) -> Column:
    """Return the first day of the quarter with the given ``quarter_index``."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), index * 3)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")
