"""Numeric parsing and the two rounding modes: half-even for stored values, half-up for reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.functions.text import strip

# Spark's cast also accepts "4d", "inf" and hexadecimal, so validate against these patterns first.
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"

# Fast path: nearly all numbers and prices look like "45", "7.413062" or "₹8.15 Cr" and need only one regex match.
_SIMPLE_INTEGER = r"\A[0-9]{1,9}+\z"
_SIMPLE_NUMBER = r"[0-9]{1,15}+(?:\.[0-9]++)?+"
_SIMPLE_PRICE = rf"\A[ ₹]*+({_SIMPLE_NUMBER})(?: ?[cC][rR])?+ *+\z"


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since NaN would pass every ``>=`` comparison."""
    return F.nanvl(number, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse decimal ``text`` as a finite double, ignoring surrounding whitespace; return null if invalid."""
    stripped = strip(text)
    number = stripped.cast("double")
    fast_path = F.when(text.rlike(rf"\A{_SIMPLE_NUMBER}\z"), text.cast("double"))
    return fast_path.when(stripped.rlike(_DECIMAL), F.when(is_finite(number), number))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, ignoring surrounding whitespace; return null if invalid."""
    stripped = strip(text)
    fast_path = F.when(text.rlike(_SIMPLE_INTEGER), text.cast("int"))
    return fast_path.when(stripped.rlike(_INTEGER), stripped.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a free-text price in crore, ignoring the rupee sign, commas and "Cr"; return null if invalid."""
    fast_path = F.nullif(F.regexp_extract(text, _SIMPLE_PRICE, 1), F.lit("")).cast(
        "double"
    )
    cleaned = F.regexp_replace(F.translate(text, "₹,", ""), r"(?U)\s*+[cC][rR]\s*+", "")
    return F.coalesce(fast_path, parse_decimal(cleaned))


def round_half_even(number: Column, digits: int) -> Column:
    """Round a double for storage by scaling it, rounding half to even and scaling back.

    ``bround`` rounds the decimal representation instead and differs on about one value in 250.
    """
    scale = 10.0**digits
    return F.rint(number * scale) / scale


def to_fixed_point_sql(amount: str) -> str:
    """Return SQL that converts a stored decimal or double amount below 9e14 to integer ten-thousandths."""
    return f"try_cast(rint(double({amount}) * 1e4) AS BIGINT)"


def round_amount(amount: Column | str, digits: int) -> Column:
    """Round a four-decimal amount half away from zero for reporting, and return it as a double.

    Rounding to four decimals first removes any floating-point error from summing doubles.
    """
    return F.round(F.round(amount, 4), digits).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts or four-decimal amounts as a double, or null if ``denominator`` is 0.

    Both operands are scaled to whole numbers first, so equal fractions compare equal.
    """
    return F.try_divide(F.rint(numerator * 1e4), F.rint(denominator * 1e4))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide a count or four-decimal amount by a count, rounding half away from zero; null if ``denominator`` is 0.

    Integer division keeps one guard digit, which alone decides the rounding. This avoids double rounding,
    where an already rounded quotient lands on a false tie. Amounts too large for this fall back to
    floating-point division, as a double of that size has no fourth decimal anyway.
    """
    scale = 10 ** (digits + 1)
    truncated = F.call_function(
        "div", numerator.try_cast("decimal(17,4)") * scale, F.nullifzero(denominator)
    )
    return F.coalesce(
        F.round(truncated, -1) / scale,
        F.round(F.try_divide(numerator * 1.0, denominator), digits),
    )
