"""Unit tests for column expressions, checked against known examples and equivalent Python behaviour."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedbook import vocabulary
from deedbook.functions import dates, features, numbers, text
from deedbook.functions.hashing import fingerprint
from tests.support import evaluate_column_function, utc


def assert_maps(spark, function, examples, data_type="string"):
    assert (
        dict(
            zip(
                examples, evaluate_column_function(spark, function, examples, data_type)
            )
        )
        == examples
    )


def test_parse_price_strips_currency_formatting(spark):
    examples = {
        "₹9.82 Cr": 9.82,
        "12.750846": 12.750846,
        " ₹1,040.5 cr ": 1040.5,
        "9.8CR": 9.8,
        "7.5\xa0Cr": 7.5,
        "₹ 9.8 Cr\n": 9.8,
        "2e1": 20.0,
        ".75": 0.75,
        "6.": 6.0,
        "-4": -4.0,
        "+1.8": 1.8,
        "1 c,r 2": 12.0,
        "1" + "0" * 20: 1e20,
    }
    assert_maps(spark, numbers.parse_price, examples)


def test_parse_price_returns_null_for_malformed_or_non_finite_values(spark):
    invalid_prices = [
        None,
        "",
        "₹ Cr",
        "Rs 6",
        "8.15Crore",
        "4d",
        "4f",
        "0x1p3",
        "inf",
        "NAN",
        "2_000",
        "1e999",
        "9" * 400,
    ]
    assert_maps(
        spark,
        numbers.parse_price,
        dict.fromkeys([*invalid_prices, ".", "1 2", "٣", "9-9.5 Cr"]),
    )


def test_parse_integer_accepts_only_32_bit_integers(spark):
    examples = {
        " -7\xa0": -7,
        "+2147483647": 2147483647,
        "2147483648": None,
        "12.0": None,
        "1e2": None,
        "": None,
    }
    assert_maps(spark, numbers.parse_integer, examples)


@pytest.mark.parametrize("usual", [(), ("Ab", "A B")])
def test_normalize_name_matches_python_strip_and_title(spark, usual):
    rng = random.Random(0)
    alphabet = "aAbB  \t\xa0\N{IDEOGRAPHIC SPACE}'-&7éÉßǆЖжನಿ🏠"
    names = ["".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(5000)]

    normalized = evaluate_column_function(
        spark, lambda name: text.normalize_name(name, usual), [*names, None]
    )

    assert normalized == [name.strip().title() for name in names] + [None]


def test_standard_configuration_removes_spaces_and_adds_plus_to_5bhk(spark):
    examples = {
        "5 bhk": "5BHK+",
        "5bhk +": "5BHK+",
        "5BHK++": "5BHK++",
        "3.5 bhk": "3.5BHK+",
        "5BHK Duplex": "5BHK+DUPLEX",
        "\t4Bhk\xa0": "4BHK",
        "4\xa0bhk": "4\xa0BHK",
        " ": "",
        None: None,
    }
    assert_maps(spark, text.standard_configuration, examples)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        None,
        "2023-02-29",
        "2024-1-5",
        "2024/03/31",
        "31-12-2024",
        "2024-03-31 10:00:00",
        "2024-03-31\n",
    ]
    assert_maps(
        spark,
        dates.parse_date,
        dict.fromkeys([*invalid_dates, "0000-01-01"])
        | {"2024-02-29": date(2024, 2, 29)},
    )


def test_quarter_labels_and_start_dates(spark):
    assert_maps(
        spark,
        dates.quarter_label,
        {date(2024, 6, 30): "Q2-2024", None: "Q<NA>-<NA>"},
        "date32",
    )
    start_dates = {
        date(2024, 12, 31): date(2024, 10, 1),
        date(2025, 1, 1): date(2025, 1, 1),
    }
    assert_maps(
        spark,
        lambda day: dates.quarter_start(dates.quarter_index(day)),
        start_dates,
        "date32",
    )


def test_utc_day_ignores_session_time_zone(spark):
    examples = {utc(1, 31, 23, 59, 59): date(2025, 1, 31), utc(2, 1): date(2025, 2, 1)}
    assert_maps(spark, dates.utc_day, examples, pa.timestamp("us", "UTC"))


def test_tier_lower_bounds_are_inclusive(spark):
    def assign_tier(score):
        return features.bucketize(
            score, vocabulary.AMENITY_TIERS, vocabulary.LOWEST_AMENITY_TIER
        )

    expected_tiers = {
        8.0: "Premium",
        7.99: "Standard",
        5.0: "Standard",
        4.99: "Basic",
        None: "Basic",
    }
    assert_maps(spark, assign_tier, expected_tiers, "double")


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-20_000, 20_000, 5) / 100_000 + 7

    assert (
        evaluate_column_function(
            spark, lambda x: numbers.round_half_even(x, 4), values, "double"
        )
        == values.round(4).tolist()
    )


@pytest.mark.parametrize(
    ("amount", "count"),
    [
        ("0.0100", 2),
        ("-0.0100", 2),
        ("2.0100", 2),
        ("4999999999.9999", 10**12),
        ("1", 3),
    ],
)
def test_rounded_ratio_rounds_exact_quotient_half_up(spark, amount, count):
    total = F.lit(Decimal(amount)).cast("decimal(38,4)")

    [mean] = (
        spark.range(1).select(numbers.rounded_ratio(total, F.lit(count), 2)).first()
    )

    assert mean == float(
        (Decimal(amount) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def test_equivalent_fractions_give_equal_ratios(spark):
    unreduced, reduced = (
        numbers.ratio(F.lit(Decimal(a)), F.lit(b)) for a, b in [("0.3", 3), ("0.1", 1)]
    )

    assert tuple(
        spark.range(1)
        .select(unreduced, reduced, numbers.ratio(F.lit(1), F.lit(0)))
        .first()
    ) == (0.1, 0.1, None)


def test_nan_converts_to_null_and_is_not_finite(spark):
    assert evaluate_column_function(
        spark, numbers.nan_to_null, [math.nan, math.inf], "double"
    ) == [None, math.inf]
    assert evaluate_column_function(
        spark, numbers.is_finite, [math.nan, -math.inf, 0.0], "double"
    ) == [False, False, True]


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        ("a", "b"),
    ]
    df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["x", "y"]))

    assert df.select(*fingerprint("x", "y")).distinct().count() == 6
