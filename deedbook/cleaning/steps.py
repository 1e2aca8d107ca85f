"""DataFrame cleaning transformations. Each one preserves the row count."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from deedbook import vocabulary
from deedbook.cleaning.medians import (
    EXPORT_IMPUTATIONS,
    ImputationSpec,
    fill_from_own_medians,
)
from deedbook.functions.dates import ISO_FORMAT, parse_date
from deedbook.functions.features import derived_columns
from deedbook.functions.numbers import nan_to_null, parse_price, round_half_even
from deedbook.functions.text import standard_configuration, normalize_name
from deedbook.schema import (
    RAW_SCHEMA,
    SALES_SCHEMA,
    WAREHOUSE_COLUMN_MAPPING,
    get_columns_of_type,
)

# Export columns that treat null as a separate category, mapped to their common values.
_CATEGORIES = {
    "developer_name": (),
    "transaction_type": vocabulary.BOOKING_STATUSES,
    "buyer_type": vocabulary.BUYER_TYPES,
    "possession_status": vocabulary.POSSESSION_STATUSES,
    "sales_channel": vocabulary.SALES_CHANNELS,
}
NORMALIZED_COLUMNS = ("micro_market", "configuration", *_CATEGORIES)

# Number of decimal places stored for each imputed column.
STORAGE_SCALES = {"ticket_price_cr": 4, "unit_size_sqft": 0, "amenity_score": 4}


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the cleaning steps.

    ``date_format`` is the Spark datetime pattern of the raw purchase dates. ``missing_category`` replaces
    a null builder, booking status, buyer type, possession status or sales channel. ``fills`` defines the
    columns to impute and their grouping keys. ``approximate_medians`` saves one scan by estimating the medians.
    """

    date_format: str = ISO_FORMAT
    missing_category: str = vocabulary.MISSING_CATEGORY
    fills: tuple[ImputationSpec, ...] = EXPORT_IMPUTATIONS
    approximate_medians: bool = False


DEFAULT_CLEANING_RULES = CleaningRules()


def normalize_spelling(
    column: str, text: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> Column:
    """Normalize ``text`` using the rule for the given export ``column``."""
    if column == "configuration":
        return standard_configuration(text)
    if column == "micro_market":
        return normalize_name(text)
    return F.coalesce(
        normalize_name(text, _CATEGORIES[column]), F.lit(rules.missing_category)
    )


def parse_values(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Parse price and date strings; unparseable values and NaNs become null."""
    return raw.withColumns(_build_parsed_columns(rules))


def respell(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES) -> DataFrame:
    """Normalize names and categories, preserving the raw market name in ``market_spelling``."""
    return raw.withColumns(_build_normalized_columns(rules))


def standardize(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Parse and normalize records and apply the warehouse column names; other columns pass through."""
    return (
        raw.transform(parse_values, rules)
        .transform(respell, rules)
        .withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
    )


def fill_comments(sales: DataFrame) -> DataFrame:
    """Replace null comments with a placeholder; blank comments are unchanged."""
    return sales.fillna({"buyer_comments": vocabulary.MISSING_COMMENT})


def round_for_storage(sales: DataFrame) -> DataFrame:
    """Round price, size and amenity score, for both original and imputed values."""
    return sales.withColumns(
        {
            name: round_half_even(F.col(name), scale)
            for name, scale in STORAGE_SCALES.items()
        }
    )


def add_derived_columns(sales: DataFrame) -> DataFrame:
    """Add price per square foot, the calendar columns, the flags, amenity tier and price segment."""
    return sales.withColumns(derived_columns())


def standardize_sales(raw: DataFrame) -> DataFrame:
    """Compute the warehouse columns without imputation or storage rounding; supports streaming DataFrames."""
    return raw.transform(standardize).transform(add_derived_columns)


def clean_sales(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each raw record to a warehouse row, imputing missing values with the export's own medians.

    The medians are computed eagerly; the rows are neither shuffled nor evaluated until an action runs.
    Extra columns listed in ``keep`` pass through.
    """
    return (
        raw.transform(standardize, rules)
        .transform(fill_from_own_medians, rules.fills, rules.approximate_medians)
        .transform(fill_comments)
        .transform(round_for_storage)
        .transform(add_derived_columns)
        .selectExpr(*SALES_SCHEMA.names, *keep)
    )


@cache
def _build_parsed_columns(rules: CleaningRules) -> dict[str, Column]:
    return {
        **{
            name: nan_to_null(F.col(name))
            for name in get_columns_of_type(RAW_SCHEMA, DoubleType())
        },
        "ticket_price_cr": parse_price(F.col("ticket_price_cr")),
        "purchase_quarter": parse_date(F.col("purchase_quarter"), rules.date_format),
    }


@cache
def _build_normalized_columns(rules: CleaningRules) -> dict[str, Column]:
    normalized = {
        name: normalize_spelling(name, F.col(name), rules)
        for name in NORMALIZED_COLUMNS
    }
    return {"market_spelling": F.col("micro_market"), **normalized}
