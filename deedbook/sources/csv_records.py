"""Parse delivered CSV text into typed records, with rejection reasons for invalid files and records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from deedbook.functions.numbers import parse_decimal, parse_integer
from deedbook.operators.shaping import compute_once
from deedbook.operators.sizing import repartition_if_small
from deedbook.schema import RAW_SCHEMA, get_columns_of_type
from deedbook.sources import csv_syntax

# Tokens treated as null when they match an entire field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The SQL expression that extracts each column's raw value, and the parser for each numeric column.
_FIELD_EXPRS = {
    name: f"get(fields, {index})" for index, name in enumerate(RAW_SCHEMA.names)
}
_NUMERIC_PARSERS = {
    **dict.fromkeys(get_columns_of_type(RAW_SCHEMA, DoubleType()), parse_decimal),
    **dict.fromkeys(get_columns_of_type(RAW_SCHEMA, IntegerType()), parse_integer),
}


def split_deliveries(deliveries: DataFrame, any_order: bool = False) -> DataFrame:
    """Split each file into one row per ``record``, skipping the header. A rejected file stays whole, as one ``piece``.

    With ``any_order``, each record also includes the ``layout`` of its file's header.
    """
    text = F.col("csv_text")
    body_records = csv_syntax.records(csv_syntax.strip_header(text))
    records = F.when(F.isnull("file_reason"), body_records).otherwise(F.array(text))
    file_cols = {
        "file_reason": csv_syntax.file_rejection_reason(text, any_order),
        "piece": F.lit(0),
    }
    file_cols |= {"layout": csv_syntax.header_layout(text)} if any_order else {}
    return deliveries.withColumns(file_cols).select(
        "file_id", "file_name", *file_cols, F.explode(records).alias("record")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into the 18 export columns, setting ``reason`` and raw ``content`` if it is rejected.

    Short records are padded with nulls. Text is never trimmed, and prices and dates are parsed during cleaning.
    """
    has_invalid_number = " OR ".join(
        f"({_FIELD_EXPRS[name]} IS NOT NULL AND {name} IS NULL)"
        for name in _NUMERIC_PARSERS
    )
    reason = F.coalesce(
        "file_reason",
        F.when(F.array_size("fields") > len(RAW_SCHEMA), "too_many_fields"),
        F.when(F.expr(has_invalid_number), "bad_number"),
    )
    return (
        records.select("*", _fields("layout" in records.columns))
        .select("*", _parse_numeric_fields())
        .withColumn("reason", reason)
        .selectExpr(
            "file_id",
            "file_name",
            *(
                name if name in _NUMERIC_PARSERS else f"{expr} AS {name}"
                for name, expr in _FIELD_EXPRS.items()
            ),
            "reason",
            "piece",
            "IF(reason IS NULL, NULL, record) AS content",
        )
    )


def parse_deliveries(deliveries: DataFrame, any_order: bool = False) -> DataFrame:
    """Split a table with one whole file per row into records and parse them with ``parse_records``."""
    return parse_records(repartition_if_small(split_deliveries(deliveries, any_order)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records, each with its file ID."""
    return parsed.filter("reason IS NULL").selectExpr("file_id", *RAW_SCHEMA.names)


def get_rejects(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected file or record, which the originating office must resend."""
    return parsed.filter("reason IS NOT NULL AND piece = 0").select(
        "file_id", "file_name", "property_id", "reason"
    )


def get_rejected_content(parsed: DataFrame) -> DataFrame:
    """Return the rejects with their full ``content``. A large file has one row per ``piece``, numbered from 0."""
    return parsed.dropna(subset="reason").select(
        "file_id", "file_name", "property_id", "reason", "piece", "content"
    )


@cache
def _fields(by_layout: bool) -> Column:
    """Split a record into unquoted ``fields`` in export order, with nulls for missing values.

    The array is null for a rejected file, and has more than 18 elements if the record has more fields
    than its header.
    """

    def reorder_fields(raw_fields: Column) -> Column:
        def get_field(source_position: Column, index: Column) -> Column:
            return F.when(
                index < len(RAW_SCHEMA), F.get(raw_fields, source_position - 1)
            )

        has_extra_fields = F.size(raw_fields) > F.col("layout")[len(RAW_SCHEMA)]
        return F.slice(
            F.transform("layout", get_field),
            1,
            len(RAW_SCHEMA) + has_extra_fields.cast("int"),
        )

    fields = csv_syntax.fields(F.col("record"))
    if by_layout:
        fields = F.transform(F.array(fields), reorder_fields)[0]
    normalized_fields = F.transform(
        fields, lambda field: F.when(~field.isin(*NULL_TOKENS), field)
    )
    return compute_once(fields=F.when(F.isnull("file_reason"), normalized_fields))


@cache
def _parse_numeric_fields() -> Column:
    return compute_once(
        **{
            name: parse(F.expr(_FIELD_EXPRS[name]))
            for name, parse in _NUMERIC_PARSERS.items()
        }
    )
