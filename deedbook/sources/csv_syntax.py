"""Column expressions for tokenizing and validating an export's CSV text.

Spark's CSV source cannot reject one file for a bad header while reading others, distinguish a short
record from one with extra fields, or split a file with quoted line breaks across tasks. Text is therefore
split with regular expressions, which still run in the JVM. Possessive quantifiers prevent backtracking,
which avoids stack overflows on long inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.schema import RAW_SCHEMA

# A quote opens a quoted field only at the start of the field; anywhere else it is a literal character.
_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_LITERAL_QUOTE_PATTERN = r'(?<=[^,\n])"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_NEXT_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"

_PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+"
_COLUMN_NAMES_PATTERN = ",".join(f'(?:{name}|"{name}")' for name in RAW_SCHEMA.names)
_HEADER_PATTERN = rf"{_PREAMBLE_PATTERN}(?i:{_COLUMN_NAMES_PATTERN})(?:\r?\n|\z)"
_FIRST_LINE_PATTERN = rf"{_PREAMBLE_PATTERN}([^\r\n]*+)\r?\n?"


def header_layout(text: Column) -> Column:
    """Return the 1-based header positions of the 18 columns (0 if missing), followed by the header's field count."""
    header = F.lower(F.regexp_extract(text, _FIRST_LINE_PATTERN, 1))

    def build_layout(header_names: Column) -> Column:
        positions = F.transform(
            F.lit(RAW_SCHEMA.names),
            lambda name: F.array_position(header_names, name).cast("int"),
        )
        return F.array_append(positions, F.size(header_names))

    return F.transform(F.array(fields(header)), build_layout)[0]


def file_rejection_reason(text: Column, any_order: bool = False) -> Column:
    """Return the rejection reason (empty_file or bad_header) for a file starting with ``text``, or null if valid.

    The header must match the 18 column names in order or, with ``any_order``, contain all of them.
    """
    is_bad_header = (
        F.array_contains(header_layout(text), 0)
        if any_order
        else ~text.rlike(_HEADER_PATTERN)
    )
    is_empty = text.isNull() | text.rlike(rf"{_PREAMBLE_PATTERN}\z")
    return F.when(is_empty, "empty_file").when(is_bad_header, "bad_header")


def strip_header(text: Column) -> Column:
    """Remove the header line, along with any preceding byte-order mark and empty lines."""
    return F.regexp_replace(text, _FIRST_LINE_PATTERN, "")


def records(text: Column) -> Column:
    """Split ``text`` into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_NEXT_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether ``text`` ends inside an unterminated quoted field."""
    return ~text.rlike(
        rf'\A(?:[^"]++|{_QUOTED_FIELD_PATTERN}|{_LITERAL_QUOTE_PATTERN})*+\z'
    )


def has_complete_record(text: Column) -> Column:
    """Return whether ``text`` contains a line terminator outside quotes."""
    return text.rlike(
        rf'\A(?:[^"\n]++|{_QUOTED_FIELD_PATTERN}|{_LITERAL_QUOTE_PATTERN})*+\n'
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
