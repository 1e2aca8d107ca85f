"""Single-file reference implementation of the CSV rules using Python's csv module, for validating the Spark reader."""

import csv
import io
import math
import re

from pandas._libs.parsers import STR_NA_VALUES

from deedbook.schema import RAW_SCHEMA

FILE_REJECTION_REASONS = ("empty_file", "bad_header")


def read_file(text):
    """Parse CSV text into accepted record tuples and a (property_id, reason) pair for each rejection."""
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    records = [fields for fields in csv.reader(lines) if fields]
    if not records:
        return [], [(None, "empty_file")]
    if [name.lower() for name in records[0]] != RAW_SCHEMA.names:
        return [], [(None, "bad_header")]
    accepted, rejected = [], []
    for fields in records[1:]:
        values = [None if field in STR_NA_VALUES else field for field in fields]
        if len(values) > len(RAW_SCHEMA):
            rejected.append((values[0], "too_many_fields"))
            continue
        try:
            accepted.append(
                tuple(map(_cast_value, RAW_SCHEMA, values + [None] * len(RAW_SCHEMA)))
            )
        except ValueError:
            rejected.append((values[0], "bad_number"))
    return accepted, rejected


def _cast_value(column, value):
    data_type = column.dataType.simpleString()
    if value is None or data_type == "string":
        return value
    number = int(value) if data_type == "int" else float(value)
    in_range = (
        -(2**31) <= number < 2**31 if data_type == "int" else math.isfinite(number)
    )
    if not in_range or not re.fullmatch(r"[-+.eE0-9]+", value.strip()):
        raise ValueError(value)
    return number
