"""Regex generators for candidate PII spans. Candidate spans may overlap.

All patterns run in linear time and without recursion, so they are safe on arbitrarily long digit or letter sequences.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.llm.support.columns import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate", "address")
CONTEXT_CHARS = 40

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPELT_AT = r"[\[(](?i:at)[\])]"
_SPELT_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Way"
)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def has_octets(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def is_card_number(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = extract_digits(value)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost matches of ``pattern``, using ``sign`` as a cheap regex prefilter.

    Matches that satisfy ``is_base`` are rule-based detections; the model classifies the rest.
    """

    kind: str
    sign: str
    pattern: str
    is_base: Callable[[Column], Column] = lambda value: F.lit(False)


GENERATORS = (
    # A match can only begin at the start of a sequence of local-part characters, or at the end of the previous match.
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", has_octets),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", is_card_number),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
    # The broader patterns above also consume adjacent numbers; these two do not.
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]){4,11}(?![0-9])",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "email",
        _SPELT_AT,
        rf"(?<![\w.+-])[\w.+-]++ ?{_SPELT_AT} ?[\w-]++(?:{_SPELT_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ssn", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birthdate",
        "[0-9]",
        r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "address",
        "[0-9]",
        rf"(?<![0-9])[0-9]{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} (?:{_STREET_SUFFIXES})(?!\w)",
    ),
)


def candidates(text: Column) -> Column:
    """Return an array of candidates: ``kind``, ``start``, ``end``, ``base``, ``value``, ``before`` and ``after``."""

    def run_generators(text_col: Column) -> Column:
        by_prefilter = []
        for prefilter in dict.fromkeys(generator.sign for generator in GENERATORS):
            proposals = [
                _extract_matches(text_col, generator)
                for generator in GENERATORS
                if generator.sign == prefilter
            ]
            by_prefilter.append(F.when(text_col.rlike(prefilter), F.array(*proposals)))
        matched = F.filter(
            F.flatten(F.array_compact(F.array(*by_prefilter))),
            lambda x: F.size(x.matches) > 0,
        )
        return F.flatten(
            F.transform(
                matched,
                lambda x: let(
                    F.split(text_col, x.pattern), partial(_locate_matches, x)
                ),
            )
        )

    return let(text, run_generators)


def _extract_matches(text: Column, generator: CandidateGenerator) -> Column:
    def add_base_flag(value: Column) -> Column:
        return F.struct(value.alias("value"), generator.is_base(value).alias("base"))

    pattern = F.lit(generator.pattern)
    matches = F.transform(F.regexp_extract_all(text, pattern, 0), add_base_flag)
    return F.struct(
        F.lit(generator.kind).alias("kind"),
        pattern.alias("pattern"),
        matches.alias("matches"),
    )


def _locate_matches(proposals: Column, gaps: Column) -> Column:
    """Add context and offsets to matches. Spark exposes no match offsets, so derive them from match and gap lengths."""
    matches = proposals.matches

    def build_candidate(match: Column, i: Column, end: Column) -> Column:
        before = F.concat_ws(
            "", F.get(gaps, i - 1), F.get(matches, i - 1).value, gaps[i]
        )
        after = F.concat_ws("", gaps[i + 1], F.get(matches, i + 1).value)
        return F.struct(
            proposals.kind.alias("kind"),
            (end - F.length(match.value)).alias("start"),
            end.alias("end"),
            match.base.alias("base"),
            match.value.alias("value"),
            F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            F.substring(after, 1, CONTEXT_CHARS).alias("after"),
        )

    end_offsets = prefix_scan(
        F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match.value))
    )
    return let(
        end_offsets,
        lambda ends: F.transform(
            matches, lambda match, i: build_candidate(match, i, ends[i])
        ),
    )
