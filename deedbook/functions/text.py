"""Normalization of names and unit configurations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.vocabulary import CONFIGURATIONS

# Characters with the Unicode White_Space property; Spark's trim removes only the ASCII space.
_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
)
WHITESPACE = "".join(
    map(chr, (*_SPACE_CODE_POINTS, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD = f"[{_CASED}]++[^{_CASED}]*+|[^{_CASED}]++"
_ALREADY_NORMALIZED = r"\A[A-Z][a-z]*+(?:[ -@]++[A-Z][a-z]*+)*+[!-@]*+\z"
_PLAIN_WORDS = r"\A[ A-Za-z]*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Capitalize the first letter in each run of cased letters and lowercase the rest.

    ``initcap`` alone treats only spaces as word boundaries, which would give "O'neil" and "Ready-to-move".
    """
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return F.array_join(F.transform(words, F.initcap), "")


def normalize_name(text: Column, common_names: Sequence[str] = ()) -> Column:
    """Strip and title-case ``text``.

    Most values are already normalized, and detecting that is several times cheaper than normalizing them.
    ``common_names`` lists the column's most frequent normalized names; it affects performance, never results.
    """
    normalized = title_case(strip(text))
    if not common_names:
        return (
            F.when(text.rlike(_ALREADY_NORMALIZED), text)
            .when(text.rlike(_PLAIN_WORDS), F.initcap(F.trim(text)))
            .otherwise(normalized)
        )
    name_lookup = F.create_map(
        *(F.lit(part) for name in common_names for part in (name.lower(), name))
    )
    return F.coalesce(F.try_element_at(name_lookup, F.lower(F.trim(text))), normalized)


def standard_configuration(text: Column) -> Column:
    """Normalize a unit type: uppercase it, remove spaces and rewrite "5BHK" as "5BHK+"."""
    compact = F.upper(F.replace(text, F.lit(" "), F.lit("")))
    normalized = F.regexp_replace(strip(compact), r"5BHK(?!\+)", "5BHK+")
    return F.when(compact.isin(*CONFIGURATIONS), compact).otherwise(normalized)
