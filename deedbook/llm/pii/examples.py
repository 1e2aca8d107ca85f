"""Synthetic labelled sentences for use when no labelled corpus is available. Contains no real PII."""

from collections.abc import Sequence
from string import ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class ExampleTemplate(NamedTuple):
    """Pipe-delimited value masks, prefixes and suffixes for one PII ``kind`` (``None`` for negative examples)."""

    kind: str | None
    masks: str
    leads: str
    tails: str = " |. |, |\n"


# Possible substitutions for each placeholder character in a mask.
_PLACEHOLDER_CHOICES = {
    "#": digits,
    "?": "23456789",
    "~": digits + "abcdef",
    "^": ascii_uppercase,
    "<": [f"{day:02}" for day in range(1, 29)],
    ">": [f"{month:02}" for month in range(1, 13)],
    "!": [str(year) for year in range(1940, 2025)],
    "*": ("alex", "kim", "sam", "info", "robin", "post", "mail", "example"),
    "&": ("Maple", "Station", "Mill", "North", "Church", "Lake", "Garden", "High"),
}
_FILLERS = (
    "|Thanks again. |as you know |The rest follows below.\n|und dann noch |et pour le reste |que es de la "
    "|see you on the |of the and in |NOTE THIS!! |one *** two ### "
)
_CARDS = "4### #### #### ####|5###-####-####-####|################|#### #### #### ####|37## ###### #####"
_PHONES = "(?##) ###-####|+1 (###) ###-####|?##-###-####|?##.###.####|0# ## ## ## ##|0## #### ####"
_DATES = "!->-<|</>/!|>/</!|<.>.!"
_REFERENCES = "order |Order no. |invoice |tracking number: |serial |ISBN |SKU |ref. |ticket #|timestamp |id=|/item/"

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "card",
        f"{_CARDS}|4############|3##############",
        "card |Visa: |credit card number |paid with |carte ",
    ),
    ExampleTemplate("card", _CARDS, ""),
    ExampleTemplate(
        "card",
        "################",
        "|7 |192.0.2.1 |555-0100 ",
        " | 12/29 | 192.0.2.1 |!! |$$$ |%%% ",
    ),
    ExampleTemplate(
        "phone",
        f"{_PHONES}|?##-####|?#########|0###/######|+## ######",
        "call |Tel. |phone: |reach me on |Handy ",
    ),
    ExampleTemplate("phone", _PHONES, "|about your order, call "),
    ExampleTemplate(
        "phone",
        "(?##) ###-####|+1 (###) ###-####",
        "|7 |192.0.2.1 ",
        " | 192.0.2.1 | 1234567890123456 ",
    ),
    ExampleTemplate(
        "ip",
        "2001:db8:~~~~:~~~~:~~~~:~~~:~~~~:~~~~|2001:db8::~~~~:~~|fe80::~~~~:~~~~:~~~~:~~~~",
        "|from |client ",
    ),
    ExampleTemplate(
        "email",
        "* [at] * [dot] org|*.*(at)*.com|*## (at) * (dot) net",
        "|write to |e-mail: ",
    ),
    ExampleTemplate(
        "ssn",
        "###-##-####|#########|### ## ####",
        "SSN |ssn: |social security number is |tax id ",
    ),
    ExampleTemplate("ssn", "###-##-####", ""),
    ExampleTemplate(
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|FR#########################",
        "|IBAN |account ",
    ),
    ExampleTemplate(
        "birthdate",
        _DATES,
        "born |born on |date of birth: |DOB |geboren am |née le |nacido el ",
    ),
    ExampleTemplate(
        "address",
        "?# & Street|?## & & Road|? & Ave|?### & Lane",
        "|at |lives at |address: |ship to ",
    ),
    ExampleTemplate(
        None,
        f"{_CARDS}|#########|?##-###-####|###-##-####|^^############|?#########",
        _REFERENCES,
    ),
    ExampleTemplate(
        None,
        "978-#-###-#####-#|978##########|1############|?###########",
        f"|{_REFERENCES}",
    ),
    ExampleTemplate(
        None, "|".join("#" * length for length in (20, 24, 32, 70)), "|is "
    ),
    ExampleTemplate(
        None,
        "?#####|?######|?########|?#########|?# ###|?## ### ###|?#.###.###|?###.##|#.##########",
        "|about |$",
    ),
    ExampleTemplate(
        None,
        "?## ### ####|?###############|?## ###",
        "|some |total ",
        " bytes | km. | people | € | views, ",
    ),
    ExampleTemplate(
        None,
        "! ! ! !|!-!|! ! !|?# ?# ?# ?# ?# ?# ?#|? ? ? ? ? ? ? ? ? ? ? ? ?|?##-?##|#.################",
        "|in ",
    ),
    ExampleTemplate(
        None, f"{_DATES}|!->-< >:<:<", "|on |published |updated: |due |since "
    ),
    ExampleTemplate(
        None,
        "?.#.?##.?###|?#.#.?####.#|9##.###.###.###|?.#.?#",
        "|version |v|build |section ",
    ),
    ExampleTemplate(None, ">:<:<|?:<:<|?:?:?|+?.###|+? ###|+?#.#", "|at |by |up "),
    ExampleTemplate(
        None,
        "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~|~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
        '|commit |key = "',
    ),
    ExampleTemplate(
        None,
        "^############^|a################|###############f|^^##^^^^####|c#########|##########e",
        '|"',
    ),
)


def generate_labelled_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled PII ``spans``. Deterministic for a given ``seed``."""

    def sample_array(choices: Column, salt: Column) -> Column:
        return choices[F.pmod(F.xxhash64("id", F.lit(seed), salt), F.size(choices))]

    def sample_delimited(choices: Column, salt: str) -> Column:
        return sample_array(F.split(choices, r"\|"), F.lit(salt))

    def to_array(choices: Sequence[str]) -> Column:
        return F.split(F.lit("|".join(choices)), r"\|")

    templates = F.array(
        *(
            F.array(*(F.lit(field).cast("string") for field in template))
            for template in EXAMPLE_TEMPLATES
        )
    )
    choices = F.create_map(
        *(
            col
            for char, values in _PLACEHOLDER_CHOICES.items()
            for col in (F.lit(char), to_array(values))
        )
    )
    kind, masks, prefixes, suffixes = (
        F.col("scene")[i] for i in range(len(ExampleTemplate._fields))
    )
    mask_chars = F.split(sample_delimited(masks, "mask"), "")
    value = F.array_join(
        F.transform(
            mask_chars, lambda char, i: F.coalesce(sample_array(choices[char], i), char)
        ),
        "",
    )
    parts = (
        spark.range(count)
        .select("id", sample_array(templates, F.lit("scene")).alias("scene"))
        .select(
            kind.alias("kind"),
            F.concat(
                sample_delimited(F.lit(_FILLERS), "opening"),
                sample_delimited(prefixes, "lead"),
            ).alias("before"),
            value.alias("value"),
            F.concat(
                sample_delimited(suffixes, "tail"),
                sample_delimited(F.lit(_FILLERS), "closing"),
            ).alias("after"),
        )
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda x: x.kind.isNotNull())
    return parts.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
