"""Integer format and context features of PII candidates, used as input to the boosted trees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.llm.pii.candidates import (
    CONTEXT_CHARS,
    KINDS,
    extract_digits,
    has_octets,
    is_card_number,
)

# Context keywords for each PII kind, in English, German, French and Spanish.
CUES = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|ipv[46]|host|client|address|addr|logged|connect(?:ed|ion)",
    "card": "card|visa|mastercard|amex|credit|debit|paid|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|reach|dial|telefon|handy|téléphone|tél|teléfono|llame",
    "ssn": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birthdate": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
    "address": "lives?|living|address|home|resides|ship|moved",
}
# Context keywords that indicate a number is not PII.
NON_PII_CUES = (
    "order|invoice|tracking|serial|isbn|ean|sku|ref|reference|ticket|part|model|item|batch|timestamp|version|release"
    "|build|section|chapter|pages|total|population|checksum|doi|published|updated|posted|bestellung|commande|pedido"
)
_UNITS = r"[%€$](?![%€$])|(?:km|kg|m|ms|s|bytes|units|people|items|dollars|euros|views)(?!\p{L})"
_MAX_CUE_DISTANCE = 2 * CONTEXT_CHARS


def features(candidate: Column) -> Column:
    """Build the integer feature array for one element of ``candidates``."""
    value = candidate.value
    before = candidate.before
    after = candidate.after
    pii_cue_dist = F.coalesce(
        *(
            F.when(candidate.kind == kind, _nearest_cue_distance(before, CUES[kind]))
            for kind in KINDS
        )
    )
    non_pii_cue_dist = _nearest_cue_distance(before, NON_PII_CUES)
    format_features = [
        F.length(value),
        F.length(extract_digits(value)),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.ascii(extract_digits(value)),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]+", " ", "-", r"\.", "/", ":", r"\(", "[A-Za-z]")
        ),
        value.startswith("+"),
        value.rlike("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        is_card_number(value),
        has_octets(value),
    ]
    context_features = [
        pii_cue_dist < _MAX_CUE_DISTANCE,
        non_pii_cue_dist < _MAX_CUE_DISTANCE,
        pii_cue_dist < non_pii_cue_dist,
        before.rlike(r"(?:[\p{L}0-9_#/=]|[\p{L}0-9]-|[0-9][.,])\z"),
        before.rlike(r"[0-9)] \z"),
        before.rlike(r"[$€£¥₹] ?\z"),
        after.rlike(r"^(?:[\p{L}0-9_/]|[.,:-][0-9])"),
        after.rlike("^ [0-9]"),
        after.rlike(f"^ ?(?:{_UNITS})"),
    ]
    kind_features = [candidate.kind == kind for kind in KINDS]
    return F.array(
        *(
            feature.cast("int")
            for feature in (*kind_features, *format_features, *context_features)
        )
    )


def _nearest_cue_distance(before: Column, cues: str) -> Column:
    """Return the distance to the start of the nearest preceding cue, or ``_MAX_CUE_DISTANCE`` if there is none."""
    text_from_cue = F.regexp_extract(
        before, rf"(?isu)^.*(?<!\p{{L}})((?:{cues})(?!\p{{L}}).*)", 1
    )
    return F.pmod(F.length(text_from_cue) - 1, F.lit(_MAX_CUE_DISTANCE)) + 1
