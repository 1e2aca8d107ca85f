"""Tests for the PII rules against reference regular expressions, and for the model on unseen sentences.

All addresses and numbers here are fictitious.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedbook.llm import pii, queries
from deedbook.llm.pii.boosting import BoostedTrees
from deedbook.llm.pii.examples import generate_labelled_examples
from deedbook.llm.support.columns import redact_spans
from deedbook.llm.tables import DOCUMENTS
from deedbook.operators.shaping import create_small_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, collect_column_by_id, documents
from tests.support import get_executed_plan, read_parquet, collect_rows, write_parquet


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_model(spark)


def test_rule_spans_match_reference_regexes_without_python_udfs(
    spark, data_dir, tmp_path
):
    rng = random.Random(0)
    parts = [
        *"@@..-- +_%(\n😀é",
        "a",
        "b.c",
        "1",
        "007",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+44 20 7946 0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    texts += [row["text"] for row in read_parquet(DOCUMENTS.path(data_dir))] + [
        "a@b.c_d@e.f",
        None,
    ]
    write_parquet(
        DOCUMENTS.path(tmp_path),
        DOCUMENTS.schema,
        [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )

    result = queries.personal_data(spark, str(tmp_path))

    for (_, *counts, digest, spans), text in zip(
        sorted(collect_rows(result)), texts, strict=True
    ):
        expected = find_reference_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_model_uses_context_to_classify_ambiguous_spans(spark, model):
    expected_redactions = {
        "Please call 212-555-0147 tomorrow.": "Please call [PHONE] tomorrow.",
        "Her SSN is 078051120, they say.": "Her SSN is [SSN], they say.",
        "He was born on 04/07/1981 in a village.": "He was born on [BIRTHDATE] in a village.",
        "My card 4111 1111 1111 1112 was declined.": "My card [CARD] was declined.",
        "Mail robin [at] example [dot] org today": "Mail [EMAIL] today",
        "Send it to DE00 1234 5678 9012 3456 78.": "Send it to [IBAN].",
        "She lives at 12 Invented Street now.": "She lives at [ADDRESS] now.",
        "😀 +1 (212) 555-0147 192.0.2.17 é": "😀 [PHONE] [IP] é",
    }
    non_pii_texts = [
        "Your order 212-555-0147 has shipped.",
        "The file has 378051120 bytes in all.",
        "It was published 04/07/1981 in a village.",
        "See ISBN 978-0-000-00000-1 and version 10.0.19041.1 of it.",
        "From 1914-1918 at 12:30:45, pi was 3.14159265.",
    ]

    result = pii.redact_personal_data(
        documents(spark, [*expected_redactions, *non_pii_texts, *EDGE_CASE_TEXTS]),
        model,
    )

    assert collect_column_by_id(result, "text") == [
        *expected_redactions.values(),
        *non_pii_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_recall_and_precision_on_unseen_examples(spark, model):
    predictions_df = pii.find_personal_data(
        generate_labelled_examples(spark, 2000, seed=1), model
    )

    has_pii, is_flagged = np.array(
        collect_rows(
            predictions_df.selectExpr("size(spans) > 0", "size(pii_spans) > 0")
        )
    ).T

    assert is_flagged[has_pii].mean() >= 0.97 and has_pii[is_flagged].mean() >= 0.93


def test_long_character_runs_and_many_spans_take_linear_time(spark, model):
    texts = [
        "7" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + "@",
        "a@" + "b." * 50_000 + "c",
        "é a@b.c " * 20_000,
    ]

    result = pii.redact_personal_data(
        documents(spark, [*texts, f"{LONG_TEXT} a@b.c"]), model
    )

    redacted_texts = collect_column_by_id(result, "text")
    assert redacted_texts[2:] == [
        texts[2],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
        f"{LONG_TEXT} [EMAIL]",
    ]
    assert redacted_texts[0] == texts[0]


def test_overlapping_spans_become_one_placeholder(spark):
    spans = [("a", 0, 2), ("b", 2, 6), ("c", 3, 4), ("d", 5, 7), ("e", 9, 10)]
    df = create_small_df(spark, [("01234😀6789",)], "text string")
    spans_col = F.array(
        *(
            F.struct(*map(F.lit, span)).cast("struct<kind:string,start:int,end:int>")
            for span in spans
        )
    )

    assert df.select(redact_spans(F.col("text"), spans_col)).first()[0] == "[A][B]78[E]"


def test_boosted_trees_learn_xor_and_sql_margins_match_python(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)

    trees = BoostedTrees.fit(features[:400], labels[:400], count=20)

    sql_margins_df = create_small_df(
        spark, zip(features[400:].tolist()), "f array<int>"
    ).selectExpr(trees.as_sql("f"))
    assert [margin for (margin,) in collect_rows(sql_margins_df)] == pytest.approx(
        trees.margins(features[400:])
    )
    assert ((trees.margins(features[400:]) > 0) == labels[400:]).all()


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        pii.fit_span_model(
            generate_labelled_examples(spark, 200).where("size(spans) = 0")
        )
