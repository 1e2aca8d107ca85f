"""Tests for license notice and full-text detection, the winnowing guarantee, and banded alignment."""

import random

import numpy as np
import pytest

from deedbook.llm import licenses, queries
from deedbook.llm.licenses.alignment import GAP, MATCH, MISMATCH, banded_alignment
from deedbook.llm.licenses.index import WINDOW_SIZE, winnow
from deedbook.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_paragraph,
)
from tests.support import read_parquet

MIT = licenses.TEMPLATES[0].text
NOTICES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}


def collect_license_spans(spark, texts, **options):
    return collect_column_by_id(
        licenses.scan_licenses(documents(spark, texts), **options), "license_spans"
    )


def test_detects_license_notices_in_sample(spark, data_dir):
    rows = sorted(read_parquet(DOCUMENTS.path(data_dir)), key=lambda row: row["doc_id"])
    expected = [
        ",".join(name for name, notice in NOTICES.items() if notice in row["text"])
        for row in rows
    ]

    assert collect_column_by_id(
        queries.license_scan(spark, data_dir), "licenses"
    ) == expected and any(expected)


def test_each_template_matches_only_its_own_license(spark):
    actual = collect_license_spans(
        spark,
        [
            f"😀 {generate_paragraph(0, 9)}\n{template.text}\nend"
            for template in licenses.TEMPLATES
        ],
    )

    assert [[(span.kind, span.coverage) for span in spans] for spans in actual] == [
        [(template.license, 1.0)] for template in licenses.TEMPLATES
    ]


def test_reports_coverage_and_span_for_edited_license(spark):
    edited = MIT.replace(
        "authors or copyright\nholders", "Made-Up Widget Company of Nowhere"
    ).replace("\n", "\n * ")
    text = f"é😀 /* {edited.upper()} */ {generate_paragraph(0, 50)}"

    [full_span], [half_span], prefix_spans = collect_license_spans(
        spark, [text, MIT[: len(MIT) // 2], MIT[:100]]
    )

    assert (full_span.kind, text[full_span.start : full_span.end]) == (
        "MIT",
        edited.upper().rstrip("."),
    )
    assert (
        0.96 < full_span.coverage < 1
        and 0.45 < half_span.coverage < 0.55
        and prefix_spans == []
    )


def test_reports_all_occurrences_and_most_restrictive_category(spark):
    texts = [
        f"{NOTICES['MIT']} {LONG_TEXT} {NOTICES['CC-BY-NC-4.0']}",
        "All rights reserved. " * 500,
        *EDGE_CASE_TEXTS,
    ]

    result = licenses.scan_licenses(documents(spark, texts))

    assert list(map(len, collect_column_by_id(result, "license_spans"))) == [
        2,
        500,
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    assert collect_column_by_id(result, "license_category") == [
        "non_commercial",
        "proprietary",
        *[None] * len(EDGE_CASE_TEXTS),
    ]


def test_custom_templates_replace_defaults_and_ties_break_by_order(spark):
    custom_templates = [
        licenses.Template(name, "proprietary", "for our eyes only")
        for name in ("First", "Second")
    ]

    [[span], []] = collect_license_spans(
        spark, ["For our eyes only!", MIT], templates=custom_templates
    )

    assert span.kind == "First"
    with pytest.raises(ValueError, match="3 words or more"):
        collect_license_spans(
            spark, [], templates=[licenses.Template("Short", "permissive", "too short")]
        )


def test_winnowing_selects_fingerprint_in_every_window():
    ngram_hashes = np.random.default_rng(0).integers(0, 1000, 2000)

    selected_positions = set(winnow(ngram_hashes).tolist())

    assert all(
        selected_positions & set(range(i, i + WINDOW_SIZE))
        for i in range(len(ngram_hashes) - WINDOW_SIZE + 1)
    )
    assert len(selected_positions) / len(ngram_hashes) == pytest.approx(
        2 / (WINDOW_SIZE + 1), abs=0.03
    )


def test_wide_band_matches_smith_waterman_score_and_narrow_band_never_exceeds_it():
    rng = random.Random(0)
    for _ in range(200):
        template, text = (rng.choices(range(4), k=rng.randint(1, 20)) for _ in range(2))
        scores = np.zeros((len(template) + 1, len(text) + 1), int)
        for i, j in np.ndindex(len(template), len(text)):
            diagonal_score = scores[i, j] + (
                MATCH if template[i] == text[j] else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )

        assert banded_alignment(template, text, -20, 20).score == scores.max()
        assert banded_alignment(template, text, -1, 2).score <= scores.max()
