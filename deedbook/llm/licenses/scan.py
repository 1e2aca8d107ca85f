"""License scanning for DataFrames. The index is broadcast, so no shuffle is needed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.licenses.alignment import MATCH, Alignment, banded_alignment
from deedbook.llm.licenses.index import Candidate, FingerprintIndex
from deedbook.llm.licenses.templates import CATEGORIES, TEMPLATES, Template
from deedbook.llm.support.arrays import blocks, tokenize_alphanumeric
from deedbook.llm.support.columns import sanitize_text
from deedbook.llm.support.tasks import make_arrow_udf

# Short notices can differ by a single word, so templates of up to this many words must match in full.
MAX_FULL_MATCH_WORDS = 12

_BAND_MARGIN = 8
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "category": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.4,
) -> DataFrame:
    """Add or replace ``license_spans`` and ``license_category`` (the most restrictive category found, or null).

    Each span holds the license (``kind``), its ``category``, its ``coverage`` (the fraction of template words
    matched), and ``start`` and ``end`` as code point offsets into the full ``text``. Overlapping matches are
    resolved by highest score, then highest coverage, then template order. Null or empty texts have no spans.
    Preserves all rows, including duplicates. Empty input gives empty output.
    """
    index = FingerprintIndex([template.text for template in templates])
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, [template[:2] for template in templates])
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        matches = [
            text_matches
            for _, block in blocks(texts)
            for text_matches in _find_matches(
                block, *broadcast_index.value, min_coverage
            )
        ]
        return pa.array(matches, _MATCHES_TYPE)

    def get_category_if_present(category: str) -> Column:
        return F.when(F.array_contains("license_spans.category", category), category)

    scanned_df = docs.withColumn(
        "license_spans",
        make_arrow_udf(docs.sparkSession, scan_batch, _MATCHES_TYPE)(sanitize_text()),
    )
    return scanned_df.withColumn(
        "license_category",
        F.coalesce(*map(get_category_if_present, reversed(CATEGORIES))),
    )


def _find_matches(
    texts: pa.Array,
    index: FingerprintIndex,
    template_labels: list[tuple],
    min_coverage: float,
) -> list[list[tuple]]:
    tokens = tokenize_alphanumeric(texts)
    accepted = []
    for candidate in index.candidates(tokens):
        template = index.words[candidate.template]
        offset = tokens.bounds[candidate.text]
        alignment = _align_candidate(
            template,
            tokens.hashes[offset : tokens.bounds[candidate.text + 1]],
            candidate,
        )
        if alignment.matched >= max(
            min_coverage * len(template), min(len(template), MAX_FULL_MATCH_WORDS)
        ):
            coverage = round(alignment.matched / len(template), 4)
            accepted.append(
                (
                    -alignment.score,
                    -coverage,
                    candidate,
                    offset + alignment.start,
                    offset + alignment.end,
                )
            )

    matches = [[] for _ in range(len(texts))]
    is_covered = np.zeros(len(tokens.hashes), bool)
    for _, negated_coverage, (text_id, template, _, _), start, end in sorted(accepted):
        if not is_covered[start:end].any():
            is_covered[start:end] = True
            span = (
                tokens.starts[start] - tokens.origins[text_id],
                tokens.ends[end - 1] - tokens.origins[text_id],
            )
            matches[text_id].append(
                (*template_labels[template], -negated_coverage, *span)
            )
    return [
        sorted(text_matches, key=lambda match: match[-1]) for text_matches in matches
    ]


def _align_candidate(
    template: np.ndarray, text: np.ndarray, candidate: Candidate
) -> Alignment:
    template_length = len(template)
    low = candidate.low
    if low >= 0 and np.array_equal(text[low : low + template_length], template):
        return Alignment(
            MATCH * template_length, template_length, low, low + template_length
        )
    margin = min(_BAND_MARGIN, template_length // 4)
    low, high = low - margin, candidate.high + margin
    offset = max(low, 0)
    alignment = banded_alignment(
        template.tolist(),
        text[offset : high + template_length].tolist(),
        low - offset,
        high - offset,
    )
    return alignment._replace(
        start=offset + alignment.start, end=offset + alignment.end
    )
