"""Scan a DataFrame for secrets. Only the fixed-size model is broadcast, and no shuffle is needed."""

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.secrets.candidates import KINDS, Finding, candidates
from deedbook.llm.secrets.training import SecretModel
from deedbook.llm.support.columns import redact_spans, sanitize_text
from deedbook.llm.support.tasks import make_arrow_udf

_CANDIDATE_BATCH_SIZE = 4096
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "base": pa.bool_(),
        "probability": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.list_(pa.struct(dict.fromkeys(Finding._fields, pa.string())))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace ``secret_spans``, an array of (``kind``, ``start``, ``end``, ``base``, ``probability``) structs.

    Spans are sorted by start and kind. Offsets are in code points of the full ``text``, with ``end`` exclusive.
    The network scores every candidate, regardless of length. Rule-based matches (``base``) are always kept; other
    spans must meet the threshold and not be nested in another span. For identical ranges, the kind listed first in
    ``KINDS`` takes precedence. Null or empty text has no spans. All rows are preserved, including duplicates, and
    empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _drop_nested_spans(doc_spans)
                for doc_spans in _detect_secret_spans(texts, broadcast_model.value)
            ],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn(
        "secret_spans",
        make_arrow_udf(docs.sparkSession, scan_batch, pa.list_(_SPAN_TYPE))(
            sanitize_text()
        ),
    )


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Run ``find_secrets`` and replace each span in ``text`` with a placeholder like ``[TOKEN]``. Nulls stay null."""
    return find_secrets(docs, model).withColumn(
        "text", redact_spans(F.make_valid_utf8("text"), F.col("secret_spans"))
    )


def unlabelled_findings(docs: DataFrame) -> DataFrame:
    """Return all candidates as ``doc_id``, ``before``, ``value`` and ``after``, to label for ``fit_secret_model``."""

    def extract_findings(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for candidate in candidates(texts):
            findings[candidate.row].append(candidate.finding)
        return pa.array(
            [list(dict.fromkeys(doc_findings)) for doc_findings in findings],
            _FINDINGS_TYPE,
        )

    return docs.select(
        "doc_id",
        F.inline(
            make_arrow_udf(docs.sparkSession, extract_findings, _FINDINGS_TYPE)(
                sanitize_text()
            )
        ),
    )


def _detect_secret_spans(texts: pa.Array, model: SecretModel) -> list[list[dict]]:
    spans = [[] for _ in range(len(texts))]
    candidate_iter = candidates(texts)
    while batch := list(islice(candidate_iter, _CANDIDATE_BATCH_SIZE)):
        for candidate, probability in zip(
            batch, model.probabilities([c.finding for c in batch]).tolist()
        ):
            if candidate.base or probability >= model.threshold:
                spans[candidate.row].append(
                    candidate._asdict() | {"probability": round(probability, 4)}
                )
    return spans


def _drop_nested_spans(spans: list[dict]) -> list[dict]:
    filtered_spans, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span["start"], -span["end"], KINDS.index(span["kind"]))
    ):
        if span["base"] or span["end"] > max_end:
            filtered_spans.append(span)
        max_end = max(max_end, span["end"])
    return sorted(
        filtered_spans, key=lambda span: (span["start"], KINDS.index(span["kind"]))
    )
