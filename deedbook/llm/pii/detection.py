"""PII span scoring, selection and redaction. All operations are row-local, so there is no shuffle or skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.pii.candidates import KINDS, candidates
from deedbook.llm.pii.features import features
from deedbook.llm.pii.training import SpanModel
from deedbook.llm.support.columns import let, redact_spans, prefix_scan, sanitize_text

_SPANS_COLUMN = "pii_spans"


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``pii_spans`` (``kind``, ``start``, ``end``, ``base``, ``probability``), sorted by start and kind.

    Offsets are in code points over the full ``text``; ``end`` is exclusive. Rule-based (``base``) spans are
    always kept. Other candidates are kept if they meet their threshold and are not contained in another
    selected span; for identical offsets, the more probable span is kept. Null or empty text yields no spans.
    All rows are preserved, including duplicates, and empty input yields empty output.
    """

    def add_features(candidate: Column) -> Column:
        return candidate.withField("features", features(candidate))

    slope, intercept = model.calibration
    probability = f"1 / (1 + exp(-({slope!r}D * {model.trees.as_sql('c.features')} + {intercept!r}D)))"
    scored = f"transform({_SPANS_COLUMN}, c -> struct(c.kind, c.start, c.end, c.base, {probability} AS probability))"
    return (
        docs.withColumn(
            _SPANS_COLUMN, F.transform(candidates(sanitize_text()), add_features)
        )
        .withColumn(_SPANS_COLUMN, F.expr(scored))
        .withColumn(
            _SPANS_COLUMN, _select_spans(F.col(_SPANS_COLUMN), model.thresholds)
        )
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pii_spans`` and mask each span in ``text`` with a placeholder such as ``[EMAIL]``. Null text stays null."""
    return find_personal_data(docs, model).withColumn(
        "text", redact_spans(F.make_valid_utf8("text"), F.col(_SPANS_COLUMN))
    )


def _select_spans(scored: Column, thresholds: dict[str, float]) -> Column:
    threshold_map = F.create_map(
        *(F.lit(item) for entry in thresholds.items() for item in entry)
    )
    accepted = F.filter(
        scored, lambda span: span.base | (span.probability >= threshold_map[span.kind])
    )
    sorted_spans = _sort_spans(
        accepted, lambda span: (span.start, -span.end, ~span.base, -span.probability)
    )

    def drop_nested(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return span.base | (span.end > F.coalesce(prev_max_end, F.lit(0)))

        ends = prefix_scan(spans.end, F.greatest)
        return let(
            ends,
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, F.get(max_ends, i - 1))
            ),
        )

    kinds = F.lit(list(KINDS))
    return _sort_spans(
        let(sorted_spans, drop_nested),
        lambda span: (span.start, F.array_position(kinds, span.kind)),
    )


def _sort_spans(spans: Column, key) -> Column:
    return F.sort_array(
        F.transform(
            spans, lambda span: F.struct(F.struct(*key(span)), span.alias("span"))
        )
    ).span
