"""Column expressions for text and arrays."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with an empty string, and invalid UTF-8 bytes (which Python cannot decode) with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_id(column: str = "text") -> Column:
    """Return a 128-bit content hash of the text, independent of the row ID."""
    return F.unhex(F.substring(F.sha2(sanitize_text(column), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute running sums or maxima of non-negative numbers by stride doubling; appending would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        numbers,
        lambda xs: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``[KIND]`` placeholder.

    Spans must be sorted by ``start``, with offsets in code points and ``end`` exclusive. Overlapping spans are merged
    into one placeholder with the first span's kind. Takes O(n log n) in the number of spans, regardless of text length.
    """

    def span_to_events(span: Column, span_idx: Column) -> Column:
        def make_event(offset: Column, depth_delta: int) -> Column:
            return F.struct(
                offset.alias("place"),
                F.lit(depth_delta).alias("change"),
                span_idx.alias("span"),
            )

        return F.array(make_event(span.start, 1), make_event(span.end, -1))

    def filter_outermost_events(sorted_events: Column) -> Column:
        return let(
            prefix_scan(sorted_events.change),
            lambda depths: F.filter(
                sorted_events,
                lambda event, i: depths[i] == F.greatest(event.change, F.lit(0)),
            ),
        )

    def build_redacted_text(characters: Column, boundaries: Column) -> Column:
        def build_segment(segment_idx: Column) -> Column:
            start_event = F.get(boundaries, 2 * segment_idx)
            start = F.coalesce(F.get(boundaries, 2 * segment_idx - 1).place, F.lit(0))
            unredacted_chars = F.slice(
                characters,
                start + 1,
                F.coalesce(start_event.place, F.size(characters)) - start,
            )
            return F.concat_ws(
                "",
                unredacted_chars,
                F.concat(
                    F.lit("["), F.upper(F.get(spans, start_event.span).kind), F.lit("]")
                ),
            )

        return F.array_join(
            F.transform(
                F.sequence(F.lit(0), F.shiftright(F.size(boundaries), 1)), build_segment
            ),
            "",
        )

    boundaries = let(
        F.sort_array(F.flatten(F.transform(spans, span_to_events))),
        filter_outermost_events,
    )
    redacted_text = let(
        F.split(text, ""),
        lambda characters: let(
            boundaries, lambda events: build_redacted_text(characters, events)
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)
