"""Parallel record splitting for CSV files that are too large for one task.

Spark reads such a file in blocks of lines. Because quoted fields may contain line breaks, a task cannot
find record boundaries on its own. Lines are therefore concatenated into chunks within each partition, and
each chunk is summarized by a few flags that determine which chunks start inside a quoted field. Chunks
are then split locally, and only the fragments of records that span a chunk boundary are shuffled.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.sizing import materialize_lookup
from deedbook.sources import csv_syntax
from deedbook.sources.scratch import COMPRESSION_OPTIONS, materialize

_BLOCK_KEYS = ["file_id", "file_name", "block"]
_CHUNK_KEYS = ["file_id", "block", "line"]
_HAS_PARTIAL_RECORD = "coalesce(head_seam, tail_seam) IS NOT NULL"
# Keep row groups small: each chunk is megabytes in size and readers load a whole row group at once.
_CHUNK_WRITE_OPTIONS = COMPRESSION_OPTIONS | {"parquet.block.row.count.limit": "8"}


def split_lines(
    files: DataFrame, lines: DataFrame, any_order: bool = False
) -> DataFrame:
    """Build the same output as ``csv_records.split_deliveries`` from the per-line ``csv_text`` of each ``block``.

    ``lines`` must come directly from the file scan. Each chunk of a rejected file becomes one ``piece``.
    """
    # A compressed file may contain no lines, so append an empty sentinel chunk to every file.
    sentinels = files.selectExpr(
        "file_id",
        "file_name",
        f"{sys.maxsize}L AS block",
        "0L AS line",
        "'' AS csv_text",
    )
    chunks = materialize(
        _with_flags(_build_chunks(lines).union(sentinels), any_order),
        "csv-chunks",
        _CHUNK_WRITE_OPTIONS,
    )
    chunks = chunks.join(
        materialize_lookup(_find_special_case_chunks(chunks), "csv-seams"),
        _CHUNK_KEYS,
        "left",
    ).fillna({"piece": 0})
    file_cols = ["file_id", "file_name", "file_reason", "piece"]
    if any_order:
        layout = csv_syntax.header_layout(F.col("csv_text")).alias("layout")
        layouts = chunks.filter("is_first").select("file_id", layout)
        chunks = chunks.join(materialize_lookup(layouts, "csv-layouts"), "file_id")
        file_cols = [*file_cols, "layout"]
    complete_records = _pieces(chunks.filter("csv_text != '' OR is_first")).filter(
        "seam IS NULL"
    )
    boundary_chunk_records = _pieces(chunks.filter(_HAS_PARTIAL_RECORD))
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "line", "record")))
    reassembled_records = (
        boundary_chunk_records.dropna(subset="seam")
        .groupBy(*file_cols, "seam")
        .agg(F.array_join(sorted_fragments["record"], "").alias("record"))
        .drop("seam")
    )
    return complete_records.select(*reassembled_records.columns).union(
        reassembled_records
    )


def _build_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each Arrow batch into one chunk per block, identified by its first ``line`` ID."""

    # Nested so that it is serialized with the tasks and executors do not need this package installed.
    def concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = pa.table(batch).group_by(_BLOCK_KEYS, use_threads=False)
            aggregated = blocks.aggregate([("line", "min"), ("csv_text", "list")])
            text = pc.binary_join(
                aggregated["csv_text_list"], pa.scalar("", batch["csv_text"].type)
            )
            columns = [
                *aggregated.select(_BLOCK_KEYS).columns,
                aggregated["line_min"],
                text,
            ]
            yield from pa.table(columns, schema=batch.schema).to_batches()

    numbered_lines = lines.select(
        *_BLOCK_KEYS,
        F.monotonically_increasing_id().alias("line"),
        F.concat("csv_text", F.lit("\n")).alias("csv_text"),
    )
    return numbered_lines.mapInArrow(concat_lines, numbered_lines.schema)


def _with_flags(chunks: DataFrame, any_order: bool) -> DataFrame:
    """Flag each chunk's final quote state for both possible start states, and validate it as a potential header."""
    text = F.col("csv_text")
    quote_prefixed_text = F.concat(F.lit('"'), text)
    return chunks.withColumns(
        {
            "opens": csv_syntax.ends_inside_quotes(text),
            "stays_open": csv_syntax.ends_inside_quotes(quote_prefixed_text),
            "ends_open_record": csv_syntax.has_complete_record(quote_prefixed_text),
            "refusal": csv_syntax.file_rejection_reason(text, any_order),
        }
    )


def _find_special_case_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks that start a file, belong to a rejected file, or have a partial record at either end.

    ``head_seam`` and ``tail_seam`` are per-file IDs of the records that span the chunk's start and end
    boundaries, or null if no record does.
    """
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("block", "line")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    position = F.struct("block", "line")
    opens = F.col("opens")
    stays_open = F.col("stays_open")

    empty_last_key = F.struct(F.col("refusal").eqNullSafe("empty_file"), position)
    is_first = position == F.min_by(position, empty_last_key).over(file_window)
    file_reason = F.min_by("refusal", empty_last_key).over(file_window)

    # A chunk preserves the quote state, toggles it, or resets it (same end state for either start state). The
    # state before a chunk is therefore the state after the last reset, with all later toggles applied.
    toggle_count = F.count_if(opens & ~stays_open).over(preceding_window)
    reset_offset = F.last(
        F.when(opens == stays_open, opens.cast("int") - toggle_count), ignorenulls=True
    ).over(preceding_window)
    starts_in_quotes = (F.zeroifnull(reset_offset) + toggle_count) % 2 == 1
    # Treat an unterminated quote as literal text, consistent with whole-file reads.
    will_close = position <= F.max(F.when(F.col("ends_open_record"), position)).over(
        file_window
    )
    partial_record_id = F.when(
        file_reason.isNull() & starts_in_quotes & will_close,
        F.count_if("ends_open_record").over(preceding_window),
    )

    return chunks.select(
        *_CHUNK_KEYS,
        is_first.alias("is_first"),
        file_reason.alias("file_reason"),
        F.when(file_reason.isNotNull(), F.row_number().over(ordered_window) - 1).alias(
            "piece"
        ),
        partial_record_id.alias("head_seam"),
        F.lead(partial_record_id).over(ordered_window).alias("tail_seam"),
    ).filter(f"is_first OR file_reason IS NOT NULL OR {_HAS_PARTIAL_RECORD}")


def _pieces(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per ``record``. Fragments of the same record share a ``seam`` ID.

    A quoted field that spans a chunk boundary is temporarily padded with its missing quote for the split.
    """
    text = F.col("csv_text")
    body = F.when(F.col("is_first"), csv_syntax.strip_header(text)).otherwise(text)
    padded_body = F.concat(
        _boundary_quote("head_seam"), body, _boundary_quote("tail_seam")
    )
    records = F.when(
        F.isnull("file_reason"), csv_syntax.records(padded_body)
    ).otherwise(F.array(text))
    prefix_len = F.length(_boundary_quote("head_seam"))
    suffix_len = F.length(_boundary_quote("tail_seam"))
    unpadded_record = F.substring(
        "record", prefix_len + 1, F.length("record") - prefix_len - suffix_len
    )
    return (
        chunks.withColumn("records", records)
        .withColumn("last", F.array_size("records") - 1)
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .dropna(subset="record")
        .withColumn("head_seam", F.expr("IF(position = 0, head_seam, NULL)"))
        .withColumn("tail_seam", F.expr("IF(position = last, tail_seam, NULL)"))
        .withColumn("seam", F.coalesce("head_seam", "tail_seam"))
        .withColumn(
            "record",
            F.when(F.isnull("seam"), F.col("record")).otherwise(unpadded_record),
        )
    )


def _boundary_quote(boundary_col: str) -> Column:
    return F.when(F.isnull(boundary_col), "").otherwise('"')
