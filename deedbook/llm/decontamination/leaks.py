"""DataFrame API for decontamination: list leaks, report on each document, or drop contaminated rows.

``docs`` requires ``doc_id`` and ``text``; ``benchmark`` requires ``item_id`` and ``text``, with ``answer`` optional.
Without that column, the answer is parsed from a trailing "Answer:" in the item's text. Null and empty texts never
match, and with an empty benchmark all documents are clean. Texts are searched in full and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from deedbook.llm.decontamination.latent_space import (
    TermMatrix,
    compute_right_singular_vectors,
)
from deedbook.llm.decontamination.passages import (
    split_passages,
    count_passage_frequencies,
    word_codes,
)
from deedbook.llm.decontamination.search import BenchmarkIndex, Item, Search
from deedbook.llm.support.arrays import blocks
from deedbook.llm.support.columns import text_id, sanitize_text
from deedbook.llm.support.tasks import make_arrow_udf
from deedbook.operators.sizing import materialize_lookup
from deedbook.sources.scratch import materialize

# Larger benchmarks are searched in blocks of this many words to bound the broadcast size.
BLOCK_WORDS = 60_000

_LEAKS = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "lcs_share": pa.float64(),
            "answer_found": pa.bool_(),
            "cosine": pa.float64(),
            "first_word": pa.int64(),
        }
    )
)
_STATED_ANSWER = r"(?i)\banswer\s*:([^\n]*+)\s*\z"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return one row per ``docs`` row and leaked item, with ``doc_id``, ``text_id`` and the ``Leak`` fields."""
    return _detect_leaks(_encode_corpus(docs), benchmark, search)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Report ``contaminated``, ``leaked_items`` and the maximum ``lcs_share`` and ``cosine`` per row of ``docs``."""
    corpus = _encode_corpus(docs)
    items = F.array_join(
        F.sort_array(F.collect_set("item_id")).cast("array<string>"), ","
    ).alias("leaked_items")
    max_scores = [F.max(name).alias(name) for name in ("lcs_share", "cosine")]
    summary_df = materialize_lookup(
        _detect_leaks(corpus, benchmark, search)
        .groupBy("text_id")
        .agg(items, *max_scores),
        "leaking-texts",
    )
    report_df = corpus.select("doc_id", "text_id").join(summary_df, "text_id", "left")
    is_contaminated = F.col("lcs_share").isNotNull().alias("contaminated")
    defaults = {"leaked_items": "", "lcs_share": 0.0, "cosine": 0.0}
    return report_df.select("doc_id", is_contaminated, *defaults).fillna(defaults)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Drop the rows of ``docs`` that leak a benchmark item, preserving all columns."""
    contaminated_df = materialize_lookup(
        find_leaks(docs, benchmark, search).select("text_id").distinct(),
        "leaking-texts",
    )
    return docs.alias("docs").join(
        contaminated_df, text_id("docs.text") == contaminated_df["text_id"], "left_anti"
    )


def _encode_corpus(docs: DataFrame) -> DataFrame:
    """Tokenize the corpus once and materialize the word codes for reuse in later passes."""
    codes = make_arrow_udf(docs.sparkSession, word_codes, pa.binary())(sanitize_text())
    return materialize(
        docs.select("doc_id", text_id().alias("text_id"), codes.alias("codes")),
        "word-codes",
    )


def _detect_leaks(corpus: DataFrame, benchmark: DataFrame, search: Search) -> DataFrame:
    counts = count_passage_frequencies(corpus)
    leaks_df = corpus.limit(0).select(
        "doc_id", "text_id", F.inline(F.lit(None).cast(from_arrow_type(_LEAKS)))
    )
    for items in _iter_item_blocks(benchmark):
        leaks_df = leaks_df.union(_detect_block_leaks(corpus, counts, items, search))
    return leaks_df


def _detect_block_leaks(
    corpus: DataFrame, counts: np.ndarray, items: list[Item], search: Search
) -> DataFrame:
    passages = split_passages([item.codes for item in items])
    matrix = TermMatrix.over(passages.terms, counts)
    basis = compute_right_singular_vectors(
        corpus, int(counts[0]), passages.terms, matrix, search.rank, search.power_passes
    )
    broadcast_index = corpus.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items, passages, matrix, basis, search)
    )

    def search_batch(codes: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for _, block in blocks(codes)
                for leaks in broadcast_index.value.leaks(block.to_pylist())
            ],
            _LEAKS,
        )

    leaks_col = make_arrow_udf(corpus.sparkSession, search_batch, _LEAKS)("codes")
    leaks_df = materialize(
        corpus.select("doc_id", "text_id", F.inline(leaks_col)).hint("rebalance"),
        "leaks",
    )
    broadcast_index.unpersist()
    return leaks_df


def _iter_item_blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """Deduplicate benchmark items, skip those without words, and yield their parts in blocks."""
    text = sanitize_text()
    if "answer" in benchmark.columns:
        question, answer = text, sanitize_text("answer")
    else:
        question = F.regexp_replace(text, _STATED_ANSWER, "")
        answer = F.regexp_extract(text, _STATED_ANSWER, 1)
    items_df = benchmark.select(
        F.col("item_id").cast("long"), question.alias("text"), answer.alias("answer")
    ).distinct()
    encode_udf = make_arrow_udf(benchmark.sparkSession, word_codes, pa.binary())
    encoded_df = items_df.orderBy(*items_df.columns).select(
        "item_id", encode_udf("text"), encode_udf("answer")
    )

    block: list[Item] = []
    word_count = 0
    for item in filter(
        len,
        (
            Item(row[0], bytes(row[1]), bytes(row[2]))
            for row in encoded_df.toLocalIterator()
        ),
    ):
        if block and word_count + len(item) > BLOCK_WORDS:
            yield block
            block, word_count = [], 0
        block += item.parts()
        word_count += len(item)
    if block:
        yield block
