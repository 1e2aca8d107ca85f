"""Induce one wrapper per host from all of its pages, and apply the wrappers to extract text.

Each page is aligned with its host's most frequent tree, then texts are counted per slot of that tree. Recurring
text is template and variable text is content. Only counts are aggregated, so no task collects all of a host's pages.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.extraction.content import main_text
from deedbook.llm.extraction.matching import digest, slots_of
from deedbook.llm.extraction.pages import Page
from deedbook.llm.support.columns import sanitize_text
from deedbook.llm.support.tasks import make_arrow_udf
from deedbook.operators.sizing import materialize_lookup, broadcast_if_small
from deedbook.sources.scratch import materialize

# Keep only slots and texts seen on this share of a host's pages, which caps a wrapper at 10x the average page size.
_MIN_SHARE = 0.1

_HOST = "^(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/:?#]*+)"
_BLOCK_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "text": pa.int64(),
        "chars": pa.int32(),
        "link_chars": pa.int32(),
        "opens": pa.int32(),
    }
)
_OUTLINE_TYPE = pa.struct({"shape": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)})


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, constant_share: float = 0.8
) -> DataFrame:
    """Induce a JSON ``wrapper`` per ``host`` from ``url`` and ``html``, and materialize it in the shared directory.

    A slot is template if all its texts recur on at least ``min_pages`` pages. In a variable slot, a text is
    template if it appears on ``constant_share`` of the slot's pages, unless such texts make up half or more of the
    slot, as with near-duplicates. Duplicate pages count once. Pages with no host or no text contribute no slots.
    """
    spark = pages.sparkSession
    outlines = pages.select(_extract_host("url").alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    outlines = outlines.select(
        "host",
        make_arrow_udf(spark, _outlines, _OUTLINE_TYPE)(sanitize_text("html")).alias(
            "outline"
        ),
    )
    outlines = materialize(outlines.select("host", "outline.*").distinct(), "outlines")

    exemplar = F.max_by("shape", F.struct("count", F.length("shape"), "shape")).alias(
        "exemplar"
    )
    hosts = (
        outlines.groupBy("host", "shape")
        .count()
        .groupBy("host")
        .agg(exemplar, F.sum("count").alias("host_pages"))
    )
    hosts = materialize_lookup(hosts, "exemplars")

    slot_ids = make_arrow_udf(spark, _slots, pa.list_(pa.int64()))("shape", "exemplar")
    blocks = (
        outlines.join(hosts, "host")
        .withColumn("slots", slot_ids)
        .select("*", F.inline("blocks"))
    )
    sums = [F.sum(name).alias(name) for name in ("chars", "link_chars", "opens")]
    # Group by a struct: grouping on host directly would reuse the join's partitioning and prevent skew splitting.
    texts = blocks.groupBy(
        F.expr("struct(host, host_pages, slots[node] AS slot, text) AS placed")
    )
    texts = texts.agg(F.count("*").alias("pages"), *sums).select("placed.*", "*")

    min_support = _MIN_SHARE * F.col("host_pages")
    recurring = F.when(
        F.col("pages") >= F.greatest(min_support, F.lit(min_pages)),
        F.struct("text", "pages", "chars"),
    )
    per_slot = texts.groupBy("host", "host_pages", "slot").agg(
        F.collect_list(recurring).alias("recurring"), *sums
    )
    per_host = per_slot.filter(F.col("opens") >= min_support).groupBy("host")
    per_host = per_host.agg(
        F.sort_array(F.collect_list(_build_slot_struct(constant_share))).alias("slots")
    )
    wrapper = F.to_json(F.struct("exemplar", "slots")).alias("wrapper")
    return materialize(per_host.join(hosts, "host").select("host", wrapper), "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the main content of each full ``html`` document.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed. Elements marked
    up as menus, ads, comments and similar are removed even if their text varies. A page with a null ``url`` or no
    wrapper for its host uses single-page heuristics. Null or empty HTML produces an empty string.
    All rows are preserved, and pages are shuffled only if the wrappers are too large to broadcast.
    """
    lookup = broadcast_if_small(wrappers).alias("known")
    joined = pages.alias("pages").join(
        lookup, _extract_host("pages.url") == F.col("known.host"), "left"
    )
    text = make_arrow_udf(pages.sparkSession, _main_texts, pa.string())(
        sanitize_text("pages.html"), "known.wrapper"
    )
    return joined.select(
        F.struct("pages.*").withField("text", text).alias("row")
    ).select("row.*")


def _extract_host(url_col: str) -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(sanitize_text(url_col), _HOST, 1)), F.lit("")
    )


def _build_slot_struct(constant_share: float) -> Column:
    def sum_chars(texts: Column) -> Column:
        return F.aggregate(texts, F.lit(0).cast("long"), lambda acc, x: acc + x.chars)

    recurring = F.col("recurring")
    chars = F.col("chars")
    frequent = F.filter(recurring, lambda x: x.pages >= constant_share * F.col("opens"))
    constants = (
        F.when(sum_chars(recurring) == chars, recurring)
        .when(2 * sum_chars(frequent) < chars, frequent)
        .otherwise(F.slice(recurring, 1, 0))
    )
    link_share = F.col("link_chars") / chars
    variable_chars = (chars - sum_chars(constants)) * (1 - link_share) / F.col("opens")
    digests = F.sort_array(constants.text).alias("constants")
    return F.struct(
        "slot", variable_chars.alias("varying"), link_share.alias("link_share"), digests
    )


def _outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_extract_outline(Page(html.as_py())) for html in pages),
        _OUTLINE_TYPE,
        size=len(pages),
    )


def _extract_outline(page: Page) -> tuple[str, list[tuple[int, ...]]]:
    """Return the page's shape and distinct non-boilerplate blocks. ``opens`` flags the first block of each node."""
    blocks, seen_nodes = [], set()
    for node, text, link_chars in dict.fromkeys(page.blocks):
        if not page.furniture[node]:
            blocks.append(
                (node, digest(text), len(text), link_chars, int(node not in seen_nodes))
            )
            seen_nodes.add(node)
    return page.shape(), blocks


def _slots(shapes: pa.Array, exemplars: pa.Array) -> pa.Array:
    return pa.array(
        map(slots_of, shapes.to_pylist(), exemplars.to_pylist()), pa.list_(pa.int64())
    )


def _main_texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    texts = (
        main_text(html.as_py(), wrapper.as_py())
        for html, wrapper in zip(pages, wrappers)
    )
    return pa.array(texts, pa.string(), size=len(pages))
