"""Discover themes in buyer comments and compute their distribution per group.

A theme is a set of words that frequently co-occur in sentences. Sentences are deduplicated first, so
boilerplate pasted into a million records does not create a theme.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.operators.communities import communities
from deedbook.operators.shaping import compute_once, stack_variants, top_per_group
from deedbook.operators.sizing import materialize_lookup, repartition_if_small
from deedbook.reports.totals import share_pct
from deedbook.sources.scratch import materialize
from deedbook.vocabulary import MISSING_COMMENT

NO_THEME = "(other)"

_SENTENCE_END_PATTERN = r"[.!?;।\n]++"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]++"
# Minimum number of distinct sentences a word must appear in, and also the minimum number of words per theme.
_MIN_OCCURRENCES = 3
# Minimum ``loyalty`` for a word to represent its theme. The score is 0 if the word co-occurs with the theme's
# words at chance level, and 1 if it co-occurs only with them.
_MIN_THEME_AFFINITY = 0.5
_WORDS_PER_THEME_NAME = 5


def discover_themes(sales: DataFrame) -> DataFrame:
    """Return a ``word`` to ``theme`` mapping, with each theme named after its most distinctive words.

    The number of themes is inferred from the data. Words, pairs and themes stay in DataFrames regardless of size.
    Any two words in a sentence count as co-occurring, whatever the distance between them.
    """
    sentences = _filter_commented_sales(sales).select(
        F.explode(F.split("buyer_comments", _SENTENCE_END_PATTERN)).alias("sentence")
    )
    distinct_sentences = sentences.select(
        F.lower(F.trim("sentence")).alias("sentence")
    ).distinct()
    tokenized = materialize(
        distinct_sentences.select(_tokenize(F.col("sentence")).alias("words")),
        "sentences",
    )
    word_counts = (
        tokenized.select(F.explode("words").alias("node")).groupBy("node").count()
    )
    vocab = materialize_lookup(
        word_counts.filter(F.col("count") >= _MIN_OCCURRENCES).select("node"),
        "recurring-words",
    )

    word_positions = tokenized.selectExpr("words", "posexplode(words) AS (at, word)")
    pairs = word_positions.selectExpr(
        "word", "explode(slice(words, at + 2, size(words))) AS other"
    )
    pair_counts = pairs.groupBy(
        F.least("word", "other").alias("node"),
        F.greatest("word", "other").alias("other"),
    ).count()
    pair_counts = pair_counts.join(vocab, "node", "left_semi").join(
        vocab.toDF("other"), "other", "left_semi"
    )
    edges = pair_counts.selectExpr(
        "stack(2, node, other, other, node) AS (node, neighbour)", "count AS weight"
    )
    word_communities = communities(materialize(edges, "word-ties"))
    theme_words = materialize(
        word_communities.filter(F.round("loyalty", 9) >= _MIN_THEME_AFFINITY),
        "theme-words",
    )

    top_words = top_per_group(
        theme_words,
        ["community"],
        [F.round("surplus", 9).desc(), F.asc("node")],
        _WORDS_PER_THEME_NAME,
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("position", "node")))["node"]
    names = (
        top_words.groupBy("community")
        .agg(ranked_words.alias("words"))
        .filter(F.size("words") >= _MIN_OCCURRENCES)
    )
    names = materialize_lookup(
        names.select("community", F.array_join("words", ", ").alias("theme")),
        "theme-names",
    )
    return theme_words.join(names, "community").selectExpr("node AS word", "theme")


def comment_themes(
    sales: DataFrame, dimensions: Sequence[str] = ("buyer_type", "builder")
) -> DataFrame:
    """Return the count and share of matching comments per dimension member and ``theme``.

    A comment matches every theme that contains at least two of its words, or its only word. Unmatched
    comments count under ``NO_THEME``. Comments with no tokens are excluded.
    """
    comment_counts = (
        _filter_commented_sales(sales)
        .groupBy(*dimensions, "buyer_comments")
        .agg(F.count("*").alias("comments"))
    )
    tokenized = comment_counts.select(
        *dimensions, "comments", compute_once(words=_tokenize(F.col("buyer_comments")))
    )
    tokenized = tokenized.filter("size(words) > 0").withColumn(
        "wording", F.monotonically_increasing_id()
    )
    tokenized = materialize(tokenized, "wordings")
    theme_matches = (
        tokenized.selectExpr(
            "wording", "least(size(words), 2) AS needed", "explode(words) AS word"
        )
        .join(materialize_lookup(discover_themes(sales), "themes"), "word")
        .groupBy("wording", "needed", "theme")
        .count()
        .filter("count >= needed")
    )
    return (
        tokenized.join(theme_matches, "wording", "left")
        .select(
            stack_variants(
                {name: [name] for name in dimensions}, "dimension", "member"
            ),
            "theme",
            "comments",
        )
        .groupBy(
            "dimension", "member", F.coalesce("theme", F.lit(NO_THEME)).alias("theme")
        )
        .agg(F.sum("comments").alias("comments"))
        .withColumn("share_pct", share_pct("comments", "dimension", "member"))
    )


def _filter_commented_sales(sales: DataFrame) -> DataFrame:
    return repartition_if_small(
        sales.filter(F.col("buyer_comments") != MISSING_COMMENT)
    )


def _tokenize(text: Column) -> Column:
    """Extract the distinct lowercase words of ``text``, in any script, excluding English stop words."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    )
    return F.filter(words, lambda word: ~word.isin(stop_words))
