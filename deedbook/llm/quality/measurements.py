"""Text metrics for the quality rules, computed per row with Spark built-in functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.support.columns import let, sanitize_text

_DOUBLINGS = 3
REPEAT_WINDOW = 1 << _DOUBLINGS

_SPACE = " \t\n\v\f\r"
_SYMBOL = "[#*$%&|<>]"
_BULLET_LINE = r"^\s*+[-*•‣◦▪]\s"
_ELLIPSIS = r"(?:\.\.\.|…)\z"
_SENTENCE_END = r"""[.!?。！？।؟"'”»]\z"""


def measure(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and counts over its full ``text``. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        "text",
        F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_lines_ending_with(pattern: str) -> Column:
        return F.size(
            F.filter(
                lines,
                lambda line: F.substring(F.rtrim(line, F.lit(_SPACE)), -3, 3).rlike(
                    pattern
                ),
            )
        )

    def total_length(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": total_length(words),
        "n_symbols": count_matches(_SYMBOL),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_broken_chars": count_matches(r"[\x00-\x08\x{FFFD}]"),
        "n_lines": F.size(lines),
        "line_chars": total_length(lines),
        "dup_line_chars": total_length(lines) - total_length(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
        ),
        "n_ellipsis_lines": count_lines_ending_with(_ELLIPSIS),
        "n_finished_lines": count_lines_ending_with(_SENTENCE_END),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``REPEAT_WINDOW`` words.

    Each n-gram is a 64-bit hash built from the hashes of its two halves. Sorting makes duplicates adjacent.
    """

    def hash_pairs(halves: Column, width: int) -> Column:
        return let(
            halves,
            lambda arr: F.transform(
                arr, lambda half, i: F.xxhash64(half, F.get(arr, i + width))
            ),
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(ordered, i - 1).window) | (
                entry.window == F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_words_in_duplicates(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered),
        ).otherwise(0)

    ngrams = reduce(hash_pairs, (1 << power for power in range(_DOUBLINGS)), words)
    ngrams = F.slice(ngrams, 1, F.size(words) - REPEAT_WINDOW + 1)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams, count_words_in_duplicates)
    ).otherwise(0)
