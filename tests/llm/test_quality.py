"""Tests for quality metrics against SQL and Python references, and for policies and ablations against refiltering."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from deedbook.llm import quality, queries, sql
from deedbook.operators.shaping import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_paragraph,
)
from tests.support import assert_same_table, get_executed_plan, collect_rows, run_sql

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PROSE = generate_paragraph(0, 100) + "."


def compute_reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
    )


def test_sample_metrics_match_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, sql.QUALITY_MEASUREMENTS)

    result = queries.quality_ledger(spark, data_dir)

    assert_same_table(result.select(*expected.column_names), expected)
    assert result.filter("kept AND base_failed").isEmpty()


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "b ", "😀\n", "\n", "\r", "\x0b", "\xa0", "#", "<|"]
    texts = (
        EDGE_CASE_TEXTS
        + ["a " * 8, "a " * 9]
        + ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)]
    )
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]

    ledger_df = quality.build_ledger(documents(spark, texts))

    assert [row[1:7] for row in sorted(collect_rows(ledger_df))] == [
        compute_reference_metrics(text or "") for text in texts
    ]
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(quality.measurements.measure(documents(spark, texts))),
    )


def test_each_rule_sets_its_own_bit_and_filtering_depends_on_policy_version(
    spark, tmp_path
):
    lines = [generate_paragraph(i, 10) for i in range(10)]
    # Synthetic cases, one per quality issue: (text, failed rules, first policy version that drops it).
    cases = [
        (PROSE, "", None),
        (None, "too_short", 1),
        (f"{PROSE} {PROSE}", "repeated_passages", 1),
        (PROSE.replace(" ", "# ", 11), "many_symbols", 2),
        (PROSE.replace(" ", "# ", 10), "", None),
        (" ".join(map(str, range(1000, 1050))) + ".", "few_letters", 2),
        (PROSE.upper(), "shouting", 2),
        (
            " ".join(random.Random(0).choices(lines[0].split(), k=100)) + ".",
            "few_distinct_words",
            2,
        ),
        (PROSE.replace(" ", "� ", 20), "broken_encoding", 2),
        ("\n".join(f"- {line}." for line in lines), "bullet_list", None),
        ("\n".join(f"- {line}" for line in lines), "bullet_list,unfinished_lines", 3),
        ("\n".join(f"{line}..." for line in lines), "trailing_off", None),
    ]
    quality.build_ledger(
        documents(spark, [text for text, *_ in cases]), str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))

    assert collect_column_by_id(quality.apply_policy(ledger_df), "failed_rules") == [
        failed_rules for _, failed_rules, _ in cases
    ]
    for policy in quality.POLICIES:
        expected = [
            first_drop_version is None or policy.version < first_drop_version
            for *_, first_drop_version in cases
        ]
        assert (
            collect_column_by_id(quality.apply_policy(ledger_df, policy), "kept")
            == expected
        )


def test_ablations_match_applying_each_modified_policy(spark):
    rng = random.Random(0)
    policy = quality.CURRENT_POLICY
    rows = [
        (sum(1 << rule.bit for rule in quality.RULES if rng.random() < 0.12), 3)
        for _ in range(500)
    ]
    ledger_df = create_small_df(spark, rows, "failure_bits long, n_words long")

    def count_kept(candidate_policy):
        failed_rules_per_row = [
            {rule.name for rule in quality.RULES if bits >> rule.bit & 1}
            for bits, _ in rows
        ]
        fatal = set(candidate_policy.fatal)
        warnings = set(candidate_policy.warnings)
        return sum(
            not failed_rules & fatal
            and len(failed_rules & warnings) <= candidate_policy.tolerated
            for failed_rules in failed_rules_per_row
        )

    for row in quality.rule_ablations(ledger_df).collect():
        remaining_rules = {
            severity: tuple(set(getattr(policy, severity)) - {row.rule})
            for severity in ("fatal", "warnings")
        }
        assert row.n_failed == sum(bits >> row.bit & 1 for bits, _ in rows)
        assert row.n_failed_alone == sum(bits == 1 << row.bit for bits, _ in rows)
        assert (
            row.documents_regained
            == row.words_regained / 3
            == count_kept(replace(policy, **remaining_rules)) - count_kept(policy)
        )
        assert row.documents_lost_if_fatal == count_kept(policy) - count_kept(
            replace(policy, fatal=(*policy.fatal, row.rule))
        )
    comparison_df = quality.compare_policies(ledger_df).select(
        "documents_kept", "documents_gained"
    )
    assert collect_rows(comparison_df) == [
        (count_kept(candidate), count_kept(candidate) - count_kept(policy))
        for candidate in quality.POLICIES
    ]


def test_policy_with_unknown_rule_raises(spark):
    with pytest.raises(ValueError, match="too_dull"):
        quality.apply_policy(
            create_small_df(spark, [], "failure_bits long"),
            quality.Policy(9, ("too_dull",)),
        )
