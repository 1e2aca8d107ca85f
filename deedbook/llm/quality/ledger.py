"""Build the quality ledger in one pass over the text. Policy decisions and what-if analyses read only the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.quality.measurements import measure
from deedbook.llm.quality.rules import CURRENT_POLICY, POLICIES, RULES, Policy
from deedbook.sources.scratch import scratch_path


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return ``doc_id``, the quality metrics and ``failure_bits`` for every row of ``docs``.

    The ledger is written as Parquet to ``path``, which must not exist, or by default to the shared scratch directory.
    No shuffle is needed. Null or empty text has all-zero metrics and fails only ``too_short``; long text is
    not truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    yields an empty ledger. A metric exactly equal to its threshold passes.
    """
    failure_bits = sum(
        F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES
    )
    ledger = measure(docs).withColumn("failure_bits", failure_bits)
    path = path or scratch_path(docs.sparkSession, "quality-ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add or replace ``kept``, ``policy_version`` and ``failed_rules`` (comma-separated rule names)."""
    failed_rules = [
        F.when(_has_failure_bit(F.lit(rule.bit)), rule.name) for rule in RULES
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def rule_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return each rule's failure counts and the effect on ``policy`` of removing the rule or making it fatal.

    An empty ledger yields no rows.
    """
    rules = F.array(
        *(
            F.struct(F.lit(rule.bit).alias("bit"), F.lit(rule.name).alias("rule"))
            for rule in RULES
        )
    )
    bits = F.col("failure_bits")
    fails_rule = _has_failure_bit(F.col("bit"))
    other_bits = bits.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit)")))
    is_regained = policy.keeps(other_bits) & ~policy.keeps(bits)
    return (
        _aggregate_by_failure_mask(ledger)
        .select("*", F.inline(rules))
        .groupBy("bit", "rule")
        .agg(
            _sum_if("documents", fails_rule).alias("n_failed"),
            _sum_if("documents", fails_rule & (other_bits == 0)).alias(
                "n_failed_alone"
            ),
            _sum_if("documents", is_regained).alias("documents_regained"),
            _sum_if("words", is_regained).alias("words_regained"),
            _sum_if("documents", fails_rule & policy.keeps(bits)).alias(
                "documents_lost_if_fatal"
            ),
            F.bit_or(F.when(fails_rule, other_bits).otherwise(0)).alias(
                "fails_along_with"
            ),
        )
        .orderBy("bit")
    )


def compare_policies(
    ledger: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    baseline: Policy = CURRENT_POLICY,
) -> DataFrame:
    """Count the documents and words each policy keeps, and the documents gained and lost relative to ``baseline``."""
    bits = F.col("failure_bits")
    is_kept = F.col("kept")
    decisions = [
        F.struct(F.lit(p.version).alias("policy_version"), p.keeps(bits).alias("kept"))
        for p in policies
    ]
    return (
        _aggregate_by_failure_mask(ledger)
        .select("*", F.inline(F.array(*decisions)))
        .groupBy("policy_version")
        .agg(
            _sum_if("documents", is_kept).alias("documents_kept"),
            _sum_if("words", is_kept).alias("words_kept"),
            _sum_if("documents", is_kept & ~baseline.keeps(bits)).alias(
                "documents_gained"
            ),
            _sum_if("documents", ~is_kept & baseline.keeps(bits)).alias(
                "documents_lost"
            ),
        )
        .orderBy("policy_version")
    )


def _aggregate_by_failure_mask(ledger: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask. The result is small regardless of the ledger's size."""
    return ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _has_failure_bit(bit: Column) -> Column:
    return F.bit_get("failure_bits", bit) == 1


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
