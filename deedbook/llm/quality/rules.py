"""Quality rules, their bit positions, and the policies that decide which failures filter out a document."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class QualityRule(NamedTuple):
    """``fails_if`` is a SQL predicate on the quality metrics. Stored ledgers depend on ``bit``, so never reuse one."""

    bit: int
    name: str
    fails_if: str


# Most thresholds follow the filters of Rae et al. (2021) and Penedo et al. (2024).
RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "few_letters", "100 * n_letters < 60 * word_chars"),
    QualityRule(4, "shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule(
        5, "few_distinct_words", "n_distinct_words * n_distinct_words < 4 * n_words"
    ),
    QualityRule(6, "broken_encoding", "100 * n_broken_chars > word_chars"),
    QualityRule(
        7, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(
        8,
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * line_chars",
    ),
    QualityRule(9, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(10, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(11, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
    QualityRule(12, "too_long", "n_words > 100000"),
)
BASE_RULES = ("too_short", "repeated_passages")


def build_rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    names, bit_by_name = set(names), {rule.name: rule.bit for rule in RULES}
    if unknown := names - bit_by_name.keys():
        raise ValueError(f"Unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit_by_name[name] for name in names)


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        warning_count = F.bit_count(
            failure_bits.bitwiseAND(build_rule_mask(self.warnings))
        )
        return (failure_bits.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


_NOISE_RULES = (
    "many_symbols",
    "few_letters",
    "shouting",
    "few_distinct_words",
    "broken_encoding",
)
_STRUCTURE_RULES = (
    "odd_word_length",
    "repeated_lines",
    "bullet_list",
    "trailing_off",
    "unfinished_lines",
    "too_long",
)

POLICIES = (
    Policy(1, fatal=BASE_RULES),
    Policy(2, fatal=BASE_RULES + _NOISE_RULES),
    Policy(3, fatal=BASE_RULES + _NOISE_RULES, warnings=_STRUCTURE_RULES, tolerated=1),
)
CURRENT_POLICY = POLICIES[-1]
