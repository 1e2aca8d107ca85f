"""Quality filtering. A ledger stores rule failures as bitmasks, so policies apply without rescanning the text."""

from deedbook.llm.quality.ledger import (
    apply_policy,
    build_ledger,
    compare_policies,
    rule_ablations,
)
from deedbook.llm.quality.rules import CURRENT_POLICY, POLICIES, RULES, Policy

__all__ = [
    "CURRENT_POLICY",
    "POLICIES",
    "RULES",
    "Policy",
    "apply_policy",
    "build_ledger",
    "compare_policies",
    "rule_ablations",
]
