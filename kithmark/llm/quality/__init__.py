"""Quality filtering with fixed rules and a learned, interpretable decision list. Uses only native Spark expressions."""

from kithmark.llm.quality.decision_list import Condition, Covering, DecisionList, Rule
from kithmark.llm.quality.rules import judge_quality, learn_quality_rules
from kithmark.llm.quality.statistics import with_statistics

__all__ = [
    "Condition",
    "Covering",
    "DecisionList",
    "Rule",
    "judge_quality",
    "learn_quality_rules",
    "with_statistics",
]
