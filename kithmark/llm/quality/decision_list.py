"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A feature is above a threshold, or at most at it."""

    feature: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, values: T) -> T:
        """The condition on an array or a column of the feature's values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """Conditions that reject a row together, and how they did on the examples that earlier rules left."""

    conditions: tuple[Condition, ...]
    covered: int = 0
    precision: float = 1.0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """The first rule that fits a row rejects it. A row that no rule fits is kept."""

    rules: tuple[Rule, ...]

    def first_fit(self, feature: Callable[[str], Column] = col) -> Column:
        """A ``CASE WHEN`` that gives the text of the first fitting rule, or null."""
        cases = when(lit(False), "")
        for rule in self.rules:
            cases = cases.when(
                reduce(
                    operator.and_,
                    (c.holds(feature(c.feature)) for c in rule.conditions),
                ),
                str(rule),
            )
        return cases


@dataclass(frozen=True)
class Covering:
    """When a rule is good enough, and when the list is long enough."""

    min_precision: float = 0.75
    """The share of bad examples among those that a rule covers."""
    min_covered: int = 3
    max_conditions: int = 4
    max_rules: int = 16


def learn_decision_list(
    examples: Examples, is_bad: np.ndarray, covering: Covering = Covering()
) -> DecisionList:
    """Learn rules that cover the bad examples, given as one array per feature.

    Each rule is grown on two thirds of the examples that are left and pruned on the other third. What it covers is
    then set aside. Among equally good conditions the first feature and the lowest threshold win.
    """
    rules: list[Rule] = []
    left = np.arange(len(is_bad))
    while len(rules) < covering.max_rules and is_bad[left].any():
        left = left[np.argsort(is_bad[left], kind="stable")]
        held_back = np.arange(len(left)) % 3 == 2
        grown = _grow_rule(examples, is_bad, left[~held_back], covering.max_conditions)
        conditions = _prune_rule(grown, examples, is_bad, left[held_back])
        fits = _matches_conditions(conditions, examples, left)
        if (
            not conditions
            or fits.sum() < covering.min_covered
            or is_bad[left[fits]].mean() < covering.min_precision
        ):
            break
        rules.append(
            Rule(conditions, int(fits.sum()), float(is_bad[left[fits]].mean()))
        )
        left = left[~fits]
    return DecisionList(tuple(rules))


def _matches_conditions(
    conditions: Sequence[Condition], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    return reduce(
        operator.and_,
        (c.holds(examples[c.feature][rows]) for c in conditions),
        np.ones(len(rows), bool),
    )


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, rows: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Add the condition with the highest information gain until no good example is covered."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and 0 < is_bad[rows].sum() < len(rows):
        cuts = [
            cut
            for name, values in examples.items()
            for cut in _find_best_splits(name, values[rows], is_bad[rows])
        ]
        gain, condition = max(cuts, key=lambda cut: cut[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        rows = rows[_matches_conditions([condition], examples, rows)]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """The best condition on a feature in either direction, with its FOIL gain."""
    levels, level = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    bad_below = np.cumsum(np.bincount(level, is_bad))[:-1]
    all_below = np.cumsum(np.bincount(level))[:-1]
    cuts = []
    for above, bad, total in (
        (False, bad_below, all_below),
        (True, is_bad.sum() - bad_below, len(values) - all_below),
    ):
        gains = bad * np.log2(np.maximum(bad, 1) / total / is_bad.mean())
        best = int(gains.argmax())
        cuts.append(
            (
                gains[best],
                Condition(
                    feature, above, _rounded_midpoint(levels[best], levels[best + 1])
                ),
            )
        )
    return cuts


def _rounded_midpoint(low: float, high: float) -> float:
    """A number with few digits near the middle of a gap."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - middle) <= (high - low) / 4)


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    rows: np.ndarray,
) -> tuple[Condition, ...]:
    """The shortest start of a rule with the largest lead of bad over good examples; nothing if there is no lead."""
    leads = [0]
    for length in range(1, len(conditions) + 1):
        covered = is_bad[rows[_matches_conditions(conditions[:length], examples, rows)]]
        leads.append(2 * covered.sum() - len(covered))
    # A later condition on the same side of a feature is the tighter one, and makes the earlier one needless.
    return tuple(
        {(c.feature, c.above): c for c in conditions[: int(np.argmax(leads))]}.values()
    )
