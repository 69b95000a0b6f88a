"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

All counts are aggregated in Spark. The driver collects only bounded-size histograms, never examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a single feature."""

    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return the condition as a Spark expression."""
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def holds(self) -> Column:
        """Return the rule as a Spark expression."""
        return reduce(
            lambda acc, condition: acc & condition.holds(), self.conditions, F.lit(True)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none match."""
    empty_case = F.when(F.lit(False), F.lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    min_precision: float = 0.8,
    min_support: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules covering the examples whose boolean `target` is true.

    Each rule is grown on the examples whose boolean `held_back` is false and pruned on the holdout set.
    The examples it covers are then removed. Learning stops at the first rule with fewer than
    `min_support` true positives or a precision below `min_precision`. Feature values must be finite.
    """
    rules = []
    while (
        unpruned_rule := _grow_rule(examples.filter(~F.col("held_back")), features)
    ).conditions:
        rule, true_positives, coverage = _prune_rule(unpruned_rule, examples)
        if true_positives < max(min_support, min_precision * coverage, 1):
            break
        rules.append(rule)
        examples = examples.filter(~rule.holds())
    return rules


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Rule:
    """Greedily add conditions by information gain until the rule is pure or no split improves it."""
    rule = Rule()
    while candidates := list(
        _candidate_splits(_histogram(examples.filter(rule.holds()), features))
    ):
        *_, is_pure, condition = max(candidates, key=lambda candidate: candidate[:2])
        rule = Rule((*rule.conditions, condition))
        if is_pure:
            break
    return rule


def _histogram(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Count examples by feature and bin. Bins are 3% wide, so their number is bounded over all doubles."""
    features_df = examples.select(
        "target", *(F.col(name).cast("double") for name in features)
    )
    return sorted(
        features_df.unpivot("target", list(features), "statistic", "value")
        .groupBy("statistic", F.floor(32 * F.asinh(F.col("value") * 1000)).alias("bin"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count_if("target").alias("right"),
            F.count("*").alias("covered"),
        )
        .collect()
    )


def _candidate_splits(
    histogram: Sequence[Row],
) -> Iterator[tuple[float, float, bool, Condition]]:
    """Yield (gain, margin, is_pure, condition) for each split between adjacent bins that improves precision."""
    for feature, group in groupby(histogram, lambda row: row.statistic):
        bins = list(group)
        total_positives = sum(row.right for row in bins)
        total_count = sum(row.covered for row in bins)
        positives_below = count_below = 0
        for lower, upper in pairwise(bins):
            positives_below = positives_below + lower.right
            count_below = count_below + lower.covered
            margin = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
            split_counts = {
                False: (positives_below, count_below),
                True: (total_positives - positives_below, total_count - count_below),
            }
            for above, (positives, count) in split_counts.items():
                if positives * total_count > total_positives * count:
                    gain = positives * math.log2(
                        positives * total_count / (total_positives * count)
                    )
                    yield gain, margin, positives == count, Condition(
                        feature, above, (lower.high + upper.low) / 2
                    )


def _prune_rule(rule: Rule, examples: DataFrame) -> tuple[Rule, int, int]:
    """Return the rule prefix with the best smoothed holdout precision, and its overall true positives and coverage."""
    prefixes = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    is_positive = F.col("target")
    is_holdout = F.col("held_back")
    predicates = (is_positive & is_holdout, is_holdout, is_positive, F.lit(True))
    counts = examples.agg(
        *(
            F.array(
                *(F.count_if(prefix.holds() & predicate) for predicate in predicates)
            )
            for prefix in prefixes
        )
    ).first()
    best_index = max(
        range(len(prefixes)), key=lambda i: (counts[i][0] + 1) / (counts[i][1] + 2)
    )
    return prefixes[best_index], *counts[best_index][2:]
