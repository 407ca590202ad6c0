"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown one condition at a time on two thirds of the examples and pruned on the held-out third. The examples
it covers are then removed, and the next rule is learned from the rest. Each step is a single aggregation over the
examples; only bounded-size histograms are collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from math import log2
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from visitmill.runtime import checkpoint

# Thresholds fall between log-scale histogram bins about 4% wide. Within _RESOLUTION of 0, the bins become linear.
_BINS_PER_LOG_UNIT = 25
_RESOLUTION = 1e-4
_NEAR_TIE_RATIO = 0.9


class Condition(NamedTuple):
    """A threshold test: ``feature >= threshold`` if ``at_least`` is true, otherwise ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A rule matches when all of its conditions are true."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column] | DataFrame) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _build_rule_predicate(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr


def _build_rule_predicate(
    rule: Rule, features: Mapping[str, Column] | DataFrame
) -> Column:
    predicates = (
        features[name] >= threshold if at_least else features[name] < threshold
        for name, at_least, threshold in rule
    )
    return reduce(and_, predicates, lit(True))


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that predict when ``target`` is true.

    A rule must reach ``min_precision`` and cover at least ``min_support * len(rule) ** 2`` positive examples, since
    long rules overfit easily. Learning stops at the first rule that fails these checks. Examples are deduplicated,
    and those containing nulls are dropped. No rules are learned unless both classes are present.
    """
    feature_cols = (col(name).cast("double") for name in features)
    deduplicated = examples.select(*feature_cols, target.alias("_hit")).distinct()
    remaining = checkpoint(
        deduplicated.withColumn("_prunes", pmod(xxhash64(*features), lit(3)) == 0)
    ).dropna()
    rules = []
    while rule := _prune_rule(
        remaining,
        _grow_rule(remaining.filter("NOT _prunes"), features),
        min_precision,
        min_support,
    ):
        rules.append(rule)
        remaining = remaining.filter(~_build_rule_predicate(rule, remaining))
    return DecisionList(tuple(rules))


class _Candidate(NamedTuple):
    margin: int
    gain: float
    condition: Condition
    n_misses: int


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Rule:
    """Add conditions until the rule covers only positive examples or no condition has positive gain.

    Among candidates with near-best gain and no more false positives than the best, choose the widest margin. The
    highest gain often comes from a mislabelled example or two, and splits the correctly labelled examples nearby.
    """
    rule = ()
    while candidates := list(
        _generate_candidates(
            examples.filter(_build_rule_predicate(rule, examples)), features
        )
    ):
        best = max(candidates, key=lambda candidate: candidate.gain)
        selected = max(
            c
            for c in candidates
            if c.gain >= _NEAR_TIE_RATIO * best.gain and c.n_misses <= best.n_misses
        )
        rule += (selected.condition,)
        if not selected.n_misses:
            break
    return rule


def _generate_candidates(
    examples: DataFrame, features: Sequence[str]
) -> Iterator[_Candidate]:
    """Yield each condition that improves precision, with its FOIL information gain and its margin in bins."""
    histogram = (
        examples.unpivot("_hit", list(features), "feature", "value")
        .groupBy(
            "feature",
            floor(asinh(col("value") / _RESOLUTION) * _BINS_PER_LOG_UNIT).alias("bin"),
        )
        .agg(F.min("value"), F.max("value"), count_if("_hit"), count("*"))
    )
    for feature, rows in groupby(
        sorted(histogram.collect()), key=lambda row: row.feature
    ):
        _, bins, bin_mins, bin_maxes, pos_counts, counts = zip(*rows)
        n_pos_total = sum(pos_counts)
        n_total = sum(counts)
        for split, (n_pos_below, n_below) in enumerate(
            zip(accumulate(pos_counts[:-1]), accumulate(counts[:-1])), start=1
        ):
            split_counts = {
                False: (n_pos_below, n_below),
                True: (n_pos_total - n_pos_below, n_total - n_below),
            }
            for at_least, (n_pos, n_covered) in split_counts.items():
                if n_pos * n_total > n_pos_total * n_covered:
                    gain = n_pos * log2(n_pos * n_total / (n_pos_total * n_covered))
                    condition = Condition(
                        feature,
                        at_least,
                        _choose_round_threshold(bin_maxes[split - 1], bin_mins[split]),
                    )
                    yield _Candidate(
                        bins[split] - bins[split - 1],
                        gain,
                        condition,
                        n_covered - n_pos,
                    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Choose a threshold with few significant digits in the middle half of the interval, falling back to ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if low < value and abs(value - midpoint) <= (high - low) / 4
        ),
        high,
    )


def _prune_rule(
    examples: DataFrame, rule: Rule, min_precision: float, min_support: int
) -> Rule:
    """Return the qualifying rule prefix with the best held-out score, preferring the shortest on ties."""
    if not rule:
        return ()
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]

    def aggregate_metrics(is_covered: Column) -> Column:
        held_out_score = when(
            is_covered & col("_prunes"), when(col("_hit"), 1).otherwise(-1)
        ).otherwise(0)
        return struct(
            F.sum(held_out_score),
            count_if(is_covered & col("_hit")),
            count_if(is_covered),
        )

    metrics = examples.agg(
        *(
            aggregate_metrics(_build_rule_predicate(prefix, examples))
            for prefix in prefixes
        )
    ).first()
    scores = {
        prefix: score
        for prefix, (score, n_pos, n_covered) in zip(prefixes, metrics)
        if score >= 0
        and n_pos >= max(min_support * len(prefix) ** 2, min_precision * n_covered)
    }
    return max(scores, key=scores.get, default=())
