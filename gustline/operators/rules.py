"""Apply named validation rules. Filters, quarantine reasons and metrics share the same rules."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed, Rule
from gustline.functions.stats import is_finite

REASONS_COLUMN = "validation_errors_summary"


def all_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.or_, list(conditions) or [F.lit(False)])


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Combine conditions into a balanced expression tree.

    Spark traverses expressions recursively, so a chain of thousands would overflow the stack.
    """
    mid = len(conditions) // 2
    if not mid:
        return conditions[0]
    return combine(
        _reduce_balanced(combine, conditions[:mid]),
        _reduce_balanced(combine, conditions[mid:]),
    )


def all_rules_pass(rules: Sequence[Rule]) -> Column:
    return all_of(rule.holds for rule in rules)


def any_rule_fails(rules: Sequence[Rule]) -> Column:
    return ~F.coalesce(all_rules_pass(rules), F.lit(False))


def keep(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Also supports streaming DataFrames."""
    return df.filter(all_rules_pass(rules))


def is_usable(feed: Feed = TURBINES) -> Column:
    """Return a condition that a reading is in bounds and finite, as analyses require.

    Bounds checks alone let NaN and infinity through.
    """
    float_cols = [
        name for name in feed.measures if feed.fields[name] in ("double", "float")
    ]
    return all_rules_pass(feed.bounds) & all_of(is_finite(name) for name in float_cols)


def failures_by_reason(rules: Sequence[Rule]) -> dict[str, Column]:
    """Map each reason to a condition that is true when a row fails any rule with that reason."""
    reasons = dict.fromkeys(rule.reason for rule in rules)
    return {
        reason: any_of(rule.broken for rule in rules if rule.reason == reason)
        for reason in reasons
    }


def failure_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregates for the row count (`checked`) and a failure count named after each rule."""
    failures = [F.count_if(rule.broken).alias(rule.name) for rule in rules]
    return [F.count("*").alias("checked"), *failures]


def rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that pass and fail each rule in a single scan."""
    return (
        df.agg(*failure_counts(rules))
        .unpivot("checked", [rule.name for rule in rules], "rule_name", "failed")
        .select(
            "rule_name", (F.col("checked") - F.col("failed")).alias("passed"), "failed"
        )
    )
