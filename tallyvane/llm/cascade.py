"""Cost-based ordering and short-circuit evaluation of rejection rules in pure Spark SQL."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, java_method, lit, struct, when

from tallyvane.llm.documents import let

# Maps each rule name to its rejection predicate. A null result does not reject the row.
Rules = Mapping[str, Column]


class RuleProfile(NamedTuple):
    """Profiling results for a sample: total time per rule and row count per set of failed rules."""

    nanoseconds: dict[str, int]
    outcomes: dict[frozenset[str], int]


def profile_rules(sample_df: DataFrame, rules: Rules) -> RuleProfile:
    """Evaluate every rule on every sample row, timing each evaluation on the executor."""
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(predicate: Column) -> Column:
        # Inside a lambda, fields are evaluated in order and rules share no subexpressions.
        is_rejected = predicate.eqNullSafe(True).alias("rejects")
        return let(
            lit(0),
            lambda _: struct(
                nano_time.alias("start"), is_rejected, nano_time.alias("end")
            ),
        )

    trials_df = sample_df.select(array(*map(time_rule, rules.values())).alias("trials"))
    trial_cols = [col("trials")[i] for i in range(len(rules))]
    total_times = array(*(F.sum(trial["end"] - trial["start"]) for trial in trial_cols))
    groups = (
        trials_df.groupBy("trials.rejects").agg(F.count("*"), total_times).collect()
    )
    return RuleProfile(
        {
            name: sum(durations[i] for _, _, durations in groups)
            for i, name in enumerate(rules)
        },
        {
            frozenset(
                name for name, rejected in zip(rules, reject_flags) if rejected
            ): count
            for reject_flags, count, _ in groups
        },
    )


def plan_rule_order(profile: RuleProfile) -> list[str]:
    """Order rules greedily by the number of remaining rows they reject per unit of time.

    Rules that reject no remaining rows come last, cheapest first.
    """
    order, pending_costs, remaining = [], dict(profile.nanoseconds), profile.outcomes

    def score_rule(name: str) -> tuple[float, int]:
        rejected_count = sum(
            count for failed, count in remaining.items() if name in failed
        )
        return rejected_count / max(pending_costs[name], 1), -pending_costs[name]

    while pending_costs:
        order.append(max(pending_costs, key=score_rule))
        del pending_costs[order[-1]]
        remaining = {
            failed: count
            for failed, count in remaining.items()
            if order[-1] not in failed
        }
    return order


def first_failed_rule(rules: Rules, order: Sequence[str]) -> Column:
    """Return the first rule in ``order`` that rejects the row, or null. Later rules are skipped."""
    failed_rule = when(rules[order[0]], order[0])
    for name in order[1:]:
        failed_rule = failed_rule.when(rules[name], name)
    # The lambda stops Spark from eagerly evaluating subexpressions shared by multiple rules.
    return let(lit(0), lambda _: failed_rule)
