"""Row expectations: named predicates with a fail or warn action.

All rules of a table are counted in one aggregate pass. A row violates a rule
when the predicate is false or NULL. Fail rules stop a publish; warn rules are
only reported. No row is ever dropped by a rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL, WARN = "fail", "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = FAIL


class ExpectationError(RuntimeError):
    """A fail rule was violated; nothing was published."""

    def __init__(self, table: str, failures: Sequence[tuple[str, int]]):
        self.table = table
        self.failures = list(failures)
        detail = ", ".join(f"{name} ({count} rows)" for name, count in self.failures)
        super().__init__(f"{table}: fail rules violated: {detail}")


def violations(rules: Sequence[Rule]) -> list[Column]:
    """One aggregate per rule: rows where the predicate is not true."""
    return [F.count_if(~F.coalesce(r.predicate, F.lit(False))).alias(r.name) for r in rules]


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row, one column per rule, see :func:`violations`."""
    return df.agg(*violations(rules))


def expectation_rows(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """(table_name, rule, action, violations), one row per rule."""
    counts = violation_counts(df, rules)
    entries = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(r.name).alias("rule"),
                 F.lit(r.action).alias("action"), F.col(r.name).cast("bigint").alias("violations"))
        for r in rules
    ])
    return counts.select(F.inline(entries))


def check(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> dict[str, int]:
    """Counts every rule in one pass over ``df`` and judges the counts with :func:`require_kept`."""
    return require_kept(violation_counts(df, rules).first().asDict(), table_name, rules)


def require_kept(counted: Mapping[str, int], table_name: str, rules: Sequence[Rule]) -> dict[str, int]:
    """Raises :class:`ExpectationError` naming each violated fail rule; returns all counts, warn rules included."""
    counts = {r.name: int(counted[r.name]) for r in rules}
    failures = [(r.name, counts[r.name]) for r in rules if r.action == FAIL and counts[r.name] > 0]
    if failures:
        raise ExpectationError(table_name, failures)
    return counts
