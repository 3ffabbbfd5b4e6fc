"""Cleaning of string columns with ordered repair and reject rules, with an audit trail for each rule."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import release, stash

REPAIR, REJECT = "repair", "reject"
# Materialize after this many rules to keep the query plan small, regardless of the total number of rules.
RULES_PER_PASS = 24
REPAIRS_TYPE = (
    "array<struct<rule_no int, column_name string, old_value string, new_value string>>"
)


@dataclass(frozen=True)
class Rule:
    """An ``action`` applied to rows whose ``column`` ``equals`` or ``contains`` a given string (case-sensitive).

    A repair replaces the value with ``to``, or with its entry in the named ``lookup`` table, and preserves nulls.
    A reject drops matching rows, as well as rows where the column is null.
    """

    action: str
    column: str
    equals: Sequence[str] = ()
    contains: Sequence[str] = ()
    to: str | None = None
    lookup: str | None = None

    def __post_init__(self):
        for values in (self.equals, self.contains):
            if isinstance(values, str) or not all(
                isinstance(value, str) for value in values
            ):
                raise ValueError("equals and contains take lists of texts")
        if self.action not in (REPAIR, REJECT):
            raise ValueError(f"the action must be {REPAIR} or {REJECT}")
        if (self.to is not None) + (self.lookup is not None) != (self.action == REPAIR):
            raise ValueError("a repair takes either to or lookup, and a reject neither")
        if self.action == REPAIR and bool(self.equals or self.contains) == bool(
            self.lookup
        ):
            raise ValueError(
                "a repair finds its values either by equals and contains, or by lookup"
            )

    def matches(self) -> Column:
        """Return a predicate for whether the column matches ``equals`` or ``contains``; null for null values."""
        value = F.col(self.column)
        substrings = F.lit(list(self.contains)).cast("array<string>")
        return F.when(
            value.isNotNull(),
            value.isin(*self.equals)
            | F.exists(substrings, lambda substring: value.contains(substring)),
        )


def parse_rules(rules_json: str) -> list[Rule]:
    """Parse rules from a JSON array of objects, each with the fields of a ``Rule``."""
    rules = []
    for rule_no, fields in enumerate(json.loads(rules_json), start=1):
        try:
            rules.append(Rule(**fields))
        except (TypeError, ValueError) as exc:
            raise ValueError(f"Rule {rule_no}: {exc}.") from exc
    return rules


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], lookups: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Apply the rules and return all rows, materialized, with their ``repairs`` and ``rejected_by`` rule number.

    Rules are numbered from 1, and each runs on the output of the previous one. A lookup table has two
    columns: the value to replace, which must be unique, and its replacement.
    """
    for rule_no, rule in enumerate(rules, start=1):
        if rule.column not in df.columns:
            raise ValueError(
                f"Rule {rule_no}: {rule.column} is none of {', '.join(df.columns)}."
            )
        if rule.lookup is not None and rule.lookup not in (lookups or {}):
            raise ValueError(f"Rule {rule_no}: there is no lookup table {rule.lookup}.")
    df = df.withColumns(
        {
            "rejected_by": F.lit(None).cast("int"),
            "repairs": F.array().cast(REPAIRS_TYPE),
        }
    )
    checkpoints = []
    for rule_no, rule in enumerate(rules, start=1):
        df = (
            _apply_reject_rule(df, rule_no, rule)
            if rule.action == REJECT
            else _apply_repair_rule(df, rule_no, rule, lookups)
        )
        if rule_no % RULES_PER_PASS == 0:
            checkpoints.append(df := stash(df))
    df = stash(df)
    release(*checkpoints)
    return df


def summarize_rule_impact(
    result_df: DataFrame, column: str, num_rules: int
) -> DataFrame:
    """Return the net number of ``rows`` removed per ``rule_no`` and ``value`` of a column.

    A repair counts as +1 for the old value and -1 for the new value. Rows that are never rejected are recorded
    under ``num_rules + 1``, so the row count remaining after any rule is the sum of all later entries.
    """
    outcomes = result_df.selectExpr(
        f"nvl(rejected_by, {num_rules + 1}) AS rule_no",
        f"`{column}` AS value",
        "1 AS rows",
    )
    repairs = result_df.select(F.inline("repairs")).where(
        F.col("column_name") == column
    )
    deltas = outcomes.union(
        repairs.selectExpr("rule_no", "stack(2, old_value, 1, new_value, -1)")
    )
    return deltas.groupBy("rule_no", "value").agg(F.sum("rows").alias("rows"))


def _apply_reject_rule(df: DataFrame, rule_no: int, rule: Rule) -> DataFrame:
    return df.withColumn(
        "rejected_by",
        F.coalesce("rejected_by", F.when(~rule.matches().eqNullSafe(False), rule_no)),
    )


def _apply_repair_rule(
    df: DataFrame, rule_no: int, rule: Rule, lookups: Mapping[str, DataFrame] | None
) -> DataFrame:
    if rule.lookup:
        with_replacement_df = lookup(
            df, lookups[rule.lookup].toDF(rule.column, "_new"), rule.column
        )
    else:
        with_replacement_df = df.withColumn(
            "_new", F.when(rule.matches(), str(rule.to))
        )
    old, new = F.col(rule.column), F.col("_new")
    needs_repair = F.col("rejected_by").isNull() & (old != new)
    updated_repairs = F.concat(
        "repairs",
        F.array(F.struct(F.lit(rule_no), F.lit(rule.column), old, new)).cast(
            REPAIRS_TYPE
        ),
    )
    return with_replacement_df.withColumns(
        {
            rule.column: F.coalesce(F.when(needs_repair, new), old),
            "repairs": F.coalesce(F.when(needs_repair, updated_repairs), "repairs"),
        }
    ).drop("_new")
