"""Declarative data quality checks. Rules reference tables by name; the caller maps those names to DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.measures import any_of
from isohyet.operators.frames import create_single_row_df, union_by_name

Tables = Mapping[str, DataFrame]

_RULE_KEY = ("table_name", "column_name", "check_name")


@dataclass(frozen=True)
class Rule:
    """A data quality check on one column."""

    check_name: ClassVar[str]
    table: str
    column: str

    def labels(self) -> list[Column]:
        """Return the literal columns that identify this rule in a result."""
        values = (self.table, self.column, self.check_name)
        return [F.lit(value).alias(name) for name, value in zip(_RULE_KEY, values)]

    def offending_value(self) -> Column:
        """Return the checked value cast to a string."""
        return F.col(self.column).cast("string").alias("offending_value")


class RowRule(Rule):
    """A rule evaluated on each row independently. All row rules for a table share one scan."""

    def is_broken(self) -> Column:
        """Return whether the row violates the rule."""
        raise NotImplementedError


class ValueRule(Rule):
    """A rule on a column's distinct non-null values, whose counts are pre-aggregated before the shuffle."""

    def offenders(self, value_counts: DataFrame, tables: Tables) -> DataFrame:
        """Return the rows of ``value_counts`` (the column and its ``row_count``) that violate the rule."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(RowRule):
    """The column must not contain nulls. An empty string is not null."""

    check_name = "not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Every non-null value must be one of ``values``."""

    check_name = "accepted_values"
    values: tuple

    def is_broken(self) -> Column:
        accepted = [value for value in self.values if value is not None]
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(accepted)


@dataclass(frozen=True)
class AcceptedValuesFrom(ValueRule):
    """Every non-null value must exist in a column of a reference table, which may be of any size."""

    check_name = "accepted_values"
    list_table: str
    list_column: str

    def offenders(self, value_counts: DataFrame, tables: Tables) -> DataFrame:
        accepted = tables[self.list_table].select(
            F.col(self.list_column).alias(self.column)
        )
        return value_counts.join(accepted, self.column, "left_anti")


@dataclass(frozen=True)
class Unique(ValueRule):
    """Every non-null value must be unique."""

    check_name = "unique"

    def offenders(self, value_counts: DataFrame, tables: Tables) -> DataFrame:
        return value_counts.filter(F.col("row_count") > 1)


def find_violations(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule and offending value, with the number of rows that contain the value."""
    if not rules:
        raise ValueError("At least one rule is needed.")
    row_rules: dict[str, list[RowRule]] = {}
    violations = []
    for rule in dict.fromkeys(rules):
        if isinstance(rule, RowRule):
            row_rules.setdefault(rule.table, []).append(rule)
        else:
            violations.append(_value_violations(tables, rule))
    return union_by_name(
        [
            *violations,
            *(
                _row_violations(tables[name], table_rules)
                for name, table_rules in row_rules.items()
            ),
        ]
    )


def _value_violations(tables: Tables, rule: ValueRule) -> DataFrame:
    non_null_rows = tables[rule.table].filter(F.col(rule.column).isNotNull())
    value_counts = non_null_rows.groupBy(rule.column).agg(
        F.count("*").alias("row_count")
    )
    return rule.offenders(value_counts, tables).select(
        *rule.labels(), rule.offending_value(), "row_count"
    )


def _row_violations(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    results = [
        F.struct(
            *rule.labels(), rule.offending_value(), rule.is_broken().alias("broken")
        )
        for rule in rules
    ]
    return (
        rows.filter(any_of(rule.is_broken() for rule in rules))
        .select(F.inline(F.array(*results)))
        .filter("broken")
        .groupBy(*_RULE_KEY, "offending_value")
        .agg(F.count("*").alias("row_count"))
    )


def build_check_report(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule. ``failures`` counts rows for a not-null rule and distinct values for other rules."""
    failure_count = F.when(
        F.col("check_name") == NotNull.check_name, F.col("row_count")
    ).otherwise(1)
    violations = find_violations(tables, rules).select(
        *_RULE_KEY, failure_count.alias("failures")
    )
    zero_counts = F.array(
        *(F.struct(*rule.labels(), F.lit(0).alias("failures")) for rule in rules)
    )
    all_rules = create_single_row_df(violations.sparkSession, rules=zero_counts).select(
        F.inline("rules")
    )
    totals = (
        union_by_name([violations, all_rules])
        .groupBy(*_RULE_KEY)
        .agg(F.sum("failures").alias("failures"))
    )
    return totals.withColumn("passed", F.col("failures") == 0)
