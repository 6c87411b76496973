"""Define data quality rules and detect the rows that violate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import named
from tierhouse.functions.parsing import parse_number
from tierhouse.operators.joins import lookup

CHECK_TYPES = ("not_null", "unique", "is_numeric", "at_least")

BROKEN_RULES = "broken_rules"


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single column. Nulls violate only `not_null`.

    `unique` fails for every row with a duplicated value, including the first occurrence. `is_numeric` fails
    for anything but a plain numeric literal, and for numbers below `min_value` if it is set.
    `at_least` fails only for numbers below `min_value`.
    """

    check_type: str
    column: str
    min_value: float | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        if self.check_type not in CHECK_TYPES:
            raise ValueError(
                f"unknown check {self.check_type!r}; choose from {CHECK_TYPES}"
            )
        if self.min_value is not None and self.check_type in ("not_null", "unique"):
            raise ValueError(f"{self.name} takes no minimum")
        if self.min_value is None and self.check_type == "at_least":
            raise ValueError(f"{self.name} needs a minimum")

    @property
    def name(self) -> str:
        return f"{self.check_type}:{self.column}"

    @property
    def compares_rows(self) -> bool:
        """Whether the rule must be evaluated across rows rather than row by row."""
        return self.check_type == "unique"

    def value_in(self, df: DataFrame) -> Column:
        """Return the column to validate, cast to string if it is a variant."""
        dtype = dict(df.dtypes).get(self.column)
        if dtype is None:
            raise ValueError(f"rule {self.name} names none of the columns {df.columns}")
        return (
            named(self.column).cast("string")
            if dtype == "variant"
            else named(self.column)
        )

    def is_broken_in(self, df: DataFrame) -> Column:
        """Return a non-null boolean column that flags violations. Applies only to row-level rules."""
        value = self.value_in(df)
        if self.check_type == "not_null":
            return value.isNull()
        if self.check_type == "at_least":
            return (value.try_cast("double") < self.min_value).eqNullSafe(True)
        number = parse_number(value.cast("string"))
        is_valid = (
            number.isNotNull()
            if self.min_value is None
            else (number >= self.min_value).eqNullSafe(True)
        )
        return value.isNotNull() & ~is_valid


def value_counts(df: DataFrame, rule: Rule, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the row count (`_holders`) for each non-null `_value` of the rule's column, per group."""
    values_df = df.select(*group_by, rule.value_in(df).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    return values_df.groupBy(*group_by, "_value").agg(F.count("*").alias("_holders"))


def flag_violations(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `broken_rules`: the comma-separated names of the rules each row violates, in rule order.

    Uniqueness is checked within each `group_by` group. Only the duplicated values are joined back;
    they are usually few, so the input rows rarely need to be shuffled.
    """
    flagged_df, violations = df, []
    for rule_no, rule in enumerate(rules):
        if rule.compares_rows:
            count_col = f"_holders_{rule_no}"
            duplicates_df = value_counts(df, rule, group_by).filter("_holders > 1")
            flagged_df = lookup(
                flagged_df.withColumn("_value", rule.value_in(df)),
                duplicates_df.withColumnRenamed("_holders", count_col),
                [*group_by, "_value"],
                nulls_match=True,
            )
            violations.append(F.when(F.col(count_col).isNotNull(), rule.name))
        else:
            violations.append(F.when(rule.is_broken_in(df), rule.name))
    return flagged_df.select(
        *map(named, df.columns), F.concat_ws(",", *violations).alias(BROKEN_RULES)
    )


def count_failures(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` and `failed_rows` per group and rule, where `rule_no` is the index in `rules`.

    All row-level rules share one aggregation; each uniqueness rule adds another over its column.
    """
    if not rules:
        raise ValueError("there is no rule to check")
    failure_counts = [
        F.lit(0) if rule.compares_rows else F.count_if(rule.is_broken_in(df))
        for rule in rules
    ]
    counts_df = (
        df.groupBy(*group_by)
        .agg(
            F.count("*").alias("row_count"),
            F.array(failure_counts).cast("array<bigint>").alias("failures"),
        )
        .select(
            *group_by,
            "row_count",
            F.posexplode("failures").alias("rule_no", "failed_rows"),
        )
    )
    for rule_no, rule in enumerate(rules):
        if rule.compares_rows:
            duplicates_df = value_counts(df, rule, group_by).filter("_holders > 1")
            counts_df = counts_df.union(
                duplicates_df.select(*group_by, F.lit(0), F.lit(rule_no), "_holders")
            )
    return counts_df.groupBy(*group_by, "rule_no").agg(
        F.sum("row_count").alias("row_count"), F.sum("failed_rows").alias("failed_rows")
    )
