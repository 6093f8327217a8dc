"""Learn interpretable underwriting rules by binary splits on grade and debt-to-income (DTI).

Every observed value is a candidate threshold. Spark scores all candidates using cumulative sums of
the loan counts per (grade, DTI) pair and returns only the best split. The two columns' data types
bound the number of pairs.
"""

from dataclasses import dataclass, replace
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    when,
)

from lendkit.functions.conditions import all_of
from lendkit.operators.lineage import materialize
from lendkit.operators.stacking import create_literal_df
from lendkit.schema import GRADE, STATUS
from lendkit.star import Star

RULES_DDL = (
    "rule_id int, min_grade_num int, max_grade_num int, dti_above decimal(6,2),"
    " dti_up_to decimal(6,2), loan_count bigint, at_risk_count bigint"
)


@dataclass(frozen=True)
class Rule:
    """A grade range and a DTI range, with counts of matching loans. None means unbounded."""

    loan_count: int
    at_risk_count: int
    min_grade_num: int | None = None
    max_grade_num: int | None = None
    dti_above: Decimal | None = None
    dti_up_to: Decimal | None = None

    @property
    def at_risk_rate(self) -> Fraction:
        return Fraction(self.at_risk_count, self.loan_count)

    def covers(self) -> Column:
        """Return a predicate that matches loans within the rule's bounds."""
        grade, dti = col("grade_num"), col("dti")
        conditions = [
            grade >= self.min_grade_num,
            grade <= self.max_grade_num,
            dti > self.dti_above,
            dti <= self.dti_up_to,
        ]
        return all_of(coalesce(condition, lit(True)) for condition in conditions)

    def split(self, split_point: Row) -> tuple["Rule", "Rule"]:
        """Split on ``split_point.column`` into rules for values <= and > ``split_point.value``."""
        low = replace(
            self,
            loan_count=split_point.low_loans,
            at_risk_count=split_point.low_at_risk,
        )
        high = replace(
            self,
            loan_count=split_point.high_loans,
            at_risk_count=split_point.high_at_risk,
        )
        if split_point.column == "dti":
            return replace(low, dti_up_to=split_point.value), replace(
                high, dti_above=split_point.value
            )
        grade = int(split_point.value)
        return replace(low, max_grade_num=grade), replace(high, min_grade_num=grade + 1)


def learn_rules(star: Star, max_rules: int = 8, min_share_pct: float = 1) -> DataFrame:
    """Learn rules that cover every loan exactly once, numbered by descending at-risk rate.

    Each step greedily picks the split that best separates at-risk loans, provided both sides
    contain at least ``min_share_pct`` percent of all loans.
    """
    cells = materialize(
        star.loans((GRADE, STATUS))
        .groupBy("grade_num", "dti")
        .agg(count("*").alias("loans"), count_if(col("is_risk") == 1).alias("at_risk"))
    )
    loan_count, at_risk_count = cells.agg(F.sum("loans"), F.sum("at_risk")).first()
    rules = [Rule(loan_count, at_risk_count)] if loan_count else []
    while 0 < len(rules) < max_rules:
        best_split = _find_best_split(
            cells, rules, min_loans=min_share_pct * loan_count / 100
        )
        if best_split is None:
            break
        rules += rules.pop(best_split.rule).split(best_split)
    rules.sort(key=lambda rule: -rule.at_risk_rate)
    records = (
        {"rule_id": rule_id, **vars(rule)} for rule_id, rule in enumerate(rules, 1)
    )
    return create_literal_df(star.fact.sparkSession, records, RULES_DDL)


def _find_best_split(
    cells: DataFrame, rules: list[Rule], min_loans: float
) -> Row | None:
    """Return the split of any one rule that most reduces Gini impurity, or None if none does."""
    rule_index = coalesce(
        *(when(rule.covers(), index) for index, rule in enumerate(rules))
    )
    window = Window.partitionBy("rule", "column")
    split_counts = {}
    for name in ("loans", "at_risk"):
        split_counts[f"low_{name}"] = F.sum(name).over(window.orderBy("value"))
        split_counts[f"high_{name}"] = (
            F.sum(name).over(window) - split_counts[f"low_{name}"]
        )
    rate_diff_sql = "low_at_risk / low_loans - high_at_risk / high_loans"
    best_split = (
        cells.withColumn("rule", rule_index)
        .unpivot(["rule", "loans", "at_risk"], ["grade_num", "dti"], "column", "value")
        .groupBy("rule", "column", "value")
        .agg(F.sum("loans").alias("loans"), F.sum("at_risk").alias("at_risk"))
        .withColumns(split_counts)
        .where(least("low_loans", "high_loans") >= max(min_loans, 1))
        .withColumn(
            "gain", expr(f"pow({rate_diff_sql}, 2) / (1 / low_loans + 1 / high_loans)")
        )
        .orderBy(desc("gain"), "rule", desc("column"), "value")
        .first()
    )
    return best_split if best_split and best_split.gain > 0 else None
