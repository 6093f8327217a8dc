"""The star schema and the aggregations that all reports are built on.

Foreign keys aren't enforced at load time, so a loan can be unmatched in any dimension. Each report
therefore specifies its required dimensions and excludes only the loans unmatched in those.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lendkit.functions.bands import DTI_BANDS, PROGRESS_BANDS
from lendkit.functions.decimals import exact_sum, rate_sum, sum_of_totals
from lendkit.operators.joins import broadcast_if_small
from lendkit.operators.lineage import materialize
from lendkit.schema import DATE, DIMENSIONS, FACT, STAR_TABLES, STATUS, Table

# Fact measures that reports sum. All are non-nullable, so a mean is the sum over the loan count.
MONEY_COLUMNS = (
    "loan_amnt",
    "annual_inc_capped",
    "out_prncp",
    "total_pymnt",
    "total_rec_prncp",
    "total_rec_int",
    "recoveries",
    "collection_recovery_fee",
)
RATE_COLUMNS = ("int_rate", "dti", "loan_to_income_pct", "repayment_progress_pct")
AMOUNT_COLUMNS = (*MONEY_COLUMNS, *RATE_COLUMNS)

# Aliases for the date dimension's columns when joined to loans as the issue date.
ISSUE_COLUMN_ALIASES = {
    "full_date": "issue_date",
    "year": "issue_year",
    "quarter_label": "issue_quarter",
    "month_name": "issue_month",
}

# Columns of the denormalized loan detail table, in the order dashboards import them.
DETAIL_COLUMNS = """
    loan_id issue_date issue_year issue_quarter issue_month grade sub_grade grade_num purpose
    home_ownership loan_status is_risk risk_label term_months term_label loan_amnt int_rate
    installment emp_length emp_length_num annual_inc annual_inc_capped dti dti_band income_band
    loan_size_band loan_to_income_pct out_prncp total_pymnt total_rec_prncp total_rec_int
    recoveries collection_recovery_fee repayment_progress_pct delinq_2yrs revol_util total_acc
""".split()

_FIELDS_BY_NAME = {
    ISSUE_COLUMN_ALIASES.get(x.name, x.name): x
    for table in STAR_TABLES
    for x in table.fields
}
DETAIL = Table(
    "loan_detail",
    tuple(replace(_FIELDS_BY_NAME[name], name=name) for name in DETAIL_COLUMNS),
)

# Grouping attributes that are computed at query time rather than stored.
DERIVED_ATTRIBUTES = {
    "progress_bucket": PROGRESS_BANDS.label,
    "dti_level": DTI_BANDS.level,
}


def match_flag(dimension: Table) -> str:
    """Return the name of the flag column that is true if a row matches the dimension, else null."""
    return f"in_{dimension.name}"


def matches_all_dimensions(dimensions: Sequence[Table] = DIMENSIONS) -> Column:
    """Check whether a row from :meth:`Star.look_up` matched all the given dimensions."""
    predicates = [f"{match_flag(dimension)} IS NOT NULL" for dimension in dimensions]
    return expr(" AND ".join(["true", *predicates]))


class Book(ABC):
    """A loan book that can be filtered and aggregated: a :class:`Star` or a :class:`Rollup`."""

    _conditions: tuple[Column, ...] = ()

    @abstractmethod
    def totals(
        self, *group_by: Column | str, matching: Sequence[Table] = DIMENSIONS
    ) -> DataFrame:
        """Compute totals per group for the loans that match every dimension in ``matching``.

        The result has the grouping columns, ``loan_count``, each amount's sum under its original
        name and, if ``matching`` includes status, ``at_risk_count``. Spark prunes unused columns.
        """

    @abstractmethod
    def rollup(
        self, grain: Sequence[str], amounts: Sequence[str] = AMOUNT_COLUMNS
    ) -> "Rollup":
        """Return a pre-aggregated book that serves totals at ``grain`` without rescanning loans."""

    def where(self, condition: Column) -> Self:
        """Return a copy of the book filtered by ``condition``."""
        filtered = copy(self)
        filtered._conditions = (*self._conditions, condition)
        return filtered

    def _selected(self, df: DataFrame) -> DataFrame:
        for condition in self._conditions:
            df = df.where(condition)
        return df


class Rollup(Book):
    """Pre-aggregated loans that can be re-aggregated to any coarser grain.

    Each row has attributes, match flags, ``loan_count`` and selected sums as ``<amount>_sum``.
    The suffix prevents a loan-level amount filter from accidentally being applied to a sum.
    """

    def __init__(self, agg_df: DataFrame) -> None:
        self._cells = agg_df
        self._amounts = [
            amount
            for amount in AMOUNT_COLUMNS
            if _sum_column_name(amount) in agg_df.columns
        ]

    @classmethod
    def of_totals(cls, totals: DataFrame) -> "Rollup":
        """Build a rollup from aggregates whose sums still use the original amount column names."""
        return cls(
            totals.withColumnsRenamed(
                {amount: _sum_column_name(amount) for amount in AMOUNT_COLUMNS}
            )
        )

    def totals(
        self, *group_by: Column | str, matching: Sequence[Table] = DIMENSIONS
    ) -> DataFrame:
        sums = [
            sum_of_totals(_sum_column_name(amount), amount) for amount in self._amounts
        ]
        if STATUS in matching:
            sums.append(expr("sum(loan_count * is_risk) AS at_risk_count"))
        df = self._selected(self._cells.where(matches_all_dimensions(matching)))
        return df.groupBy(*group_by).agg(
            expr("ifnull(sum(loan_count), 0) AS loan_count"), *sums
        )

    def rollup(
        self, grain: Sequence[str], amounts: Sequence[str] = AMOUNT_COLUMNS
    ) -> "Rollup":
        missing = sorted(
            {*grain, *map(_sum_column_name, amounts)} - set(self._cells.columns)
        )
        if missing:
            raise ValueError(f"this rollup was built without {', '.join(missing)}")
        return self


class Star(Book):
    """The fact table and its five dimensions, each loaded through ``read_table``."""

    def __init__(self, read_table: Callable[[Table], DataFrame]) -> None:
        self.table = cache(read_table)
        self._attributes = cache(self._read_attributes)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def loans(self, matching: Sequence[Table] = DIMENSIONS) -> DataFrame:
        """Return the loans inner-joined to each dimension in ``matching``."""
        loans = self.fact
        # Join status first, so a risk filter drops most loans before the remaining joins.
        for dimension in sorted(matching, key=lambda dimension: dimension != STATUS):
            loans = loans.join(self._attributes(dimension), dimension.key)
        return self._selected(loans)

    def detail(self) -> DataFrame:
        """Return one denormalized row for each loan that matches all five dimensions."""
        return self.loans().selectExpr(*DETAIL_COLUMNS)

    def look_up(
        self, df: DataFrame, dimensions: Sequence[Table] = DIMENSIONS
    ) -> DataFrame:
        """Left-join each dimension to ``df``, adding its columns and :func:`match_flag`."""
        for dimension in dimensions:
            dim_df = self._attributes(dimension).selectExpr(
                "*", f"true AS {match_flag(dimension)}"
            )
            df = df.join(dim_df, dimension.key, "left")
        return df

    def totals(
        self, *group_by: Column | str, matching: Sequence[Table] = DIMENSIONS
    ) -> DataFrame:
        sums = [_sum_amount(amount, amount) for amount in AMOUNT_COLUMNS]
        if STATUS in matching:
            sums.append(expr("sum(is_risk) AS at_risk_count"))
        loans = _with_derived_attributes(self.loans(matching), group_by)
        return loans.groupBy(*group_by).agg(expr("count(*) AS loan_count"), *sums)

    def rollup(
        self, grain: Sequence[str], amounts: Sequence[str] = AMOUNT_COLUMNS
    ) -> Rollup:
        group_by = sorted({*map(match_flag, DIMENSIONS), "is_risk", *grain})
        loans = _with_derived_attributes(
            self._selected(self.look_up(self.fact)), group_by
        )
        sums = [_sum_amount(amount, _sum_column_name(amount)) for amount in amounts]
        agg_df = loans.groupBy(*group_by).agg(expr("count(*) AS loan_count"), *sums)
        return Rollup(materialize(agg_df))

    def _read_attributes(self, dimension: Table) -> DataFrame:
        dim_df = broadcast_if_small(self.table(dimension))
        return (
            dim_df.withColumnsRenamed(ISSUE_COLUMN_ALIASES)
            if dimension == DATE
            else dim_df
        )


def _sum_amount(amount: str, alias: str) -> Column:
    return (
        rate_sum(amount, alias) if amount in RATE_COLUMNS else exact_sum(amount, alias)
    )


def _sum_column_name(amount: str) -> str:
    return f"{amount}_sum"


def _with_derived_attributes(
    loans: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    for name in columns:
        if isinstance(name, str) and name in DERIVED_ATTRIBUTES:
            loans = loans.withColumn(name, DERIVED_ATTRIBUTES[name]())
    return loans
