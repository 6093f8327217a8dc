"""Aggregate terms used as inputs to measures.

A chart cell's filter context consists of its axis values and the page's slicers. Most aggregates
use that context unchanged. Others, such as the denominator of a share, deliberately drop filters.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """Defines which of a cell's slicer and axis filters apply to an aggregate.

    ``ignores`` names a column whose slicer and axis filters are both removed, while ``spans``
    removes just the axis filter. If ``only`` is set, filters on all other columns are removed.
    """

    name: str
    ignores: str | None = None
    spans: str | None = None
    only: tuple[str, ...] | None = None

    def obeys_slicer(self, column: str) -> bool:
        return column != self.ignores and (self.only is None or column in self.only)

    def obeys_axis(self, column: str) -> bool:
        return column != self.spans and self.obeys_slicer(column)


CELL = Scope("in_cell")
ANY_RISK = Scope("any_risk", ignores="is_risk")
ANY_OWNERSHIP = Scope("any_ownership", ignores="home_ownership")
ANY_GRADE = Scope("any_grade", ignores="grade")
ANY_QUARTER = Scope("any_quarter", ignores="issue_quarter")
SELECTED_STATUSES = Scope("selected_statuses", spans="loan_status")
WHOLE_QUARTER = Scope("whole_quarter", only=("issue_quarter",))
WHOLE_BOOK = Scope("whole_book", only=())


@dataclass(frozen=True)
class Total:
    """The sum of an amount column or ``loan_count``; null if no loans match.

    ``instead`` lists filter values that override the selection on the ``scope.ignores`` column.
    """

    amount: str
    scope: Scope = CELL
    instead: tuple = ()

    @property
    def attribute(self) -> str | None:
        return self.scope.ignores if self.instead else None


@dataclass(frozen=True)
class SelectedValue:
    """The attribute's value if it is the same for all loans in the cell, otherwise null."""

    attribute: str
    scope = CELL


@dataclass(frozen=True)
class Median:
    """The exact median of an amount column over the cell's loans."""

    amount: str
    scope = CELL
    attribute = None


@dataclass(frozen=True)
class PriorQuarter:
    """The cell's total for the portfolio's last issue quarter before the cell's latest quarter."""

    amount: str
    scope = ANY_QUARTER
    attribute = "issue_quarter"


Term = Total | SelectedValue | Median | PriorQuarter
