"""Dashboard slicer selections and their filter conditions.

A slicer is a single value, a list of values (include None to match nulls), or a function that takes
the column and returns a condition. Labels are compared exactly as stored.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

from lendkit.dashboards.terms import Scope
from lendkit.functions.conditions import all_of

# Maps each filtered column to its slicer.
Slicers = Mapping[str, object]

# Maps each selection name to a page's slicer state.
Selections = Mapping[str, Slicers]


def all_except(*values: object) -> Callable[[Column], Column]:
    """Return a null-safe slicer that excludes the given values."""
    return lambda column: ~_is_in(column, values).eqNullSafe(True)


def passes(slicers: Slicers, scope: Scope) -> Column:
    """Build the combined filter condition for the slicers that apply in ``scope``."""
    return all_of(
        _slicer_condition(col(column), slicer)
        for column, slicer in slicers.items()
        if scope.obeys_slicer(column)
    )


def _slicer_condition(column: Column, slicer: object) -> Column:
    if callable(slicer):
        return slicer(column)
    is_collection = isinstance(slicer, (list, tuple, set, frozenset))
    return _is_in(column, tuple(slicer) if is_collection else (slicer,))


def _is_in(column: Column, values: tuple) -> Column:
    condition = column.isin([value for value in values if value is not None])
    return condition | column.isNull() if None in values else condition
