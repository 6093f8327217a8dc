"""Helpers for combining boolean conditions and validating rows against table constraints."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from lendkit.schema import Table


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def first_violated_constraint(table: Table) -> Column:
    """Return a message for the first not-null or length constraint a row violates, or null."""
    cases = []
    for field in table.fields:
        name = field.name
        if field.required:
            cases.append(f"WHEN {name} IS NULL THEN '{name}: missing'")
        if field.length:
            cases.append(
                f"WHEN length({name}) > {field.length} THEN '{name}: too long'"
            )
    return expr(f"CASE {' '.join(cases)} END")
