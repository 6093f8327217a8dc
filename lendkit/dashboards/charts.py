"""Evaluate measures for each cell of a chart.

A single scan pre-aggregates the loans by chart axes and slicer match flags. Every aggregate except
the median is then derived from this small intermediate result, for all selections.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lead, lit, struct, when

from lendkit.dashboards.measures import LOANS, MEASURES
from lendkit.dashboards.slicers import Selections, Slicers, passes
from lendkit.dashboards.terms import (
    CELL,
    Median,
    SelectedValue,
    PriorQuarter,
    Term,
    Total,
)
from lendkit.functions.conditions import any_of
from lendkit.functions.decimals import TOTAL_TYPE
from lendkit.operators.joins import join_lookup, join_null_safe
from lendkit.operators.lineage import materialize
from lendkit.operators.quantiles import exact_median
from lendkit.operators.stacking import with_null_row
from lendkit.star import Book, Star


def evaluate(
    book: Book,
    measure_names: Iterable[str],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Evaluate measures with the slicers applied, returning one row per non-empty ``by`` group.

    Any loan detail column can be used as an axis or slicer. Without axes, the result always has
    exactly one row, even if no loans match the slicers.
    """
    return evaluate_selections(book, measure_names, by, {"": slicers or {}}).drop(
        "selection"
    )


def evaluate_selections(
    book: Book, measure_names: Iterable[str], by: Sequence[str], selections: Selections
) -> DataFrame:
    """Like :func:`evaluate`, for multiple selections identified by a ``selection`` column."""
    measure_names = list(measure_names)
    unknown_names = [name for name in measure_names if name not in MEASURES]
    if unknown_names:
        raise ValueError(f"unknown measures: {', '.join(unknown_names)}")
    if not selections:
        raise ValueError("at least one selection is needed")

    chart = _Chart(
        book,
        [term for name in measure_names for term in MEASURES[name].terms],
        by,
        selections,
    )
    return chart.aggregates().select(
        "selection",
        *[col(alias).alias(column) for column, alias in chart.axes.items()],
        *[chart.measure(name) for name in measure_names],
    )


class _Chart:
    """Compute one chart's aggregates. Axes and terms are aliased to avoid column name clashes."""

    def __init__(
        self,
        book: Book,
        terms: Sequence[Term],
        by: Sequence[str],
        selections: Selections,
    ) -> None:
        self.book = book
        self.selections = selections
        self.axes = {column: f"axis_{i}" for i, column in enumerate(by)}
        self.terms = {
            term: f"term_{i}" for i, term in enumerate(dict.fromkeys([LOANS, *terms]))
        }
        self.keys = ("selection", *self.axes.values())

    def measure(self, name: str) -> Column:
        measure = MEASURES[name]
        return measure.formula(
            *[col(self.terms[term]) for term in measure.terms]
        ).alias(name)

    def aggregates(self) -> DataFrame:
        """Return one row per selection and cell, with a column for each term."""
        aggs_by_keys = defaultdict(list)
        for term in self._terms_of(Total, SelectedValue):
            aggs_by_keys[self._keys_of(term)].append(self._aggregate(term))
        prior_quarter_terms = self._terms_of(PriorQuarter)
        if prior_quarter_terms:
            latest_quarter = F.max(when(col(CELL.name), col("issue_quarter")))
            aggs_by_keys[self.keys].append(latest_quarter.alias("latest_quarter"))

        sums_df, has_multiple_partitions = self._sums(), False
        if prior_quarter_terms or len(aggs_by_keys) > 1:
            sums_df = materialize(sums_df)
            has_multiple_partitions = sums_df.rdd.getNumPartitions() > 1
        df = sums_df.groupBy(*self.keys).agg(*aggs_by_keys.pop(self.keys))
        if self.axes:
            df = df.where(col(self.terms[LOANS]).isNotNull())

        lookups = [
            (keys, sums_df.groupBy(*keys).agg(*aggs))
            for keys, aggs in aggs_by_keys.items()
        ]
        lookups += [self._prior_quarter(term, sums_df) for term in prior_quarter_terms]
        lookups += [(self.keys, self._median(term)) for term in self._terms_of(Median)]
        for keys, lookup_df in lookups:
            if has_multiple_partitions and keys != self.keys:
                # A coarser total matches many cells, so a high-cardinality axis skews the join.
                df = join_lookup(
                    df, lookup_df, keys, "left", spread_by=struct(*self.keys)
                )
            else:
                df = join_null_safe(df, lookup_df, keys, "left")
        return df

    def _sums(self) -> DataFrame:
        """Return loan totals replicated per selection, with a membership flag for each scope."""
        scopes = list(dict.fromkeys(term.scope for term in self.terms))
        attributes = sorted({term.attribute for term in self.terms} - {None})
        flags, selection_structs = {}, []
        for i, (selection, slicers) in enumerate(self.selections.items()):
            flags |= {f"{scope.name}_{i}": passes(slicers, scope) for scope in scopes}
            scope_cols = [
                col(f"{scope.name}_{i}").alias(scope.name) for scope in scopes
            ]
            selection_structs.append(
                struct(lit(selection).alias("selection"), *scope_cols)
            )

        # Determining the prior quarter requires all loans, including those outside every scope.
        predicate = (
            lit(True) if self._terms_of(PriorQuarter) else any_of(flags.values())
        )
        sums_df = self.book.where(predicate).totals(
            *self._axis_columns(),
            *attributes,
            *[flag.alias(name) for name, flag in flags.items()],
        )
        if not self.axes:
            sums_df = with_null_row(sums_df)
        return sums_df.select("*", inline(array(*selection_structs))).select(
            *self.keys,
            *attributes,
            *[scope.name for scope in scopes],
            *sorted({term.amount for term in self._terms_of(Total, PriorQuarter)}),
        )

    def _aggregate(self, term: Term) -> Column:
        in_scope = col(term.scope.name)
        if isinstance(term, SelectedValue):
            value = when(in_scope, col(term.attribute))
            return when(F.min(value) == F.max(value), F.min(value)).alias(
                self.terms[term]
            )
        if isinstance(term, Total) and term.instead:
            in_scope &= col(term.attribute).isin(*term.instead)
        total = F.sum(when(in_scope, col(term.amount)))
        data_type = "bigint" if term.amount == "loan_count" else TOTAL_TYPE
        return total.cast(data_type).alias(self.terms[term])

    def _prior_quarter(
        self, term: PriorQuarter, sums_df: DataFrame
    ) -> tuple[tuple, DataFrame]:
        """Return the join keys and quarterly totals shifted to the portfolio's next quarter."""
        quarter_window = Window.partitionBy("selection").orderBy("issue_quarter")
        next_quarter_df = (
            sums_df.select("selection", "issue_quarter")
            .distinct()
            .withColumn("latest_quarter", lead("issue_quarter").over(quarter_window))
            .where(col("latest_quarter").isNotNull())
        )
        join_keys = (*self._keys_of(term), "latest_quarter")
        shifted_df = sums_df.join(next_quarter_df, ["selection", "issue_quarter"])
        return join_keys, shifted_df.groupBy(*join_keys).agg(self._aggregate(term))

    def _median(self, term: Median) -> DataFrame:
        if not isinstance(self.book, Star):
            raise ValueError(
                "a median needs the loans of a star; a rollup has only their sums"
            )
        selection_cols = [
            when(passes(slicers, CELL), name)
            for name, slicers in self.selections.items()
        ]
        values_df = self.book.loans().select(
            explode(array(*selection_cols)).alias("selection"),
            *self._axis_columns(),
            term.amount,
        )
        matched_df = values_df.where(col("selection").isNotNull())
        return exact_median(matched_df, term.amount, self.keys, self.terms[term])

    def _axis_columns(self) -> list[Column]:
        return [col(column).alias(alias) for column, alias in self.axes.items()]

    def _keys_of(self, term: Term) -> tuple[str, ...]:
        axis_keys = [
            alias
            for column, alias in self.axes.items()
            if term.scope.obeys_axis(column)
        ]
        return ("selection", *axis_keys)

    def _terms_of(self, *term_types: type) -> list:
        return [term for term in self.terms if isinstance(term, term_types)]
