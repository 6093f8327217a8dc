"""Layout metadata for rendering dashboard pages: titles and category sort order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, row_number

from lendkit.dashboards.charts import evaluate_selections
from lendkit.dashboards.measures import TITLE_MEASURES
from lendkit.dashboards.pages import BORROWER_PAGE, REPAYMENT_PAGE, RISK_PAGE
from lendkit.dashboards.slicers import Selections
from lendkit.functions.bands import DTI_BANDS, INCOME_BANDS
from lendkit.operators.stacking import union_by_name
from lendkit.star import Book

PAGES = {"risk": RISK_PAGE, "borrower": BORROWER_PAGE, "repayment": REPAYMENT_PAGE}

# Ordinal axes, sorted by another column or by band order.
_SORT_COLUMNS = {
    "grade": "grade_num",
    "emp_length": "emp_length_num",
    "issue_quarter": "issue_date",
}
_BANDS = {bands.name: bands for bands in (DTI_BANDS, INCOME_BANDS)}


def page_layouts(book: Book, selections: Mapping[str, Selections]) -> DataFrame:
    """Return the ``title`` and each category's ``position`` per ``page`` and ``selection``.

    ``selections`` is keyed by the page names in ``PAGES``. ``visual`` and ``category`` match the
    page's dataset. Positions are 1-based and computed over the unfiltered portfolio, so a chart's
    sort order stays stable when a slicer changes.
    """
    title_measures = {page: f"{page}_title" for page in selections}
    axes = {
        page: [visual.axis for visual in PAGES[page] if visual.axis]
        for page in selections
    }
    grain = set(_SORT_COLUMNS.values())
    for page, page_selections in selections.items():
        grain.update(axes[page], *page_selections.values())
        grain.update(
            term.attribute for term in TITLE_MEASURES[title_measures[page]].terms
        )
    rollup = book.rollup(sorted(grain), [])

    titles_df = union_by_name(
        evaluate_selections(rollup, [measure], (), selections[page]).select(
            lit(page).alias("page"), "selection", col(measure).alias("title")
        )
        for page, measure in title_measures.items()
    )
    positions_df = union_by_name(
        category_order(rollup, axis).withColumn("page", lit(page))
        for page in selections
        for axis in axes[page]
    )
    return titles_df.join(positions_df, "page")


def category_order(book: Book, axis: str) -> DataFrame:
    """Rank an axis's categories by its sort order, falling back to descending loan count.

    Values with no defined sort position, such as an invalid band label, sort last.
    """
    sort_column = _SORT_COLUMNS.get(axis, axis)
    categories_df = (
        book.totals(*dict.fromkeys([axis, sort_column]))
        .groupBy(col(axis).cast("string").alias("category"))
        .agg(
            F.min(sort_column).alias("natural"), F.sum("loan_count").alias("loan_count")
        )
    )
    if bands := _BANDS.get(axis):
        sort_key = bands.rank(col("category"), unknown=len(bands.labels) + 1)
    else:
        sort_key = (
            asc_nulls_last("natural") if axis in _SORT_COLUMNS else desc("loan_count")
        )
    position = row_number().over(Window.orderBy(sort_key, "category")).alias("position")
    return categories_df.select(lit(axis).alias("visual"), "category", position)
