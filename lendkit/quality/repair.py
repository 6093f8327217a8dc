"""Repairs for stored labels and flags.

Each repair publishes a corrected copy of one table to ``target`` without modifying its input. The
source and target may be the same warehouse. A corrected fact table preserves its bucketing and loan
versions, and has an additional ``changed`` column that flags the updated loans.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from lendkit.functions.bands import BAND_COLUMNS, DTI_BANDS, INCOME_BANDS
from lendkit.functions.conditions import any_of
from lendkit.functions.decimals import zero_if_null
from lendkit.functions.loans import risk_columns
from lendkit.functions.text import (
    EN_DASH,
    GARBLED_DASHES,
    folded,
    replace_substrings,
    normalize_by_prefix,
)
from lendkit.operators.joins import broadcast_if_small
from lendkit.operators.stacking import union_by_name
from lendkit.quality.star_checks import label_counts
from lendkit.reports.figures import at_risk_pct, count_where, percent_of, sum_where
from lendkit.schema import FACT, GRADE, STATUS, VERSIONED_FACT
from lendkit.sources.warehouse import Snapshot, Warehouse
from lendkit.star import Star, matches_all_dimensions

# Maps DTI labels with a mis-encoded dash (ending in a straight quote) to their hyphenated forms.
GARBLED_DTI_LABELS = {
    label.replace(EN_DASH, GARBLED_DASHES[0]): label.replace(EN_DASH, "-")
    for label in DTI_BANDS.labels
    if EN_DASH in label
}


def repair_band_labels(
    source: Warehouse, target: Warehouse, dash: str = "-"
) -> DataFrame:
    """Replace mis-encoded ``dti_band`` dashes with ``dash`` and normalize ``income_band`` to match.

    Loan counts per label before and after the repair are published as ``label_counts``. If the
    total loan count has changed, nothing is published.
    """
    ranges = [label.split(EN_DASH) for label in INCOME_BANDS.labels if EN_DASH in label]
    labels_by_prefix = {low: f"{low}{dash}{high}" for low, high in ranges}
    changes = {
        "dti_band": replace_substrings(col("dti_band"), GARBLED_DASHES, dash),
        "income_band": normalize_by_prefix(col("income_band"), labels_by_prefix),
    }
    fact = source.read(VERSIONED_FACT)
    with target.publish("repair_band_labels") as snapshot:
        repaired = _write_updated(fact, changes, source, snapshot)
        counts = union_by_name(
            label_counts(df, list(changes)).withColumn("stage", lit(stage))
            for stage, df in {"before": fact, "after": repaired}.items()
        )
        _check_loan_count_unchanged(snapshot.write("label_counts", counts))
    return repaired


def remap_labels_in_detail(
    source: Warehouse,
    target: Warehouse,
    column: str = "dti_band",
    mapping: Mapping[str, str] = GARBLED_DTI_LABELS,
) -> DataFrame:
    """Remap labels by exact match, only for loans that join to all five dimensions."""
    label = col(column)
    replacements = [
        when(matches_all_dimensions() & (label == old), new)
        for old, new in mapping.items()
    ]
    changes = {column: coalesce(*replacements, label)}
    loans = source.star().look_up(source.read(VERSIONED_FACT))
    with target.publish("remap_labels") as snapshot:
        return _write_updated(loans, changes, source, snapshot)


def update_first_match(
    source: Warehouse,
    target: Warehouse,
    condition: Column,
    values: Mapping[str, object],
) -> DataFrame:
    """Apply ``values`` to a single loan matching ``condition``, to test a bulk update.

    The match with the lowest ``loan_id`` is updated, so a retry selects the same loan.
    """
    fact = source.read(VERSIONED_FACT)
    is_target = col("loan_id") == fact.where(condition).agg(F.min("loan_id")).first()[0]
    changes = {
        name: when(is_target, lit(value).cast(FACT.field(name).type)).otherwise(
            col(name)
        )
        for name, value in values.items()
    }
    with target.publish("update_first_match") as snapshot:
        return _write_updated(fact, changes, source, snapshot)


def reclassify_status(
    star: Star, target: Warehouse, status: str, at_risk: bool
) -> DataFrame:
    """Update a status's risk flag and label for all reports, without rewriting the fact table."""
    is_target = folded("loan_status") == folded(lit(status))
    changes = {
        name: when(is_target, value).otherwise(col(name))
        for name, value in risk_columns(lit(at_risk)).items()
    }
    return target.replace(STATUS.name, star.table(STATUS).withColumns(changes))


def reclassification_effect(star: Star, new_statuses: DataFrame) -> DataFrame:
    """Compare at-risk loans per grade under the current and new status dimensions."""
    new_flags = broadcast_if_small(new_statuses).selectExpr(
        "status_key", "is_risk AS new_flag"
    )
    reclassified_amount = sum_where(col("new_flag") != col("is_risk"), "loan_amnt")
    return (
        star.totals(
            "grade", "grade_num", "status_key", "is_risk", matching=(GRADE, STATUS)
        )
        .join(new_flags, "status_key")
        .groupBy("grade", "grade_num")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            F.sum("at_risk_count").alias("at_risk_before"),
            F.sum(col("loan_count") * col("new_flag")).alias("at_risk_after"),
            zero_if_null(reclassified_amount).alias("moved_loan_amnt"),
        )
        .select(
            "grade",
            "grade_num",
            "loan_count",
            "at_risk_before",
            "at_risk_after",
            percent_of("at_risk_before", "loan_count").alias("at_risk_pct_before"),
            percent_of("at_risk_after", "loan_count").alias("at_risk_pct_after"),
            "moved_loan_amnt",
        )
    )


def repaired_band_risk(star: Star) -> DataFrame:
    """Return risk metrics per band with mis-encoded dashes and hyphens normalized to en dashes.

    Normalization runs after aggregation, so it is evaluated per label rather than per loan.
    """
    stored_label = col("stored")
    return (
        star.totals(*BAND_COLUMNS, matching=(STATUS,))
        .unpivot(
            ["loan_count", "at_risk_count"], list(BAND_COLUMNS), "column_name", "stored"
        )
        .withColumn(
            "label", replace_substrings(stored_label, (*GARBLED_DASHES, "-"), EN_DASH)
        )
        .groupBy("column_name", "label")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            F.sum("at_risk_count").alias("at_risk_count"),
            zeroifnull(count_where(col("label") != stored_label)).alias(
                "repaired_count"
            ),
        )
        .select(
            "column_name",
            "label",
            "loan_count",
            "at_risk_count",
            at_risk_pct(),
            "repaired_count",
        )
    )


def _write_updated(
    loans: DataFrame,
    changes: Mapping[str, Column],
    source: Warehouse,
    snapshot: Snapshot,
) -> DataFrame:
    is_changed = any_of(~value.eqNullSafe(col(name)) for name, value in changes.items())
    updated = loans.withColumns({**changes, "changed": is_changed})
    df = updated.selectExpr(*VERSIONED_FACT.columns, "changed")
    buckets = source.loan_buckets()
    return snapshot.write(FACT.name, buckets.spread(df) if buckets else df, buckets)


def _check_loan_count_unchanged(counts: DataFrame) -> None:
    dti_counts = counts.where(col("column_name") == "dti_band")
    stage_totals = [count_where(col("stage") == stage) for stage in ("before", "after")]
    before, after = dti_counts.agg(*stage_totals).first()
    if before != after:
        raise RuntimeError(f"the repair read {before} loans but wrote {after}")
