"""Band definitions for binning numeric columns into labelled ranges."""

from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when


@dataclass(frozen=True)
class Bands:
    """Bins the ``source`` column into labelled ranges with inclusive lower bounds."""

    name: str
    source: str
    cuts: tuple[int | Decimal, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError(f"{self.name} needs exactly one more label than cuts")
        if any(lower >= upper for lower, upper in pairwise(self.cuts)):
            raise ValueError(f"the cuts of {self.name} must rise")

    def label(self) -> Column:
        """Return the source value's band label, or null if the value is null."""
        return self._pick(self.labels)

    def level(self) -> Column:
        """Return the 1-based index of the source value's band."""
        return self._pick(tuple(range(1, len(self.labels) + 1)))

    def rank(self, label: Column, unknown: int) -> Column:
        """Return the 1-based index of a stored label, or ``unknown`` if it is not recognized."""
        position = array_position(lit(list(self.labels)), label).cast("int")
        return when(position > 0, position).otherwise(unknown)

    def _pick(self, band_values: tuple) -> Column:
        value = col(self.source)
        case_expr = when(value.isNull(), None)
        for upper_bound, band_value in zip(self.cuts, band_values):
            case_expr = case_expr.when(value < upper_bound, band_value)
        return case_expr.otherwise(band_values[-1])


# Band labels as stored in the fact table and shown in reports. Ranges use an en dash (U+2013).
DTI_BANDS = Bands(
    "dti_band",
    "dti",
    (10, 20, 30),
    ("Low (0–10)", "Medium (10–20)", "High (20–30)", "Very High (30+)"),
)
INCOME_BANDS = Bands(
    "income_band",
    "annual_inc",
    (30_000, 50_000, 75_000, 100_000),
    ("Under 30K", "30–50K", "50–75K", "75–100K", "Over 100K"),
)
SIZE_BANDS = Bands(
    "loan_size_band",
    "loan_amnt",
    (5_000, 10_000, 20_000),
    ("Small (<5K)", "Medium (5–10K)", "Large (10–20K)", "Very Large (20K+)"),
)
PROGRESS_BANDS = Bands(
    "progress_bucket",
    "repayment_progress_pct",
    (20, 40, 60, 80),
    ("0–20%", "20–40%", "40–60%", "60–80%", "80–100%"),
)

STORED_BANDS = (DTI_BANDS, INCOME_BANDS, SIZE_BANDS)
BAND_COLUMNS = tuple(bands.name for bands in STORED_BANDS)
