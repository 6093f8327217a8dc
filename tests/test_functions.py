from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from lendkit.functions.bands import DTI_BANDS
from lendkit.functions.decimals import exact_sum, percentage, quotient, rate_sum
from lendkit.functions.loans import STORED_RATIOS, term_and_tenure
from lendkit.operators.stacking import create_literal_df
from tests.comparing import rows_of


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_quotient_equals_exact_division_rounded_half_away_from_zero(spark, places):
    rng = Random(places)
    pairs = [
        (rng.randint(-5000, 5000), rng.choice([-800, 3, 16, 200])) for _ in range(500)
    ]
    just_below_midpoint = (5 * 10 ** (20 - places) - 1, 10**21)
    pairs = [
        (Decimal(a) / 100, Decimal(b) / 100) for a, b in [*pairs, just_below_midpoint]
    ]
    df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in pairs], "a decimal(22,2), b decimal(22,2)"
    )
    with localcontext(prec=60):
        expected = [
            ((a / b).quantize(Decimal(10) ** -places, ROUND_HALF_UP),) for a, b in pairs
        ]
    assert rows_of(df.select(quotient(col("a"), col("b"), places))) == expected


def test_percentage_avoids_float_rounding_error_and_is_null_for_zero_denominator(spark):
    midpoint = percentage(lit(23), lit(160))
    division_by_zero = percentage(lit(1), lit(0))
    result_df = spark.range(1).select(midpoint, division_by_zero)
    assert tuple(result_df.first()) == (Decimal("14.38"), None)


@pytest.mark.parametrize(
    ("add_up", "digits"), [(exact_sum, 12), (exact_sum, 5), (rate_sum, 6)]
)
def test_sum_preserves_decimal_precision(spark, add_up, digits):
    rng, max_cents = Random(1), 10**digits - 1
    values = [Decimal(rng.randint(-max_cents, max_cents)) / 100 for _ in range(2000)]
    df = create_literal_df(
        spark, [{"x": x} for x in [*values, None]], f"x decimal({digits},2)"
    )
    assert df.agg(add_up("x")).first().x == sum(values)


def test_exact_sum_does_not_overflow_when_total_cents_exceed_64_bits(spark):
    max_amount = Decimal("9999999999.99")
    n_rows = 20_000_000
    df = spark.range(n_rows).select(lit(max_amount).alias("x"))
    assert df.agg(exact_sum("x")).first().x == max_amount * n_rows


def test_boundary_value_is_assigned_to_upper_band(make_export):
    export_df = make_export(*({"dti": dti} for dti in (-1, "9.99", 10, 30, None)))
    custom_bands = replace(DTI_BANDS, cuts=(Decimal("9.99"),), labels=("under", "over"))
    assert rows_of(
        export_df.select(DTI_BANDS.label(), DTI_BANDS.level(), custom_bands.label())
    ) == [
        ("Low (0–10)", 1, "under"),
        ("Low (0–10)", 1, "over"),
        ("Medium (10–20)", 2, "over"),
        ("Very High (30+)", 4, "over"),
        (None, None, None),
    ]


@pytest.mark.parametrize("cuts", [(10, 20), (10, 30, 20), (10, 10, 20)])
def test_bands_reject_invalid_boundaries(cuts):
    with pytest.raises(ValueError):
        replace(DTI_BANDS, cuts=cuts)


def test_term_and_tenure_are_parsed_from_first_number_in_label(make_export):
    expected = {
        " 60 mo": (60, 60),
        "10+ years": (10, 10),
        " < 1 year": (1, 0),
        "-007 or 8": (7, 7),
        "since 2009": (None, None),
        "9" * 40: (None, None),
        "n/a": (None, None),
        None: (None, None),
    }
    export_df = make_export(
        *({"term_label": label, "emp_length": label} for label in expected)
    )
    parsed_df = export_df.withColumns(term_and_tenure())
    assert rows_of(parsed_df, "term_months", "emp_length_num") == list(
        expected.values()
    )


def test_stored_ratio_is_clamped_and_requires_positive_denominator(make_export):
    cases = [
        (1, 800),
        (-1, 800),
        (500, 1),
        (-500, 1),
        (5, 0),
        (5, -1),
        (None, 1),
        (5, None),
    ]
    export_df = make_export(
        *({"total_rec_prncp": repaid, "loan_amnt": amount} for repaid, amount in cases)
    )
    ratios = [value for (value,) in rows_of(export_df.select(STORED_RATIOS[1].value()))]
    assert ratios == [
        *map(Decimal, ["0.13", "-0.13", "9999.99", "-9999.99"]),
        *[None] * 4,
    ]
