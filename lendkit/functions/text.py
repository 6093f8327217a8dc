"""String helpers for comparing, parsing and cleaning labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

EN_DASH = "–"

# Mojibake from decoding a UTF-8 en dash as Windows-1252: U+00E2 U+20AC, followed by either
# a straight quote (U+0022) or the original curly quote (U+201C).
GARBLED_DASHES = ('â€"', "â€“")


def folded(label: Column | str) -> Column:
    """Trim and lowercase a label for comparison."""
    return lower(trim(label))


def matches_argument(column: str, argument: str | None) -> Column:
    """Match the column against a user-supplied argument, ignoring case. Blank matches all rows."""
    filter_value = (argument or "").strip(" ")
    return lower(column) == lower(lit(filter_value)) if filter_value else lit(True)


def first_number(label: Column | str) -> Column:
    """Extract the first sequence of ASCII digits as a tinyint; null if absent or above 127."""
    return regexp_extract(label, "[0-9]+", 0).try_cast("tinyint")


def replace_substrings(
    label: Column, substrings: tuple[str, ...], replacement: str
) -> Column:
    """Replace every occurrence of each substring in the label."""
    for substring in substrings:
        label = replace(label, lit(substring), lit(replacement))
    return label


def normalize_by_prefix(label: Column, prefix_map: Mapping[str, str]) -> Column:
    """Return the canonical value for the first matching prefix, falling back to the label."""
    matches = [
        when(label.startswith(prefix), value) for prefix, value in prefix_map.items()
    ]
    return coalesce(*matches, label)


def strip_non_alphanumeric(label: Column) -> Column:
    """Keep only ASCII letters and digits, so a mis-encoded dash cannot affect the result."""
    return regexp_replace(label, "[^A-Za-z0-9]+", "")
