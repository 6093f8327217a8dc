"""Parse CSV lines into typed columns and report field-level validation errors.

Spark's CSV reader maps columns by position, tolerates broken quoting and can't distinguish invalid
values from missing ones. This parser maps columns by each file's header and validates strictly:

* A line is malformed if it violates RFC 4180, its field count differs from the header's, or its
  file has no header. Empty lines are skipped, and multiline fields are not supported.
* Empty fields and null tokens are null, whether quoted or not. Other text is unchanged.
* Numbers are plain decimals with an optional sign and surrounding spaces, rounded half away from
  zero. Integers must be whole numbers, though 3.0 is accepted. Dates use yyyy-MM-dd.

Input rows have ``file_name``, ``line_no`` and ``line_text``. They are never grouped by file, so
one large file is parsed with the same parallelism as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from lendkit.operators.joins import join_lookup
from lendkit.schema import Field, Table

NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

MISSING = "missing"
WRONG_TYPE = "wrong type"
OUT_OF_RANGE = "out of range"
TOO_LONG = "too long"
MALFORMED = "malformed line"

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_PLAIN_FIELD_PATTERN = r'(?:"[^,"\r\n]*+"|[^,"\r\n]*+)'
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"
_INTEGER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?0*|\.0+) *\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the data lines, adding a ``malformed`` flag and one typed column per field.

    A value is null if the line is malformed, the header lacks the column, or the text is invalid
    for the type. The result also has helper columns used by other functions in this module.
    """
    headers_df = (
        lines.where("line_no = 1 AND line_text != ''")
        .hint("rebalance")
        .select("file_name", _split_line().alias("header"))
        .selectExpr(
            "file_name",
            "array_size(header) AS field_count",
            *[
                f"int(array_position(header, '{f.name}')) - 1 AS {f.name}_index"
                for f in fields
            ],
        )
    )
    data_df = lines.where("line_no != 1 AND line_text != ''")
    # Whole-stage codegen would put all casts into one method, too large for the JVM to compile.
    # The lambda in this expression makes Spark generate many small methods instead.
    malformed_sql = "exists(array(cells), line -> line IS NULL) AS malformed"
    return (
        join_lookup(data_df, headers_df, ["file_name"], "left", spread_by="line_no")
        .withColumn("cells", _split_line())
        .withColumn("cells", expr("if(array_size(cells) = field_count, cells, NULL)"))
        .selectExpr("*", malformed_sql, *map(_value_sql, fields))
    )


def field_text(column: str) -> Column:
    """Return the column's unquoted text in a parsed line, even if invalid, or null if missing."""
    return expr(_text_sql(column))


def has_violations(table: Table) -> Column:
    """Check whether a parsed line is well-formed but has invalid fields. Cheap for valid lines."""
    all_valid_sql = " AND ".join(map(_is_valid_sql, table.fields))
    return expr(f"NOT malformed AND ({all_valid_sql}) IS NOT TRUE")


def violations(table: Table) -> Column:
    """List each invalid field's ``column`` and ``fault``, where :func:`has_violations` is true."""
    field_structs = ", ".join(
        f"struct('{field.name}' AS column, {_is_valid_sql(field)} AS sound,"
        f" {_cell_sql(field.name)} AS cell, {_pattern_sql(field)} AS form)"
        for field in table.fields
    )
    reason = f"""CASE
        WHEN bad.cell IS NULL OR bad.cell IN {NULL_TOKENS} THEN '{MISSING}'
        WHEN bad.form IS NULL THEN '{TOO_LONG}'
        WHEN bad.cell RLIKE bad.form THEN '{OUT_OF_RANGE}'
        ELSE '{WRONG_TYPE}' END"""
    invalid = f"filter(array({field_structs}), field -> field.sound IS NOT TRUE)"
    return expr(
        f"transform({invalid}, bad -> struct(bad.column AS column, {reason} AS fault))"
    )


def reject_reason(table: Table) -> Column:
    """Return a parsed line's rejection reason, listing each invalid column, or null if valid."""
    errors = transform(violations(table), lambda v: concat_ws(": ", v.column, v.fault))
    message = array_join(errors, "; ")
    return when(col("malformed"), MALFORMED).when(has_violations(table), message)


def parse_typed_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Parse all data lines to the table's schema. ``bad_values`` counts nulled invalid values."""
    cast_errors = F.filter(
        violations(table), lambda v: v.fault.isin(WRONG_TYPE, OUT_OF_RANGE)
    )
    error_count = when(has_violations(table), array_size(cast_errors)).otherwise(0)
    return parse_lines(lines, table.fields).select(
        "file_name",
        "line_no",
        "malformed",
        error_count.alias("bad_values"),
        *table.columns,
    )


def _split_line() -> Column:
    """Split the line into unquoted fields, or return null if it violates RFC 4180."""
    line = col("line_text")

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    def all_fields_match(pattern: str) -> Column:
        return line.rlike(rf"\A{pattern}(?:,{pattern})*+\z")

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    has_special_chars = line.contains('"') | line.contains("\r") | line.contains("\n")
    # Regex extraction is only needed when a field contains an embedded comma or quote.
    return (
        when(~has_special_chars, split(line, ","))
        .when(
            all_fields_match(_PLAIN_FIELD_PATTERN), split(replace(line, lit('"')), ",")
        )
        .when(all_fields_match(_FIELD_PATTERN), transform(raw_fields, unquote_field))
    )


def _cell_sql(column: str) -> str:
    return f"get(cells, {column}_index)"


def _text_sql(column: str) -> str:
    cell = _cell_sql(column)
    return f"if({cell} IN {NULL_TOKENS}, NULL, {cell})"


def _pattern_sql(field: Field) -> str:
    """Return the field's validation regex as a SQL literal, or SQL NULL for string fields."""
    if field.type == "string":
        return "string(NULL)"
    numeric_pattern = (
        _INTEGER_PATTERN if field.type.endswith("int") else _DECIMAL_PATTERN
    )
    pattern = _DATE_PATTERN if field.type == "date" else numeric_pattern
    return f"r'{pattern}'"


def _value_sql(field: Field) -> str:
    if field.type == "string":
        return f"{_text_sql(field.name)} AS {field.name}"
    cell = _cell_sql(field.name)
    matches_pattern = f"{cell} RLIKE {_pattern_sql(field)}"
    if field.type.endswith("int"):
        cell = f"try_cast({cell} AS decimal(19,0))"
    return (
        f"if({matches_pattern}, try_cast({cell} AS {field.type}), NULL) AS {field.name}"
    )


def _is_valid_sql(field: Field) -> str:
    name = field.name
    predicate = (
        f"length({name}) <= {field.length}" if field.length else f"{name} IS NOT NULL"
    )
    return (
        predicate if field.required else f"({predicate} OR {_text_sql(name)} IS NULL)"
    )
