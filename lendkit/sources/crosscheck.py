"""CSV parsing and validation rules as DuckDB SQL fragments, shared by the other cross-checks."""

from lendkit.schema import FACT, Field, Table

_FIELD_PATTERN = r'("([^"]|"")*"|[^,"\r\n]*)'
_DATE_PATTERN = "[0-9]{4}(-[0-9]{2}){2}"


def texts(table: Table) -> str:
    """Build SQL that parses data lines into ``t_<column>`` strings and a ``malformed`` flag."""
    source_sql = (
        "fact_csv_lines"
        if table == FACT
        else f"(FROM dim_csv_lines WHERE file_name = '{table.name}.csv')"
    )
    columns = ", ".join(
        f"if(malformed, NULL, cells[list_position(header, '{name}')]) AS t_{name}"
        for name in table.columns
    )
    return f"""(
        WITH split AS (
            SELECT file_name, line_no, CASE
                WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
                    if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
                    FOR cell IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] END AS fields
            FROM {source_sql} WHERE line_text <> ''
        ), bound AS (
            SELECT file_name, line_no, header,
                NOT coalesce(len(fields) = len(header), false) AS malformed,
                [if(cell IN ('', 'NA', 'N/A', 'NaN', 'NULL'), NULL, cell) FOR cell IN fields]
                    AS cells
            FROM split
            LEFT JOIN (SELECT file_name, fields AS header FROM split WHERE line_no = 1)
                USING (file_name)
            WHERE line_no <> 1
        )
        SELECT file_name, line_no, malformed, {columns} FROM bound)"""


def is_number_sql(field: Field) -> str:
    fraction_digit = "[0-9]" if field.type.startswith("decimal") else "0"
    pattern = rf" *[+-]?([0-9]+(\.{fraction_digit}*)?|\.{fraction_digit}+) *"
    return f"regexp_full_match(t_{field.name}, '{pattern}')"


def value(field: Field) -> str:
    raw_col = f"t_{field.name}"
    if field.type == "string":
        return raw_col
    if field.type == "date":
        return f"if({raw_col} SIMILAR TO '{_DATE_PATTERN}', TRY_CAST({raw_col} AS DATE), NULL)"
    decimal_type = field.type if field.type.startswith("decimal") else "DECIMAL(38,0)"
    return f"if({is_number_sql(field)}, TRY_CAST(TRY_CAST({raw_col} AS {decimal_type}) AS {field.type}), NULL)"


def typed_rows_sql(table: Table) -> str:
    """Extend the :func:`texts` query with typed columns and a ``valid`` flag for loadable rows."""
    rules = ["NOT malformed"]
    for field in table.fields:
        length_check = (
            f"length({field.name}) <= {field.length}" if field.length else "true"
        )
        null_check = "false" if field.required else f"t_{field.name} IS NULL"
        rules.append(f"if({field.name} IS NULL, {null_check}, {length_check})")
    typed_cols = ", ".join(
        f'{value(field)} AS "{field.name}"' for field in table.fields
    )
    is_valid = " AND ".join(rules)
    return f"(SELECT *, {is_valid} AS valid FROM (SELECT *, {typed_cols} FROM {texts(table)}))"


def loaded(table: Table) -> str:
    """Build SQL for the valid, deduplicated rows that a full refresh loads."""
    query = f"(FROM {typed_rows_sql(table)} WHERE valid)"
    for unique_key in [table.key, *([f"lower({table.label})"] if table.label else [])]:
        row_number = (
            f"row_number() OVER (PARTITION BY {unique_key} ORDER BY file_name, line_no)"
        )
        query = f"(FROM {query} QUALIFY {row_number} = 1)"
    return query
