"""Validate and parse query results stored as JSON arrays with one flat object per row."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from marketlens.functions.expressions import sql_literal

# Spark's JSON reader accepts trailing text and turns nested values into strings, so validate the
# structure first. Possessive quantifiers keep matching linear and avoid stack overflows.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_JSON_MEMBER = rf"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?:{_JSON_STRING}|{_JSON_NUMBER}|true|false|null){_JSON_WHITESPACE}"
_JSON_OBJECT = rf"\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?+\}}{_JSON_WHITESPACE}"
_JSON_ARRAY = rf"\[{_JSON_WHITESPACE}(?:{_JSON_OBJECT}(?:,{_JSON_WHITESPACE}{_JSON_OBJECT})*+)?+\]"
_RESULT_PATTERN = f"{_JSON_WHITESPACE}{_JSON_ARRAY}{_JSON_WHITESPACE}"

# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})'

# Numbers within these significant digit and exponent limits map to distinct doubles.
_DOUBLE_DIGITS = 15
_DOUBLE_EXPONENT = 300


def _full_match_sql(text: str, pattern: str) -> str:
    anchored_pattern = sql_literal(rf"\A{pattern}\z")
    return f"{text} RLIKE {anchored_pattern}"


def _if_valid_result_sql(result_json: str, expression: str) -> str:
    return f"CASE WHEN {_full_match_sql(result_json, _RESULT_PATTERN)} THEN {expression} END"


def _bind_variable_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _rows(result_json: str) -> str:
    # Quote numbers before parsing so Spark does not round them to doubles.
    quoted_json = f"""regexp_replace({result_json}, {sql_literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""
    keys = "array_distinct(map_keys(r))"
    last_value = "element_at(filter(map_entries(r), entry -> entry.key = k), -1).value"
    deduplicated_map = f"map_from_arrays({keys}, transform({keys}, k -> {last_value}))"
    parsed = f"from_json({quoted_json}, 'array<map<string, string>>')"
    rows = (
        f"transform({parsed}, r -> if(size({keys}) = size(r), r, {deduplicated_map}))"
    )
    return _if_valid_result_sql(result_json, rows)


def is_valid_result(result_json: str) -> Column:
    """Return whether ``result_json`` is a JSON array of flat objects."""
    return expr(_full_match_sql(result_json, _RESULT_PATTERN))


def result_row_count(result_json: str) -> Column:
    """Return the number of rows in a result, or null if it is invalid."""
    return expr(
        _if_valid_result_sql(result_json, f"bigint(json_array_length({result_json}))")
    )


def result_column_count(result_json: str) -> Column:
    """Return the number of distinct keys in a result, or null if it is invalid."""
    keys = f"flatten(transform({_rows(result_json)}, r -> map_keys(r)))"
    return expr(f"bigint(array_size(array_distinct({keys})))")


def result_rows(result_json: str) -> Column:
    """Parse a result into an array of string maps in source order, or null if it is invalid.

    Numbers keep their original formatting. A duplicate key keeps its first position and last value.
    """
    return expr(_rows(result_json))


def extract_raw_result(record: str, key: str) -> Column:
    """Extract the raw result under ``key`` in a JSON record, or null unless the key occurs once.

    Uses a regex because parsing the record would round the result's numbers to doubles.
    """
    quoted_key = f'"{key}"'
    value = f"regexp_extract({record}, {sql_literal(f'{quoted_key}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}({_JSON_ARRAY})')})"
    is_unique = f"regexp_count({record}, {sql_literal(quoted_key)}) = 1"
    return expr(f"CASE WHEN {is_unique} THEN nullif({value}, '') END")


def number_value(value: str) -> Column:
    """Cast a cell in JSON number syntax, originally quoted or not, to a double; otherwise null."""
    return expr(
        f"CASE WHEN {_full_match_sql(value, _JSON_NUMBER)} THEN double({value}) END"
    )


def parse_comparable_rows(result_json: str) -> Column:
    """Parse like ``result_rows``, normalizing cells to structs that compare by exact value.

    Numbers are stored as ``number * 10 ** abs(scale)`` for sorting and tolerance checks. If a double
    would lose precision, ``text`` holds the exact digits and exponent. So 1, 1.0 and "1" produce
    the same cell. Non-numeric values are stored in ``text`` only.
    """
    cell = f"""
        CASE
            WHEN v IS NULL OR NOT {_full_match_sql("v", _JSON_NUMBER)} THEN {_cell_struct_sql("NULL", "v")}
            WHEN length(v) <= {_DOUBLE_DIGITS} AND NOT (contains(v, 'e') OR contains(v, 'E'))
                THEN {_cell_struct_sql("v")}
            ELSE {_bind_variable_sql("mantissa", "substring_index(lower(v), 'e', 1)", _long_number_cell_sql())}
        END"""
    return expr(
        f"transform({_rows(result_json)}, r -> transform_values(r, (k, v) -> {cell}))"
    )


def _cell_struct_sql(number: str, text: str = "NULL", scale: str = "0") -> str:
    return f"struct(double({scale}) AS scale, double({number}) AS number, string({text}) AS text)"


def _long_number_cell_sql() -> str:
    """Build SQL for the cell of ``v``, normalized from ``mantissa`` to ``0.digits * 10 ** exponent``."""
    stripped_digits = "ltrim('-0', replace(mantissa, '.'))"
    decimal_places = (
        "if(contains(mantissa, '.'), length(mantissa) - instr(mantissa, '.'), 0)"
    )
    explicit_exponent = "if(mantissa = v, 0, try_cast(substr(v, length(mantissa) + 2) AS DECIMAL(30, 0)))"
    number_parts = f"""struct(
        concat(if(startswith(v, '-'), '-0.', '0.'), rtrim('0', {stripped_digits}), 'e') AS stem,
        length(rtrim('0', {stripped_digits})) AS digits,
        {explicit_exponent} + (length({stripped_digits}) - {decimal_places}) AS exponent)"""
    exact_text = "concat(n.stem, string(n.exponent))"
    # For very large numbers, reduce the exponent to 100-299 and store the excess in the scale.
    reduced_exponent = "(100 + (n.exponent - 100) % 200)"
    scale = f"(n.exponent - {reduced_exponent}) * if(startswith(v, '-'), -1, 1)"
    cell = f"""
        CASE
            WHEN n.digits = 0 THEN {_cell_struct_sql("0")}
            WHEN n.exponent IS NULL THEN {_cell_struct_sql("NULL", "v")}
            WHEN n.exponent >= {_DOUBLE_EXPONENT}
                THEN {_cell_struct_sql(f"concat(n.stem, string({reduced_exponent}))", exact_text, scale)}
            WHEN n.digits <= {_DOUBLE_DIGITS} AND n.exponent > -{_DOUBLE_EXPONENT} THEN {_cell_struct_sql("v")}
            ELSE {_cell_struct_sql("v", exact_text)}
        END"""
    return _bind_variable_sql("n", number_parts, cell)
