"""Compare each attempt's result with the expected result in increasingly tolerant stages.

- ``strict``: the same rows, keys and values, in the same order.
- ``column_tolerant``: the same multiset of rows after some one-to-one renaming of keys.
- ``approximate``: like ``column_tolerant``, but numbers may differ within a tolerance.

Expected results are parsed and sorted once per question and then joined to the attempts. Array
expressions resolve nearly every attempt inside the JVM, and each step skips attempts that are
already resolved. A small exact search runs in Python only when the column or row mapping is
ambiguous.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, when

from marketlens.evaluation.pairing import can_match_rows
from marketlens.functions.results import parse_comparable_rows
from marketlens.operators.diff import DEFAULT_TOLERANCE, EXACT, Tolerance

STRICT = "strict"
COLUMN_TOLERANT = "column_tolerant"
APPROXIMATE = "approximate"
MATCH_STAGES = (STRICT, COLUMN_TOLERANT, APPROXIMATE)


def compare_results(
    attempts: DataFrame,
    questions: DataFrame,
    up_to: str = APPROXIMATE,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    only_if: str = "true",
) -> DataFrame:
    """Left-join attempts to their questions and add the ``is_known`` and ``match`` columns.

    ``match`` is the first stage, no later than ``up_to``, at which ``agent_result`` equals
    ``expected_result``. It is null if no stage matches or the ``only_if`` predicate is not true.
    """
    if up_to not in MATCH_STAGES:
        raise ValueError(f"unknown stage {up_to!r}; choose from {MATCH_STAGES}")
    shared_columns = (set(attempts.columns) & set(questions.columns)) - {"question_id"}
    joined_df = attempts.drop(*shared_columns).join(
        _prepare_questions(questions), "question_id", "left"
    )
    output_columns = [
        column for column in joined_df.columns if not column.startswith("_expected")
    ]

    joined_df = _match_strictly(joined_df, only_if)
    if up_to != STRICT:
        joined_df = _match_loosely(
            joined_df, tolerance if up_to == APPROXIMATE else EXACT
        )
    return joined_df.selectExpr(*output_columns, "match")


def _prepare_questions(questions: DataFrame) -> DataFrame:
    """Parse each expected result into row-major and column-major arrays, plus sorted copies.

    Non-numeric columns come first. If they uniquely identify every row, or there is at most one
    numeric column, matching rows in sorted order is optimal.
    """
    has_numbers = "exists(c, cell -> cell.number IS NOT NULL)"
    duplicate_labels = (
        "filter(_expected_row_labels, (r, i) -> r = get(_expected_row_labels, i - 1))"
    )
    column_exprs = {
        "_expected_unsorted": _rows_to_columns_sql(
            "_expected", _distinct_keys_sql("_expected")
        ),
        "_expected_labels": f"filter(_expected_unsorted, c -> NOT {has_numbers})",
        "_expected_figures": f"filter(_expected_unsorted, c -> {has_numbers})",
        "_expected_columns": "concat(_expected_labels, _expected_figures)",
        "_expected_row_labels": _sorted_rows_sql("_expected_labels"),
    }
    parsed_df = questions.withColumn(
        "_expected", parse_comparable_rows("expected_result")
    )
    return _add_columns_sequentially(parsed_df, column_exprs).selectExpr(
        "*",
        "true AS is_known",
        "transform(_expected_columns, c -> sort_array(c)) AS _expected_values",
        f"{_sorted_rows_sql('_expected_columns')} AS _expected_rows",
        f"size(_expected_figures) <= 1 OR size({duplicate_labels}) = 0 AS _expected_sorting_decides",
    )


def _match_strictly(joined_df: DataFrame, only_if: str) -> DataFrame:
    is_comparable = f"({only_if}) AND _expected IS NOT NULL"
    needs_parsing = expr(f"{is_comparable} AND agent_result <> expected_result")
    cells_equal = """
        transform(_actual, r -> map_entries(r)) = transform(_expected, r -> map_entries(r))"""
    is_strict_match = (
        f"{is_comparable} AND (agent_result = expected_result OR {cells_equal})"
    )
    parsed_df = joined_df.withColumn(
        "_actual", when(needs_parsing, parse_comparable_rows("agent_result"))
    )
    return parsed_df.selectExpr(
        "*", f"CASE WHEN {is_strict_match} THEN '{STRICT}' END AS match"
    )


def _match_loosely(joined_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Greedily map each expected column to a candidate actual column, then compare whole rows.

    A column is a candidate only if the sorted values match element-wise, so an expected column
    with no candidates rules out a match. Matching sorted rows confirm one. Ambiguous cases fall
    back to the exact search.
    """
    actual_keys = f"""
        CASE WHEN match IS NULL AND array_size(_actual) = array_size(_expected)
        THEN {_distinct_keys_sql("_actual")} END"""
    actual_columns = f"""
        CASE WHEN array_size(_keys) = array_size(_expected_columns)
        THEN {_rows_to_columns_sql("_actual", "_keys")} END"""
    # Compare the maximum values first, since that alone rejects most column pairs.
    max_values_match = _cells_match_sql(
        "element_at(wanted, -1)", "element_at(found, -1)", tolerance
    )
    values_match = (
        f"{max_values_match} AND {_arrays_match_sql('wanted', 'found', tolerance)}"
    )
    candidates = f"""
        CASE WHEN _values IS NOT NULL THEN transform(_expected_values, wanted -> array_compact(
            transform(_values, (found, i) -> if({values_match}, i, NULL))
        )) END"""
    greedy_mapping = """
        CASE WHEN forall(_partners, p -> size(p) > 0) THEN aggregate(
            _partners,
            CAST(array() AS ARRAY<INT>),
            (taken, p) -> array_append(taken, get(array_except(p, taken), 0))
        ) END"""
    aligned_columns = """
        CASE WHEN forall(_choice, i -> i IS NOT NULL)
        THEN transform(_choice, i -> _columns[i]) END"""
    rows_match = f"zip_with(_expected_rows, _rows, (x, y) -> {_arrays_match_sql('x', 'y', tolerance)})"
    # Another column mapping might match exactly even if the greedy one only matches approximately.
    has_multiple_candidates = "exists(_partners, p -> size(p) > 1)"
    confirmed_stage = f"""
        CASE
            WHEN _rows IS NULL THEN match
            WHEN _rows = _expected_rows THEN '{COLUMN_TOLERANT}'
            WHEN {has_multiple_candidates} THEN NULL
            WHEN NOT array_contains({rows_match}, false) THEN '{APPROXIMATE}'
        END"""
    ambiguous_case = f"""
        CASE WHEN match IS NULL AND _choice IS NOT NULL
            AND (NOT _expected_sorting_decides OR {has_multiple_candidates})
        THEN struct(_expected_columns AS expected, _columns AS actual, _partners AS partners) END"""
    column_exprs = {
        "_keys": actual_keys,
        "_columns": actual_columns,
        "_values": "transform(_columns, c -> sort_array(c))",
        "_partners": candidates,
        "_choice": greedy_mapping,
        "_aligned": aligned_columns,
        "_rows": f"CASE WHEN _aligned IS NOT NULL THEN {_sorted_rows_sql('_aligned')} END",
        "match": confirmed_stage,
        "_open_case": ambiguous_case,
    }
    match_stage = coalesce("match", _search_match_stage("_open_case", tolerance))
    return _add_columns_sequentially(joined_df, column_exprs).withColumn(
        "match", match_stage
    )


def _add_columns_sequentially(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    """Add columns in order so that each expression can reference earlier ones."""
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df


def _distinct_keys_sql(rows: str) -> str:
    """Build SQL for the distinct keys across all rows of a result."""
    return f"array_distinct(flatten(transform({rows}, r -> map_keys(r))))"


def _rows_to_columns_sql(rows: str, keys: str) -> str:
    """Build SQL to transpose rows to columns. A missing key gives a null cell; JSON null does not."""
    return f"transform({keys}, k -> transform({rows}, r -> r[k]))"


def _sorted_rows_sql(columns: str) -> str:
    """Build SQL to transpose columns to sorted rows, assuming the expected result's row count."""
    return (
        f"sort_array(transform(_expected, (r, i) -> transform({columns}, c -> c[i])))"
    )


def _cells_match_sql(expected: str, actual: str, tolerance: Tolerance) -> str:
    rescaled = (
        f"({actual}.number * pow(10, abs({actual}.scale) - abs({expected}.scale)))"
    )
    within_tolerance = tolerance.allows(f"{expected}.number", rescaled)
    return f"({expected} <=> {actual} OR {within_tolerance})"


def _arrays_match_sql(expected: str, actual: str, tolerance: Tolerance) -> str:
    """Build SQL to check whether two equal-length arrays of cells match element-wise."""
    if tolerance == EXACT:
        return f"{expected} = {actual}"
    cells_match = _cells_match_sql("e", "a", tolerance)
    return f"NOT array_contains(zip_with({expected}, {actual}, (e, a) -> {cells_match}), false)"


def _search_match_stage(case_column: str, tolerance: Tolerance) -> Column:
    """Find the match stage by exact search in a UDF. Resolved attempts send only a null to Python."""
    margin = None if tolerance == EXACT else (tolerance.relative, tolerance.absolute)

    def find_strictest_stage(case: dict) -> str | None:
        # Failed searches are the most expensive, so run the looser one first: failing rules out both.
        if not can_match_rows(**case, margin=margin):
            return None
        return (
            APPROXIMATE
            if margin and not can_match_rows(**case, margin=None)
            else COLUMN_TOLERANT
        )

    @arrow_udf("string")
    def search(cases: pa.Array) -> pa.Array:
        return pa.array(
            [case and find_strictest_stage(case) for case in cases.to_pylist()],
            pa.string(),
        )

    # The UDF is deterministic. Marking it nondeterministic stops Spark from inlining the whole
    # comparison into a downstream filter on its result.
    return search.asNondeterministic()(case_column)
