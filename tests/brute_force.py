"""Brute-force reference implementation of grading in plain Python. Slow, but easy to verify."""

import json
import re
from collections import Counter
from decimal import Decimal
from functools import cache
from itertools import permutations

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
ABSENT = object()


def parse(text: str | None) -> list[dict] | None:
    """Parse a JSON result into rows of exact decimals, strings and nulls, or None if invalid."""
    try:
        rows = json.loads(text, parse_float=str, parse_int=str)
    except (TypeError, ValueError):
        return None
    if not isinstance(rows, list) or not all(isinstance(row, dict) for row in rows):
        return None
    if any(isinstance(value, (list, dict)) for row in rows for value in row.values()):
        return None
    return [{key: _normalise_cell(value) for key, value in row.items()} for row in rows]


@cache
def match_stage(expected_text: str | None, actual_text: str | None) -> str | None:
    """Return the first comparison stage at which two results match, or None if they never do."""
    expected = parse(expected_text)
    actual = parse(actual_text)
    if expected is None or actual is None or len(expected) != len(actual):
        return None
    if [list(row.items()) for row in expected] == [list(row.items()) for row in actual]:
        return "strict"
    expected_keys, actual_keys = (
        sorted({k for row in r for k in row}) for r in (expected, actual)
    )
    if len(expected_keys) != len(actual_keys):
        return None
    expected_rows = _as_tuples(expected, expected_keys)
    permuted_results = [_as_tuples(actual, keys) for keys in permutations(actual_keys)]
    if any(
        Counter(actual_rows) == Counter(expected_rows)
        for actual_rows in permuted_results
    ):
        return "column_tolerant"
    if any(
        _has_perfect_matching(expected_rows, actual_rows)
        for actual_rows in permuted_results
    ):
        return "approximate"
    return None


def grade(
    runs: list[dict], questions: list[dict], judgements: list[dict]
) -> list[dict]:
    """Return one record per attempt, with its stage, verdict and justification added."""
    questions_by_id = {question["question_id"]: question for question in questions}
    latest_judgements = {}
    for judgement in sorted(
        judgements, key=lambda r: (str(r["judged_at"] or ""), r["judgement_id"])
    ):
        if judgement["verdict"] in ("PASS", "FAIL"):
            latest_judgements[judgement["run_id"], judgement["question_id"]] = judgement
    graded = []
    for key, run in {(run["run_id"], run["question_id"]): run for run in runs}.items():
        outcome = _grade_attempt(
            run, questions_by_id.get(run["question_id"]), latest_judgements.get(key)
        )
        graded.append(run | dict(zip(("stage", "verdict", "justification"), outcome)))
    return graded


def _grade_attempt(run: dict, question: dict | None, judgement: dict | None) -> tuple:
    if question is None:
        return "unknown_question", "UNRESOLVED", None
    if run["error"] is not None:
        return "error", "FAIL", None
    out_of_scope = question["category"] == "Out of Scope"
    declined = run["declined_or_clarified"]
    if out_of_scope or declined:
        return "decline", "PASS" if out_of_scope and declined else "FAIL", None
    if stage := match_stage(question["expected_result"], run["agent_result"]):
        return stage, "PASS", None
    if judgement:
        return "judge", judgement["verdict"], judgement["justification"]
    return "none", "UNRESOLVED", None


def _normalise_cell(value: str | bool | None) -> Decimal | str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return Decimal(value) if value and NUMBER.fullmatch(value) else value


def _as_tuples(rows: list[dict], keys: list[str]) -> list[tuple]:
    return [tuple(row.get(key, ABSENT) for key in keys) for row in rows]


def _values_match(expected: object, actual: object) -> bool:
    if isinstance(expected, Decimal) and isinstance(actual, Decimal):
        return abs(actual - expected) <= Decimal("1e-9") + Decimal("1e-4") * abs(
            expected
        )
    return expected == actual


def _has_perfect_matching(expected: list[tuple], actual: list[tuple]) -> bool:
    matching: dict[int, tuple] = {}

    def try_augment(row: tuple, visited: set[int]) -> bool:
        for index, candidate in enumerate(actual):
            if index not in visited and all(map(_values_match, row, candidate)):
                visited.add(index)
                if index not in matching or try_augment(matching[index], visited):
                    matching[index] = row
                    return True
        return False

    return all(try_augment(row, set()) for row in expected)
