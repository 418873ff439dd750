import re
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.evaluation.judge import ask_judge
from marketlens.evaluation.matching import MATCH_STAGES
from marketlens.plans import evaluate
from marketlens.session import create_literal_df
from marketlens.sources.storage import read_table
from marketlens.sources.tables import read_source
from tests import brute_force
from tests.builders import parse_timestamp, read_rows, write_source_folder
from tests.support import assert_matches_sql, assert_same_records, collect_records, rows

TABLES = ("agent_runs", "golden_questions", "judge_verdicts")
RIGHT, WRONG = '[{"gmv": 5}]', '[{"gmv": 6}]'


def make_agent_run(run_id, question_id="q", result=WRONG, **fields):
    """Build a synthetic agent_runs record."""
    return {
        "run_id": run_id,
        "question_id": question_id,
        "agent_result": result,
        **fields,
    }


def make_judge_verdict(judgement_id, run_id, verdict, judged_at=None):
    """Build a synthetic judge_verdicts record."""
    return {
        "judgement_id": judgement_id,
        "run_id": run_id,
        "question_id": "q",
        "verdict": verdict,
        "justification": f"ruling {judgement_id}",
        "judged_at": parse_timestamp(judged_at),
    }


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    return write_source_folder(
        tmp_path_factory.mktemp("worked"),
        golden_questions=[
            {"question_id": "q", "question": "GMV?", "expected_result": RIGHT},
            {
                "question_id": "forecast",
                "question": "Next year?",
                "category": "Out of Scope",
            },
            {"question_id": "unasked", "question": "AOV?", "difficulty": "Hard"},
        ],
        agent_runs=[
            make_agent_run(1, "stray", RIGHT, error="timeout"),
            make_agent_run(2, result=RIGHT, error=""),
            make_agent_run(
                3,
                "forecast",
                None,
                declined_or_clarified=True,
                model="m",
                duration_ms=10,
            ),
            make_agent_run(
                4, "forecast", model="m", duration_ms=15, cost=0.5, tool_calls=[{}, {}]
            ),
            make_agent_run(5, result=RIGHT, declined_or_clarified=True),
            *[make_agent_run(6, result=RIGHT, model="M", tokens=7)] * 3,
            make_agent_run(7),
            make_agent_run(8),
            make_agent_run(9),
            make_agent_run(10, result=None),
        ],
        judge_verdicts=[
            make_judge_verdict(1, 6, "FAIL", "2026-03-01"),
            make_judge_verdict(2, 7, "PASS", "2026-03-02"),
            make_judge_verdict(3, 7, "FAIL", None),
            make_judge_verdict(4, 7, "UNSURE", "2026-03-03"),
            make_judge_verdict(5, 8, "PASS", "2026-03-01"),
            make_judge_verdict(6, 8, "FAIL", "2026-03-01"),
            make_judge_verdict(7, 9, "pass"),
            make_judge_verdict(8, 9, None),
            make_judge_verdict(9, 99, "PASS"),
        ],
    )


@pytest.fixture(params=["sample", "worked", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def graded(folder):
    return brute_force.grade(*(read_rows(folder, name) for name in TABLES))


@pytest.fixture
def questions(folder):
    return {row["question_id"]: row for row in read_rows(folder, "golden_questions")}


def assert_contains_records(df, expected):
    """Assert that the DataFrame equals the expected records projected onto its columns."""
    assert_same_records(
        collect_records(df), [{c: row[c] for c in df.columns} for row in expected]
    )


def summarize_attempts(attempts):
    verdict_counts = Counter(attempt["verdict"] for attempt in attempts)
    passes_by_stage = Counter(
        attempt["stage"] for attempt in attempts if attempt["verdict"] == "PASS"
    )
    return {
        "attempts": len(attempts),
        "passed": verdict_counts["PASS"],
        "failed": verdict_counts["FAIL"],
        "unresolved": verdict_counts["UNRESOLVED"],
        "pass_rate": verdict_counts["PASS"] / len(attempts) if attempts else None,
        **{
            f"passed_{stage}": passes_by_stage[stage]
            for stage in (*MATCH_STAGES, "decline", "judge")
        },
    }


def group_attempts_by(attempts, column):
    groups = defaultdict(list)
    for attempt in attempts:
        groups[attempt[column]].append(attempt)
    return groups


def test_first_applicable_stage_determines_verdict(spark, worked):
    grades_df = evaluate.evaluate_agent_runs(spark, worked)
    assert rows(grades_df.drop("question_id")) == [
        (1, "unknown_question", "UNRESOLVED", None),
        (2, "error", "FAIL", None),
        (3, "decline", "PASS", None),
        (4, "decline", "FAIL", None),
        (5, "decline", "FAIL", None),
        (6, "strict", "PASS", None),
        (7, "judge", "PASS", "ruling 2"),
        (8, "judge", "FAIL", "ruling 6"),
        (9, "none", "UNRESOLVED", None),
        (10, "none", "UNRESOLVED", None),
    ]


def test_grades(spark, folder, graded):
    assert_contains_records(evaluate.evaluate_agent_runs(spark, folder), graded)


@pytest.mark.parametrize("stage", MATCH_STAGES)
def test_match_reports(spark, folder, graded, questions, stage):
    allowed_stages = MATCH_STAGES[: MATCH_STAGES.index(stage) + 1]

    def is_match(attempt):
        expected_result = questions[attempt["question_id"]]["expected_result"]
        return (
            brute_force.match_stage(expected_result, attempt["agent_result"])
            in allowed_stages
        )

    expected = [
        a | {"matched": is_match(a)} for a in graded if a["question_id"] in questions
    ]
    assert_contains_records(
        getattr(evaluate, f"{stage}_match")(spark, folder), expected
    )


def test_result_cells(spark, folder, graded):
    expected = [
        attempt
        | {
            "row_position": row_position,
            "column_position": column_position,
            "column_name": name,
            "text_value": None if isinstance(value, Decimal) else value,
            "number_value": float(value) if isinstance(value, Decimal) else None,
        }
        for attempt in graded
        for row_position, row in enumerate(
            brute_force.parse(attempt["agent_result"]) or [], 1
        )
        for column_position, (name, value) in enumerate(row.items(), 1)
    ]
    assert_contains_records(evaluate.result_cells(spark, folder), expected)


def test_declines(spark, folder):
    declines_df = evaluate.grade_declines(spark, folder)
    assert_matches_sql(declines_df, folder, get_crosscheck_sql("grade_declines"))


def test_run_scorecard(spark, folder, graded):
    expected = [{"level": "all", "run_id": None, **summarize_attempts(graded)}] + [
        {"level": "run", "run_id": run_id, **summarize_attempts(attempts)}
        for run_id, attempts in group_attempts_by(graded, "run_id").items()
    ]
    assert_contains_records(evaluate.run_scorecard(spark, folder), expected)


def test_question_scorecard(spark, folder, graded, questions):
    joined = [
        a | questions[a["question_id"]] for a in graded if a["question_id"] in questions
    ]
    level_columns = {
        "question": "question_id",
        "category": "category",
        "difficulty": "difficulty",
    }
    expected = [
        {
            "level": level,
            "name": name,
            **summarize_attempts([a for a in joined if a[column] == name]),
        }
        for level, column in level_columns.items()
        for name in {question[column] for question in questions.values()}
    ]
    assert_contains_records(evaluate.question_scorecard(spark, folder), expected)


def test_model_comparison(spark, folder, graded):
    expected = []
    for model, attempts in group_attempts_by(graded, "model").items():
        counts = summarize_attempts(attempts)
        cost = float(sum(a["cost"] or 0 for a in attempts))
        durations = [a["duration_ms"] for a in attempts if a["duration_ms"] is not None]
        expected.append(
            {
                "model": model,
                **counts,
                "error_rate": sum(a["error"] is not None for a in attempts)
                / len(attempts),
                "total_tokens": sum(a["tokens"] or 0 for a in attempts),
                "total_cost": cost,
                "cost_per_pass": cost / counts["passed"] if counts["passed"] else None,
                "tool_call_count": sum(len(a["tool_calls"] or []) for a in attempts),
                "median_duration_ms": float(median(durations)) if durations else None,
            }
        )
    assert_contains_records(evaluate.model_comparison(spark, folder), expected)


def test_judge_queue(spark, folder, graded, questions):
    verdict_counts = Counter(
        (r["run_id"], r["question_id"]) for r in read_rows(folder, "judge_verdicts")
    )
    expected = [
        a
        | questions[a["question_id"]]
        | {"unusable_rulings": verdict_counts[a["run_id"], a["question_id"]]}
        for a in graded
        if a["stage"] == "none"
    ]
    assert_contains_records(evaluate.judge_queue(spark, folder), expected)


def test_combined_evaluation_output_matches_individual_jobs(spark, worked, target):
    for _ in range(2):
        evaluate.evaluate_and_report(
            *(read_source(spark, worked, name) for name in TABLES), target
        )
    for name, job in {
        "graded_attempts": evaluate.evaluate_agent_runs,
        "run_scorecard": evaluate.run_scorecard,
        "question_scorecard": evaluate.question_scorecard,
        "judge_queue": evaluate.judge_queue,
    }.items():
        assert rows(read_table(spark, f"{target}/{name}")) == rows(job(spark, worked))


def test_llm_verdicts_resolve_queued_attempts(spark, worked, target):
    def stub_model(prompt):
        """Return a canned judge response."""
        assert "<question>GMV?</question>" in prompt
        if "<assistant_result>null<" in prompt:
            return "FAIL: No result was given."
        return "**Pass** - Close enough.\n"

    verdicts_df = evaluate.judge_with_language_model(spark, worked, stub_model, target)
    assert (
        verdicts_df.count()
        == verdicts_df.select("judgement_id").distinct().count()
        == 11
    )
    rerun_df = evaluate.judge_with_language_model(spark, worked, stub_model, target)
    assert rows(rerun_df) == rows(verdicts_df)
    runs_df, questions_df = (read_source(spark, worked, name) for name in TABLES[:2])
    grades_df = evaluate.evaluate(runs_df, questions_df, verdicts_df, target).filter(
        "run_id >= 9"
    )
    assert rows(grades_df.drop("question_id")) == [
        (9, "judge", "PASS", "Close enough."),
        (10, "judge", "FAIL", "No result was given."),
    ]


def test_judge_deduplicates_calls_and_leaves_failures_unresolved(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def stub_model(prompt):
        """Log the call, then return a canned response or simulate a timeout."""
        with open(call_log_path, "a") as log:
            log.write(".")
        if "unreachable" in prompt:
            raise TimeoutError("no answer")
        return "Passable, perhaps" if "vague" in prompt else "PASS: Same figure."

    answers = ["common"] * 50 + ["unreachable", "vague"]
    queue_df = create_literal_df(
        spark,
        [
            (run_id, "q", "100% of GMV?", RIGHT, answer)
            for run_id, answer in enumerate(answers)
        ],
        """run_id int, question_id string, question string, expected_result string,
           agent_result string""",
    )
    verdicts_df = ask_judge(queue_df, stub_model, retry_pauses=(0.0,))
    assert Counter(rows(verdicts_df, "verdict", "justification")) == {
        ("PASS", "Same figure."): 50,
        (None, "No reply: TimeoutError('no answer')"): 1,
        (None, "Passable, perhaps"): 1,
    }
    assert call_log_path.read_text() == "...."


def test_result_cells_treat_double_overflow_as_numeric(spark, source_with):
    source = source_with(
        agent_runs=[
            make_agent_run(1, result='[{"a": 1e400, "b": "Infinity", "a": -1e400}]')
        ]
    )
    cells = rows(
        evaluate.result_cells(spark, source),
        "column_name",
        "text_value",
        "number_value",
    )
    assert cells == [("a", None, float("-inf")), ("b", "Infinity", None)]


def test_regressions(spark, folder, graded):
    histories = defaultdict(list)
    for attempt in graded:
        if (
            attempt["verdict"] != "UNRESOLVED"
            and attempt["model"]
            and attempt["recorded_at"]
        ):
            histories[attempt["model"], attempt["question_id"]].append(attempt)
    expected = []
    for history in histories.values():
        history.sort(key=lambda attempt: (attempt["recorded_at"], attempt["run_id"]))
        run_ids = [*(attempt["run_id"] for attempt in history), None]
        for streak in re.finditer(
            "(?<=P)F+", "".join(a["verdict"][0] for a in history)
        ):
            regression_fields = {
                "last_passed_run_id": run_ids[streak.start() - 1],
                "failed_attempts": len(streak[0]),
                "recovered_run_id": run_ids[streak.end()],
            }
            expected.append(history[streak.start()] | regression_fields)
    assert_contains_records(evaluate.answer_regressions(spark, folder), expected)


def test_mismatches_report_first_applicable_cause(spark, source_with):
    results = [
        None,
        "[1]",
        "[]",
        "[{}, {}]",
        "[{}]",
        '[{"a": 1, "b": 2}]',
        WRONG,
        RIGHT,
    ]
    source = source_with(
        golden_questions=[
            {"question_id": "q", "expected_result": RIGHT},
            {"question_id": "open"},
        ],
        agent_runs=[
            make_agent_run(-1, "open", None),
            *(make_agent_run(n, result=r) for n, r in enumerate(results)),
        ],
        judge_verdicts=[make_judge_verdict(1, 6, "PASS")],
    )
    assert rows(evaluate.explain_mismatches(spark, source).drop("question_id")) == [
        (-1, "no_expected_result", None, None, None, None),
        (0, "no_result", 1, None, 1, None),
        (1, "unreadable_result", 1, None, 1, None),
        (2, "missing_rows", 1, 0, 1, 0),
        (3, "extra_rows", 1, 2, 1, 0),
        (4, "missing_columns", 1, 1, 1, 0),
        (5, "extra_columns", 1, 1, 1, 2),
        (6, "different_values", 1, 1, 1, 1),
    ]


def test_judge_reliability_is_reported_per_stage(spark, worked):
    assert rows(evaluate.judge_reliability(spark, worked)) == [
        ("judge", 5, 1, 2, 2, 2, 0.5, None),
        ("none", 2, 2, 0, 0, 0, None, None),
        ("strict", 1, 0, 1, 0, 0, 0.0, 0.0),
        ("unknown_attempt", 1, 0, 1, 0, 0, 1.0, None),
    ]
