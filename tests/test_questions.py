import json
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.evaluation.grading import grade_attempts
from marketlens.plans.answer_key import build_answer_key
from marketlens.questions.standard import QUESTIONS
from marketlens.session import create_literal_df
from marketlens.sources.question_sets import load_golden_questions
from marketlens.sources.storage import current_version
from marketlens.sources.tables import read_source
from tests.support import (
    assert_same_records,
    collect_records,
    rows,
    collect_concurrently,
    run_duckdb_query,
)

ANSWERS = {
    str(question.number): question.answer for question in QUESTIONS if question.answer
}


@pytest.fixture(scope="module")
def answer_key(spark, sample, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("answer_key"))
    assert build_answer_key(spark, sample, output_dir).count() == 37
    return output_dir


@pytest.fixture(scope="module")
def answers(spark, messy):
    return collect_concurrently(
        {answer: partial(answer, spark, messy) for answer in ANSWERS.values()}
    )


def test_questions_are_numbered_in_order():
    assert [question.number for question in QUESTIONS] == list(range(1, 41))


def test_questions_keep_their_text_when_docstrings_are_stripped():
    script = (
        "from marketlens.questions.standard import QUESTIONS; print(QUESTIONS[0].text)"
    )
    command = [sys.executable, "-B", "-OO", "-c", script]
    stdout = subprocess.check_output(command, cwd=Path(__file__).parents[1], text=True)
    assert stdout.strip() == QUESTIONS[0].text


@pytest.mark.parametrize("answer", ANSWERS.values(), ids=lambda answer: answer.__name__)
def test_answers_match_crosscheck_sql(messy, answers, answer):
    assert_same_records(
        answers[answer].result(),
        run_duckdb_query(messy, get_crosscheck_sql(answer.__name__)),
    )


def test_agent_running_correct_sql_passes_all_questions(spark, sample, answer_key):
    def make_attempt(question_id: str) -> tuple:
        if question_id not in ANSWERS:
            return question_id, None, True, None
        result = run_duckdb_query(
            sample, get_crosscheck_sql(ANSWERS[question_id].__name__)
        )
        return question_id, json.dumps(result, default=str), False, None

    attempts_df = create_literal_df(
        spark,
        (make_attempt(str(question.number)) for question in QUESTIONS),
        "question_id string, agent_result string, declined_or_clarified boolean, error string",
    )
    grades_df = grade_attempts(
        attempts_df, read_source(spark, answer_key, "golden_questions")
    )
    assert rows(grades_df, "verdict") == [("PASS",)] * 40


def test_question_set_round_trips_through_stored_files(spark, answer_key, target):
    questions_version = current_version(spark, f"{answer_key}/question_file")
    results_version = current_version(spark, f"{answer_key}/expected_results")
    assert len(list(Path(results_version.path).glob("question_id=*/part-*"))) == 37
    stored_df = read_source(spark, answer_key, "golden_questions")
    loaded_df = load_golden_questions(
        spark, questions_version.path, results_version.path, target
    )
    assert_same_records(
        collect_records(loaded_df.select(stored_df.columns)), collect_records(stored_df)
    )
