"""Evaluation jobs over a folder with the tables agent_runs, golden_questions and judge_verdicts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, monotonically_increasing_id

from marketlens.evaluation import diagnostics, grading, judge, matching, scorecards
from marketlens.evaluation.attempts import (
    ATTEMPT_KEY,
    explode_result_cells,
    deduplicate_attempts,
)
from marketlens.operators.diff import DEFAULT_TOLERANCE, Tolerance
from marketlens.operators.ranking import exact_median
from marketlens.session import (
    create_literal_df,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.storage import replace_table
from marketlens.sources.tables import read_source

_GRADE_COLUMNS = (*ATTEMPT_KEY, "stage", "verdict", "justification")
_QUEUE_COLUMNS = ("question", "expected_result", "agent_result", "unusable_rulings")
_IS_UNSETTLED = f"stage = '{grading.UNSETTLED}'"


def evaluate(
    runs: DataFrame,
    questions: DataFrame,
    rulings: DataFrame,
    target: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Grade every attempt and write the grades to ``<target>/graded_attempts``."""
    grades = _grade_attempts(runs, questions, rulings, tolerance)
    return replace_table(grades.select(*_GRADE_COLUMNS), f"{target}/graded_attempts")


def evaluate_and_report(
    runs: DataFrame,
    questions: DataFrame,
    rulings: DataFrame,
    target: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Grade once, then write the grades, both scorecards and the judge queue to ``target``.

    Returns the run scorecard.
    """
    queue_exprs = (
        f"if({_IS_UNSETTLED}, {name}, NULL) AS {name}" for name in _QUEUE_COLUMNS
    )
    grades = materialize(
        _grade_attempts(runs, questions, rulings, tolerance).selectExpr(
            *_GRADE_COLUMNS, *queue_exprs
        )
    )
    tables = {
        "graded_attempts": grades.select(*_GRADE_COLUMNS),
        "run_scorecard": scorecards.summarize_by_run(grades),
        "question_scorecard": scorecards.summarize_by_question(grades, questions),
        "judge_queue": _build_judge_queue(grades),
    }
    jobs = {
        name: partial(replace_table, df, f"{target}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(runs.sparkSession, jobs)["run_scorecard"]


def evaluate_agent_runs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run ``evaluate`` on the tables in ``source``."""
    return evaluate(*_read_inputs(spark, source), resolve_output_dir(spark, target))


def run_scorecard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the per-run and overall pass rates to ``<target>/run_scorecard``."""
    scorecard = scorecards.summarize_by_run(
        _grade_attempts(*_read_inputs(spark, source))
    )
    return replace_table(
        scorecard, f"{resolve_output_dir(spark, target)}/run_scorecard"
    )


def question_scorecard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write pass rates by question, category and difficulty to ``<target>/question_scorecard``."""
    runs, questions, rulings = _read_inputs(spark, source)
    scorecard = scorecards.summarize_by_question(
        _grade_attempts(runs, questions, rulings), questions
    )
    return replace_table(
        scorecard, f"{resolve_output_dir(spark, target)}/question_scorecard"
    )


def model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the agent's models by pass rate, errors, cost, tool usage and latency."""
    runs, questions, rulings = _read_inputs(spark, source)
    # Count the tool calls first to avoid shuffling their text.
    runs = runs.withColumn("tool_call_count", array_size("tool_calls"))
    medians = exact_median(
        deduplicate_attempts(runs), ["model"], "duration_ms", "median_duration_ms"
    )
    return scorecards.summarize_by_model(
        _grade_attempts(runs, questions, rulings), medians
    )


def judge_queue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the attempts that still need a judge verdict to ``<target>/judge_queue``."""
    queue = _build_judge_queue(_grade_attempts(*_read_inputs(spark, source)))
    return replace_table(queue, f"{resolve_output_dir(spark, target)}/judge_queue")


def judge_with_language_model(
    spark: SparkSession, source: str, ask: judge.JudgeFn, target: str | None = None
) -> DataFrame:
    """Call the LLM judge through ``ask`` for every attempt that still needs a verdict.

    Existing and new verdicts are written together to ``<target>/judge_verdicts``. Subsequent calls
    resume from that table to avoid paying for the same attempt twice.
    """
    target = resolve_output_dir(spark, target)
    runs, questions, rulings = _read_inputs(spark, source)
    rulings = rulings.union(read_rulings(spark, target)).distinct()
    next_id = rulings.selectExpr("coalesce(max(judgement_id), 0) + 1").scalar()
    new_rulings = judge.ask_judge(
        _build_judge_queue(_grade_attempts(runs, questions, rulings)), ask
    ).withColumn("judgement_id", next_id + monotonically_increasing_id())
    return replace_table(rulings.unionByName(new_rulings), f"{target}/judge_verdicts")


def answer_regressions(spark: SparkSession, source: str) -> DataFrame:
    """Find when a model starts failing a previously passed question, and when it recovers."""
    return diagnostics.find_regressions(_grade_attempts(*_read_inputs(spark, source)))


def explain_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Explain how each result left unresolved by comparison differs from the expected result."""
    runs, questions, _ = _read_inputs(spark, source)
    return diagnostics.diagnose_mismatches(
        grading.grade_attempts(deduplicate_attempts(runs), questions)
    )


def judge_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Report how often judge verdicts are unusable, are inconsistent, or match other verdicts."""
    runs, questions, rulings = _read_inputs(spark, source)
    judged_attempts = deduplicate_attempts(runs).join(rulings, ATTEMPT_KEY, "left_semi")
    return diagnostics.summarize_judge_reliability(
        grading.grade_attempts(judged_attempts, questions), rulings
    )


def result_cells(spark: SparkSession, source: str) -> DataFrame:
    """Explode all agent results, regardless of schema, into a table with one row per cell."""
    return explode_result_cells(
        deduplicate_attempts(read_source(spark, source, "agent_runs"))
    )


def strict_match(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each result matches the expected values, columns and order exactly."""
    return _flag_matches(spark, source, matching.STRICT)


def column_tolerant_match(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each result matches the expected rows, ignoring column names and ordering."""
    return _flag_matches(spark, source, matching.COLUMN_TOLERANT)


def approximate_match(
    spark: SparkSession, source: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Flag whether each result matches within ``tolerance``, ignoring column names and ordering."""
    return _flag_matches(spark, source, matching.APPROXIMATE, tolerance)


def grade_declines(spark: SparkSession, source: str) -> DataFrame:
    """Check that out-of-scope questions were refused, and flag refusals of answerable ones."""
    attempts = deduplicate_attempts(read_source(spark, source, "agent_runs"))
    return grading.classify_refusals(
        attempts, read_source(spark, source, "golden_questions")
    )


def read_rulings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the judge verdicts from ``folder``, or return an empty DataFrame if none exist yet."""
    try:
        return read_source(spark, folder, "judge_verdicts")
    except FileNotFoundError:
        return create_literal_df(spark, [], SCHEMAS["judge_verdicts"])


def _read_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_source(spark, source, "agent_runs"),
        read_source(spark, source, "golden_questions"),
        read_rulings(spark, source),
    )


def _grade_attempts(
    runs: DataFrame,
    questions: DataFrame,
    rulings: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    initial_grades = grading.grade_attempts(
        deduplicate_attempts(runs), questions, tolerance
    )
    return grading.apply_judgements(initial_grades, rulings)


def _build_judge_queue(grades: DataFrame) -> DataFrame:
    return grades.filter(_IS_UNSETTLED).select(*ATTEMPT_KEY, *_QUEUE_COLUMNS)


def _flag_matches(
    spark: SparkSession,
    source: str,
    up_to: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    questions = read_source(spark, source, "golden_questions")
    attempts = deduplicate_attempts(read_source(spark, source, "agent_runs"))
    comparisons = matching.compare_results(attempts, questions, up_to, tolerance)
    return comparisons.filter("is_known").selectExpr(
        *ATTEMPT_KEY, "match IS NOT NULL AS matched"
    )
