"""Evaluation diagnostics: regressions, mismatch causes and judge reliability."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, expr

from marketlens.evaluation.attempts import ATTEMPT_KEY
from marketlens.evaluation.grading import UNSETTLED, aggregate_rulings_by_attempt
from marketlens.evaluation.matching import MATCH_STAGES
from marketlens.functions.expressions import sql_literal_list, aliased_columns
from marketlens.functions.results import result_row_count, result_column_count
from marketlens.operators.ranking import running_totals
from marketlens.session import materialize

_HISTORY_KEY = ["model", "question_id"]


def find_regressions(grades: DataFrame) -> DataFrame:
    """Find each FAIL that directly follows a PASS for the same model and question.

    Each row includes ``last_passed_run_id``, the number of consecutive ``failed_attempts``, and the
    ``recovered_run_id`` that ends the streak, if any. Attempts that are unresolved or have a null
    timestamp or model are excluded. Streaks are keyed by a running pass count, which works for
    histories of any length.
    """
    resolved = grades.filter("verdict <> 'UNRESOLVED'").dropna(
        subset=["model", "recorded_at"]
    )
    attempts = materialize(
        resolved.select(*_HISTORY_KEY, "recorded_at", "run_id", "stage", "verdict")
    )
    order_by = [asc("recorded_at"), asc("run_id")]
    streaks = (
        running_totals(attempts, _HISTORY_KEY, order_by, passes="int(verdict = 'PASS')")
        .filter("running_passes > 0")
        .groupBy(*_HISTORY_KEY, "running_passes")
        .agg(
            *aliased_columns(
                last_passed_run_id="max(if(verdict = 'PASS', run_id, NULL))",
                failed_attempts="count_if(verdict = 'FAIL')",
                failure="min(if(verdict = 'FAIL', struct(recorded_at, run_id, stage), NULL))",
            )
        )
    )
    recoveries = streaks.selectExpr(
        *_HISTORY_KEY,
        "running_passes - 1 AS running_passes",
        "last_passed_run_id AS recovered_run_id",
    )
    return (
        streaks.filter("failed_attempts > 0")
        .join(recoveries, [*_HISTORY_KEY, "running_passes"], "left")
        .select(
            "failure.run_id",
            "question_id",
            "model",
            "failure.recorded_at",
            "failure.stage",
            "last_passed_run_id",
            "failed_attempts",
            "recovered_run_id",
        )
    )


def diagnose_mismatches(grades: DataFrame) -> DataFrame:
    """Return the most likely ``cause`` for each attempt that result comparison left unresolved.

    Includes expected and actual row and column counts, which are null for an unparseable result.
    """
    cause_expr = """
        CASE
            WHEN expected_rows IS NULL THEN 'no_expected_result'
            WHEN agent_result IS NULL THEN 'no_result'
            WHEN actual_rows IS NULL THEN 'unreadable_result'
            WHEN actual_rows < expected_rows THEN 'missing_rows'
            WHEN actual_rows > expected_rows THEN 'extra_rows'
            WHEN actual_columns < expected_columns THEN 'missing_columns'
            WHEN actual_columns > expected_columns THEN 'extra_columns'
            ELSE 'different_values'
        END AS cause"""
    shape_cols = {
        "expected_rows": result_row_count("expected_result"),
        "actual_rows": result_row_count("agent_result"),
        "expected_columns": result_column_count("expected_result"),
        "actual_columns": result_column_count("agent_result"),
    }
    unresolved = grades.filter(col("stage") == UNSETTLED)
    return unresolved.withColumns(shape_cols).selectExpr(
        *ATTEMPT_KEY, cause_expr, *shape_cols
    )


def summarize_judge_reliability(
    grades: DataFrame, judge_verdicts: DataFrame
) -> DataFrame:
    """Summarize invalid, repeated and conflicting judge verdicts by grading stage.

    ``judge_pass_rate`` is the fraction of ``judged`` attempts whose final judge verdict is PASS. For
    stages with a rule-based verdict, ``agreement_rate`` is the fraction where the two verdicts match.
    """
    stage_expr = f"""
        CASE
            WHEN stage IS NULL THEN 'unknown_attempt'
            WHEN stage = '{UNSETTLED}' AND ruling IS NOT NULL THEN 'judge'
            ELSE stage
        END"""
    has_rule_verdict = (
        f"stage IN ({sql_literal_list(['error', 'decline', *MATCH_STAGES])})"
    )
    return (
        aggregate_rulings_by_attempt(judge_verdicts)
        .join(grades.select(*ATTEMPT_KEY, "stage", "verdict"), ATTEMPT_KEY, "left")
        .withColumn("stage", expr(stage_expr))
        .groupBy("stage")
        .agg(
            *aliased_columns(
                rulings="sum(passes + fails + unusable_rulings)",
                unusable_rulings="sum(unusable_rulings)",
                judged="count(ruling)",
                rejudged="count_if(passes + fails > 1)",
                contradicted="count_if(passes > 0 AND fails > 0)",
                judge_pass_rate="avg(int(ruling.verdict = 'PASS'))",
                agreement_rate=f"avg(if({has_rule_verdict}, int(ruling.verdict = verdict), NULL))",
            )
        )
    )
