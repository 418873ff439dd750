"""Grade attempts by result comparison, falling back to the judge's verdict when unresolved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.evaluation.attempts import ATTEMPT_KEY
from marketlens.evaluation.matching import compare_results
from marketlens.functions.expressions import sql_literal, aliased_columns
from marketlens.operators.diff import DEFAULT_TOLERANCE, Tolerance
from marketlens.rules import OUT_OF_SCOPE

# Stage value for attempts that no grading stage has resolved.
UNSETTLED = "none"

_OUT_OF_SCOPE = f"(category <=> {sql_literal(OUT_OF_SCOPE)})"
_DECLINED = "(declined_or_clarified IS TRUE)"


def grade_attempts(
    attempts: DataFrame, questions: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Add the first applicable grading ``stage`` and its ``verdict`` to each attempt.

    Unknown questions are UNRESOLVED and errors FAIL. Refusing an out-of-scope question is a PASS;
    answering one, or refusing an in-scope question, is a FAIL. A matching result is a PASS, and any
    other result stays UNRESOLVED for the judge.
    """
    should_compare = f"error IS NULL AND NOT {_OUT_OF_SCOPE} AND NOT {_DECLINED}"
    stage_expr = f"""
        CASE
            WHEN is_known IS NULL THEN 'unknown_question'
            WHEN error IS NOT NULL THEN 'error'
            WHEN {_OUT_OF_SCOPE} OR {_DECLINED} THEN 'decline'
            ELSE coalesce(match, '{UNSETTLED}')
        END"""
    verdict_expr = f"""
        CASE
            WHEN stage IN ('unknown_question', '{UNSETTLED}') THEN 'UNRESOLVED'
            WHEN stage = 'error' OR {_OUT_OF_SCOPE} <> {_DECLINED} THEN 'FAIL'
            ELSE 'PASS'
        END"""
    return (
        compare_results(
            attempts, questions, tolerance=tolerance, only_if=should_compare
        )
        .withColumn("stage", expr(stage_expr))
        .withColumn("verdict", expr(verdict_expr))
        .drop("is_known", "match")
    )


def aggregate_rulings_by_attempt(judge_verdicts: DataFrame) -> DataFrame:
    """Return the final ``ruling``, ``passes``, ``fails`` and ``unusable_rulings`` per judged attempt.

    Only verdicts of exactly PASS or FAIL are valid. The latest valid verdict is final, with null
    timestamps treated as oldest and ties broken by the highest id.
    """
    is_valid = "verdict IN ('PASS', 'FAIL')"
    verdict_struct = "struct(judged_at, judgement_id, verdict, justification)"
    return judge_verdicts.groupBy(*ATTEMPT_KEY).agg(
        *aliased_columns(
            ruling=f"max(if({is_valid}, {verdict_struct}, NULL))",
            passes="count_if(verdict = 'PASS')",
            fails="count_if(verdict = 'FAIL')",
            unusable_rulings=f"count_if(({is_valid}) IS NOT TRUE)",
        )
    )


def apply_judgements(grades: DataFrame, judge_verdicts: DataFrame) -> DataFrame:
    """Apply judge verdicts to unresolved attempts; add ``justification`` and ``unusable_rulings``."""
    final_verdicts = aggregate_rulings_by_attempt(judge_verdicts).drop(
        "passes", "fails"
    )
    use_judge = f"stage = '{UNSETTLED}' AND ruling IS NOT NULL"
    return (
        grades.join(final_verdicts, ATTEMPT_KEY, "left")
        .withColumns(
            {
                "stage": expr(f"if({use_judge}, 'judge', stage)"),
                "verdict": expr(f"if({use_judge}, ruling.verdict, verdict)"),
                "justification": expr(f"if({use_judge}, ruling.justification, NULL)"),
                "unusable_rulings": expr("coalesce(unusable_rulings, 0)"),
            }
        )
        .drop("ruling")
    )


def classify_refusals(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Return ``outcome`` and ``passed`` for each attempt that was declined or should have been."""
    outcome_expr = f"""
        CASE
            WHEN error IS NOT NULL THEN 'error'
            WHEN NOT {_DECLINED} THEN 'wrongly_answered'
            WHEN {_OUT_OF_SCOPE} THEN 'rightly_declined'
            ELSE 'wrongly_declined'
        END"""
    return (
        attempts.join(questions.select("question_id", "category"), "question_id")
        .filter(f"{_OUT_OF_SCOPE} OR {_DECLINED}")
        .selectExpr(*ATTEMPT_KEY, f"{outcome_expr} AS outcome")
        .selectExpr("*", "outcome = 'rightly_declined' AS passed")
    )
