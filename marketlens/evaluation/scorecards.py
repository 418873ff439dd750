"""Pass rates over graded attempts. Unresolved attempts count as not passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.evaluation.matching import MATCH_STAGES
from marketlens.functions.expressions import aliased_columns, safe_divide

VERDICT_COUNTS = {
    "attempts": "count(verdict)",
    "passed": "count_if(verdict = 'PASS')",
    "failed": "count_if(verdict = 'FAIL')",
    "unresolved": "count_if(verdict = 'UNRESOLVED')",
}


def build_scorecard(
    grades: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute the verdict counts, any ``extra_aggs`` and the ``pass_rate`` for each group."""
    return _with_pass_rate(
        grades.groupBy(*by).agg(*aliased_columns(**VERDICT_COUNTS, **extra_aggs))
    )


def combine_scorecards(scorecards: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up scorecards to one row per group and recompute the pass rate."""
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in VERDICT_COUNTS}
    return _with_pass_rate(scorecards.groupBy(*by).agg(*aliased_columns(**sum_exprs)))


def summarize_by_run(grades: DataFrame) -> DataFrame:
    """Summarize each run with passes by stage, plus a total row even when the input is empty."""
    total_placeholder_df = grades.sparkSession.sql("SELECT 'all' AS level")
    stacked_df = grades.selectExpr(
        "stack(2, 'run', run_id, 'all', NULL) AS (level, run_id)", "stage", "verdict"
    ).unionByName(total_placeholder_df, allowMissingColumns=True)
    stage_pass_counts = {
        f"passed_{stage}": f"count_if(verdict = 'PASS' AND stage = '{stage}')"
        for stage in (*MATCH_STAGES, "decline", "judge")
    }
    return build_scorecard(stacked_df, ["level", "run_id"], **stage_pass_counts)


def summarize_by_question(grades: DataFrame, questions: DataFrame) -> DataFrame:
    """Summarize each question, category and difficulty, including those with no attempts."""
    stack_expr = "stack(3, 'question', question_id, 'category', category, 'difficulty', difficulty)"
    scorecards = questions.join(
        build_scorecard(grades, ["question_id"]), "question_id", "left"
    )
    stacked_df = scorecards.selectExpr(
        f"{stack_expr} AS (level, name)", *VERDICT_COUNTS
    )
    return combine_scorecards(stacked_df, ["level", "name"]).drop("failed")


def summarize_by_model(grades: DataFrame, median_durations: DataFrame) -> DataFrame:
    """Summarize quality, cost and tool use per model. ``grades`` must have ``tool_call_count``."""
    model_metrics_df = build_scorecard(
        grades,
        ["model"],
        error_rate="count(error) / count(*)",
        total_tokens="coalesce(sum(tokens), 0)",
        total_cost="coalesce(sum(cost), 0)",
        tool_call_count="coalesce(sum(tool_call_count), 0)",
    ).withColumn("cost_per_pass", safe_divide("total_cost", "passed"))
    medians_df = median_durations.withColumnRenamed("model", "timed_model")
    return model_metrics_df.join(
        medians_df, expr("model <=> timed_model"), "left"
    ).select(
        "model",
        "attempts",
        "pass_rate",
        "error_rate",
        "total_tokens",
        "total_cost",
        "cost_per_pass",
        "tool_call_count",
        "median_duration_ms",
    )


def _with_pass_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("pass_rate", safe_divide("passed", "attempts"))
