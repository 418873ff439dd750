"""Compute the expected result of every standard question."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.results import result_row_count
from marketlens.metrics.combined import order_subtotals
from marketlens.metrics.subtotals import SummarisedMarts
from marketlens.models.catalog import FACTS
from marketlens.models.marts import Marts, open_marts
from marketlens.plans.build import store_marts
from marketlens.questions.standard import QUESTIONS, Answer
from marketlens.session import create_literal_df, resolve_output_dir, run_concurrently
from marketlens.sources.question_sets import write_question_set
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.storage import next_version_folder, replace_table
from marketlens.sources.tables import SourceFolder

# Daily subtotals by these dimensions cover three quarters of the questions.
_SHARED_DIMENSIONS = (
    ["region", "day_of_week"],
    ["category"],
    ["department"],
    ["is_intra_state"],
    ["seller_state"],
)


def build_answer_key(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Answer the 37 answerable questions in one run, and return them with their results as JSON.

    If ``source`` contains source tables, the required marts are first materialized in
    ``<target>/marts`` to avoid repeating their joins for each question. The full question set then
    replaces the previous version in ``target``. It is written as the ``golden_questions`` table for
    grading, and as ``question_file`` and ``expected_results`` (one file per question) for manual
    review and editing.
    """
    target = resolve_output_dir(spark, target)
    warehouse_dir = open_marts(spark, source).folder
    marts = SummarisedMarts(spark, warehouse_dir or f"{target}/marts")
    if warehouse_dir is None:
        required_marts = [*FACTS, "dim_customers", "dim_products"]
        store_marts(spark, SourceFolder(spark, source), marts, required_marts)
    add_shared_subtotals(spark, marts)

    jobs = {
        str(q.number): partial(_answer_to_json, spark, marts, q.answer)
        for q in QUESTIONS
        if q.answer
    }
    results = run_concurrently(spark, jobs)
    rows = (
        (
            str(q.number),
            q.text,
            None,
            q.category,
            q.difficulty,
            q.rule,
            results.get(str(q.number)),
        )
        for q in QUESTIONS
    )
    questions = create_literal_df(spark, rows, SCHEMAS["golden_questions"])
    write_question_set(
        questions,
        next_version_folder(spark, f"{target}/question_file"),
        next_version_folder(spark, f"{target}/expected_results"),
    )
    return (
        replace_table(questions, f"{target}/golden_questions")
        .filter("expected_result IS NOT NULL")
        .withColumn("expected_rows", result_row_count("expected_result"))
        .drop("expected_sql")
    )


def add_shared_subtotals(spark: SparkSession, marts: SummarisedMarts) -> None:
    """Pre-aggregate the subtotals shared by several questions to avoid fact table scans."""
    marts.subtotals += order_subtotals(marts, *_SHARED_DIMENSIONS)


def _answer_to_json(spark: SparkSession, marts: Marts, answer: Answer) -> str:
    """Collect an answer as a JSON array. Results are small: regions, categories or periods."""
    sorted_rows_expr = "sort_array(collect_list(struct(*)))"
    json_df = answer(spark, marts).selectExpr(
        f"to_json({sorted_rows_expr}, map('ignoreNullFields', 'false'))"
    )
    return json_df.first()[0]
