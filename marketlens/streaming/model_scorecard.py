"""Incrementally compute each model's daily pass rate from a stream of agent runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.evaluation.attempts import ATTEMPT_KEY, deduplicate_attempts
from marketlens.evaluation.grading import grade_attempts
from marketlens.evaluation.scorecards import combine_scorecards, build_scorecard
from marketlens.sources.tables import read_source
from marketlens.streaming.feeds import Feed, consume_feed
from marketlens.streaming.tables import MergeTable

RUNS_PER_PARTITION = 1024

_SCORECARD_KEY = ["run_date", "model"]
_GRADES_SCHEMA = """
    run_id bigint, question_id string, run_date date, model string, stage string, verdict string,
    batch bigint"""
_SCORECARD_SCHEMA = """
    run_date date, model string, attempts bigint, passed bigint, failed bigint, unresolved bigint,
    pass_rate double"""


def model_scorecard_table(spark: SparkSession, target: str) -> MergeTable:
    """Return the scorecard table, with one row per UTC day and model. Each batch rewrites it."""

    def merge(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return combine_scorecards(existing_df.unionByName(batch_df), _SCORECARD_KEY)

    return MergeTable(spark, f"{target}/model_scorecard", _SCORECARD_SCHEMA, merge)


def streamed_grades_table(spark: SparkSession, target: str) -> MergeTable:
    """Return the table of grades, tagged with their ``batch`` and range-partitioned by run ID."""
    path = f"{target}/streamed_grades"
    partition_expr = f"coalesce(run_id DIV {RUNS_PER_PARTITION}, 0)"
    return MergeTable(
        spark, path, _GRADES_SCHEMA, DataFrame.unionByName, partition_expr
    )


def stream_model_scorecard(
    spark: SparkSession, runs: Feed, source: str, target: str
) -> DataFrame:
    """Grade each new attempt against the questions in ``source`` and add it to the scorecard.

    Grades are stored in ``<target>/streamed_grades``, which is also used to deduplicate records
    across batches, however late they arrive. Returns the updated scorecard.
    """
    grades_table = streamed_grades_table(spark, target)
    scorecard_table = model_scorecard_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_attempts = deduplicate_attempts(batch_df).join(
            grades_table.read_near(batch_df), ATTEMPT_KEY, "left_anti"
        )
        graded_df = grade_attempts(
            new_attempts, read_source(spark, source, "golden_questions")
        )
        columns = (
            *ATTEMPT_KEY,
            "date(recorded_at) AS run_date",
            "model",
            "stage",
            "verdict",
        )
        grades_table.commit(
            batch_id, graded_df.selectExpr(*columns, f"{batch_id}L AS batch")
        )
        batch_grades = grades_table.read_near(batch_df).filter(col("batch") == batch_id)
        scorecard_table.commit(batch_id, build_scorecard(batch_grades, _SCORECARD_KEY))

    consume_feed(
        spark, runs, "agent_runs", f"{scorecard_table.path}/_checkpoint", process_batch
    )
    return scorecard_table.read()
