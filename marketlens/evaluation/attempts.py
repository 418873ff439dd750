"""Deduplicate agent records into attempts and explode their results into cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from marketlens.functions.results import number_value, result_rows

ATTEMPT_KEY = ["run_id", "question_id"]


def deduplicate_attempts(runs: DataFrame) -> DataFrame:
    """Return one row per attempt. Records with the same key are duplicates, so any can be kept."""
    return runs.dropDuplicates(ATTEMPT_KEY)


def explode_result_cells(
    attempts: DataFrame, result_col: str = "agent_result"
) -> DataFrame:
    """Explode each attempt's result into one row per cell, with 1-based row and column positions.

    Each value goes in either ``number_value`` or ``text_value``; both are null for a null cell.
    Results that are not a JSON array of flat objects produce no rows.
    """
    return (
        attempts.select(
            *ATTEMPT_KEY, posexplode(result_rows(result_col)).alias("row", "object")
        )
        .selectExpr(*ATTEMPT_KEY, "row", "posexplode(object) AS (place, name, value)")
        .withColumn("number_value", number_value("value"))
        .selectExpr(
            *ATTEMPT_KEY,
            "row + 1L AS row_position",
            "place + 1L AS column_position",
            "name AS column_name",
            "if(number_value IS NULL, value, NULL) AS text_value",
            "number_value",
        )
    )
