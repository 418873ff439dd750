"""Load agent responses from JSON records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, from_json, lit, when

from marketlens.evaluation.attempts import deduplicate_attempts
from marketlens.functions.calendar import to_utc_ntz
from marketlens.functions.expressions import sql_literal
from marketlens.functions.results import extract_raw_result, result_row_count
from marketlens.sources.json_records import read_record_texts
from marketlens.sources.storage import replace_table

_log = logging.getLogger(__name__)

# String fields preserve arbitrary nested JSON as JSON text. Tool calls may use either the
# input/output or the tool_input/tool_output field names.
RECORD_SCHEMA = """
    run_id bigint, question_id string, question string, model string, timestamp string,
    agent_response string, agent_sql string, agent_result string,
    tool_calls array<struct<
        tool:string, tool_input:string, tool_output:string, input:string, output:string>>,
    n_turns int, metric_queried string, declined_or_clarified boolean, tokens bigint,
    cost double, duration_ms bigint, error string, error_type string"""

_ZONED_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d:?\d\d)\z"


def read_agent_records(
    spark: SparkSession, input_dir: str, run_id: int | None = None
) -> DataFrame:
    """Read all records under ``input_dir`` with their ``file``, raw ``text`` and any ``problem``.

    Files may have any name and contain JSON Lines or multiline records. A missing run ID is taken
    from a partition directory such as ``run_id=7`` if there is one, and otherwise defaults to
    ``run_id``.
    """
    # Spark ignores trailing content after a record; wrapping the record makes it a syntax error.
    wrapped_json = expr("""concat('{"record":', text, '}')""")
    schema = f"record struct<{RECORD_SCHEMA}>, _unparsed string"
    options = {"columnNameOfCorruptRecord": "_unparsed", "allowSingleQuotes": "false"}
    timestamp_expr = f"try_cast(regexp_substr(timestamp, {sql_literal(_ZONED_TIMESTAMP_PATTERN)}) AS TIMESTAMP_LTZ)"
    validation_expr = """
        CASE
            WHEN _unparsed IS NOT NULL THEN 'not a JSON object with the declared field types'
            WHEN run_id IS NULL THEN 'no run_id'
            WHEN question_id IS NULL THEN 'no question_id'
            WHEN timestamp IS NOT NULL AND recorded_at IS NULL
                THEN 'timestamp is not ISO 8601 with a zone'
        END"""
    tool_calls_expr = """
        transform(tool_calls, call -> if(call IS NULL, NULL, struct(
            call.tool AS tool,
            coalesce(call.tool_input, call.input) AS tool_input,
            coalesce(call.tool_output, call.output) AS tool_output)))"""
    path_run_id = expr("try_cast(regexp_extract(file, '/run_id=([0-9]+)/') AS BIGINT)")
    raw_result = coalesce(extract_raw_result("text", "agent_result"), "agent_result")
    return (
        read_record_texts(spark, input_dir)
        .withColumn("parsed", from_json(wrapped_json, schema, options))
        .select("file", "text", "parsed.record.*", "parsed._unparsed")
        .withColumns(
            {
                "run_id": coalesce("run_id", path_run_id, lit(run_id)),
                "recorded_at": to_utc_ntz(timestamp_expr),
                "agent_result": when(expr("agent_result IS NOT NULL"), raw_result),
                "tool_calls": expr(tool_calls_expr),
            }
        )
        .withColumn("problem", expr(validation_expr))
        .drop("timestamp", "_unparsed")
    )


def load_agent_runs(
    spark: SparkSession, source: str, target: str, run_id: int | None = None
) -> DataFrame:
    """Load a directory of records into ``<target>/agent_runs``, one row per attempt.

    Invalid records are quarantined in ``<target>/rejected_agent_records`` with their file path,
    raw text and validation error. Both tables are overwritten on each load.
    """
    records_df = read_agent_records(spark, source, run_id)
    records_df = records_df.withColumn(
        "text", expr("nvl2(problem, text, NULL)")
    ).persist()
    rejected_df = records_df.filter("problem IS NOT NULL").select(
        "file", "problem", "text"
    )
    attempts_df = (
        deduplicate_attempts(records_df.filter("problem IS NULL"))
        .withColumn("result_rows", result_row_count("agent_result"))
        .selectExpr(
            "run_id",
            "question_id",
            "question",
            "model",
            "recorded_at",
            "agent_response",
            "agent_sql",
            "agent_result",
            "result_rows",
            "tool_calls",
            "n_turns",
            "metric_queried",
            "declined_or_clarified",
            "tokens",
            "cost",
            "duration_ms",
            "error",
            "error_type",
        )
    )
    try:
        quarantined_df = replace_table(rejected_df, f"{target}/rejected_agent_records")
        loaded_df = replace_table(attempts_df, f"{target}/agent_runs")
    finally:
        records_df.unpersist()
    if rejected_count := quarantined_df.count():
        _log.warning(
            "%d records were set aside in %s/rejected_agent_records",
            rejected_count,
            target,
        )
    return loaded_df
