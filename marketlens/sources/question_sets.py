"""Read and write question sets: a CSV file of questions plus one JSON file per expected result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import sql_literal, aliased_columns, quoted
from marketlens.functions.results import result_row_count
from marketlens.rules import OUT_OF_SCOPE
from marketlens.sources.csv_exports import read_csv, write_csv
from marketlens.sources.storage import replace_table

# Maps each CSV header field to its DataFrame column name.
QUESTION_HEADER = {
    "id": "question_id",
    "question": "question",
    "expected_sql": "expected_sql",
    "Category": "category",
    "Difficulty": "difficulty",
    "Business Rule Tested": "business_rule_tested",
}


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read questions from CSV. IDs stay strings to keep leading zeros; empty text becomes null."""
    schema = ", ".join(f"{quoted(field)} string" for field in QUESTION_HEADER)
    columns = (
        rf"nullif(replace({quoted(field)}, '\r'), '') AS {column}"
        for field, column in QUESTION_HEADER.items()
        if field != "id"
    )
    return read_csv(spark, path, schema).selectExpr(
        "coalesce(id, '') AS question_id", *columns
    )


def read_expected_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``expected_result`` for each ``question_id`` that has a file in ``folder``.

    Supports both manually named ``<id>.json`` files and Spark's ``question_id=<id>/`` partition
    layout. Multiple files for the same question raise an error.
    """

    def url_decode_expr(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    partition_regex = sql_literal(r"/question_id=([^/]*)/[^/]*\z")
    filename_regex = sql_literal(r"([^/]*)\.json\z")
    question_id_expr = f"""
        CASE
            WHEN path RLIKE {partition_regex} THEN {url_decode_expr(f"regexp_extract(path, {partition_regex})")}
            WHEN path RLIKE {filename_regex} THEN regexp_extract(path, {filename_regex})
        END"""
    duplicate_error = (
        "raise_error('more than one expected result for question ' || question_id)"
    )
    return (
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        .selectExpr(f"{url_decode_expr('_metadata.file_path')} AS path", "value")
        .selectExpr(
            f"{question_id_expr} AS question_id", r"btrim(value, '\uFEFF\r\n') AS text"
        )
        .filter("question_id IS NOT NULL")
        .groupBy("question_id")
        .agg(
            *aliased_columns(
                expected_result=f"if(count(*) = 1, first(text), {duplicate_error})"
            )
        )
    )


def load_golden_questions(
    spark: SparkSession, questions_path: str, results_path: str, target: str
) -> DataFrame:
    """Load a question file and its folder of expected results into ``<target>/golden_questions``.

    ``expected_rows`` is null when the expected result is missing or not an array of flat objects,
    which identifies the questions that can never pass result comparison.
    """
    questions_df = (
        read_questions(spark, questions_path)
        .join(read_expected_results(spark, results_path), "question_id", "left")
        .withColumns(
            {
                "is_out_of_scope": F.expr(f"category <=> {sql_literal(OUT_OF_SCOPE)}"),
                "expected_rows": result_row_count("expected_result"),
            }
        )
    )
    return replace_table(questions_df, f"{target}/golden_questions")


def write_question_set(df: DataFrame, questions_path: str, results_path: str) -> None:
    """Write questions and expected results to two new folders, in the loader's input format."""
    fields = (
        f"{column} AS {quoted(field)}" for field, column in QUESTION_HEADER.items()
    )
    write_csv(df.selectExpr(*fields), questions_path)
    results_df = df.filter("expected_result IS NOT NULL").select(
        "question_id", "expected_result"
    )
    # File creation dominates the write time, so parallelize it across all cores.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    results_df.repartition(parallelism, "question_id").write.partitionBy(
        "question_id"
    ).text(results_path)
