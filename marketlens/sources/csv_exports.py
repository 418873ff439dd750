"""Load the marketplace's CSV exports into typed tables."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_csv, lit, raise_error, when
from pyspark.sql.types import StringType, StructType

from marketlens.functions.expressions import aliased_columns
from marketlens.rules import DEFAULT_DEPARTMENTS
from marketlens.session import create_literal_df, run_concurrently
from marketlens.sources.schemas import MARKETPLACE_SCHEMAS
from marketlens.sources.storage import exists, replace_table
from marketlens.sources.tables import Tables

_log = logging.getLogger(__name__)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_ROW_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Tables with free-text columns, which are likely to contain line breaks.
_FREE_TEXT_TABLES = {"raw_order_reviews"}
# Spark error conditions raised for a mismatched header or a malformed line.
_READ_ERRORS = (
    "FAILED_READ_FILE",
    "MALFORMED_RECORD_IN_PARSING",
    "USER_RAISED_EXCEPTION",
)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line is not a complete CSV row. The scan is split across tasks."""
    quoted_lines_df = spark.read.text(path).filter(col("value").contains('"'))
    return not quoted_lines_df.filter(~col("value").rlike(_ROW_PATTERN)).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    line_breaks: bool | None = None,
    scan_first: bool = True,
) -> DataFrame:
    """Read a UTF-8 CSV file or directory with header rows, using the given schema.

    A byte order mark, CRLF line endings and a missing final newline are accepted. A header or value
    that does not match the schema fails the read, since it would otherwise load as nulls.

    Large files are split across tasks unless they have quoted ``line_breaks``, which require one
    task per file. If ``line_breaks`` is None, a pre-scan detects them. With ``scan_first=False``,
    lines are validated during parsing instead, and the read fails if the pre-scan was needed.
    """
    if line_breaks is None:
        if not scan_first and (header := _detect_standard_header(spark, path, schema)):
            return _read_single_line_csv(spark, path, schema, header)
        line_breaks = has_quoted_line_breaks(spark, path)
    return spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=line_breaks,
        mode="FAILFAST",
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new directory as CSV that round-trips losslessly through ``read_csv``."""
    rows.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def load_source_files(
    spark: SparkSession,
    source: str,
    target: str,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load each ``<source>/<table>.csv`` into ``<target>/<table>``, overwriting the previous load.

    ``files`` overrides the file name or glob pattern per table. Exports without a department table
    use the default departments. Returns the ``column_profile`` of the written tables, for
    reconciliation against the exporter's counts.
    """
    files = files or {}
    if unknown_tables := files.keys() - MARKETPLACE_SCHEMAS.keys():
        raise ValueError(f"no such tables: {sorted(unknown_tables)}")

    def load_table(name: str) -> DataFrame:
        path = f"{source}/{files.get(name, f'{name}.csv')}"
        schema = MARKETPLACE_SCHEMAS[name]
        if (
            name == "category_departments"
            and name not in files
            and not exists(spark, path)
        ):
            default_rows = [
                (c, d)
                for d, categories in DEFAULT_DEPARTMENTS.items()
                for c in categories
            ]
            df = create_literal_df(spark, default_rows, schema)
        elif name in _FREE_TEXT_TABLES:
            df = read_csv(spark, path, schema)
        else:
            return _store_in_one_scan(spark, path, schema, f"{target}/{name}")
        return replace_table(df, f"{target}/{name}")

    jobs = {name: partial(load_table, name) for name in MARKETPLACE_SCHEMAS}
    return column_profile(spark, run_concurrently(spark, jobs))


def column_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the row, non-null, distinct and character counts for each column.

    The counts ignore changes a CSV round trip may cause: empty strings are treated as null, and
    carriage returns are excluded. ``char_count`` is null for non-string columns.
    """
    columns: list[tuple[int, str, str, bool]] = []
    unpivoted_dfs = []
    for table, df in tables.items():
        stack_args = []
        for field in df.schema:
            is_text = isinstance(field.dataType, StringType)
            stack_args.append(
                f"{len(columns)}, {_profile_key_expr(field.name, is_text)}"
            )
            columns.append((len(columns), table, field.name, is_text))
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
        unpivoted_dfs.append(df.selectExpr(f"{stack_expr} AS (place, text, code)"))
    counts_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("place", "text", "code")
        .agg(
            *aliased_columns(
                count="count(*)", is_filled="text IS NOT NULL OR code IS NOT NULL"
            )
        )
        .groupBy("place")
        .agg(
            *aliased_columns(
                row_count="sum(count)",
                filled_count="sum(if(is_filled, count, 0))",
                distinct_count="count_if(is_filled)",
                char_count="sum(length(text) * count)",
            )
        )
    )
    metadata_schema = (
        "place int, table_name string, column_name string, is_text boolean"
    )
    return (
        create_literal_df(spark, columns, metadata_schema)
        .join(counts_df, "place", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "filled_count",
            "distinct_count",
            "if(is_text, char_count, NULL) AS char_count",
        )
    )


def _store_in_one_scan(
    spark: SparkSession, path: str, schema: str, table: str
) -> DataFrame:
    """Load CSV into ``table`` assuming one row per line, retrying with a pre-scan on read errors.

    The aborted write never becomes visible, and the retry raises if the files are malformed.
    """
    try:
        return replace_table(read_csv(spark, path, schema, scan_first=False), table)
    except (Py4JJavaError, PySparkException) as error:
        if not any(condition in str(error) for condition in _READ_ERRORS):
            raise
    _log.warning("%s could not be loaded line by line and is read again", path)
    return replace_table(read_csv(spark, path, schema), table)


def _detect_standard_header(spark: SparkSession, path: str, schema: str) -> str | None:
    """Return the first line if it matches the schema's column names, all quoted or all unquoted."""
    column_names = StructType.fromDDL(schema).names
    expected_headers = (
        ",".join(column_names),
        ",".join(f'"{name}"' for name in column_names),
    )
    first_row = spark.read.text(path).first()
    return (
        first_row.value if first_row and first_row.value in expected_headers else None
    )


def _read_single_line_csv(
    spark: SparkSession, path: str, schema: str, header: str
) -> DataFrame:
    """Parse each line as one row, failing on a header mismatch or an unclosed quote.

    A sentinel column is appended to each line; an unclosed quote consumes it and fails the parse.
    """
    # This separator and quote never occur in a line, so Spark validates headers without splitting.
    options = {"header": True, "enforceSchema": False, "sep": "\r", "quote": "\n"}
    lines_df = spark.read.csv(path, StructType().add(header, "string"), **options).toDF(
        "line"
    )
    unsupported_char_error = raise_error(
        "from_csv would take U+FFFF for the end of the line"
    )
    line = when(lines_df.line.contains("￿"), unsupported_char_error).otherwise(
        lines_df.line
    )
    line_with_sentinel = concat(line, lit(",0"))
    row = from_csv(
        line_with_sentinel, f"{schema}, _end int", {"escape": '"', "mode": "FAILFAST"}
    )
    return lines_df.select(row.alias("row")).select("row.*").drop("_end")


def _profile_key_expr(column: str, is_text: bool) -> str:
    """Return SQL for a column's (text, hash) grouping key, where at most one field is non-null.

    Formatting numbers and timestamps is slow, and xxhash64 is collision-free up to 64-bit values.
    """
    if is_text:
        return rf"nullif(replace({column}, '\r'), ''), bigint(NULL)"
    return f"string(NULL), nvl2({column}, xxhash64({column}), NULL)"
