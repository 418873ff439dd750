"""Extract single-line and multiline JSON records from a directory, regardless of file names."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
)

from marketlens.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_BRACE_PATTERN = r'"(?:[^"\\]++|\\.)*+"?|[^"{}]++'
_OBJECT_AT_LINE_START = re.compile(r"^[ \t]*(?=\{)", re.MULTILINE)
_LINE_END = re.compile(r"[ \t]*$", re.MULTILINE)


def read_record_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``file`` and ``text`` of each record under ``input_dir`` and any text in between.

    Non-hidden files are read line by line, so large files are split across tasks. A file is
    reassembled in a single task only if one of its lines has more closing than opening braces.
    """
    lines_df = (
        spark.read.text(input_dir, recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            r"ltrim('\uFEFF', make_valid_utf8(value)) AS text",
        )
        .filter(r"text RLIKE '\\S'")
    )
    braces = regexp_replace("text", _NON_BRACE_PATTERN, "")
    has_extra_closing_brace = 2 * length(replace(braces, lit("{"))) > length(braces)
    layouts_df = lines_df.groupBy("file").agg(
        bool_or(has_extra_closing_brace).alias("spans_lines")
    )
    multiline_files_df = materialize(layouts_df.filter("spans_lines"))
    if multiline_files_df.isEmpty():
        return lines_df.drop("block")
    reassembled_df = (
        lines_df.withColumn("line", monotonically_increasing_id())
        .join(multiline_files_df, "file", "left_semi")
        .groupBy("file")
        .applyInArrow(_reassemble_records, "file string, text string")
    )
    return (
        lines_df.join(multiline_files_df, "file", "left_anti")
        .drop("block")
        .union(reassembled_df)
    )


def _reassemble_records(lines: pa.Table) -> pa.Table:
    sorted_lines = lines.sort_by([("block", "ascending"), ("line", "ascending")])
    chunks = (
        chunk.strip()
        for chunk in _split_records("\n".join(sorted_lines["text"].to_pylist()))
    )
    texts = list(filter(None, chunks))
    return pa.table({"file": pa.repeat(lines["file"][0], len(texts)), "text": texts})


def _split_records(content: str) -> Iterator[str]:
    """Split ``content`` before and after each JSON object that occupies complete lines."""
    decoder = json.JSONDecoder(parse_int=str)
    offset = 0
    for start_match in _OBJECT_AT_LINE_START.finditer(content):
        if start_match.end() < offset:
            continue
        try:
            _, end = decoder.raw_decode(content, start_match.end())
        except (json.JSONDecodeError, RecursionError):
            continue
        if _LINE_END.match(content, end):
            yield content[offset : start_match.end()]
            yield content[start_match.end() : end]
            offset = end
    yield content[offset:]
