"""Shared test helpers for locating sample data, running DuckDB queries and comparing results."""

import math
import os
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def get_sample_data_path(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_records(frame: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in frame.collect()]


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples, sorted with nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def count_table_scans(frame: DataFrame, table: str) -> int:
    """Count the Parquet scans of ``table`` in the physical plan of ``frame``."""
    leaves = frame._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    files_per_scan = (
        node.relation().inputFiles() for node in nodes if "parquet" in node.nodeName()
    )
    return sum(any(f"/{table}" in path for path in paths) for paths in files_per_scan)


def collect_concurrently(
    jobs: Mapping[Hashable, Callable[[], DataFrame]],
) -> dict[Hashable, Future]:
    """Collect small queries concurrently. Errors are raised in the test that reads the future."""
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(lambda job=job: collect_records(job()))
            for key, job in jobs.items()
        }


def assert_same_records(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the records match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sort_records(actual), _sort_records(expected)):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``frame`` matches the result of running ``sql`` in DuckDB over ``data_dir``."""
    assert_same_records(collect_records(frame), run_duckdb_query(data_dir, sql))


def _sort_records(records: Iterable[dict]) -> list[dict]:
    def sort_key(record: dict) -> list:
        values = [value for _, value in sorted(record.items())]
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in values
        ]
        return [non_float_key, [value for value in values if isinstance(value, float)]]

    return sorted(records, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
