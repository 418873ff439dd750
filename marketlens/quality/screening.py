"""Classify source rows as passing every data test or needing to be quarantined."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from marketlens.functions.expressions import sql_literal_list, aliased_columns
from marketlens.models.staging import ITEM_KEY, PAYMENT_KEY, STAGING_MODELS
from marketlens.operators.lookups import (
    flag_candidates,
    find_duplicate_values,
    short_hash,
)
from marketlens.quality.audits import REQUIRED_COLUMNS
from marketlens.quality.checks import orphans
from marketlens.quality.runner import DataTest, Field
from marketlens.quality.suites import STAGING_TESTS
from marketlens.session import materialize, run_concurrently
from marketlens.sources.tables import Tables

KEPT = "kept"

_TABLE_OF_MODEL = {model: inputs[0] for model, (_, inputs) in STAGING_MODELS.items()}
_UNIQUE_KEYS = {"raw_order_items": ITEM_KEY, "raw_order_payments": PAYMENT_KEY}
# All parent keys are looked up together, so each key is tagged with its model's ID.
_NUMBER_OF_MODEL = {model: model_id for model_id, model in enumerate(STAGING_MODELS)}


def screen_sources(spark: SparkSession, sources: Tables) -> dict[str, DataFrame]:
    """Return each staged source table with an ``outcome`` column set to the first match below.

    - ``null_value``: a required column is null;
    - ``unaccepted_value``: a value is not among its column's accepted values;
    - ``missing_parent``: the referenced parent row is missing or was itself rejected;
    - ``conflicting_key``: the remaining items or payments with the same key are not all identical;
    - ``copy``: the item or payment is an exact duplicate of one that is kept;
    - ``kept``: the row passed every check.

    Missing and duplicate keys are detected from the key columns alone. Only candidate violations
    are then shuffled as full rows and classified; all other rows come directly from a source scan.
    """
    parent_tables = {
        table: [
            _TABLE_OF_MODEL[test.parent.model]
            for test in _get_staging_tests(table, "relationships")
        ]
        for table in _TABLE_OF_MODEL.values()
    }
    screened: dict[str, DataFrame] = {}
    sorter = TopologicalSorter(parent_tables)
    sorter.prepare()
    while ready := sorter.get_ready():
        missing_keys_df = _find_missing_parent_keys(ready, sources, screened)
        jobs = {
            table: partial(_screen_table, table, sources[table], missing_keys_df)
            for table in ready
        }
        screened |= run_concurrently(spark, jobs)
        sorter.done(*ready)
    return screened


def _get_staging_tests(table: str, kind: str) -> list[DataTest]:
    return [
        t
        for t in STAGING_TESTS
        if t.kind == kind and _TABLE_OF_MODEL[t.field.model] == table
    ]


def _get_foreign_keys(table: str) -> dict[str, Field]:
    """Map each foreign key column of the table to the parent field it references."""
    return {
        test.field.column: test.parent
        for test in _get_staging_tests(table, "relationships")
    }


def _find_missing_parent_keys(
    tables: Iterable[str], sources: Tables, screened: Tables
) -> DataFrame | None:
    """Return the (``parent``, ``key``) pairs referenced by ``tables`` that have no valid parent row.

    Each table is scanned once for all its foreign keys. Return None if there are no foreign keys.
    """
    foreign_keys = {
        table: columns for table in tables if (columns := _get_foreign_keys(table))
    }
    if not foreign_keys:
        return None

    def get_valid_keys(parent: Field) -> DataFrame:
        valid_df = screened[_TABLE_OF_MODEL[parent.model]].filter(
            col("outcome") == KEPT
        )
        return _keys(valid_df, {parent.column: parent})

    parents = sorted(
        {parent for columns in foreign_keys.values() for parent in columns.values()}
    )
    foreign_key_dfs = (
        _keys(sources[table], columns) for table, columns in foreign_keys.items()
    )
    parent_keys_df = reduce(DataFrame.union, map(get_valid_keys, parents))
    missing_keys_df = orphans(
        reduce(DataFrame.union, foreign_key_dfs), "key", parent_keys_df, by=["parent"]
    )
    return materialize(missing_keys_df.select("parent", "key"))


def _keys(rows: DataFrame, columns: Mapping[str, Field]) -> DataFrame:
    """Unpivot the key columns into one (``parent``, ``key``) pair per row and column."""
    stack_rows = (
        f"{_NUMBER_OF_MODEL[parent.model]}, {column}"
        for column, parent in columns.items()
    )
    return rows.selectExpr(
        f"stack({len(columns)}, {', '.join(stack_rows)}) AS (parent, key)"
    )


def _screen_table(table: str, rows: DataFrame, missing: DataFrame | None) -> DataFrame:
    classified_df = rows.withColumn("outcome", _row_level_outcome(table))
    parent_ids = {
        column: _NUMBER_OF_MODEL[key.model]
        for column, key in _get_foreign_keys(table).items()
    }
    unique_key = _UNIQUE_KEYS.get(table, ())
    if not parent_ids and not unique_key:
        return classified_df

    valid_df, candidates_df = _split_violation_candidates(
        classified_df, parent_ids, missing, unique_key
    )
    outcome = expr(f"if(outcome = '{KEPT}' AND is_orphan, 'missing_parent', outcome)")
    for column, parent_id in parent_ids.items():
        orphan_keys_df = missing.filter(f"parent = {parent_id}").selectExpr(
            f"key AS {column}"
        )
        joined_df = candidates_df.join(
            orphan_keys_df.withColumn("is_orphan", lit(True)), column, "left"
        )
        candidates_df = joined_df.withColumn("outcome", outcome).select(
            *classified_df.columns
        )
    if unique_key:
        candidates_df = _classify_duplicate_keys(candidates_df, unique_key)
    return valid_df.unionByName(materialize(candidates_df))


def _row_level_outcome(table: str) -> Column:
    """Build the outcome expression for the checks that do not depend on other rows."""
    _, required = REQUIRED_COLUMNS.get(table, ((), ()))
    checks = [(f"{column} IS NULL", "null_value") for column in required]
    for test in _get_staging_tests(table, "accepted_values"):
        checks.append(
            (
                f"{test.field.column} NOT IN ({sql_literal_list(test.values)})",
                "unaccepted_value",
            )
        )
    for test in _get_staging_tests(table, "relationships"):
        checks.append((f"{test.field.column} IS NULL", "missing_parent"))
    outcome_exprs = (when(expr(condition), outcome) for condition, outcome in checks)
    return coalesce(*outcome_exprs, lit(KEPT))


def _split_violation_candidates(
    rows: DataFrame,
    parents: Mapping[str, int],
    missing: DataFrame | None,
    unique_key: tuple[str, ...],
) -> tuple[DataFrame, DataFrame]:
    """Split into known-valid rows and candidate violations, which include all duplicate-key rows.

    All keys of a row are checked against the same candidate hashes, so Spark builds the filter
    only once.
    """
    hashes = {
        column: short_hash(lit(parent_id), column)
        for column, parent_id in parents.items()
    }
    candidate_hash_dfs = []
    if parents:
        orphan_keys_df = missing.filter(col("parent").isin(*parents.values()))
        candidate_hash_dfs.append(
            orphan_keys_df.select(short_hash("parent", "key").alias("key_hash"))
        )
    if unique_key:
        hashes["own_key"] = short_hash(*unique_key)
        key_hashes_df = rows.select(hashes["own_key"].alias("key_hash"))
        candidate_hash_dfs.append(
            materialize(find_duplicate_values(key_hashes_df, "key_hash"))
        )
    flagged_df = rows
    candidate_hashes_df = reduce(DataFrame.union, candidate_hash_dfs)
    for name, key_hash in hashes.items():
        hashed_df = flagged_df.withColumn("key_hash", key_hash)
        flagged_df = flag_candidates(
            hashed_df, "key_hash", candidate_hashes_df, f"doubts_{name}"
        )
    is_candidate = expr(
        " OR ".join([f"outcome <> '{KEPT}'", *(f"doubts_{n}" for n in hashes)])
    )
    # A literal outcome lets Spark prune this scan when a query filters for other outcomes only.
    valid_df = flagged_df.filter(~is_candidate).withColumn("outcome", lit(KEPT))
    return valid_df.select(*rows.columns), flagged_df.filter(is_candidate).select(
        *rows.columns
    )


def _classify_duplicate_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Mark differing rows with the same key as ``conflicting_key`` and extra duplicates as ``copy``.

    Uses an aggregation and a join instead of a window so that a skewed key is spread across tasks.
    """
    numbered_df = materialize(rows.withColumn("number", monotonically_increasing_id()))
    duplicate_keys_df = materialize(
        numbered_df.filter(col("outcome") == KEPT)
        .groupBy(*rows.columns)
        .agg(*aliased_columns(copies="count(*)", chosen="min(number)"))
        .groupBy(*key)
        .agg(
            *aliased_columns(
                versions="count(*)", copies="sum(copies)", chosen="min(chosen)"
            )
        )
        .filter("copies > 1")
    )
    outcome = f"""
        CASE
            WHEN outcome <> '{KEPT}' THEN outcome
            WHEN versions > 1 THEN 'conflicting_key'
            WHEN number <> chosen THEN 'copy'
            ELSE outcome
        END"""
    classified_df = numbered_df.join(duplicate_keys_df, list(key), "left").withColumn(
        "outcome", expr(outcome)
    )
    return classified_df.select(*rows.columns)
