"""Data test definitions and a runner that evaluates them in a single aggregation."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketlens.functions.expressions import sql_literal_list, aliased_columns
from marketlens.operators.lookups import split_duplicate_candidates
from marketlens.sources.tables import Tables


class Field(NamedTuple):
    """A reference to a column of a model."""

    model: str
    column: str


@dataclass(frozen=True)
class DataTest:
    """A data quality test on a field. ``parent`` and ``values`` define the allowed values."""

    kind: str
    field: Field
    parent: Field | None = None
    values: tuple[str | int, ...] = ()


def not_null(model: str, *columns: str) -> list[DataTest]:
    """Define a not-null test for each column. Each row with a null counts as one failure."""
    return [DataTest("not_null", Field(model, column)) for column in columns]


def primary_key(model: str, column: str) -> list[DataTest]:
    """Define ``not_null`` and ``unique`` tests. Each duplicated value counts as one failure."""
    return [*not_null(model, column), DataTest("unique", Field(model, column))]


def relationships(model: str, **parents: str) -> list[DataTest]:
    """Define referential integrity tests against the same-named column of each parent model.

    Each row whose value is missing from the parent counts as one failure.
    """
    return [
        DataTest("relationships", Field(model, column), Field(parent, column))
        for column, parent in parents.items()
    ]


def accepted_values(
    model: str,
    column: str,
    values: Sequence[str | int],
    or_listed_in: str | None = None,
) -> list[DataTest]:
    """Define a test that each value is in ``values`` or in the ``or_listed_in`` lookup model.

    Each distinct invalid value counts as one failure.
    """
    lookup = Field(or_listed_in, column) if or_listed_in else None
    return [DataTest("accepted_values", Field(model, column), lookup, tuple(values))]


class _CountGroup(NamedTuple):
    """Identifies values counted together: a key and its foreign keys, or a field's nulls."""

    owner: Field
    counts_nulls: bool


def run_tests(
    models: Tables, tests: Sequence[DataTest], rescan: bool = False
) -> DataFrame:
    """Return one row per test: ``model``, ``column_name``, ``test``, ``failures`` and ``passed``.

    Every test can be evaluated from the value counts of a field and its parent, so each model is
    scanned once and all values are counted in a single shuffle, with no join. Partial aggregation
    reduces a hot key to one row per task.

    Use ``rescan`` for models that are cheap to read. Keys that only need a uniqueness check are
    then scanned separately first and shuffled as short hashes. The main scan keeps their values
    only where the hash is a duplicate candidate.
    """
    group_fields: dict[_CountGroup, list[Field]] = {}
    for test in tests:
        fields = group_fields.setdefault(
            _get_count_group(test), [_get_count_group(test).owner]
        )
        if test.field not in fields:
            fields.append(test.field)
    group_ids = {group: group_id for group_id, group in enumerate(group_fields)}

    unhashed_groups = {
        _get_count_group(test)
        for test in tests
        if not (rescan and test.kind == "unique")
    }
    hashed_group_ids = {
        group: group_id
        for group, group_id in group_ids.items()
        if group not in unhashed_groups
    }
    values_df = _unpivot_fields(models, group_fields, group_ids)
    if hashed_group_ids:
        is_hashed = f"tally IN ({sql_literal_list(hashed_group_ids.values())})"
        keys_df = _unpivot_fields(models, group_fields, hashed_group_ids)
        _, values_df = split_duplicate_candidates(
            values_df, "tally", "value", where=is_hashed, keys=keys_df
        )

    max_slots = max(map(len, group_fields.values()))
    value_counts_df = values_df.groupBy("tally", "value").agg(
        *aliased_columns(
            **{f"seen_{slot}": f"count_if(slot = {slot})" for slot in range(max_slots)}
        )
    )
    failure_exprs = {
        f"failures_{index}": "coalesce(sum(if(tally = {}, {}, 0L)), 0)".format(
            group_ids[_get_count_group(test)],
            _failure_count_expr(
                test, group_fields[_get_count_group(test)].index(test.field)
            ),
        )
        for index, test in enumerate(tests)
    }
    stack_args = ", ".join(
        f"{sql_literal_list([*test.field, test.kind])}, {name}"
        for test, name in zip(tests, failure_exprs)
    )
    return (
        value_counts_df.agg(*aliased_columns(**failure_exprs))
        .selectExpr(
            f"stack({len(tests)}, {stack_args}) AS (model, column_name, test, failures)"
        )
        .selectExpr("*", "failures = 0 AS passed")
    )


def _get_count_group(test: DataTest) -> _CountGroup:
    return _CountGroup(test.parent or test.field, test.kind == "not_null")


def _unpivot_fields(
    models: Tables,
    group_fields: dict[_CountGroup, list[Field]],
    group_ids: dict[_CountGroup, int],
) -> DataFrame:
    """Unpivot the fields to count into (tally, slot, value) rows.

    ``tally`` is the group ID and ``slot`` is the field's index in the group; slot 0 is its owner.
    """
    stack_rows_by_model = defaultdict(list)
    for group, group_id in group_ids.items():
        for slot, (model, column) in enumerate(group_fields[group]):
            value, predicate = (
                ("NULL", "IS NULL") if group.counts_nulls else (column, "IS NOT NULL")
            )
            stack_rows_by_model[model].append(
                f"{group_id}, {slot}, string({value}), {column} {predicate}"
            )
    unpivoted_dfs = (
        models[model].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (tally, slot, value, wanted)"
        )
        for model, stack_rows in stack_rows_by_model.items()
    )
    return reduce(DataFrame.union, unpivoted_dfs).filter("wanted")


def _failure_count_expr(test: DataTest, slot: int) -> str:
    """Return a SQL expression for the number of failures that one distinct value contributes."""
    count_col = f"seen_{slot}"
    match test.kind:
        case "not_null":
            return count_col
        case "unique":
            return f"bigint({count_col} > 1)"
        case "relationships":
            return f"if(seen_0 = 0, {count_col}, 0)"
        case "accepted_values":
            in_lookup = "seen_0 > 0" if test.parent else "false"
            in_values = (
                f"value IN ({sql_literal_list(map(str, test.values))})"
                if test.values
                else "false"
            )
            return f"bigint({count_col} > 0 AND NOT ({in_lookup} OR {in_values}))"
    raise ValueError(f"unknown kind of test: {test.kind!r}")
