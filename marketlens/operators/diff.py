"""Differences between two tables of any size.

Both comparisons stack the two sides and aggregate once. Nulls then group together without special
care, and many copies of one row are reduced before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from marketlens.functions.expressions import sql_literal, aliased_columns, quoted


@dataclass(frozen=True)
class Tolerance:
    """Numbers agree if ``|actual - expected| <= absolute + relative * |expected|``."""

    relative: float = 1e-4
    absolute: float = 1e-9

    def __post_init__(self) -> None:
        if not (0 <= self.relative < 1 and self.absolute >= 0):
            raise ValueError(
                "a tolerance cannot be negative, and its relative part is below 1"
            )

    def allows(self, expected: str, actual: str) -> str:
        """The test as SQL. It is false, not null, if a number is missing or not finite."""
        bound = f"{sql_literal(self.absolute)} + {sql_literal(self.relative)} * abs(double({expected}))"
        gap = f"abs(double(try_subtract({actual}, {expected})))"
        return f"coalesce({gap} <= {bound} AND {gap} < double('Infinity'), false)"


DEFAULT_TOLERANCE = Tolerance()
EXACT = Tolerance(0, 0)


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Each row that the tables hold a different number of times, with both counts."""
    return (
        _union_with_source_flag(expected, actual)
        .groupBy(*map(quoted, expected.columns))
        .agg(
            *aliased_columns(
                expected_count="count_if(_expected)",
                actual_count="count_if(NOT _expected)",
            )
        )
        .filter("expected_count <> actual_count")
    )


def diff_by_key(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Each key that differs, with ``expected_<column>`` and ``actual_<column>`` for the rest.

    ``difference_type`` is ``missing`` or ``extra`` if only one table has the key, ``repeated`` if
    a table has it more than once, and ``changed`` if a number is out of tolerance or any other
    value is unequal.
    """
    stacked = _union_with_source_flag(expected, actual)
    sides: dict[str, str] = {}
    agreements = ["true"]
    for name in (column for column in expected.columns if column not in keys):
        sides[f"expected_{name}"] = f"max(if(_expected, {quoted(name)}, NULL))"
        sides[f"actual_{name}"] = f"max(if(_expected, NULL, {quoted(name)}))"
        left = quoted(f"expected_{name}")
        right = quoted(f"actual_{name}")
        is_tolerant = tolerance != EXACT and isinstance(
            stacked.schema[name].dataType, NumericType
        )
        close = tolerance.allows(left, right) if is_tolerant else "false"
        agreements.append(f"({left} <=> {right} OR {close})")
    difference = f"""
        CASE
            WHEN _actual_rows = 0 THEN 'missing'
            WHEN _expected_rows = 0 THEN 'extra'
            WHEN _expected_rows > 1 OR _actual_rows > 1 THEN 'repeated'
            WHEN NOT ({" AND ".join(agreements)}) THEN 'changed'
        END AS difference_type"""
    counts = aliased_columns(
        _expected_rows="count_if(_expected)", _actual_rows="count_if(NOT _expected)"
    )
    return (
        stacked.groupBy(*map(quoted, keys))
        .agg(*counts, *aliased_columns(**sides))
        .selectExpr(*map(quoted, keys), difference, *map(quoted, sides))
        .filter("difference_type IS NOT NULL")
    )


def _union_with_source_flag(expected: DataFrame, actual: DataFrame) -> DataFrame:
    if sorted(expected.columns) != sorted(actual.columns):
        raise ValueError(
            f"the columns differ: {expected.columns} against {actual.columns}"
        )
    return expected.withColumn("_expected", lit(True)).unionByName(
        actual.withColumn("_expected", lit(False))
    )
