"""Helpers for defining measures as SQL expressions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_literal(value: str | int | float | date) -> str:
    """Format ``value`` as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def sql_literal_list(values: Iterable[str | int]) -> str:
    """Format ``values`` as a comma-separated list of SQL literals."""
    return ", ".join(sql_literal(value) for value in values)


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, aliasing each to its keyword."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def money_total(amount: str) -> Column:
    """Cast a monetary total to two decimal places for reporting, replacing null with 0."""
    return expr(f"CAST(coalesce({amount}, 0) AS DECIMAL(22, 2))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two exact totals as doubles, returning null if the denominator is 0 or null."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def relative_change(value: str, baseline: str) -> Column:
    """Return the change from ``baseline`` to ``value`` as a fraction of ``baseline``."""
    # Whole cents are exact as doubles, so equal growth rates compare equal and rank as ties.
    return safe_divide(f"100 * (({value}) - ({baseline}))", f"100 * ({baseline})")
