"""Generic data quality checks. Each returns its violations, so an empty result is a pass.

Only ``null_rows`` reports nulls; the other checks ignore them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlens.functions.expressions import sql_literal_list, aliased_columns


def null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in ``columns``, with the null column in ``column_name``."""
    null_exprs = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return (
        df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
        .withColumn("column_name", expr(f"explode(array({null_exprs}))"))
        .filter("column_name IS NOT NULL")
    )


def repeated_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and distinct row count (``versions``)."""
    return (
        df.dropna(subset=key_columns)
        .groupBy(*df.columns)
        .agg(*aliased_columns(_copies="count(*)"))
        .groupBy(*key_columns)
        .agg(*aliased_columns(row_count="sum(_copies)", versions="count(*)"))
        .filter("row_count > 1")
    )


def unlisted_values(
    df: DataFrame, column: str, accepted: Sequence[str | int]
) -> DataFrame:
    """Return values that have no exact match in ``accepted``, with their ``row_count``."""
    return _value_counts(
        df.filter(f"{column} NOT IN ({sql_literal_list(accepted)})"), column
    )


def orphans(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return foreign key values that have no match in ``parent_key``, with their ``row_count``.

    Values are aggregated before the anti join, so even a heavily skewed key is looked up only once.
    Columns in ``by`` are added to both the grouping key and the join key.
    """
    parent_keys_df = parent_df.selectExpr(*by, f"{parent_key or column} AS {column}")
    return _value_counts(df, column, by).join(
        parent_keys_df, [column, *by], "left_anti"
    )


def _value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    non_null_df = df.filter(f"{column} IS NOT NULL")
    return non_null_df.groupBy(column, *by).agg(*aliased_columns(row_count="count(*)"))
