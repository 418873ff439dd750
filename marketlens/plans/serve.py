"""Serving layer: expose the marts and their catalog as views for analysts and agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from marketlens.models.catalog import MARTS
from marketlens.models.marts import Source, open_marts
from marketlens.session import (
    copy_to_session,
    isolated_session,
    create_literal_df,
    resolve_output_dir,
)
from marketlens.sources.storage import replace_table

CATALOG = "mart_catalog"
CATALOG_SCHEMA = """
    table_name string, column_name string, data_type string, table_description string,
    column_description string"""

# Sanity check that a build contains the expected revenue.
TOTAL_GMV_SQL = """
    SELECT CAST(round(sum(gmv_amount), 2) AS DECIMAL(22, 2)) AS gmv
    FROM fct_order_items
    WHERE is_completed"""


def register_marts(spark: SparkSession, source: Source) -> None:
    """Register the available marts as temporary views, without exposing their inputs.

    Column descriptions are attached as comments so that they appear in ``DESCRIBE`` output.
    """
    marts = open_marts(spark, source)
    for name in marts.names():
        mart, spec = marts.table(name), MARTS[name]
        commented_fields = [
            StructField(
                field.name,
                field.dataType,
                metadata={"comment": spec.columns[field.name]},
            )
            for field in mart.schema
        ]
        copy_to_session(
            spark, mart.to(StructType(commented_fields))
        ).createOrReplaceTempView(name)


def sql_over_marts(
    spark: SparkSession,
    source: Source,
    statement: str = TOTAL_GMV_SQL,
    with_catalog: bool = False,
) -> DataFrame:
    """Run a SQL statement (total GMV by default) against the marts and, optionally, the catalog.

    It runs in an isolated session that inherits the caller's config but not the caller's views.
    """
    query_session = isolated_session(spark)
    marts = open_marts(spark, source)
    register_marts(query_session, marts)
    if with_catalog:
        describe_marts(query_session, marts).createOrReplaceTempView(CATALOG)
    return query_session.sql(statement)


def describe_marts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mart column's type and description. Names and types come from the mart schema."""
    marts = open_marts(spark, source)
    rows = (
        (name, column, data_type, MARTS[name].description, MARTS[name].columns[column])
        for name in marts.names()
        for column, data_type in marts.table(name).dtypes
    )
    return create_literal_df(spark, rows, CATALOG_SCHEMA)


def publish_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the output of ``describe_marts`` and register it as the ``mart_catalog`` view.

    A warehouse's catalog is written alongside its marts unless ``target`` is specified.
    """
    marts = open_marts(spark, source)
    output_dir = resolve_output_dir(spark, target or marts.folder)
    catalog = replace_table(describe_marts(spark, marts), f"{output_dir}/{CATALOG}")
    catalog.createOrReplaceTempView(CATALOG)
    return catalog
