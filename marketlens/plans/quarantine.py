"""Quarantine invalid source rows to publish a warehouse that passes every test."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from marketlens.functions.expressions import money_total, aliased_columns
from marketlens.models.catalog import MARTS
from marketlens.models.marts import DEPARTMENTS_TABLE, StoredMarts
from marketlens.plans.build import build_gated
from marketlens.quality.screening import KEPT, screen_sources
from marketlens.session import resolve_output_dir, run_concurrently
from marketlens.sources.storage import replace_table
from marketlens.sources.tables import SourceFolder

_AMOUNT_COLUMNS = {"price", "gmv_amount", "payment_value"}


def quarantine_and_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the source rows and run the gated build on those that pass.

    Writes valid rows as a source folder at ``<target>/kept``, rejected rows with their ``outcome``
    to ``<target>/quarantine``, and the marts and test reports to ``<target>/warehouse``. Each table
    replaces its previous version. Returns row counts and total amounts by table and outcome.
    """
    target = resolve_output_dir(spark, target)
    sources = SourceFolder(spark, source)
    screened_tables = screen_sources(spark, sources)
    tables = {f"kept/{DEPARTMENTS_TABLE}": sources[DEPARTMENTS_TABLE]}
    for name, df in screened_tables.items():
        tables[f"kept/{name}"] = df.filter(col("outcome") == KEPT).drop("outcome")
        tables[f"quarantine/{name}"] = df.filter(col("outcome") != KEPT)
    jobs = {
        path: partial(replace_table, df, f"{target}/{path}")
        for path, df in tables.items()
    }
    stored_tables = run_concurrently(spark, jobs)

    warehouse = StoredMarts(spark, f"{target}/warehouse")
    if build_gated(spark, f"{target}/kept", warehouse.folder).failed:
        raise RuntimeError(
            f"kept rows still fail tests; see the reports in {warehouse.folder}"
        )
    summaries = [
        _summarise_table(name, _with_outcome(warehouse.table(name), "built"))
        for name in MARTS
    ]
    for name in screened_tables:
        valid_df = _with_outcome(stored_tables[f"kept/{name}"], KEPT)
        summaries.append(
            _summarise_table(name, valid_df.union(stored_tables[f"quarantine/{name}"]))
        )
    return reduce(DataFrame.union, summaries)


def _with_outcome(df: DataFrame, outcome: str) -> DataFrame:
    return df.withColumn("outcome", lit(outcome))


def _summarise_table(name: str, df: DataFrame) -> DataFrame:
    amounts = [
        money_total(f"sum({column})")
        for column in df.columns
        if column in _AMOUNT_COLUMNS
    ]
    [amount] = amounts or [expr("CAST(NULL AS DECIMAL(22, 2))")]
    totals = df.groupBy("outcome").agg(
        *aliased_columns(row_count="count(*)"), amount.alias("amount")
    )
    return totals.select(lit(name).alias("table_name"), "*")
