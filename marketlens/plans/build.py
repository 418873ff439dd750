"""Build the warehouse: staging, marts, data tests and catalog."""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketlens.functions.expressions import money_total, aliased_columns
from marketlens.models.catalog import FACTS, MARTS
from marketlens.models.marts import DEPARTMENTS_TABLE, DerivedMarts, StoredMarts
from marketlens.models.staging import STAGING_MODELS, staging_models
from marketlens.plans.serve import publish_catalog
from marketlens.quality.audits import staging_test_report
from marketlens.quality.runner import run_tests
from marketlens.quality.suites import MART_TESTS
from marketlens.session import create_literal_df, resolve_output_dir, run_concurrently
from marketlens.sources.storage import read_table, replace_table
from marketlens.sources.tables import SourceFolder, Tables

# The staging models that each mart depends on.
MART_INPUTS = {
    "dim_dates": (),
    "dim_sellers": ("stg_sellers",),
    "dim_products": ("stg_products",),
    "dim_customers": ("stg_orders", "stg_customers"),
    "fct_orders": ("stg_orders", "stg_customers"),
    "fct_order_payments": ("stg_orders", "stg_customers", "stg_order_payments"),
    "fct_order_reviews": ("stg_orders", "stg_order_reviews"),
    "fct_order_items": (
        "stg_orders",
        "stg_customers",
        "stg_order_items",
        "stg_products",
        "stg_sellers",
    ),
}

# The item fact table reads these from storage to avoid recomputing their joins.
_UPSTREAM_MARTS = ("fct_orders", "dim_products", "dim_sellers", DEPARTMENTS_TABLE)
_LAYERS = ("staging", "mart")
_AMOUNT_COLUMNS = {
    "fct_order_items": "gmv_amount",
    "fct_order_payments": "payment_value",
}


@dataclass(frozen=True)
class GatedBuildResult:
    """The result of a gated build: failed test counts by model, with None for skipped models."""

    failed_tests: dict[str, int | None]

    @property
    def failed(self) -> bool:
        """Whether any model failed a test or was skipped."""
        return any(count != 0 for count in self.failed_tests.values())

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``model`` with its ``status`` and ``failed_tests``."""
        rows = (
            (model, {None: "skipped", 0: "passed"}.get(count, "failed"), count)
            for model, count in self.failed_tests.items()
        )
        return create_literal_df(
            spark, rows, "model string, status string, failed_tests bigint"
        )


def build_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build, write and test the full star schema, and return a summary of the stored marts.

    The staging models are registered as temporary views in this session. The marts, both test
    reports and the catalog replace their previous versions in ``target``. Test failures do not
    stop the build.
    """
    target = resolve_output_dir(spark, target)
    sources = SourceFolder(spark, source)
    for name, model in staging_models(sources).items():
        model.createOrReplaceTempView(name)
    warehouse = StoredMarts(spark, target)
    built_marts = run_concurrently(
        spark,
        {
            "marts": lambda: store_marts(spark, sources, warehouse, MARTS),
            "staging tests": lambda: staging_test_report(spark, source, target),
        },
    )["marts"]
    run_concurrently(
        spark,
        {
            "mart tests": lambda: _test_marts(built_marts, target),
            "catalog": lambda: publish_catalog(spark, warehouse, target),
        },
    )
    return reduce(
        DataFrame.union, (_describe(name, built_marts[name]) for name in MARTS)
    )


def build_gated(
    spark: SparkSession, source: str, target: str | None = None
) -> GatedBuildResult:
    """Test the staging models, then write and test only the marts whose inputs all passed.

    A skipped mart retains the version written by a previous build.
    """
    target = resolve_output_dir(spark, target)
    failures = _failures_by_model(staging_test_report(spark, source, target))
    eligible_marts = [
        mart
        for mart, inputs in MART_INPUTS.items()
        if failures.keys().isdisjoint(inputs)
    ]
    built_marts = store_marts(
        spark, SourceFolder(spark, source), StoredMarts(spark, target), eligible_marts
    )
    failures += _failures_by_model(_test_marts(built_marts, target))
    return GatedBuildResult(
        {model: failures[model] for model in STAGING_MODELS}
        | {mart: failures[mart] if mart in built_marts else None for mart in MARTS}
    )


def gated_warehouse_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run ``build_gated`` and return each model's status. The build succeeds only if all pass."""
    return build_gated(spark, source, target).statuses(spark)


def failing_tests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the tests that failed in the latest warehouse build, with their failure counts."""
    staging_report, mart_report = (
        read_table(spark, f"{warehouse}/{layer}_test_report") for layer in _LAYERS
    )
    return staging_report.unionByName(mart_report).filter("NOT passed").drop("passed")


def store_marts(
    spark: SparkSession, sources: Tables, warehouse: StoredMarts, names: Collection[str]
) -> dict[str, DataFrame]:
    """Write the named marts in dependency order and return the stored tables.

    Independent marts are written concurrently. The department lookup is written together with the
    product dimension built from it.
    """
    built_marts: dict[str, DataFrame] = {}
    derived = DerivedMarts(spark, sources, built_marts)

    def store_mart(name: str) -> DataFrame:
        df = (
            derived.departments()
            if name == DEPARTMENTS_TABLE
            else derived.for_storage(name)
        )
        return warehouse.store(name, df)

    table_names = (
        [*names, DEPARTMENTS_TABLE] if "dim_products" in names else list(names)
    )
    for is_upstream in (True, False):
        batch = [
            name for name in table_names if (name in _UPSTREAM_MARTS) == is_upstream
        ]
        built_marts.update(
            run_concurrently(spark, {name: partial(store_mart, name) for name in batch})
        )
    return built_marts


def _test_marts(marts: Tables, target: str) -> DataFrame:
    """Run the mart tests whose models were all built, and write the report."""
    tests = [
        test
        for test in MART_TESTS
        if test.field.model in marts
        and (test.parent is None or test.parent.model in marts)
    ]
    return replace_table(
        run_tests(marts, tests, rescan=True), f"{target}/mart_test_report"
    )


def _failures_by_model(report: DataFrame) -> Counter[str]:
    """Count failed tests per model. The report has one row per test, so it is safe to collect."""
    return Counter(
        row.model for row in report.filter("NOT passed").select("model").collect()
    )


def _describe(name: str, mart: DataFrame) -> DataFrame:
    completed_rows = "count_if(is_completed)" if name in FACTS else "bigint(NULL)"
    if name in _AMOUNT_COLUMNS:
        amount = money_total(f"sum(if(is_completed, {_AMOUNT_COLUMNS[name]}, NULL))")
    else:
        amount = expr("CAST(NULL AS DECIMAL(22, 2))")
    return mart.agg(
        *aliased_columns(
            mart=f"'{name}'", row_count="count(*)", completed_rows=completed_rows
        ),
        amount.alias("completed_amount"),
    )
