"""Data quality jobs over a folder: staging and mart test reports, and audits of invalid rows."""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens import rules
from marketlens.functions.expressions import sql_literal, money_total, aliased_columns
from marketlens.models.catalog import MARTS
from marketlens.models.marts import DEPARTMENTS_TABLE, Source, open_marts
from marketlens.models.staging import ITEM_KEY, PAYMENT_KEY, REVIEW_KEY, staging_models
from marketlens.quality import checks
from marketlens.quality.runner import run_tests
from marketlens.quality.suites import MART_TESTS, SCORES, STAGING_TESTS
from marketlens.session import resolve_output_dir
from marketlens.sources.storage import replace_table
from marketlens.sources.tables import SourceFolder

# Each table's row key and non-nullable columns.
REQUIRED_COLUMNS = {
    "raw_customers": (["customer_id"], ["customer_unique_id"]),
    "raw_orders": (["order_id"], ["customer_id", "order_status"]),
    "raw_order_items": (ITEM_KEY, ["product_id", "seller_id", "price"]),
    "category_translation": (
        ["product_category_name"],
        ["product_category_name_english"],
    ),
}
BUSINESS_KEYS = {
    "raw_order_items": ITEM_KEY,
    "raw_order_payments": PAYMENT_KEY,
    "raw_order_reviews": REVIEW_KEY,
}
ACCEPTED_VALUES = {
    ("raw_orders", "order_status"): rules.ORDER_STATUSES,
    ("raw_order_payments", "payment_type"): rules.PAYMENT_TYPES,
    ("raw_order_reviews", "review_score"): SCORES,
    ("raw_customers", "customer_state"): rules.STATES,
    ("raw_sellers", "seller_state"): rules.STATES,
}
PARENT_TABLES = {
    ("raw_orders", "customer_id"): "raw_customers",
    ("raw_order_items", "order_id"): "raw_orders",
    ("raw_order_items", "product_id"): "raw_products",
    ("raw_order_items", "seller_id"): "raw_sellers",
    ("raw_order_payments", "order_id"): "raw_orders",
    ("raw_order_reviews", "order_id"): "raw_orders",
}

# Conditions under which an order's timestamps are inconsistent with each other or its status.
TIMELINE_VIOLATIONS = {
    "approved_before_purchase": "approved_at < purchased_at",
    "handed_off_before_approval": "delivered_to_carrier_at < approved_at",
    "delivered_before_purchase": "delivered_to_customer_at < purchased_at",
    "delivered_before_handoff": "delivered_to_customer_at < delivered_to_carrier_at",
    "delivered_without_time": "is_delivered AND delivered_to_customer_at IS NULL",
    "canceled_with_delivery": "is_canceled AND delivered_to_customer_at IS NOT NULL",
    "no_purchase_time": "purchased_at IS NULL",
}


def staging_test_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run every staging test and write the results to ``<target>/staging_test_report``."""
    report = run_tests(
        staging_models(SourceFolder(spark, source)), STAGING_TESTS, rescan=True
    )
    return replace_table(
        report, f"{resolve_output_dir(spark, target)}/staging_test_report"
    )


def mart_test_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run every mart test and write the results to ``<target>/mart_test_report``."""
    marts = open_marts(spark, source)
    models = {name: marts.table(name) for name in MARTS} | {
        DEPARTMENTS_TABLE: marts.departments()
    }
    report = run_tests(models, MART_TESTS, rescan=marts.folder is not None)
    return replace_table(
        report, f"{resolve_output_dir(spark, target)}/mart_test_report"
    )


def null_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return the keys of source rows with a null in a required column."""
    tables = SourceFolder(spark, source)
    violations = _union_all(
        checks.null_rows(tables[table], *columns).selectExpr(
            f"'{table}' AS table_name",
            "column_name",
            f"concat_ws('-', {', '.join(key)}) row_key",
        )
        for table, (key, columns) in REQUIRED_COLUMNS.items()
    )
    return violations.groupBy("table_name", "column_name", "row_key").agg(
        *aliased_columns(row_count="count(*)")
    )


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate business keys. ``versions`` is 1 for exact duplicates, more for conflicts."""
    tables = SourceFolder(spark, source)
    return _union_all(
        checks.repeated_keys(tables[table], first_key, second_key).selectExpr(
            f"'{table}' AS table_name",
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "row_count",
            "versions",
        )
        for table, (first_key, second_key) in BUSINESS_KEYS.items()
    )


def unaccepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Find statuses, payment types, review scores and states outside their accepted values."""
    tables = SourceFolder(spark, source)
    return _union_all(
        _label_violations(
            checks.unlisted_values(tables[table], column, values),
            table,
            column,
            "bad_value",
        )
        for (table, column), values in ACCEPTED_VALUES.items()
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys that reference missing customers, orders, products or sellers."""
    tables = SourceFolder(spark, source)
    return _union_all(
        _label_violations(
            checks.orphans(tables[table], column, tables[parent]),
            table,
            column,
            "missing_key",
        )
        for (table, column), parent in PARENT_TABLES.items()
    )


def reconcile_payments(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Find orders whose payments differ from item prices plus freight by more than ``tolerance``.

    Includes order IDs that are missing from the orders table.
    """
    marts = open_marts(spark, source)
    charges = marts.items().selectExpr(
        "order_id", "true AS is_item", "tov_amount AS amount"
    )
    payments = marts.payments().selectExpr(
        "order_id", "false AS is_item", "payment_value amount"
    )
    reason_expr = """
        CASE
            WHEN NOT has_items THEN 'no_items'
            WHEN NOT has_payments THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid'
        END AS reason"""
    return (
        charges.unionByName(payments)
        .groupBy("order_id")
        .agg(
            money_total("sum(if(is_item, amount, NULL))").alias("item_total"),
            money_total("sum(if(is_item, NULL, amount))").alias("paid_total"),
            *aliased_columns(
                has_items="bool_or(is_item)", has_payments="bool_or(NOT is_item)"
            ),
        )
        .withColumn("difference", money_total("paid_total - item_total"))
        .filter(f"abs(difference) > {tolerance:f}")
        .selectExpr("order_id", "item_total", "paid_total", "difference", reason_expr)
    )


def category_lookup_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find missing and unused category lookup entries, with the number of affected products.

    The data tests accept uncategorized and Other, so they do not catch a misspelt lookup entry.
    Here it appears as an ``unused_department_entry`` alongside a category with ``no_department``.
    """
    tables = SourceFolder(spark, source)
    english_col = "product_category_name_english"
    product_counts = tables["raw_products"].groupBy("product_category_name").count()
    gap_expr = f"""
        CASE
            WHEN product_category_name IS NULL THEN 'unused_department_entry'
            WHEN {english_col} IS NULL THEN 'no_english_name'
            WHEN product_department IS NULL THEN 'no_department'
        END AS gap"""
    return (
        product_counts.dropna()
        .join(tables["category_translation"], "product_category_name", "full")
        .join(tables[DEPARTMENTS_TABLE], english_col, "full")
        .selectExpr(
            gap_expr,
            f"coalesce({english_col}, product_category_name) AS category",
            "count",
        )
        .filter(f"gap IS NOT NULL AND category <> {sql_literal(rules.UNCATEGORIZED)}")
        .groupBy("gap", "category")
        .agg(*aliased_columns(products="coalesce(sum(count), 0)"))
    )


def order_timeline_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders with inconsistent or missing timestamps. Delivery metrics use these as is."""
    violation_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in TIMELINE_VIOLATIONS.items()
    )
    return (
        open_marts(spark, source)
        .orders()
        .selectExpr(
            "order_id", "order_status", f"explode(array({violation_exprs})) AS fault"
        )
        .filter("fault IS NOT NULL")
    )


def _label_violations(
    violations: DataFrame, table: str, column: str, value_alias: str
) -> DataFrame:
    return violations.selectExpr(
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        f"string({column}) AS {value_alias}",
        "row_count",
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
