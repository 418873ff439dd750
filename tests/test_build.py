from functools import partial
from pathlib import Path

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.models.catalog import MARTS
from marketlens.models.marts import StoredMarts, open_marts
from marketlens.models.staging import STAGING_MODELS
from marketlens.plans import build, serve
from marketlens.sources.storage import read_table
from tests.builders import to_money, clean_marketplace, customer, item, order
from tests.support import assert_matches_sql, rows


def test_build_summary_matches_crosscheck_sql(spark, any_source, target):
    summary_df = build.build_warehouse(spark, any_source, target)
    assert_matches_sql(summary_df, any_source, get_crosscheck_sql("build_warehouse"))


@pytest.mark.parametrize("name", MARTS)
def test_built_marts_match_crosscheck_sql(spark, messy, messy_warehouse, name):
    assert_matches_sql(
        open_marts(spark, messy_warehouse).table(name), messy, get_crosscheck_sql(name)
    )


@pytest.mark.parametrize("name", ["staging_test_report", "mart_test_report"])
def test_build_writes_test_reports(spark, messy, messy_warehouse, name):
    assert_matches_sql(
        read_table(spark, f"{messy_warehouse}/{name}"), messy, get_crosscheck_sql(name)
    )


def test_interrupted_build_leaves_marts_intact_and_can_be_rerun(
    spark, messy, source_with, target, monkeypatch
):
    build.build_warehouse(spark, source_with(**clean_marketplace()), target)
    original_store = StoredMarts.store

    def fail_on_order_items(self, name, mart):
        if name == "fct_order_items":
            mart = mart.filter("assert_true(order_item_id < 3, 'stopped') IS NULL")
        return original_store(self, name, mart)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(StoredMarts, "store", fail_on_order_items)
        build.build_warehouse(spark, messy, target)
    assert open_marts(spark, target).table("fct_order_items").count() == 2

    summary_df = build.build_warehouse(spark, messy, target)
    assert_matches_sql(summary_df, messy, get_crosscheck_sql("build_warehouse"))
    assert all(spark.catalog.tableExists(model) for model in STAGING_MODELS)


def test_fact_table_partition_has_one_compressed_file_per_task(spark, target):
    num_rows, num_tasks, key_length = 30_000, 3, 32
    fact_df = spark.range(0, num_rows, 1, num_tasks).selectExpr(
        "md5(string(id)) AS order_id", "TIMESTAMP_NTZ'2017-06-15' AS purchased_at"
    )
    assert rows(StoredMarts(spark, target).store("fct_orders", fact_df)) == rows(
        fact_df
    )
    files = list(Path(target).rglob("purchase_month=2017-06-01/part-*"))
    assert len(files) == num_tasks
    assert sum(file.stat().st_size for file in files) < 0.7 * num_rows * key_length


def test_gated_build_matches_crosscheck_sql(spark, any_source):
    statuses_df = build.gated_warehouse_build(spark, any_source)
    assert_matches_sql(
        statuses_df, any_source, get_crosscheck_sql("gated_warehouse_build")
    )


def test_failed_model_skips_only_downstream_models(spark, source_with, target):
    assert not build.build_gated(
        spark, source_with(**clean_marketplace()), target
    ).failed

    tables = clean_marketplace()
    tables["raw_customers"].append(customer("c3", None))
    tables["raw_orders"].append(order("o3", customer="c3"))
    build_result = build.build_gated(spark, source_with(**tables), target)

    assert build_result.failed
    assert rows(build_result.statuses(spark).filter("status <> 'passed'")) == [
        ("dim_customers", "skipped", None),
        ("fct_order_items", "skipped", None),
        ("fct_order_payments", "skipped", None),
        ("fct_orders", "skipped", None),
        ("stg_customers", "failed", 1),
    ]
    assert open_marts(spark, target).table("fct_orders").count() == 2


def test_mart_can_fail_when_upstream_models_pass(spark, source_with):
    tables = clean_marketplace()
    tables["raw_order_items"].append(item("o1", None, 2, product="p1", seller="s1"))
    source = source_with(**tables)
    statuses_df = build.gated_warehouse_build(spark, source)
    assert rows(statuses_df.filter("status <> 'passed'")) == [
        ("fct_order_items", "failed", 1)
    ]
    assert_matches_sql(statuses_df, source, get_crosscheck_sql("gated_warehouse_build"))


def test_total_gmv_query_matches_crosscheck_sql(spark, any_source):
    total_gmv_df = serve.sql_over_marts(spark, any_source)
    assert_matches_sql(total_gmv_df, any_source, get_crosscheck_sql("sql_over_marts"))


def test_ad_hoc_sql_exposes_only_mart_views(spark, source_with, settings):
    spark.range(1).createOrReplaceTempView("stg_order_reviews")
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    run_sql = partial(serve.sql_over_marts, spark, source_with(**clean_marketplace()))
    query = """
        SELECT year_quarter, sum(tov_amount)
        FROM fct_order_items JOIN dim_dates ON date_day = date(purchased_at_sao_paulo)
        GROUP BY year_quarter"""
    assert rows(run_sql(query)) == [
        ("2017-Q2", to_money(11)),
        ("2018-Q1", to_money(11)),
    ]
    assert {row.viewName for row in run_sql("SHOW VIEWS").collect()} == set(MARTS)
    assert not spark.catalog.tableExists("fct_orders")
    assert rows(run_sql("SELECT current_timezone()")) == [("Asia/Tokyo",)]
    comments = dict(rows(run_sql("DESCRIBE dim_sellers"), "col_name", "comment"))
    assert comments == MARTS["dim_sellers"].columns


def test_ad_hoc_sql_works_on_partially_built_warehouse(spark, messy, target):
    assert build.build_gated(spark, messy, target).failed_tests["fct_orders"] is None
    assert rows(
        serve.sql_over_marts(spark, target, "SELECT count(*) FROM dim_sellers")
    ) == [(40,)]


def test_catalog_matches_built_mart_schemas(spark, messy, messy_warehouse):
    warehouse = open_marts(spark, messy_warehouse)
    mart_columns = sorted(
        (name, *column) for name in MARTS for column in warehouse.table(name).dtypes
    )
    catalog_df = serve.publish_catalog(spark, messy)
    assert len(mart_columns) == 95
    assert rows(catalog_df, "table_name", "column_name", "data_type") == mart_columns
    assert all(all(row) for row in rows(catalog_df))
    assert rows(spark.table("mart_catalog")) == rows(catalog_df)
    assert rows(read_table(spark, f"{messy_warehouse}/mart_catalog")) == rows(
        catalog_df
    )
