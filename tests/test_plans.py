"""Tests for the physical plans Spark chooses when no table is small enough to broadcast."""

import re
from functools import partial

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.metrics import payments, revenue, reviews
from marketlens.metrics.cut import Cut
from marketlens.metrics.subtotals import SummarisedMarts
from marketlens.models.marts import DerivedMarts, open_marts
from marketlens.period import Period
from marketlens.plans import answer_key, evaluate
from marketlens.questions.standard import QUESTIONS
from marketlens.reports import BUSINESS_REPORTS, sellers
from marketlens.sources.tables import SourceFolder
from tests.builders import item, order, seller
from tests.support import assert_same_records, collect_concurrently, run_duckdb_query

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", BUSINESS_REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, messy, plan_of, report
):
    assert not re.search(
        "Broadcast|Cartesian|Python|InArrow", plan_of(report(spark, messy))
    )


def test_revenue_reads_two_tables_and_shuffles_each_once(spark, messy, plan_of):
    gmv_df = revenue.sales(
        open_marts(spark, messy), Cut(period=Period.year(2017))
    ).select("gmv")
    plan = plan_of(gmv_df)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,order_status:string,order_purchase_timestamp:timestamp_ntz",
        "order_id:string,price:decimal(12,2)",
    ]
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan
    assert "In(order_status" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_stored_revenue_avoids_joins_and_prunes_month_partitions(
    spark, messy_warehouse, plan_of
):
    metric_slice = Cut(["region", "category"], period=Period.quarter(2017, 4))
    plan = plan_of(
        revenue.order_value(open_marts(spark, messy_warehouse), metric_slice)
    )
    assert "Join" not in plan
    assert re.search(
        r"PartitionFilters: \[[^\]]*purchase_month#\d+ >= 2017-10-01", plan
    )


def test_stored_gmv_avoids_shuffle_by_order_id(spark, messy_warehouse, plan_of):
    assert "order_id" not in plan_of(revenue.sales(open_marts(spark, messy_warehouse)))


@pytest.mark.parametrize(
    "metric",
    [
        payments.payment_mix,
        payments.installments,
        payments.multi_payment_rate,
        revenue.basket_composition,
        reviews.satisfaction,
    ],
)
def test_stored_facts_are_not_rejoined_to_orders(
    spark, messy_warehouse, plan_of, metric
):
    assert "Join" not in plan_of(
        metric(open_marts(spark, messy_warehouse), Cut(grains=["month"]))
    )


def test_shared_subtotals_reduce_scans_and_preserve_results(
    spark, messy, messy_warehouse, plan_of
):
    marts = SummarisedMarts(spark, messy_warehouse)
    answer_key.add_shared_subtotals(spark, marts)
    jobs = {
        q.answer.__name__: partial(q.answer, spark, marts)
        for q in QUESTIONS
        if q.answer
    }
    plans = "".join(plan_of(job()) for job in jobs.values())
    assert plans.count("/fct_order_items/") + len(marts.subtotals) <= 9
    for name, future in collect_concurrently(jobs).items():
        assert_same_records(
            future.result(), run_duckdb_query(messy, get_crosscheck_sql(name))
        )


def test_reviews_are_partially_deduplicated_before_shuffle(spark, messy, plan_of):
    plan = plan_of(open_marts(spark, messy).reviews())
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_each_result_is_parsed_once_even_when_filtered(spark, sample, plan_of):
    plan = plan_of(evaluate.approximate_match(spark, sample).filter("NOT matched"))
    assert plan.count("from_json") == 2
    assert "Python" not in plan_of(evaluate.strict_match(spark, sample))


def test_item_fact_uses_skew_joins_for_sellers_products_and_orders(
    spark, settings, source_with, plan_of
):
    def make_skewed_key(index: int, remainder: int) -> str:
        return "hot" if index % 3 == remainder else str(index)

    source = source_with(
        raw_orders=[order(order_id) for order_id in ("hot", "1")],
        raw_sellers=[{"seller_id": "hot"}],
        raw_products=[{"product_id": "hot"}],
        raw_order_items=[
            item(
                make_skewed_key(n, 0),
                n,
                n,
                1,
                make_skewed_key(n, 1),
                make_skewed_key(n, 2),
            )
            for n in range(30_000)
        ],
    )
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    tables = SourceFolder(spark, source)
    tables["raw_order_items"] = tables["raw_order_items"].repartition(8)
    items_df = DerivedMarts(spark, tables).table("fct_order_items")
    assert len(items_df.collect()) == 30_000
    assert plan_of(items_df).count("(skew=true)") == 3


def test_seller_scorecard_uses_skew_join_on_order_id(
    spark, settings, source_with, plan_of
):
    source = source_with(
        raw_orders=[order(order_id) for order_id in ("hot", "1")],
        raw_sellers=[seller("0")],
        raw_order_items=[
            item(str(n) if n % 3 else "hot", n, seller=str(n)) for n in range(30_000)
        ],
    )
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    tables = SourceFolder(spark, source)
    tables["raw_order_items"] = tables["raw_order_items"].repartition(8)
    scorecard_df = sellers.seller_scorecard(spark, DerivedMarts(spark, tables))
    assert plan_of(scorecard_df).count("raw_order_items") == 1
    assert [row.orders for row in scorecard_df.collect()] == [1]
    assert re.search(r"\(skew=true\) \[order_id", plan_of(scorecard_df))
