from datetime import date
from functools import partial

import pytest

from marketlens.crosscheck import inline_dependencies
from marketlens.metrics import (
    customers,
    delivery,
    orders,
    payments,
    revenue,
    reviews,
    sellers,
)
from marketlens.metrics.combined import order_metrics
from marketlens.metrics.cut import Cut
from marketlens.models.marts import open_marts
from marketlens.period import Period
from marketlens.registry import METRICS
from tests.builders import (
    to_money,
    customer,
    item,
    order,
    payment,
    product,
    review,
    seller,
    translations,
)
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    collect_records,
    rows,
    collect_concurrently,
)


@pytest.fixture
def marts_with(spark, source_with):
    return lambda **tables: open_marts(spark, source_with(**tables))


def test_revenue_counts_completed_orders_and_reports_freight_separately(marts_with):
    marts = marts_with(
        raw_orders=[
            order("o1"),
            order("o2"),
            order("no_items"),
            order("o3", status="canceled"),
        ],
        raw_order_items=[
            item("o1", 100, freight=10),
            item("o1", 50, 2, freight=None),
            item("o2", None, freight=5),
            item("o3", 999),
            item("unknown", 999),
        ],
    )
    actual_df = revenue.order_value(marts)
    assert rows(
        actual_df, "orders", "items", "gmv", "freight", "tov", "aov", "freight_ratio"
    ) == [(2, 3, to_money(150), to_money(15), to_money(110), 75.0, 0.1)]


def test_period_boundaries_use_local_time_zone(marts_with):
    timestamps = {
        "a": "2017-07-01 02:30",
        "b": "2018-01-01 01:59",
        "c": "2018-01-01 02:30",
        "d": None,
    }
    marts = marts_with(
        raw_orders=[order(order_id, ts) for order_id, ts in timestamps.items()]
    )
    counts_df = orders.order_counts(marts, Cut(grains=["quarter", "all"]))
    assert rows(counts_df, "period_start", "placed_orders") == [
        (None, 4),
        (date(2017, 4, 1), 1),
        (date(2017, 10, 1), 1),
        (date(2018, 1, 1), 1),
    ]
    counts_2017_df = orders.order_counts(marts, Cut(period=Period.year(2017)))
    assert rows(counts_2017_df, "placed_orders") == [(2,)]


def test_cancellation_rate_uses_only_completed_and_canceled_orders(marts_with):
    statuses = [
        "delivered",
        "shipped",
        "approved",
        "canceled",
        "created",
        "cancelled",
        None,
    ]
    marts = marts_with(
        raw_orders=[order(f"o{n}", status=s) for n, s in enumerate(statuses)]
    )
    assert rows(orders.order_counts(marts)) == [(7, 3, 1, 0.25)]


def test_gmv_growth_fills_missing_months_with_zero(marts_with):
    marts = marts_with(
        raw_orders=[order("jan", "2017-01-10"), order("mar", "2017-03-10")],
        raw_order_items=[item("jan", 10), item("mar", 30)],
    )
    monthly_df = revenue.gmv_growth(
        marts, Cut(grains=["month"], period=Period.quarter(2017, 1))
    )
    assert [row[1:] for row in rows(monthly_df, "period_start", "gmv", "growth")] == [
        (to_money(10), None),
        (to_money(0), -1.0),
        (to_money(30), None),
    ]


def test_review_is_counted_once_per_order_category(marts_with):
    marts = marts_with(
        raw_orders=[order("o1")],
        raw_order_items=[
            item("o1", product=p) for p in ("p1", "p1", "p2", "p3", "unknown", None)
        ],
        raw_products=[product("p1", "pipas"), product("p2", "selos"), product("p3")],
        category_translation=translations(pipas="kites", selos="stamps"),
        raw_order_reviews=[
            review("r1", "o1", 1),
            review("r2", "o1", 4),
            review("r3", "o1", None),
        ],
    )
    actual = rows(
        reviews.satisfaction(marts, Cut(["category"])), "category", "reviews", "csat"
    )
    assert actual == [("kites", 2, 0.5), ("stamps", 2, 0.5), ("uncategorized", 2, 0.5)]


def test_satisfaction_can_be_limited_to_completed_orders(marts_with):
    marts = marts_with(
        raw_orders=[order("o1"), order("o2", status="canceled")],
        raw_order_reviews=[
            review("r1", "o1", 5),
            review("r2", "o2", 1),
            review("r3", "lost", 1),
        ],
    )
    assert rows(reviews.satisfaction(marts), "csat") == [(0.5,)]
    assert rows(reviews.satisfaction(marts, completed_only=True), "csat") == [(1.0,)]


def test_order_is_counted_once_per_route_type(marts_with):
    marts = marts_with(
        raw_orders=[order("o1", customer="c1", delivered="2017-06-19")],
        raw_customers=[customer("c1", "u1", "SP")],
        raw_sellers=[
            seller("home", "SP"),
            seller("south", "RS"),
            seller("north", "AM"),
        ],
        raw_order_items=[
            item("o1", seller=seller_id)
            for seller_id in ("home", "home", "south", "north")
        ],
    )
    routes_df = delivery.delivery_performance(marts, Cut(["is_intra_state"]))
    actual = rows(routes_df, "is_intra_state", "timed_orders", "mean_delivery_days")
    assert actual == [(False, 1, 4.0), (True, 1, 4.0)]


def test_percentiles_interpolate_between_days(marts_with):
    delivery_dates = ["2017-06-16", "2017-06-17", "2017-06-19", "2017-06-25"]
    marts = marts_with(raw_orders=[order(day, delivered=day) for day in delivery_dates])
    assert rows(delivery.day_distribution(marts)) == [
        (4, 4.25, 3.0, pytest.approx(9.1), 10)
    ]


def test_top_decile_size_rounds_down_regardless_of_ties(marts_with):
    marts = marts_with(
        raw_orders=[order("o1")],
        raw_order_items=[item("o1", 10, seller=f"s{n}") for n in range(19)],
    )
    actual = rows(
        sellers.seller_concentration(marts), "top_pct", "top_sellers", "top_gmv"
    )
    assert actual == [(10, 1, to_money(10)), (20, 3, to_money(30))]


def test_canceled_first_order_counts_customer_as_new_but_not_as_buyer(marts_with):
    marts = marts_with(
        raw_customers=[customer(f"c{n}", "u1") for n in range(4)],
        raw_orders=[
            order("o0", "2017-01-10", "canceled", "c0"),
            order("o1", "2017-02-10", customer="c1"),
            order("o2", "2017-02-20", customer="c2"),
            order("o3", "2017-04-10", customer="c3"),
        ],
    )
    monthly_df = customers.new_and_returning(marts, Cut(grains=["month"]))
    assert [row[2:] for row in rows(monthly_df)] == [(1, 0, 0), (0, 1, 0), (0, 1, 1)]
    late_february = Cut(period=Period(date(2017, 2, 15), date(2017, 3, 1)))
    assert rows(customers.new_and_returning(marts, late_february)) == [(0, 1, 1)]


def test_split_payment_order_is_counted_under_each_payment_type(marts_with):
    marts = marts_with(
        raw_orders=[order("o1"), order("o2")],
        raw_order_payments=[
            payment("o1"),
            payment("o2"),
            payment("o2", number=2, kind="voucher"),
            payment("o2", number=3, kind="voucher"),
        ],
    )
    actual = rows(
        payments.payment_mix(marts), "payment_type", "payment_share", "order_share"
    )
    assert actual == [("credit_card", 0.5, 1.0), ("voucher", 0.5, 0.5)]


@pytest.mark.parametrize(
    "by", [["region"], ["department", "customer_state"], ["is_intra_state", "category"]]
)
def test_ad_hoc_slices_match_sql(spark, messy, by):
    metric_slice = Cut(
        by, ["week", "quarter", "all"], Period(date(2017, 2, 15), date(2018, 5, 9))
    )
    marts = open_marts(spark, messy)

    def assert_metric_matches_sql(metric, **measures):
        sql = f"""
            SELECT {", ".join([*metric_slice.keys, *(f"{e} AS {name}" for name, e in measures.items())])}
            FROM sold_items JOIN order_periods USING (order_id)
            WHERE purchase_date BETWEEN '2017-02-15' AND '2018-05-08'
              AND grain IN ('week', 'quarter', 'all')
            GROUP BY ALL HAVING {next(iter(measures.values()))} > 0"""
        actual_df = metric(marts, metric_slice).select(*metric_slice.keys, *measures)
        assert_matches_sql(actual_df, messy, inline_dependencies(sql))

    assert_metric_matches_sql(
        revenue.sales, items="count(*)", gmv="coalesce(sum(price), 0)"
    )
    assert_metric_matches_sql(
        revenue.order_value, orders="count(DISTINCT order_id)", items="count(*)"
    )
    assert_metric_matches_sql(
        sellers.active_sellers, active_sellers="count(DISTINCT seller_id)"
    )


@pytest.mark.parametrize("by", [[], ["region"], ["is_intra_state", "category"]])
def test_combined_metrics_match_individual_metrics(spark, messy, by):
    marts = open_marts(spark, messy)
    metric_slice = Cut(by, ["year", "all"])
    combined = collect_records(order_metrics(marts, metric_slice))
    for metric, count_column in {
        revenue.order_value: "items",
        orders.order_counts: "placed_orders",
        delivery.delivery_performance: "delivered_orders",
        reviews.satisfaction: "reviews",
    }.items():
        metric_df = metric(marts, metric_slice)
        actual = [
            {name: row[name] for name in metric_df.columns}
            for row in combined
            if row[count_column]
        ]
        assert_same_records(actual, collect_records(metric_df))


@pytest.fixture(scope="module", params=["region", "department"])
def both_ways(request, spark, messy, messy_warehouse):
    """Compute every metric for one slice from both the source tables and the stored marts."""

    def compute_metric(name, source):
        needs_customer_dimension = (
            name == "acquired_customers" and request.param == "department"
        )
        dimension = "customer_state" if needs_customer_dimension else request.param
        metric_slice = Cut(
            [dimension], ["quarter"], Period(date(2017, 2, 15), date(2018, 5, 9))
        )
        return METRICS[name](open_marts(spark, source), metric_slice)

    return [
        collect_concurrently(
            {name: partial(compute_metric, name, source) for name in METRICS}
        )
        for source in (messy, messy_warehouse)
    ]


@pytest.mark.parametrize("name", METRICS)
def test_stored_and_derived_marts_produce_same_metrics(both_ways, name):
    derived, stored = (results[name].result() for results in both_ways)
    assert derived
    assert_same_records(stored, derived)


def test_invalid_metric_slice_raises_error():
    with pytest.raises(TypeError):
        Cut(by="region")
    with pytest.raises(ValueError):
        Cut(grains=["fortnight"])
    with pytest.raises(ValueError):
        revenue.gmv_growth(None, Cut(grains=["month"]))
