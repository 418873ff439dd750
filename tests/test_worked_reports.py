"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

from marketlens.quality import audits
from marketlens.reports import (
    categories,
    customers,
    delivery,
    overview,
    payments,
    revenue,
    sellers,
)
from tests.builders import (
    to_money,
    customer,
    departments,
    item,
    order,
    payment,
    product,
    review,
    seller,
    translations,
)
from tests.support import rows


def test_cohorts_start_at_any_order_and_count_completed_orders_by_local_month(
    spark, source_with
):
    source = source_with(
        raw_customers=[
            customer(customer_id, customer_id[0])
            for customer_id in ("a1", "a2", "a3", "b1", "b2", "c1")
        ],
        raw_orders=[
            order("o1", "2017-02-01 01:59", customer="a1"),
            order("o2", "2017-03-05 12:00", customer="a2"),
            order("o3", "2017-03-20 12:00", customer="a3"),
            order("o4", "2017-01-10 12:00", "canceled", "b1"),
            order("o5", "2017-02-01 02:00", customer="b2"),
            order("o6", "2017-02-01 02:00", customer="c1"),
        ],
    )
    january = date(2017, 1, 1)
    february = date(2017, 2, 1)
    assert rows(customers.cohort_retention(spark, source)) == [
        (january, 0, 2, 1, 0.5),
        (january, 1, 2, 1, 0.5),
        (january, 2, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0),
    ]


def test_seller_scorecard_counts_distinct_orders_and_checks_deadlines_per_item(
    spark, source_with
):
    def build_delivered_order(order_id, shipped_at, delivered_at):
        timestamps = ("2017-06-01 23:00", shipped_at, delivered_at, "2017-06-20")
        return order(order_id, "2017-06-01", "delivered", None, *timestamps)

    source = source_with(
        raw_sellers=[seller("s1"), seller("s2"), seller("idle")],
        raw_orders=[
            build_delivered_order("punctual", "2017-06-02 01:00", "2017-06-20"),
            build_delivered_order("late", "2017-06-05 01:00", "2017-06-20 00:01"),
            order("canceled", status="canceled"),
        ],
        raw_order_items=[
            item("punctual", 10, 1, seller="s1", limit="2017-06-02 01:00"),
            item("punctual", 20, 2, seller="s1", limit="2017-06-02 00:59"),
            item("punctual", 30, 3, seller="s1", limit="2017-06-09"),
            item("late", 40, 1, seller="s1", limit="2017-06-09"),
            item("late", 50, 2, seller="s2"),
            item("canceled", 99, seller="s1"),
        ],
        raw_order_reviews=[
            review("r1", "punctual", 4),
            review("r2", "late", 3),
            review("r3", "late", 1),
            review("r4", "canceled", 5),
        ],
    )
    assert rows(sellers.seller_scorecard(spark, source)) == [
        ("idle", 0, to_money(0), None, None, None, 0, None),
        ("s1", 2, to_money(100), 2.5, 0.5, 0.25, 3, 1 / 3),
        ("s2", 1, to_money(50), 4.0, 0.0, None, 2, 0.0),
    ]


def test_seller_attrition_classifies_new_retained_returned_and_lost(spark, source_with):
    purchase_times = {
        "old": "2016-10-05",
        "first": "2017-04-01 02:59",
        "second": "2017-04-01 03:00",
    }
    sales = [("first", f"s{n}", 10) for n in range(10)]
    sales += [
        ("second", "s9", 7),
        ("old", "back", 1),
        ("second", "back", 2),
        ("second", "x", None),
    ]
    source = source_with(
        raw_orders=[order(*purchase) for purchase in purchase_times.items()],
        raw_order_items=[
            item(order_id, price, seller=seller_id)
            for order_id, seller_id, price in sales
        ],
    )
    actual = rows(sellers.seller_attrition(spark, source))
    assert len(actual) == 20
    assert [row[1:] for row in actual[:4]] == [
        ("lost", 9, to_money(0), to_money(90), 1, to_money(10)),
        ("new", 1, to_money(0), to_money(0), 0, to_money(0)),
        ("retained", 1, to_money(7), to_money(10), 0, to_money(0)),
        ("returned", 1, to_money(2), to_money(0), 0, to_money(0)),
    ]


def test_year_over_year_compares_same_month_of_prior_year(spark, source_with):
    prices = {"2017-03-01 03:00": 40, "2017-03-01 02:59": 7, "2018-04-01 02:59": 50}
    source = source_with(
        raw_orders=[order(timestamp, timestamp) for timestamp in prices],
        raw_order_items=[item(*sale) for sale in prices.items()],
    )
    gmv_df = (
        overview.year_over_year(spark, source).filter("metric = 'gmv'").drop("metric")
    )
    gmv_by_month = {month: values for month, *values in rows(gmv_df)}
    assert gmv_by_month[date(2017, 3, 1)] == [40, None, None]
    assert gmv_by_month[date(2018, 2, 1)] == [0, 7, -1]
    assert gmv_by_month[date(2018, 3, 1)] == [50, 40, 0.25]
    assert gmv_by_month[date(2018, 4, 1)] == [0, 0, None]


def test_black_friday_comparison_computes_november_lift_over_adjacent_months(
    spark, source_with
):
    sales = {
        "2017-11-01 01:59": (100, 5),
        "2017-11-01 02:00": (150, 5),
        "2017-12-01 01:59": (150, 3),
        "2017-12-01 02:00": (200, 1),
        "2018-01-01 02:00": (999, 5),
    }
    source = source_with(
        raw_orders=[order(timestamp, timestamp) for timestamp in sales],
        raw_order_items=[
            item(timestamp, price) for timestamp, (price, _) in sales.items()
        ],
        raw_order_reviews=[
            review("r", timestamp, score) for timestamp, (_, score) in sales.items()
        ],
    )
    assert rows(revenue.black_friday_comparison(spark, source)) == [
        (date(2017, 10, 1), to_money(100), 1, 1.0, 2.0, 1.0, -0.5),
        (date(2017, 11, 1), to_money(300), 2, 0.5, None, None, None),
        (date(2017, 12, 1), to_money(200), 1, 0.0, 0.5, 1.0, None),
    ]


def test_order_overview_avoids_join_fanout_across_items_payments_and_reviews(
    spark, source_with
):
    source = source_with(
        raw_orders=[order("full"), order("bare", status="created")],
        raw_order_items=[
            item("full", 10, n, 2, seller=seller_id)
            for n, seller_id in enumerate("aab")
        ],
        raw_order_payments=[
            payment("full", 30),
            payment("full", 6, 2),
            payment("stray"),
        ],
        raw_order_reviews=[
            review("r1", "full", 5),
            review("r1", "full", 2),
            review("r2", "full"),
        ],
    )
    assert rows(overview.order_overview(spark, source)) == [
        ("bare", "created", 0, 0, to_money(0), to_money(0), 0, to_money(0), 0, None),
        ("full", "delivered", 3, 2, to_money(30), to_money(6), 2, to_money(36), 2, 3.5),
    ]


def test_shipment_corridors_exclude_unknown_routes_from_inter_state_share(
    spark, source_with
):
    source = source_with(
        raw_customers=[customer("c", "u", "RJ")],
        raw_sellers=[seller("far", "SP"), seller("near", "RJ")],
        raw_orders=[order("o", customer="c")],
        raw_order_items=[
            item("o", seller=seller_id)
            for seller_id in ("far", "far", "far", "near", None)
        ],
    )
    assert rows(delivery.shipment_corridors(spark, source)) == [
        (None, "RJ", None, 1, 0.2, 0.75),
        ("RJ", "RJ", True, 1, 0.2, 0.75),
        ("SP", "RJ", False, 3, 0.6, 0.75),
    ]


def test_misspelled_lookup_key_is_reported_as_missing_and_unused(spark, source_with):
    category_names = ["pipas", "pipas", "selos", "novos", None]
    source = source_with(
        raw_products=[product(f"p{n}", name) for n, name in enumerate(category_names)],
        category_translation=translations(pipas="kites", selos="stamps"),
        category_departments=departments(kytes="Baby & Toys", stamps="Books & Media"),
    )
    assert rows(audits.category_lookup_gaps(spark, source)) == [
        ("no_department", "kites", 2),
        ("no_english_name", "novos", 1),
        ("unused_department_entry", "kytes", 0),
    ]


def test_equal_timestamps_are_not_timeline_violations(spark, source_with):
    noon = "2017-06-15 12:00"
    before_noon = "2017-06-15 11:59:59"
    source = source_with(
        raw_orders=[
            order("instant", noon, approved=noon, shipped=noon, delivered=noon),
            order(
                "early", noon, approved=before_noon, shipped=noon, delivered=before_noon
            ),
            order("lost", None, approved=noon, shipped=before_noon),
            order("returned", noon, "canceled", delivered=noon),
        ]
    )
    assert rows(
        audits.order_timeline_violations(spark, source), "order_id", "fault"
    ) == [
        ("early", "approved_before_purchase"),
        ("early", "delivered_before_handoff"),
        ("early", "delivered_before_purchase"),
        ("lost", "delivered_without_time"),
        ("lost", "handed_off_before_approval"),
        ("lost", "no_purchase_time"),
        ("returned", "canceled_with_delivery"),
    ]


def test_dissatisfied_categories_require_50_reviews_and_over_15_pct_negative(
    spark, source_with
):
    review_counts = {
        "fifty": (50, 8),
        "too_few": (49, 49),
        "fifteen": (100, 15),
        "sixteen": (100, 16),
    }
    source = source_with(
        category_translation=translations(**{name: name for name in review_counts}),
        raw_products=[product(name, name) for name in review_counts],
        raw_orders=[order(name) for name in review_counts],
        raw_order_items=[item(name, product=name) for name in review_counts],
        raw_order_reviews=[
            review(f"r{n}", name, 2 if n < negative_count else 3)
            for name, (total_count, negative_count) in review_counts.items()
            for n in range(total_count)
        ],
    )
    actual = rows(categories.dissatisfied_categories(spark, source))
    assert actual == [("fifty", 50, 8, 0.16), ("sixteen", 100, 16, 0.16)]


def test_large_order_threshold_excludes_exactly_500(spark, source_with):
    source = source_with(
        raw_orders=[order("exact"), order("above")],
        raw_order_items=[
            item("exact", 500),
            item("above", 250),
            item("above", 250.01, 2),
        ],
        raw_order_payments=[
            payment("exact", installments=1),
            payment("above", installments=6),
            payment("above", number=2, kind="voucher"),
        ],
    )
    assert rows(
        payments.large_order_installments(spark, source), "mean_installments"
    ) == [(6,)]
