from datetime import date

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.models.catalog import MARTS
from marketlens.models.dates import dim_dates
from marketlens.models.marts import open_marts
from marketlens.period import Period
from marketlens.plans import single_models
from tests.builders import (
    parse_timestamp,
    customer,
    departments,
    item,
    order,
    product,
    review,
    translations,
)
from tests.support import assert_matches_sql, rows

MODEL_NAMES = [
    "stg_customers",
    "stg_sellers",
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
    "stg_products",
    "customers_with_region",
    "sellers_with_region",
    "products_categorized",
    "orders_enriched",
    "order_items_enriched",
    "reviews_deduped",
    "review_comments",
    "stg_category_translation",
]


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_models_match_crosscheck_sql(spark, messy, name):
    assert_matches_sql(
        getattr(single_models, name)(spark, messy), messy, get_crosscheck_sql(name)
    )


@pytest.mark.parametrize("name", [name for name in MARTS if name != "dim_dates"])
def test_stored_marts_match_crosscheck_sql(spark, any_source, target, name):
    mart_df = getattr(single_models, name)(spark, any_source, target)
    assert mart_df.columns == list(MARTS[name].columns)
    assert_matches_sql(mart_df, any_source, get_crosscheck_sql(name))


def test_date_dimension_matches_crosscheck_sql(spark, empty):
    assert_matches_sql(dim_dates(spark), empty, get_crosscheck_sql("dim_dates"))


def test_new_year_sunday_falls_in_last_iso_week_of_previous_year(spark):
    dates_df = dim_dates(spark, Period(date(2017, 1, 1), date(2017, 1, 2)))
    actual = rows(dates_df, "year", "iso_week", "day_of_week", "week_start_date")
    assert actual == [(2017, 52, 0, date(2016, 12, 26))]


def test_delivery_measures(spark, source_with):
    source = source_with(
        raw_orders=[
            order("a_overnight", "2017-03-01 23:59", delivered="2017-03-02 00:01"),
            order("b_same_day", delivered="2017-06-20 10:00", estimated="2017-06-20"),
            order("c_on_the_dot", delivered="2017-06-20", estimated="2017-06-20"),
            order("d_no_arrival", estimated="2017-06-20"),
            order(
                "e_canceled",
                status="canceled",
                delivered="2017-07-01",
                estimated="2017-06-20",
            ),
            order(
                "f_early",
                status="shipped",
                approved="2017-06-16",
                shipped="2017-06-15 23:00",
            ),
        ]
    )
    measures = (
        "delivery_time_days",
        "carrier_handoff_days",
        "is_on_time",
        "is_late",
        "days_late",
    )
    assert rows(
        open_marts(spark, source).table("fct_orders"), "order_id", *measures
    ) == [
        ("a_overnight", 1, None, None, None, None),
        ("b_same_day", 5, None, False, True, 0),
        ("c_on_the_dot", 5, None, True, False, None),
        ("d_no_arrival", None, None, None, None, None),
        ("e_canceled", None, None, None, None, None),
        ("f_early", None, -1, None, None, None),
    ]


def test_departments_are_mapped_by_english_category_name(spark, source_with):
    source = source_with(
        raw_products=[
            product("p1", "pipas"),
            product("p2", "selos"),
            product("p3", "kites"),
        ],
        category_translation=translations(pipas="kites", selos="stamps"),
        category_departments=departments(kites="Baby & Toys", selos="Books & Media"),
    )
    products_df = open_marts(spark, source).table("dim_products")
    assert rows(
        products_df, "product_id", "product_category_name", "product_department"
    ) == [
        ("p1", "kites", "Baby & Toys"),
        ("p2", "stamps", "Other"),
        ("p3", "uncategorized", "Other"),
    ]


def test_orphan_item_is_retained_with_null_attributes(spark, source_with):
    source = source_with(
        raw_order_items=[item("lost", freight=None, product="p9", seller="s9")]
    )
    items_df = open_marts(spark, source).table("fct_order_items")
    derived_columns = (
        "is_completed",
        "customer_region",
        "seller_region",
        "product_department",
    )
    assert rows(items_df, "order_id", "tov_amount", *derived_columns) == [
        ("lost", *[None] * 5)
    ]


def test_customer_dimension_uses_address_from_latest_order(spark, source_with):
    source = source_with(
        raw_customers=[
            customer("c1", "moved", "BA"),
            customer("c2", "moved", "RS"),
            customer("c0", "moved", "AM"),
            customer("c3", "tied", None),
            customer("c4", "tied", "RJ"),
            customer("c5", "reused", "SP"),
        ],
        raw_orders=[
            order("o1", "2017-01-05", "canceled", "c1"),
            order("o2", "2017-03-05", customer="c2"),
            order("o3", "2017-04-01", customer="c3"),
            order("o4", "2017-04-01", customer="c4"),
            order("o5", "2017-05-01", customer="c5"),
            order("o6", "2017-06-01", customer="c5"),
        ],
    )
    customers_df = open_marts(spark, source).table("dim_customers")
    columns = (
        "customer_unique_id",
        "customer_state",
        "first_purchased_at",
        "is_repeat_buyer",
    )
    assert rows(customers_df, *columns) == [
        ("moved", "RS", parse_timestamp("2017-01-05"), False),
        ("reused", "SP", parse_timestamp("2017-05-01"), False),
        ("tied", None, parse_timestamp("2017-04-01"), True),
    ]


def test_deduplication_keeps_earliest_record_per_review_and_order(spark, source_with):
    source = source_with(
        raw_order_reviews=[
            review("r1", "o1", 1),
            review("r1", "o1", 4, "2017-05-02"),
            review("r1", "o2", 5, "2017-05-02", "2017-05-03"),
            review("r1", "o2", 2, "2017-05-02", "2017-05-04"),
            review("r2", "o2", None),
            review("r2", "o2", 3),
        ]
    )
    reviews_df = open_marts(spark, source).table("fct_order_reviews")
    assert rows(reviews_df, "review_id", "order_id", "review_score") == [
        ("r1", "o1", 4),
        ("r1", "o2", 5),
        ("r2", "o2", 3),
    ]


def test_review_comments_use_only_deduplicated_reviews(spark, source_with):
    source = source_with(
        raw_order_reviews=[
            review("tie", "o", message="b"),
            review("tie", "o", message=" a\n"),
            review("tie", "o"),
            review("silent", "o", created="2018-01-01", message=""),
            review("silent", "o", created="2018-01-02", message="too late"),
        ]
    )
    columns = ("review_id", "review_comment_message")
    deduped_df = single_models.reviews_deduped(spark, source)
    assert rows(deduped_df, *columns) == [("silent", ""), ("tie", " a\n")]
    assert rows(single_models.review_comments(spark, source), *columns) == [
        ("tie", " a\n")
    ]
