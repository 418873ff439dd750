import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from marketlens.analysis import sketches
from marketlens.analysis.late_delivery import DEFAULT_CUTOFF, predict_late_delivery
from marketlens.analysis.linked_customers import review_linked_customers
from marketlens.analysis.negative_reviews import negative_review_drivers
from marketlens.crosscheck import inline_dependencies
from marketlens.sources.schemas import MARKETPLACE_SCHEMAS
from marketlens.sources.storage import read_table
from tests.builders import parse_timestamp, item, order, read_rows, review
from tests.support import collect_records, rows, run_duckdb_query, get_sample_data_path


@pytest.fixture(params=["large", "messy", "empty"])
def folder(request):
    is_large = request.param == "large"
    return (
        get_sample_data_path("sf0.1")
        if is_large
        else request.getfixturevalue(request.param)
    )


def exact(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_duckdb_query(data_dir, inline_dependencies(sql))
    ]


def test_approx_rolling_customers_within_error_bound(spark, folder, target):
    sql = """
        SELECT purchase_date, list(customer_unique_id) FROM dated_orders
        WHERE is_completed AND customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
        GROUP BY purchase_date"""
    customers_by_date = dict(exact(folder, sql))
    actual = rows(sketches.approx_rolling_customers(spark, folder, target))
    daily_sketches_df = read_table(spark, f"{target}/daily_buyer_summaries")
    actual += rows(sketches.estimate_rolling_customers(daily_sketches_df, [2]))

    windows = (1, 2, 7, 30, 365)
    assert sorted(row[:2] for row in actual) == [
        (d, w) for d in sorted(customers_by_date) for w in windows
    ]
    for day, window, order_count, estimate in actual:
        customer_ids = [
            c
            for lag in range(window)
            for c in customers_by_date.get(day - timedelta(lag), ())
        ]
        distinct_count = len(set(customer_ids))
        assert order_count == len(customer_ids)
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approx_delivery_percentiles_within_rank_error_bound(spark, folder):
    sql = """
        SELECT month_start, customer_state,
               list_sort(list(epoch(delivered_to_customer_at - purchased_at) / 86400))
        FROM dated_orders WHERE delivery_time_days IS NOT NULL GROUP BY ALL"""
    delivery_times = {(month, state): days for month, state, days in exact(folder, sql)}
    actual = rows(sketches.approx_delivery_percentiles(spark, folder))
    assert len(actual) == len(delivery_times)
    for month, state, order_count, median, p95 in actual:
        days = delivery_times[month, state]
        assert order_count == len(days)
        assert days[0] <= median <= p95 <= days[-1]
        for quantile, estimate in ((0.5, median), (0.95, p95)):
            assert bisect_left(days, estimate) <= (quantile + 0.01) * order_count + 1
            assert bisect_right(days, estimate) >= (quantile - 0.01) * order_count - 1


def assert_dominant_sellers_found(spark, data_dir):
    sql = """
        SELECT quarter_start, seller_id, count(*), sum(count(*)) OVER (PARTITION BY quarter_start)
        FROM sold_items WHERE seller_id IS NOT NULL AND quarter_start IS NOT NULL
        GROUP BY quarter_start, seller_id"""
    reported = {
        row[:2]: row[2:]
        for row in rows(sketches.approx_dominant_sellers(spark, data_dir))
    }
    for quarter, seller, item_count, total in exact(data_dir, sql):
        if (quarter, seller) in reported:
            reported_total, estimate = reported.pop((quarter, seller))
            assert reported_total == total
            assert item_count >= 0.005 * total
            assert abs(estimate - item_count) <= 0.005 * total
        else:
            assert item_count < 0.01 * total
    assert not reported


def test_dominant_sellers(spark, folder):
    assert_dominant_sellers_found(spark, folder)


def test_dominant_sellers_when_cardinality_exceeds_sketch_capacity(spark, source_with):
    item_counts = {"huge": 20_000, "just_in": 600, "just_out": 299}
    sellers = [
        *Counter(item_counts).elements(),
        *(f"s{n}" for n in range(60_000 - sum(item_counts.values()))),
    ]
    random.Random(9).shuffle(sellers)
    items = [item("o1", seller=seller_id) for seller_id in sellers]
    source = source_with(raw_orders=[order("o1")], raw_order_items=items)
    assert_dominant_sellers_found(spark, source)


def test_linked_customers_match_reference_connected_components(spark, folder):
    sql = """
        SELECT review_id, customer_unique_id FROM raw_order_reviews JOIN fct_orders USING (order_id)
        WHERE customer_unique_id IS NOT NULL"""
    customers_by_review = defaultdict(set)
    reviews_by_customer = defaultdict(set)
    for review_id, customer_id in exact(folder, sql):
        customers_by_review[review_id].add(customer_id)
        reviews_by_customer[customer_id].add(review_id)
    expected = {}
    for customer_id in reviews_by_customer:
        component, reachable = set(), {customer_id}
        while customer_id not in expected and reachable != component:
            component = reachable
            reviews = set().union(
                *(reviews_by_customer[member] for member in component)
            )
            reachable = set().union(
                *(customers_by_review[review_id] for review_id in reviews)
            )
        if len(component) > 1:
            expected |= dict.fromkeys(
                component, (min(component), len(component), len(reviews))
            )
    actual = rows(review_linked_customers(spark, folder))
    assert actual == sorted(
        (customer_id, *summary) for customer_id, summary in expected.items()
    )


@pytest.mark.parametrize("name", ["sample", "messy"])
def test_review_coefficients_match_maximum_likelihood_estimate(spark, request, name):
    source = request.getfixturevalue(name)
    sql = """
        SELECT review_score <= 2, 1, is_late, delivery_time_days FROM scored_reviews
        WHERE is_late IS NOT NULL AND delivery_time_days <= 60"""
    observations = np.array(exact(source, sql), dtype=float)
    labels = observations[:, 0]
    features = observations[:, 1:]
    coefficients = np.zeros(3)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        coefficients += np.linalg.solve(hessian, features.T @ (labels - probabilities))

    actual = {row[0]: row[1:] for row in rows(negative_review_drivers(spark, source))}
    for term, coefficient in zip(
        ("intercept", "is_late", "delivery_days"), coefficients, strict=True
    ):
        expected = (coefficient, np.exp(coefficient), len(labels))
        assert actual[term] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("scores", [(), (5, 5, 5), (5, 1), (5, 1, 5), (5, 5, 1, 1)])
def test_reports_observation_count_for_degenerate_regression_input(
    spark, source_with, scores
):
    source = source_with(
        raw_orders=[
            order(f"o{n}", delivered=f"2017-06-2{n}", estimated="2017-07-01")
            for n in range(4)
        ],
        raw_order_reviews=[
            review("r", f"o{n}", score) for n, score in enumerate(scores)
        ],
    )
    assert (
        rows(negative_review_drivers(spark, source), "observations")
        == [(len(scores),)] * 3
    )


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.70), ("sf0.1", 0.78)])
def test_late_delivery_model_meets_minimum_holdout_auc(spark, size, least_area):
    predictions = pd.DataFrame(
        collect_records(predict_late_delivery(spark, get_sample_data_path(size)))
    ).dropna()
    is_late = predictions.is_late.astype(bool)
    mean_positive_rank = predictions.late_probability.rank()[is_late].mean()
    area_under_roc = (mean_positive_rank - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert area_under_roc >= least_area


def test_scores_all_orders_on_or_after_cutoff(spark, any_source):
    predictions = rows(predict_late_delivery(spark, any_source))
    sql = "SELECT order_id, is_late FROM fct_orders WHERE purchased_at >= '2018-05-01'"
    expected = exact(any_source, sql)
    assert [(order_id, is_late) for order_id, _, is_late in predictions] == sorted(
        expected
    )
    assert all(0 <= probability <= 1 for _, probability, _ in predictions)


def test_post_purchase_data_does_not_leak_into_predictions(spark, sample, source_with):
    tables = {name: read_rows(sample, name) for name in MARKETPLACE_SCHEMAS}
    for row in tables["raw_orders"]:
        if (
            row["order_purchase_timestamp"] or parse_timestamp("2000-01-01")
        ) >= DEFAULT_CUTOFF:
            row["order_status"] = "delivered"
            row["order_approved_at"] = None
            row["order_delivered_carrier_date"] = parse_timestamp("2018-12-01")
            row["order_delivered_customer_date"] = parse_timestamp("2018-01-01")
    before, after = (
        dict(rows(predict_late_delivery(spark, source), "order_id", "late_probability"))
        for source in (sample, source_with(**tables))
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_slow_second_seller_increases_late_probability(spark, source_with):
    def make_training_order(n, shipped_date, is_late):
        delivered_date = "2017-06-30" if is_late else "2017-06-20"
        return order(
            f"o{n}",
            "2017-06-01",
            shipped=shipped_date,
            delivered=delivered_date,
            estimated=estimated_date,
        )

    estimated_date = "2017-06-25"
    slow_indices = range(0, 60, 2)
    source = source_with(
        raw_orders=[
            *(make_training_order(n, "2017-06-19", n % 10 > 0) for n in slow_indices),
            *(
                make_training_order(n + 1, "2017-06-02", n % 10 == 0)
                for n in slow_indices
            ),
            *(
                order(order_id, "2018-06-01", estimated="2018-06-25")
                for order_id in ("mixed", "quick")
            ),
        ],
        raw_order_items=[
            *(
                item(f"o{n}", seller="slow" if n in slow_indices else "fast")
                for n in range(60)
            ),
            *(
                item(order_id, number=1, seller="fast")
                for order_id in ("mixed", "quick")
            ),
            item("mixed", number=2, seller="slow"),
            item("quick", number=2, seller="fast"),
        ],
    )
    late_probabilities = dict(
        rows(predict_late_delivery(spark, source), "order_id", "late_probability")
    )
    assert late_probabilities["mixed"] > 0.5 > late_probabilities["quick"]
