from functools import partial

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.reports import BUSINESS_REPORTS, delivery, overview
from marketlens.sources.storage import read_table
from tests.builders import order
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    rows,
    collect_concurrently,
    run_duckdb_query,
)

parametrize_reports = pytest.mark.parametrize(
    "report", BUSINESS_REPORTS, ids=lambda r: r.__name__
)


def run_reports(spark, source):
    return collect_concurrently(
        {report: partial(report, spark, source) for report in BUSINESS_REPORTS}
    )


@pytest.fixture(scope="module")
def derived(spark, any_source):
    return run_reports(spark, any_source)


@pytest.fixture(scope="module")
def stored(spark, messy_warehouse):
    return run_reports(spark, messy_warehouse)


@parametrize_reports
def test_reports_match_crosscheck_sql(any_source, derived, report):
    expected = run_duckdb_query(any_source, get_crosscheck_sql(report.__name__))
    assert_same_records(derived[report].result(), expected)


@parametrize_reports
def test_reports_from_stored_warehouse_match_crosscheck_sql(messy, stored, report):
    assert_same_records(
        stored[report].result(),
        run_duckdb_query(messy, get_crosscheck_sql(report.__name__)),
    )


def test_outliers_are_stored_with_delivery_time_days(spark, source_with, target):
    source = source_with(
        raw_orders=[
            order("sixty", "2017-01-01 12:00", delivered="2017-03-02 23:00"),
            order("sixty_one", "2017-01-01 12:00", delivered="2017-03-03 01:00"),
        ]
    )
    report_df = delivery.delivery_outliers(spark, source, target)
    assert rows(report_df) == [("2017-01", 2, 1, 60.5, 60.0), ("all", 2, 1, 60.5, 60.0)]
    outliers_df = read_table(spark, f"{target}/delivery_outliers")
    assert rows(outliers_df, "order_id", "delivery_time_days") == [("sixty_one", 61)]


def test_revenue_cube_replaces_previous_output(spark, sample, messy, target):
    overview.revenue_cube(spark, sample, target)
    overview.revenue_cube(spark, messy, target)
    cube_df = read_table(spark, f"{target}/revenue_cube")
    assert_matches_sql(cube_df, messy, get_crosscheck_sql("revenue_cube"))
