from functools import partial
from pathlib import Path

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.metrics.glossary import GLOSSARY
from marketlens.plans.requests import (
    MetricRequest,
    NamedRequest,
    SqlRequest,
    execute_request,
)
from marketlens.rules import REPORTING_WINDOW
from marketlens.sources.storage import read_table
from tests.support import (
    assert_matches_sql,
    collect_records,
    rows,
    collect_concurrently,
)


def test_quarterly_review_matches_crosscheck_sql(spark, any_source):
    result_df = execute_request(spark, any_source)
    assert result_df.dtypes[:4] == [
        ("quarter_start", "date"),
        ("region", "string"),
        ("category", "string"),
        ("gmv", "decimal(22,2)"),
    ]
    assert_matches_sql(result_df, any_source, get_crosscheck_sql("quarterly_review"))


def test_all_metrics_by_month_match_monthly_report(spark, sample):
    request = MetricRequest(list(GLOSSARY), "month", period=REPORTING_WINDOW)
    result_df = execute_request(spark, sample, request)
    assert_matches_sql(result_df, sample, get_crosscheck_sql("monthly_metric_report"))


def test_single_metric_requests_match_combined_request(spark, messy_warehouse):
    def query_metrics(*metrics):
        return execute_request(
            spark, messy_warehouse, MetricRequest(metrics, "year", ["region"])
        )

    combined_rows = collect_records(query_metrics(*GLOSSARY))
    for future in collect_concurrently(
        {name: partial(query_metrics, name) for name in GLOSSARY}
    ).values():
        assert future.result()
        assert all(
            any(row.items() <= combined_row.items() for combined_row in combined_rows)
            for row in future.result()
        )


def test_request_stores_full_result_and_replaces_previous_output(spark, messy, target):
    for request_name, query_name in (
        ("dim_sellers",) * 2,
        ("12", "regional_gmv_in_year"),
        ("quarter_gmv",) * 2,
    ):
        execute_request(spark, messy, NamedRequest(request_name), target)
        assert_matches_sql(
            read_table(spark, f"{target}/answer"), messy, get_crosscheck_sql(query_name)
        )
    execute_request(
        spark, messy, SqlRequest("SELECT count(*) AS days FROM dim_dates"), target
    )
    assert rows(read_table(spark, f"{target}/answer")) == [(1096,)]


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (MetricRequest(["gmv", "profit"]), "profit"),
        (MetricRequest(["gmv"], by=["colour"]), "colour"),
        (MetricRequest(["gmv"], "decade"), "decade"),
        (MetricRequest([]), "at least one"),
        (NamedRequest("38"), "38"),
    ],
)
def test_invalid_request_raises_without_writing_output(
    spark, messy, target, mistake, message
):
    with pytest.raises(ValueError, match=message):
        execute_request(spark, messy, mistake, target)
    assert not Path(target).exists()
