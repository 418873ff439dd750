from decimal import Decimal
from functools import partial

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.models.staging import staging_models
from marketlens.operators import lookups
from marketlens.quality import audits, runner
from marketlens.quality.suites import MART_TESTS, STAGING_TESTS
from marketlens.session import create_literal_df
from marketlens.sources.tables import SourceFolder
from tests.builders import to_money, clean_marketplace, item, payment, review
from tests.support import (
    assert_same_records,
    rows,
    collect_concurrently,
    run_duckdb_query,
    count_table_scans,
)

VIOLATION_AUDITS = [
    audits.null_violations,
    audits.duplicate_keys,
    audits.unaccepted_values,
    audits.orphan_keys,
    audits.reconcile_payments,
    audits.category_lookup_gaps,
    audits.order_timeline_violations,
]
TEST_REPORTS = [audits.staging_test_report, audits.mart_test_report]


@pytest.fixture(scope="module")
def findings(spark, any_source):
    return collect_concurrently(
        {
            audit: partial(audit, spark, any_source)
            for audit in VIOLATION_AUDITS + TEST_REPORTS
        }
    )


@pytest.mark.parametrize(
    "audit", VIOLATION_AUDITS + TEST_REPORTS, ids=lambda audit: audit.__name__
)
def test_audits_match_crosscheck_sql(any_source, findings, audit):
    expected = run_duckdb_query(any_source, get_crosscheck_sql(audit.__name__))
    assert_same_records(findings[audit].result(), expected)


def test_suites_have_no_duplicate_tests():
    assert (len(set(STAGING_TESTS)), len(set(MART_TESTS))) == (33, 38)


def test_clean_tables_have_no_violations(spark, source_with):
    source = source_with(**clean_marketplace())
    assert all(audit(spark, source).isEmpty() for audit in VIOLATION_AUDITS)
    assert all(
        report(spark, source).filter("NOT passed").isEmpty() for report in TEST_REPORTS
    )


def test_failures_count_rows_or_distinct_values_by_test_type(spark):
    values = ["a", "a", "a", "b", "x", "x", "y", None, None]
    models = {
        "child": create_literal_df(spark, [(value,) for value in values], "id string"),
        "parent": create_literal_df(
            spark, [("a",), ("a",), ("b",), (None,)], "id string"
        ),
    }
    tests = [
        *runner.primary_key("child", "id"),
        *runner.relationships("child", id="parent"),
        *runner.accepted_values("child", "id", ["y"], or_listed_in="parent"),
    ]
    assert rows(runner.run_tests(models, tests), "test", "failures") == [
        ("accepted_values", 1),
        ("not_null", 2),
        ("relationships", 3),
        ("unique", 2),
    ]


@pytest.mark.parametrize("hash_bits", [1, 40])
def test_hash_collisions_are_not_reported_as_duplicate_keys(
    spark, monkeypatch, hash_bits
):
    monkeypatch.setattr(lookups, "_HASH_BITS", hash_bits)
    values = [*"aaabccdefg", None, None]
    models = {
        "keys": create_literal_df(spark, [(value,) for value in values], "id string")
    }
    report_df = runner.run_tests(models, runner.primary_key("keys", "id"), rescan=True)
    assert rows(report_df, "test", "failures") == [("not_null", 2), ("unique", 2)]


@pytest.mark.parametrize("rescan", [False, True])
def test_key_hashing_does_not_exclude_rows_from_other_tests(spark, rescan):
    values = [
        ("a", "x"),
        ("a", "x"),
        ("", "y"),
        ("", None),
        ("b", "z"),
        (None, ""),
        (None, "y"),
    ]
    models = {
        "child": create_literal_df(spark, values, "pk string, id string"),
        "parent": create_literal_df(spark, [("y",), (None,)], "id string"),
        "none": create_literal_df(spark, [], "pk string"),
    }
    tests = [
        *runner.primary_key("child", "pk"),
        *runner.relationships("child", id="parent"),
        *runner.primary_key("none", "pk"),
    ]
    assert rows(
        runner.run_tests(models, tests, rescan), "model", "test", "failures"
    ) == [
        ("child", "not_null", 2),
        ("child", "relationships", 4),
        ("child", "unique", 2),
        ("none", "not_null", 0),
        ("none", "unique", 0),
    ]


def test_models_are_rescanned_only_for_key_hashes(spark, messy):
    models = staging_models(SourceFolder(spark, messy))
    report_df = runner.run_tests(models, STAGING_TESTS, rescan=True)
    expected_scans = {"raw_orders": 1, "raw_order_items": 2, "raw_order_payments": 2}
    assert {
        table: count_table_scans(report_df, table) for table in expected_scans
    } == expected_scans


def test_empty_string_and_null_count_as_distinct_versions(spark, source_with):
    source = source_with(
        raw_order_reviews=[
            *[review("copied", "o1")] * 3,
            review("edited", "o1", message=""),
            review("edited", "o1", message=None),
        ]
    )
    actual = rows(
        audits.duplicate_keys(spark, source), "key_1", "row_count", "versions"
    )
    assert actual == [("copied", 3, 1), ("edited", 2, 2)]


def test_payments_are_reconciled_to_the_cent(spark, source_with):
    source = source_with(
        raw_order_items=[
            item("even"),
            item("short"),
            item("unpaid"),
            item("over", freight=None),
        ],
        raw_order_payments=[
            payment("even"),
            payment("short", 10.99),
            payment("over", 10),
            payment("stray", 5),
        ],
    )
    assert rows(
        audits.reconcile_payments(spark, source), "order_id", "difference", "reason"
    ) == [
        ("over", to_money(10), "overpaid"),
        ("short", to_money(-0.01), "underpaid"),
        ("stray", to_money(5), "no_items"),
        ("unpaid", to_money(-11), "no_payments"),
    ]
    assert (
        audits.reconcile_payments(spark, source, tolerance=Decimal("0.01")).count() == 3
    )
