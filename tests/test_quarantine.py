from pathlib import Path

import pytest

from marketlens.crosscheck import get_crosscheck_sql
from marketlens.operators import lookups
from marketlens.plans.build import failing_tests
from marketlens.plans.quarantine import quarantine_and_build
from marketlens.quality import screening
from marketlens.quality.screening import screen_sources
from marketlens.session import materialize
from marketlens.sources.storage import read_table
from marketlens.sources.tables import SourceFolder, read_source
from tests.builders import clean_marketplace, customer, item, order, payment
from tests.support import assert_matches_sql, rows, count_table_scans


def test_outcomes_match_crosscheck_sql_and_warehouse_passes_tests(
    spark, any_source, target
):
    summary_df = quarantine_and_build(spark, any_source, target)
    assert_matches_sql(
        summary_df, any_source, get_crosscheck_sql("quarantine_and_build")
    )
    assert failing_tests(spark, f"{target}/warehouse").isEmpty()

    valid_tables = SourceFolder(spark, f"{target}/kept")
    quarantined_df = read_table(spark, f"{target}/quarantine/raw_order_items").drop(
        "outcome"
    )
    original_df = read_source(spark, any_source, "raw_order_items")
    assert rows(valid_tables["raw_order_items"].union(quarantined_df)) == rows(
        original_df
    )
    rescreened = screen_sources(spark, valid_tables)
    assert all(df.filter("outcome <> 'kept'").isEmpty() for df in rescreened.values())


def test_rejections_cascade_to_child_tables_and_precede_uniqueness_check(
    spark, source_with
):
    def make_item(order_id, item_number, price):
        return item(order_id, price, item_number, product="p1", seller="s1")

    tables = clean_marketplace()
    tables["raw_customers"].append(customer("nobody", None))
    tables["raw_orders"].append(order("o3", customer="nobody"))
    tables["raw_order_payments"] = [payment("o1", kind="pix"), payment("o2", kind=None)]
    prices = {1: (5, 5), 2: (5, 6), 3: (5, None)}
    tables["raw_order_items"] = [make_item("o3", 4, 5)]
    tables["raw_order_items"] += [
        make_item("o1", n, price) for n in prices for price in prices[n]
    ]

    screened = screen_sources(spark, SourceFolder(spark, source_with(**tables)))
    assert rows(screened["raw_orders"], "outcome") == [
        ("kept",),
        ("kept",),
        ("missing_parent",),
    ]
    assert rows(screened["raw_order_payments"], "outcome") == [
        ("kept",),
        ("unaccepted_value",),
    ]
    assert rows(screened["raw_order_items"], "order_item_id", "outcome") == [
        (1, "copy"),
        (1, "kept"),
        (2, "conflicting_key"),
        (2, "conflicting_key"),
        (3, "kept"),
        (3, "null_value"),
        (4, "missing_parent"),
    ]


def test_screening_does_not_checkpoint_valid_rows(spark, source_with):
    def make_item(order_id, item_number):
        return item(order_id, number=item_number, product="p1", seller="s1")

    valid_row_count = 50_000
    tables = clean_marketplace()
    tables["raw_order_items"] = [
        make_item("o1", item_number) for item_number in range(valid_row_count)
    ]
    tables["raw_order_items"] += [
        make_item("o1", 7),
        make_item("lost", 1),
        make_item(None, 1),
    ]
    # The first checkpoint creates a directory that no other session writes to.
    materialize(spark.range(1))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("part-*"))

    screened = screen_sources(spark, SourceFolder(spark, source_with(**tables)))
    outcome_counts_df = screened["raw_order_items"].groupBy("outcome").count()
    assert rows(outcome_counts_df) == [
        ("copy", 1),
        ("kept", valid_row_count),
        ("missing_parent", 2),
    ]
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert 0 < bytes_written < valid_row_count


def test_item_foreign_keys_are_checked_in_one_scan(spark, source_with, monkeypatch):
    materialized_dfs = []

    def record_and_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(screening, "materialize", record_and_materialize)
    screen_sources(spark, SourceFolder(spark, source_with(**clean_marketplace())))
    # One scan each for missing parent keys, duplicate keys and potentially invalid rows.
    assert sum(count_table_scans(df, "raw_order_items") for df in materialized_dfs) == 3


@pytest.mark.parametrize("hash_bits", [1, 40])
def test_foreign_key_is_checked_only_against_its_parent_table(
    spark, source_with, monkeypatch, hash_bits
):
    monkeypatch.setattr(lookups, "_HASH_BITS", hash_bits)
    expected_outcomes = {
        ("o1", "p1", "s1"): "kept",
        ("p1", "p1", "s1"): "missing_parent",
        ("o1", "s1", "s1"): "missing_parent",
        ("o1", "p1", "o1"): "missing_parent",
        ("o1", "", "s1"): "missing_parent",
        (None, "p1", "s1"): "missing_parent",
        ("o1", None, "s1"): "null_value",
    }
    tables = clean_marketplace()
    tables["raw_orders"] *= 2
    tables["raw_order_items"] = [
        item(order_id, number=item_number, product=product_id, seller=seller_id)
        for item_number, (order_id, product_id, seller_id) in enumerate(
            expected_outcomes
        )
    ]
    items_df = screen_sources(spark, SourceFolder(spark, source_with(**tables)))[
        "raw_order_items"
    ]
    assert rows(items_df, "order_item_id", "outcome") == list(
        enumerate(expected_outcomes.values())
    )
