import os
import random
from collections import Counter

import pytest

from marketlens.crosscheck import get_crosscheck_sql, inline_dependencies
from marketlens.session import create_literal_df
from marketlens.sources.storage import (
    current_data_folders,
    read_table,
    superseded_folders,
)
from marketlens.sources.tables import read_source
from marketlens.streaming import customer_history, item_validation, tables
from marketlens.streaming.daily_gmv import daily_gmv_table, stream_daily_gmv
from marketlens.streaming.feeds import Feed
from marketlens.streaming.model_scorecard import stream_model_scorecard
from marketlens.streaming.review_upsert import stream_review_upsert
from tests import brute_force
from tests.builders import (
    to_money,
    parse_timestamp,
    item,
    order,
    read_rows,
    review,
    write_table,
)
from tests.support import assert_matches_sql, rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows in random order to four files in a landing folder."""

    def create_feed(table_name, records):
        shuffled = random.Random(8).sample(records, len(records))
        for index in range(4):
            write_table(
                tmp_path / "landing" / f"{index}.parquet",
                table_name,
                shuffled[index::4],
            )
        return Feed(str(tmp_path / "landing"), files_per_batch=1)

    return create_feed


@pytest.fixture
def with_a_stop(monkeypatch):
    """Return a helper that fails a job just after its third write, then restarts it."""
    original_write_version = tables.write_version
    write_calls = []

    def write_then_fail(*args, **kwargs):
        original_write_version(*args, **kwargs)
        write_calls.append(args)
        if len(write_calls) == 3:
            raise RuntimeError("stopped")

    def run_with_restart(job):
        monkeypatch.setattr(tables, "write_version", write_then_fail)
        with pytest.raises(Exception, match="stopped"):
            job()
        return job()

    return run_with_restart


@pytest.fixture(params=["small_lookups", "large_lookups"])
def lookup_size(request, settings):
    """Run with small and large static lookup tables, simulating large ones with many splits."""
    if request.param == "large_lookups":
        settings({"spark.sql.files.maxPartitionBytes": "200"})


@pytest.mark.usefixtures("lookup_size")
def test_daily_gmv_matches_sql_after_restart(
    spark, messy, target, deliver, with_a_stop
):
    feed = deliver("raw_order_items", read_rows(messy, "raw_order_items"))
    daily_gmv_df = with_a_stop(lambda: stream_daily_gmv(spark, feed, messy, target))
    expected_sql = """
        SELECT period_start AS purchase_date, items, gmv, freight
        FROM revenue_by_period WHERE grain = 'day'"""
    assert_matches_sql(daily_gmv_df, messy, inline_dependencies(expected_sql))


def test_late_arriving_file_is_processed_exactly_once(
    spark, source_with, tmp_path, target
):
    source = source_with(raw_orders=[order("o1", "2017-06-15 12:00")])
    feed = Feed(str(tmp_path / "landing"))
    write_table(
        tmp_path / "landing" / "new.parquet", "raw_order_items", [item("o1", 10)]
    )
    assert rows(stream_daily_gmv(spark, feed, source, target), "gmv") == [
        (to_money(10),)
    ]

    write_table(
        tmp_path / "landing" / "old.parquet", "raw_order_items", [item("o1", 5)]
    )
    os.utime(tmp_path / "landing" / "old.parquet", (1_500_000_000, 1_500_000_000))
    for _ in range(2):
        stream_daily_gmv(spark, feed, source, target)
    assert rows(daily_gmv_table(spark, target).read(), "items", "gmv") == [
        (2, to_money(15))
    ]


def test_review_upsert_matches_sql_after_restart(
    spark, messy, target, deliver, with_a_stop
):
    feed = deliver("raw_order_reviews", read_rows(messy, "raw_order_reviews"))
    deduplicated_df = with_a_stop(lambda: stream_review_upsert(spark, feed, target))
    assert_matches_sql(deduplicated_df, messy, get_crosscheck_sql("kept_reviews"))
    assert rows(read_table(spark, f"{target}/earliest_reviews")) == rows(
        deduplicated_df
    )


def test_empty_landing_folder_produces_empty_table(spark, tmp_path, target):
    (tmp_path / "landing").mkdir()
    assert stream_review_upsert(
        spark, Feed(str(tmp_path / "landing")), target
    ).isEmpty()


@pytest.mark.usefixtures("lookup_size")
def test_item_validation_quarantines_invalid_rows(
    spark, messy, target, deliver, with_a_stop
):
    items = read_rows(messy, "raw_order_items")
    known_ids = {
        name: {row[f"{name}_id"] for row in read_rows(messy, f"raw_{name}s")}
        for name in ("order", "product", "seller")
    }
    counts, price_totals = Counter(), Counter()
    for row in items:
        reasons = [
            f"{'null' if row[f'{name}_id'] is None else 'unknown'}_{name}"
            for name in known_ids
            if row[f"{name}_id"] not in known_ids[name]
        ] + ["null_price"] * (row["price"] is None)
        key = ("quarantine", ",".join(reasons)) if reasons else ("accepted", "none")
        counts[key] += 1
        price_totals[key] += row["price"] or 0

    feed = deliver("raw_order_items", items)
    validate = item_validation.stream_item_validation
    summary_df = with_a_stop(lambda: validate(spark, feed, messy, target))
    assert rows(summary_df) == sorted(
        (*key, counts[key], price_totals[key]) for key in counts
    )
    accepted_df = item_validation.accepted_items_table(spark, target).read()
    rejected_df = (
        item_validation.quarantined_items_table(spark, target).read().drop("reasons")
    )
    assert rows(accepted_df.union(rejected_df)) == rows(
        read_source(spark, messy, "raw_order_items")
    )


def test_model_scorecard_deduplicates_late_runs(
    spark, sample, target, deliver, with_a_stop
):
    runs = read_rows(sample, "agent_runs")
    runs.append(runs[0] | {"run_id": -1, "model": None, "recorded_at": None})
    verdict_counts: dict[tuple, Counter] = {}
    for attempt in brute_force.grade(runs, read_rows(sample, "golden_questions"), []):
        run_date = attempt["recorded_at"] and attempt["recorded_at"].date()
        verdict_counts.setdefault((run_date, attempt["model"]), Counter())[
            attempt["verdict"]
        ] += 1

    feed = deliver("agent_runs", runs + runs[::3] + runs[:1] * 500)
    scorecard_df = with_a_stop(
        lambda: stream_model_scorecard(spark, feed, sample, target)
    )
    assert Counter(rows(scorecard_df)) == Counter(
        (*key, n.total(), n["PASS"], n["FAIL"], n["UNRESOLVED"], n["PASS"] / n.total())
        for key, n in verdict_counts.items()
    )


@pytest.mark.usefixtures("lookup_size")
def test_customer_history_ignores_replayed_batches(
    spark, messy, target, deliver, with_a_stop
):
    feed = deliver("raw_orders", read_rows(messy, "raw_orders"))
    customers_df = read_source(spark, messy, "raw_customers")

    def merge_all_batches():
        batches = (
            spark.read.parquet(f"{feed.folder}/{n}.parquet") for n in (2, 0, 3, 1, 0)
        )
        return customer_history.merge_customer_history(batches, customers_df, target)

    expected_sql = """
        SELECT customer_unique_id, min(purchased_at) AS first_purchased_at,
               max(purchased_at) AS last_purchased_at,
               first(customer_state ORDER BY purchased_at DESC NULLS LAST, customer_id)
                   AS customer_state,
               count(DISTINCT customer_id) FILTER (is_completed) AS completed_order_count,
               completed_order_count >= 2 AS is_repeat_buyer
        FROM fct_orders WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id"""
    assert_matches_sql(
        with_a_stop(merge_all_batches), messy, inline_dependencies(expected_sql)
    )


def test_small_upsert_keeps_reviews_unique_and_rewrites_few_partitions(
    spark, tmp_path, target
):
    def upsert(batch_name, review_numbers, created_date):
        reviews = [review(f"r{n}", "o", created=created_date) for n in review_numbers]
        write_table(
            tmp_path / "landing" / f"{batch_name}.parquet", "raw_order_reviews", reviews
        )
        stream_review_upsert(spark, Feed(str(tmp_path / "landing")), target)
        return set(current_data_folders(spark, f"{target}/earliest_reviews"))

    initial_folders = upsert("large", range(5000), "2018-01-02")
    for batch_name in ("tiny", "replayed"):
        assert (
            1 <= len(upsert(batch_name, range(3), "2018-01-01") - initial_folders) <= 3
        )
        stored_rows = rows(
            read_table(spark, f"{target}/earliest_reviews"), "review_created_at"
        )
        assert (
            stored_rows
            == [(parse_timestamp("2018-01-01"),)] * 3
            + [(parse_timestamp("2018-01-02"),)] * 4997
        )


def test_customer_history_merge_is_idempotent_for_both_tables(spark, sample, target):
    orders_df, customers_df = (
        read_source(spark, sample, f"raw_{n}") for n in ("orders", "customers")
    )

    def merge(batch_df):
        history_df = customer_history.merge_customer_history(
            [batch_df], customers_df, target
        )
        stored_dfs = [
            read_table(spark, f"{target}/customer_{name}")
            for name in ("history", "records")
        ]
        assert (
            stored_dfs[0].schema == history_df.schema
            and "is_repeat_buyer" in history_df.columns
        )
        return list(map(rows, stored_dfs))

    assert (
        merge(orders_df)
        == merge(orders_df.filter("order_id < '01'"))
        == merge(orders_df.filter("false"))
    )


def create_counts_table(spark, target, partition_expr):
    def merge_counts(stored_df, batch_df):
        return stored_df.union(batch_df).groupBy("key").sum("n").toDF("key", "n")

    return tables.MergeTable(
        spark, target, "key bigint, n bigint", merge_counts, partition_expr
    )


def create_unit_counts_df(spark, *keys):
    return create_literal_df(spark, [(key, 1) for key in keys], "key bigint, n bigint")


def test_merge_table_skips_replayed_batches_and_bounds_folder_count(spark, target):
    table = create_counts_table(spark, target, "key % 4")
    for batch_id in range(50):
        for _ in range(2):
            table.commit(batch_id, create_unit_counts_df(spark, batch_id % 5))
        assert len(current_data_folders(spark, target)) <= 4
    assert rows(read_table(spark, target)) == [(key, 10) for key in range(5)]
    with pytest.raises(ValueError, match="checkpoint"):
        table.commit(0, table.read())


def test_superseded_partitions_are_listed_and_table_can_be_repartitioned(spark, target):
    create_counts_table(spark, target, "key % 2").commit(
        0, create_unit_counts_df(spark, 0, 1, 2, 3)
    )
    even_folder, odd_folder = sorted(current_data_folders(spark, target))
    create_counts_table(spark, target, "key % 2").commit(
        1, create_unit_counts_df(spark, 2)
    )
    assert superseded_folders(spark, target) == [
        even_folder
    ] and odd_folder in current_data_folders(spark, target)

    create_counts_table(spark, target, "key % 3").commit(
        2, create_unit_counts_df(spark, 0)
    )
    assert len(current_data_folders(spark, target)) == 3
    assert rows(read_table(spark, target)) == [(0, 2), (1, 1), (2, 2), (3, 1)]
