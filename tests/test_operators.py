import random
from collections import defaultdict
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_distinct, desc, grouping_id

from marketlens.operators.components import connected_components
from marketlens.operators.cube import cube_with_distinct
from marketlens.operators.diff import EXACT, Tolerance, diff_by_key, diff_rows
from marketlens.operators.lookups import (
    flag_candidates,
    prefilter_by_batch_keys,
    split_duplicate_candidates,
)
from marketlens.operators.ranking import exact_median, running_totals, top_k
from marketlens.session import create_literal_df
from tests.support import rows


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and shrink Arrow batches to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )


@pytest.fixture
def scores():
    """Return rows with skewed group sizes, a null group key and mostly tied scores."""
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["cold", None]
    samples = [
        (rng.choice(groups), n, rng.choice([5, 5, rng.randint(-9, 99)]))
        for n in range(600)
    ]
    return [*samples, ("single", 600, 1), ("pair", 601, 1), ("pair", 602, 4)]


def test_running_totals_accumulate_across_range_partitions(spark, many_tasks, scores):
    df = create_literal_df(spark, scores, "team string, id int, score int")
    actual_df = running_totals(
        df, ["team"], [desc("score"), asc("id")], n="1", points="score"
    )
    expected_df = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY team ORDER BY score DESC, id)",
        "sum(score) OVER (PARTITION BY team ORDER BY score DESC, id)",
        "sum(score) OVER (PARTITION BY team)",
    )
    assert rows(actual_df, "id", "running_n", "running_points", "total_points") == rows(
        expected_df
    )


def test_exact_median(spark, many_tasks, scores):
    scores_by_team = defaultdict(list)
    for team, _, score in scores:
        scores_by_team[team].append(score)
    null_scores = [("hot", 700, None), ("unscored", 701, None)]
    df = create_literal_df(
        spark, scores + null_scores, "team string, id int, score int"
    )
    actual = dict(rows(exact_median(df, ["team"], "score", "middle")))
    assert actual == {team: median(values) for team, values in scores_by_team.items()}


def test_top_k_ranks_rows_within_each_group(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 3), ("a", 2), ("b", 9)], "team string, score int"
    )
    assert rows(top_k(df, 2, "score DESC", ["team"])) == [
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 9, 1),
    ]


def test_cube_with_distinct_matches_builtin_cube(spark, many_tasks):
    choice = random.Random(4).choice
    sales = [
        (choice("ab"), choice([1, 2, None]), choice([0, 0, n % 40, None]), n)
        for n in range(400)
    ]
    df = create_literal_df(spark, sales, "x string, y int, person int, amount int")
    actual_df = cube_with_distinct(df, ["x", "y"], "person", amount="amount")
    expected_df = df.cube("x", "y").agg(
        grouping_id(), F.sum("amount"), count_distinct("person")
    )
    assert rows(actual_df, "x", "y", "totalled", "amount", "entities") == rows(
        expected_df
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, many_tasks
):
    rng = random.Random(6)
    sorted_chain = list(range(1500))
    shuffled_chain = rng.sample(range(2000, 3000), 1000)
    star = list(range(5000, 6500))
    pairs = [[n, n + 1] for n in range(8000, 8200, 2)]
    edges = [
        *pairwise(sorted_chain),
        *pairwise(shuffled_chain),
        *((spoke, star[700]) for spoke in star),
        *map(tuple, pairs + pairs),
        (9000, 9000),
        (0, None),
    ]
    labels = rows(
        connected_components(
            create_literal_df(spark, edges, "a int, b int"), chunk_batches=1
        )
    )
    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    assert sorted(members.values()) == [
        sorted_chain,
        sorted(shuffled_chain),
        star,
        *pairs,
        [9000],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_literal_df(spark, [], "a string, b string")
    ).isEmpty()


def test_prefilter_keeps_batch_keys_and_skips_small_tables(spark):
    parallelism = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spark.range(0, 100, 1, n).selectExpr("string(id) key")
        for n in (1, parallelism + 1)
    )
    batch_df = create_literal_df(
        spark, [("7",), ("7",), ("lost",), (None,)], "key string"
    )
    assert rows(prefilter_by_batch_keys(large_df, "key", batch_df)) == [("7",)]
    saturated_df = prefilter_by_batch_keys(
        large_df, "key", large_df.filter("key < '5'"), filter_words=1
    )
    assert set(rows(saturated_df)) >= set(rows(large_df.filter("key < '5'")))
    assert prefilter_by_batch_keys(small_df, "key", batch_df) is small_df


def test_saturated_filter_has_no_false_negatives_or_duplicate_rows(spark):
    df = spark.range(100)
    flagged_df = flag_candidates(
        df, "id", df.filter("id < 50"), "wanted", filter_words=1
    )
    assert rows(flagged_df, "id") == rows(df)
    assert flagged_df.filter("id < 50 AND NOT wanted").isEmpty()


def test_split_separates_unique_and_duplicate_keys(spark):
    unique_rows = [(None, 2, "v"), ("a", 2, "w"), ("b", 1, "x")]
    duplicate_rows = [(None, 1, "y"), (None, 1, "z"), ("a", 1, "y"), ("a", 1, "y")]
    df = create_literal_df(
        spark, unique_rows + duplicate_rows, "name string, number int, note string"
    )
    assert [
        rows(split_df) for split_df in split_duplicate_candidates(df, "name", "number")
    ] == [unique_rows, duplicate_rows]


def test_split_groups_rows_excluded_by_predicate_with_duplicate_candidates(spark):
    unique_rows = [("a", 1)]
    remaining_rows = [("a", 0), ("b", 1), ("b", 2), ("c", None), ("d", 0)]
    df = create_literal_df(
        spark, unique_rows + remaining_rows, "name string, number int"
    )
    splits = split_duplicate_candidates(df, "name", where="number > 0")
    assert [rows(split_df) for split_df in splits] == [unique_rows, remaining_rows]


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    values = [("x", 1), ("x", 1), (None, None), ("y", 2)]
    expected_df = create_literal_df(spark, values, "`a.b` string, n int")
    actual_df = create_literal_df(
        spark, [(None, None), (1, "x"), (3, "z")], "n int, `a.b` string"
    )
    assert rows(diff_rows(expected_df, actual_df)) == [
        ("x", 1, 2, 1),
        ("y", 2, 1, 0),
        ("z", 3, 0, 1),
    ]
    with pytest.raises(ValueError, match="columns differ"):
        diff_rows(expected_df, actual_df.drop("n"))


def test_diff_by_key_classifies_differences(spark):
    infinity, nan = float("inf"), float("nan")
    cases = {
        None: ((1.0, "a"), (1.0, "a"), None),
        "close": ((10000.0, "a"), (10001.0, "a"), None),
        "odd but equal": ((nan, None), (nan, None), None),
        "far": ((10000.0, "a"), (10001.1, "a"), "changed"),
        "emptied": ((0.0, "a"), (None, "a"), "changed"),
        "finite": ((infinity, "a"), (1.0, "a"), "changed"),
        "defined": ((nan, "a"), (1.0, "a"), "changed"),
        "relabelled": ((1.0, "a"), (1.0, "A"), "changed"),
        "lost": ((None, None), None, "missing"),
        "found": (None, (1.0, "a"), "extra"),
    }
    expected_df, actual_df = (
        create_literal_df(
            spark,
            [(key, *case[side]) for key, case in cases.items() if case[side]],
            "key string, value double, label string",
        )
        for side in (0, 1)
    )

    def get_difference_types(actual_df, tolerance=Tolerance()):
        diff_df = diff_by_key(expected_df, actual_df, ["key"], tolerance)
        return dict(rows(diff_df, "key", "difference_type"))

    assert get_difference_types(actual_df) == {
        key: case[2] for key, case in cases.items() if case[2]
    }
    assert get_difference_types(actual_df, EXACT)["close"] == "changed"
    assert get_difference_types(
        expected_df.union(expected_df.filter("key = 'far'"))
    ) == {"far": "repeated"}
