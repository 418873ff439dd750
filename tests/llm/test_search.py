import math

import numpy as np
import pytest

from marketlens.llm.search import top_inner_products
from marketlens.session import create_literal_df
from tests.llm.corpora import with_clashing_columns
from tests.support import rows


def create_vectors_df(spark, vectors, element_type="long"):
    df = create_literal_df(
        spark, vectors, f"vec_id long, embedding array<{element_type}>"
    )
    return with_clashing_columns(df).repartition(3)


def brute_force_top_k(queries, items, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, v)), item_id)
            for item_id, v in items
            if item_id != query_id
        ]
        results += [
            (query_id, rank, item_id, -s)
            for rank, (s, item_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("head_energy", [0.3, 1.0])
def test_top_k_matches_brute_force_across_bands_and_blocks(spark, head_energy):
    rng = np.random.default_rng(13)
    matrix = (
        rng.normal(size=(900, 8)) * rng.lognormal(size=(900, 1)) * range(1, 9)
    ).astype(int)
    matrix[::3], matrix[5::50] = matrix[1], 0
    items = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    actual_df = top_inner_products(
        create_vectors_df(spark, items[:400]),
        create_vectors_df(spark, items),
        k=7,
        head_energy=head_energy,
        values_per_block=8 * 150,
    )
    assert rows(actual_df) == brute_force_top_k(items[:400], items, 7)


def test_top_k_finds_smallest_norm_items_when_scores_are_negative(spark):
    items = [(n, [n, 1]) for n in range(1, 60)]
    queries = [(0, [-1, 0])]
    input_dfs = create_vectors_df(spark, queries), create_vectors_df(spark, items)
    actual_df = top_inner_products(*input_dfs, k=5, values_per_block=6)
    assert rows(actual_df) == brute_force_top_k(queries, items, 5)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 8.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows, "float")
    assert rows(top_inner_products(vectors_df, vectors_df, 10)) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    query_df = create_vectors_df(spark, [(1, [2**30, 1])])
    items_df = create_vectors_df(spark, [(n, [2**30, n]) for n in range(200)])
    actual_df = top_inner_products(query_df, items_df, 1, exclude_own_id=False)
    assert rows(actual_df) == [(1, 1, 199, 2**60 + 199)]
    with pytest.raises(OverflowError):
        top_inner_products(query_df, create_vectors_df(spark, [(2, [2**40])]), 1)


def test_empty_input_returns_no_results(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        rows(top_inner_products(vectors_df, empty_df, 3))
        == rows(top_inner_products(empty_df, vectors_df, 3))
        == []
    )
