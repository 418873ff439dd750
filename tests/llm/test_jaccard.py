import random
from fractions import Fraction
from itertools import combinations

import pytest

from marketlens.llm import frames
from marketlens.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import rows


def shingle_set(text, width):
    words = words_of(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(texts, width, threshold):
    shingles = [shingle_set(text, width) for text in texts]
    return {
        (a, b): float(similarity)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a] & shingles[b]
        and (
            similarity := Fraction(
                len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])
            )
        )
        >= Fraction(str(threshold))
    }


def brute_force_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def generate_near_duplicate_texts(rng):
    """Randomly edit earlier texts to generate near-duplicate chains and near-threshold pairs."""
    shared_passage = random_words(rng, 60)
    texts = [
        random_words(rng, rng.choice([2, 5, 25, 60, 150])) + shared_passage * (n % 2)
        for n in range(30)
    ]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = random_words(
                rng, rng.randint(0, 1)
            )
        texts.append(words)
    return [rng.choice([" ", " ", "\n"]).join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "threshold", "counters", "broadcast_bytes"),
    [(4, 0.85, 2**16, 2**20), (1, 0.9, 1, 0)],
    ids=["by_frequency", "large_groups_without_broadcasts"],
)
def test_similar_pairs_and_clusters_match_brute_force(
    spark, monkeypatch, width, threshold, counters, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = generate_near_duplicate_texts(random.Random(width))
    similar_pairs = brute_force_similar_pairs(texts, width, threshold)
    join = JaccardJoin(documents(spark, enumerate(texts)), width, threshold, counters)

    shingle_counts = [len(shingle_set(text, width)) for text in texts]
    cluster_ids = brute_force_connected_components(len(texts), similar_pairs)
    assert rows(join.classes()) == list(
        zip(range(len(texts)), shingle_counts, cluster_ids)
    )

    canonical_ids = [
        texts.index(text) if shingle_counts[n] else n for n, text in enumerate(texts)
    ]
    assert rows(join.membership(), "doc_id", "copy_of") == list(
        enumerate(canonical_ids)
    )
    canonical_pairs = [
        (a, b, x) for (a, b), x in similar_pairs.items() if {a, b} <= set(canonical_ids)
    ]
    assert rows(join.links()) == sorted(canonical_pairs)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        make_text("a", 23),
        make_text("a", 20),
        make_text("b", 23),
        make_text("b", 19),
    ]
    clusters_df = JaccardJoin(
        documents(spark, enumerate(texts)), 4, 0.85, counters=64
    ).classes()
    assert rows(clusters_df) == [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)]


def test_deduplication_keeps_one_row_per_cluster_and_all_blank_documents(spark):
    input_rows = [
        *edge_case_rows(),
        (30, edge_case_rows()[9][1] + " more"),
        *[(n, "no id") for n in range(40, 900)],
    ]
    docs_df = with_clashing_columns(documents(spark, input_rows))
    deduplicated_df = JaccardJoin(docs_df, counters=64).deduplicated()
    expected_df = docs_df.filter(
        "doc_id IN (0, 1, 2, 3, 5, 6, 7, 8, 9, 40) OR text = 'another text'"
    )
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == rows(expected_df.distinct())


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(documents(spark, []), counters=64).classes().isEmpty()
