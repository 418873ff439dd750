import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit

from marketlens.llm import fingerprints
from marketlens.llm.fingerprints import (
    BUCKETS,
    MAX_DIFFERENCE,
    difference,
    fingerprint,
    fingerprint_similarity,
)
from marketlens.session import create_literal_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import rows


def quartile_codes(text):
    data = bytes(4) + (text or "").encode()
    triplets = [
        data[end] | data[end - a] << 8 | data[end - b] << 16 | salt << 24
        for end in range(4, len(data))
        for salt, (a, b) in enumerate(combinations(range(1, 5), 2), 1)
    ]
    counts = np.bincount(
        fingerprints.hash_to_buckets(np.array(triplets, np.uint32)), minlength=BUCKETS
    )
    quartiles = [sorted(counts)[n * BUCKETS // 4 - 1] for n in (1, 2, 3)]
    return [sum(count > quartile for quartile in quartiles) for count in counts]


def decode_digest(digest):
    return [code for digit in digest[6:] for code in divmod(int(digit, 16), 4)]


def reference_difference(left, right):
    fields = [slice(2, 4), slice(4, 5), slice(5, 6)]
    field_diffs = [
        abs(int(left[field], 16) - int(right[field], 16)) for field in fields
    ]
    header_diff = (left[:2] != right[:2]) + sum(
        n if n <= 1 else BUCKETS // 16 * (n - 1) for n in field_diffs
    )
    body_diff = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_digest(left), decode_digest(right))
    )
    return min(header_diff + body_diff, MAX_DIFFERENCE)


def compute_fingerprints(spark, texts):
    docs_df = documents(spark, enumerate(texts))
    return [digest for _, digest in rows(docs_df.select("doc_id", fingerprint("text")))]


def test_digest_encodes_quartile_of_each_bucket(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    actual = rows(docs_df.select("text", fingerprint("text")))
    assert len(actual) == len(edge_case_rows())
    assert all(decode_digest(digest) == quartile_codes(text) for text, digest in actual)
    assert dict(actual)[None] == dict(actual)[""]
    assert docs_df.filter("false").select(fingerprint("text")).isEmpty()


def test_difference_matches_reference_implementation(spark):
    rng = random.Random(6)
    digests = compute_fingerprints(
        spark, [" ".join(random_words(rng, n)) for n in (0, 1, 9, 80, 85, 300, 9000)]
    )
    pairs = [(left, right) for left in digests for right in [*digests, None]]
    differences_df = create_literal_df(spark, pairs, "a string, b string").select(
        "*", difference("a", "b")
    )
    for left, right, actual in rows(differences_df):
        assert actual == (reference_difference(left, right) if right else None)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng = random.Random(7)
    words = random_words(rng, 400)
    replacements = random_words(rng, 400)
    texts = [
        " ".join(words[: 400 - n] + replacements[:n]) for n in (0, 4, 40, 130, 400)
    ]
    digests = compute_fingerprints(spark, [*texts, "0123456789"])
    digests_df = create_literal_df(spark, enumerate(digests), "n int, digest string")
    similarities = [
        x
        for _, x in rows(
            digests_df.select("n", fingerprint_similarity("digest", lit(digests[0])))
        )
    ]
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)
