import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketlens.llm import frames
from marketlens.llm.words import BoundedWordCache, split_tokens, split_words
from marketlens.session import create_literal_df
from tests.llm.corpora import documents, words_of
from tests.support import rows

text_lists = st.lists(
    st.none() | st.text("abAZ é\n\t\x00🙂", max_size=40), min_size=1, max_size=6
)


@given(text_lists)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_and_hashes_by_content(batch):
    spans = split_words(pa.array(["skipped", *batch], pa.string())[1:])
    words = spans.values().to_pylist()
    bounds = zip(spans.offsets, spans.offsets[1:])
    assert [words[start:stop] for start, stop in bounds] == list(map(words_of, batch))
    hashes = spans.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_split_tokens_separates_unicode_letters_from_symbols():
    spans, _ = split_tokens(pa.array(["«Да», l'été\u2003No1!!"]))
    tokens = spans.values().cast(pa.string()).to_pylist()
    assert tokens == ["«", "Да", "»,", "l", "'", "été", "no1", "!!"]


def test_word_cache_computes_each_word_once_until_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = BoundedWordCache(compute_lengths, max_bytes=40)
    for batch in ([b"a", b"bb", b"a"], [b"bb", b"c" * 50], [b"c" * 50, b"a"]):
        assert cache(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert computed_words == [b"a", b"bb", b"c" * 50, b"c" * 50]


def test_slice_by_bytes_covers_all_values_and_isolates_oversized_values():
    values = pa.array(["a" * 3000, None, "b" * 3000, "c" * 50_000, "d"])
    slices = list(frames.slice_by_bytes(values, 10_000))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert rows(invalid_utf8_df.select(frames.text_or_empty("text"))) == [("a\ufffdb",)]


def test_sums_vectors_across_partitions(spark):
    def count_ids(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids % 70_000, minlength=70_000)

    total = frames.sum_partition_vectors(
        spark.range(0, 210_000, 1, 5), count_ids, 70_000, "int64"
    )
    assert (total == 3).all()


def test_broadcast_hint_is_added_only_to_small_tables(spark):
    df = spark.range(10)
    assert frames.broadcast_if_small(df, frames.MAX_BROADCAST_BYTES) is df
    assert frames.broadcast_if_small(df, 8) is not df


def test_prefiltered_join_is_exact_above_broadcast_threshold(spark):
    def create_keys_df(step):
        n_partitions = spark.sparkContext.defaultParallelism + 1
        return spark.range(0, 3000, step, n_partitions).selectExpr(
            "binary(string(id)) AS key"
        )

    joined_df = frames.prefiltered_join(
        create_keys_df(1), create_keys_df(7), "key", frames.MAX_BROADCAST_BYTES
    )
    assert rows(joined_df) == rows(create_keys_df(7))


def test_labelled_examples_are_capped_and_deduplicated_by_id(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"), (4, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 7), (5, 1)]
    labels_df = create_literal_df(spark, label_rows, "doc_id long, label int")
    assert rows(frames.sample_labelled_examples(docs_df, labels_df, 10)) == [
        (1, 1, "b"),
        (2, 0, ""),
    ]

    large_df = spark.range(5000).select(
        col("id").alias("doc_id"), lit(1).alias("label")
    )
    assert (
        frames.sample_labelled_examples(
            large_df.withColumn("text", lit("t")), large_df, 50
        ).count()
        == 50
    )
