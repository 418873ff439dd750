"""Exact Jaccard self-join of documents on word shingles, using grouped prefix filtering.

The method follows Bouros, Ge and Mamoulis (VLDB 2012). Each text's shingles are sorted by ascending
frequency. Texts with the same prefix and size form a group, groups that share a prefix shingle are
filtered by size and position, and the remaining candidate pairs are expanded and verified.

Three optimizations keep large duplicate clusters cheap:

- Identical texts are deduplicated into one member, regardless of how many rows contain them.
- To compute classes (connected components), each group is first compared with only one anchor per
  shingle. The full join then skips pairs that those links have already put in the same class.
- Shingles are used as keys only in partial aggregations and joins, where Spark splits skewed keys.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from marketlens.llm.frames import (
    Batches,
    broadcast_if_small,
    prefiltered_join,
    kernel_udf,
    split_batches,
    store,
    sum_partition_vectors,
    text_or_empty,
)
from marketlens.llm.shingles import SIGNATURE_WORDS, Shingler, frequency_levels
from marketlens.operators.components import connected_components
from marketlens.operators.ranking import keep_first
from marketlens.session import materialize

_PROFILE_SCHEMA = "size long, prefix array<long>, signature array<long>"
_BYTES_PER_SHINGLE, _BYTES_PER_MEMBER = 8, 48


class JaccardJoin:
    """Links documents (``doc_id``, ``text``) whose Jaccard similarity is at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased, and is never truncated. A
    text with fewer than ``width`` words forms a single shingle. Null texts and texts without words
    never match. Every row counts as a document, even with a null or duplicate id, and extra columns
    are ignored. Empty input produces empty results.

    ``counters`` is the size of the sketch that ranks shingles by frequency. It only affects speed;
    increase it for larger corpora. The constructor eagerly runs the first passes over the documents.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        counters: int = 2**22,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._docs = docs
        self._shingler = Shingler(width)
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._texts = docs.select(
            "doc_id", _text_id(), text_or_empty("text").alias("text")
        )
        self._profiles = store(self._profile_texts(counters))
        self._members = materialize(
            self._profiles.filter("size > 0")
            .groupBy("text_id", "group", "size", "signature")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_rows"))
            .withColumn("member", monotonically_increasing_id())
        )
        self._postings = store(self._shared_postings())

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``copy_of`` for each row.

        ``copy_of`` is the smallest id among documents with identical text.
        """
        return self._per_document(
            self._members.selectExpr("text_id", "doc_id AS label"), "copy_of"
        )

    def links(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each linked pair of distinct texts.

        Each text is identified by its ``copy_of``. A near-duplicate cluster produces a link for
        almost every pair, so prefer ``classes`` unless the pairs themselves are needed.
        """
        links = self._links_between(self._members.withColumn("class", col("member")))
        ids = sort_array(array("left_id", "right_id"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the document's connected component.
        """
        members = self._classify()
        class_labels = materialize(
            members.groupBy("class").agg(F.min("doc_id").alias("label"))
        )
        labels = members.join(class_labels, "class").select("text_id", "label")
        return self._per_document(labels, "component_id")

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id in each class."""
        members = self._classify()
        class_sizes = members.groupBy("class").agg(F.sum("n_rows").alias("total"))
        duplicate_classes = materialize(class_sizes.filter("total > 1"))
        duplicates = materialize(
            members.join(duplicate_classes, "class").select("text_id", "class")
        )
        docs = self._docs.select(struct("*").alias("document"), _text_id()).join(
            broadcast_if_small(duplicates, _BYTES_PER_MEMBER), "text_id", "left"
        )
        representatives = keep_first(
            docs.filter("class IS NOT NULL"),
            ["class"],
            "document.doc_id NULLS LAST, text_id",
        )
        return docs.filter("class IS NULL").union(representatives).select("document.*")

    def _profile_texts(self, counters: int) -> DataFrame:
        count_fn = partial(self._shingler.count, counters=counters)
        counts = sum_partition_vectors(
            self._texts.select("text"), count_fn, counters, "uint32"
        )
        kernel = partial(
            self._shingler.profiles,
            levels=frequency_levels(counts),
            threshold=self._threshold,
        )
        profile = kernel_udf(lambda: kernel, _PROFILE_SCHEMA)("text")
        return (
            self._texts.select("doc_id", "text_id", profile.alias("profile"))
            .select("doc_id", "text_id", "profile.*")
            .withColumn("group", xxhash64("size", "prefix"))
        )

    def _shared_postings(self) -> DataFrame:
        """Build an inverted index of the prefix shingles shared by multiple groups.

        Each multi-member group also gets a synthetic posting so that it is joined with itself.
        """
        groups = store(self._profiles.select("group", "size", "prefix").distinct())
        postings = groups.selectExpr(
            "group", "size", "posexplode(prefix) AS (position, shingle)"
        )
        shared = materialize(
            postings.groupBy("shingle").count().filter("count > 1").drop("count")
        )
        multi_member_groups = (
            self._members.groupBy("group", "size").count().filter("count > 1")
        )
        return prefiltered_join(
            postings, shared, "shingle", _BYTES_PER_SHINGLE, "semi"
        ).unionByName(
            multi_member_groups.selectExpr(
                "group", "size", "0 AS position", "group AS shingle"
            )
        )

    def _classify(self) -> DataFrame:
        """Return the members with their connected component in the ``class`` column."""
        anchor_links = materialize(self._links_to_anchors().select("left", "right"))
        members = self._with_classes(anchor_links)
        new_links = materialize(self._links_between(members).select("left", "right"))
        return (
            members
            if new_links.isEmpty()
            else self._with_classes(anchor_links.union(new_links))
        )

    def _with_classes(self, links: DataFrame) -> DataFrame:
        components = connected_components(links).toDF("member", "class")
        members = self._members.join(components, "member", "left")
        return materialize(members.withColumn("class", coalesce("class", "member")))

    def _links_to_anchors(self) -> DataFrame:
        """Find links to the anchor of each shared shingle.

        The anchor is the group where the shingle has the lowest position, the most likely original.
        """
        postings = self._postings.selectExpr(
            "shingle", "struct(position, group, size) AS a"
        )
        anchors = materialize(postings.groupBy("shingle").agg(F.min("a").alias("b")))
        group_pairs = (
            postings.join(anchors, "shingle")
            .filter(self._suffices(_positional_overlap_bound()))
            .selectExpr("a.group AS group", "b.group AS anchor")
            .distinct()
        )
        members = self._members.select("group", _member_struct().alias("a"))
        representatives = members.groupBy(col("group").alias("anchor")).agg(
            F.min("a").alias("b")
        )
        return self._verify(
            group_pairs.join(materialize(representatives), "anchor").join(
                members, "group"
            )
        )

    def _links_between(self, members: DataFrame) -> DataFrame:
        """Find all links between members of different classes.

        A cell holds the members with the same group and class. For each shingle, only cells outside
        its most frequent class probe for matches, so that class is never joined with itself.
        """
        members = members.withColumn("cell", struct("group", "class"))
        cells = members.groupBy("cell").agg(
            when(count("*") == 1, first("signature")).alias("signature")
        )
        postings = self._postings.join(cells.select("cell.*"), "group")
        multi_class_shingles = materialize(
            postings.groupBy("shingle", "class")
            .count()
            .groupBy("shingle")
            .agg(
                max_by("class", "count").alias("commonest"), count("*").alias("classes")
            )
            .filter("classes > 1")
        )
        cell_postings = materialize(
            postings.join(multi_class_shingles, "shingle")
            .withColumn("cell", struct("group", "class"))
            .join(cells, "cell")
            .selectExpr(
                "shingle",
                "struct(cell, size, position, signature, class = commonest AS is_usual) AS a",
            )
        )
        cell_pairs = (
            cell_postings.filter("NOT a.is_usual")
            .join(cell_postings.toDF("shingle", "b"), "shingle")
            .filter("b.is_usual OR a.cell.class < b.cell.class")
            .filter(self._suffices(_positional_overlap_bound()))
            .filter(coalesce(self._suffices(_signature_overlap_bound()), lit(True)))
            .selectExpr(
                "least(a.cell, b.cell) AS cell", "greatest(a.cell, b.cell) AS partner"
            )
            .distinct()
        )
        cell_members = members.select("cell", _member_struct().alias("a"))
        candidates = cell_pairs.join(cell_members, "cell").join(
            cell_members.toDF("partner", "b"), "partner"
        )
        return self._verify(candidates)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Keep the candidate pairs (``a``, ``b``) whose exact similarity meets the threshold."""
        pairs = materialize(
            candidates.filter("a.member <> b.member")
            .filter(self._suffices(_signature_overlap_bound()))
            .selectExpr(
                "a.member AS left", "b.member AS right", "a.size + b.size AS sizes"
            )
        )
        member_ids = pairs.select(
            explode(array("left", "right")).alias("member")
        ).distinct()
        text_ids = materialize(
            self._members.join(member_ids, "member").select("member", "text_id")
        )
        texts = store(
            prefiltered_join(self._texts, text_ids, "text_id", _BYTES_PER_MEMBER)
            .groupBy("member")
            .agg(F.min("doc_id").alias("doc_id"), first("text").alias("text"))
        )
        for side in ("left", "right"):
            pairs = pairs.join(texts.toDF(side, f"{side}_id", f"{side}_text"), side)
        schema = pairs.drop("left_text", "right_text").schema.add("overlap", "long")
        overlap = col("overlap")
        total_size = col("sizes")
        return (
            pairs.mapInArrow(partial(_count_overlaps, self._shingler), schema)
            .filter(self._suffices(overlap, total_size))
            .withColumn("jaccard", overlap / (total_size - overlap))
        )

    def _suffices(self, overlap: Column, total_size: Column | None = None) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets, by default ``a`` and ``b``."""
        total_size = expr("a.size + b.size") if total_size is None else total_size
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (denominator + numerator) >= total_size * numerator

    def _per_document(self, labels: DataFrame, output_column: str) -> DataFrame:
        return self._profiles.join(labels, "text_id", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            f"coalesce(label, doc_id) AS {output_column}",
        )


def _text_id() -> Column:
    return unhex(sha2(text_or_empty("text"), 256)).substr(1, 16).alias("text_id")


def _member_struct() -> Column:
    return struct("member", "size", "signature")


def _positional_overlap_bound() -> Column:
    """Return the maximum overlap of ``a`` and ``b`` if their first match is at these positions."""
    return expr("least(a.size - a.position, b.size - b.position)")


def _signature_overlap_bound() -> Column:
    """Return the maximum overlap of ``a`` and ``b`` given their signatures' Hamming distance."""
    bit_counts = (
        f"bit_count(a.signature[{i}] ^ b.signature[{i}])"
        for i in range(SIGNATURE_WORDS)
    )
    return expr(f"(a.size + b.size - ({' + '.join(bit_counts)})) DIV 2")


def _count_overlaps(shingler: Shingler, pairs: Batches) -> Batches:
    for batch in split_batches(split_batches(pairs, "left_text"), "right_text"):
        overlaps = pa.array(shingler.overlaps(batch["left_text"], batch["right_text"]))
        yield batch.drop_columns(["left_text", "right_text"]).append_column(
            "overlap", overlaps
        )
