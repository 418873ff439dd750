"""Queries that run the operators on a folder of tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). Models are trained on a deterministic split of the documents;
the rest are flagged ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from marketlens.llm.chat import format_conversations
from marketlens.llm.fingerprints import fingerprint
from marketlens.llm.jaccard import JaccardJoin
from marketlens.llm.language_model import SubwordCorpus
from marketlens.llm.lattice import PieceVocabulary
from marketlens.llm.mixing import Marginal, Mixture, classify_topic, word_count
from marketlens.llm.quality import train_quality_model
from marketlens.llm.search import is_finite_vector, top_inner_products
from marketlens.llm.segmentation import sample_segmentations
from marketlens.llm.subwords import TextEncoder, WordEncoder
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.toxicity_training import train_toxicity_model
from marketlens.session import resolve_output_dir

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning only if there are fewer partitions than cores."""
    docs = read_corpus_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores, "doc_id")
        if docs.rdd.getNumPartitions() < n_cores
        else docs
    )


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and the given label column, aliased as ``label``."""
    return read_corpus_table(spark, folder, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def build_training_mixture() -> Mixture:
    """Build a mixture that samples half of the corpus by word count.

    Dominant sources are downweighted, and rare languages and topics are upweighted.
    """
    marginals = {
        "source": Marginal(col("source"), exponent=0.5),
        "lang": Marginal(col("lang"), exponent=0.7),
        "topic": Marginal(classify_topic("text"), exponent=0.9),
    }
    return Mixture(marginals, word_count("text"), budget=0.5)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under the attention and word unigram models."""
    docs = read_documents(spark, folder).select(
        "doc_id", is_in_fold(5, 1).alias("held_out"), "text"
    )
    corpus = SubwordCorpus(docs, ~col("held_out"), WordEncoder())
    return corpus.scores(corpus.train())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is in the mixture."""
    return (
        build_training_mixture()
        .draw(read_documents(spark, folder))
        .selectExpr(
            "document.doc_id",
            "cell.*",
            "tokens",
            "rate AS probability",
            "copies > 0 kept",
        )
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(read_documents(spark, folder), width=4, threshold=0.85).classes()


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document and decode each one."""
    return sample_segmentations(read_documents(spark, folder), PieceVocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third from training."""
    docs = read_documents(spark, folder)
    held_out = is_in_fold(3, 1)
    model = train_quality_model(
        docs, read_labels(spark, folder, "quality").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter from training."""
    docs = read_documents(spark, folder)
    held_out = is_in_fold(4, 2)
    model = train_toxicity_model(
        docs, read_labels(spark, folder, "toxic").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def token_records(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write documents to token files, then read back each record's offset, length and checksum."""
    target = resolve_output_dir(spark, target)
    docs = read_corpus_table(spark, folder, "documents")
    write_token_files(docs, target, TextEncoder(), END_OF_DOCUMENT)
    return read_token_files(spark, target, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a quartile-based fingerprint for each document."""
    return read_documents(spark, folder).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format the conversations in the ``chat_events`` table as training text with loss spans."""
    return format_conversations(read_corpus_table(spark, folder, "chat_events"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth ``vec_id``.

    Embeddings are first quantised by multiplying each component by 64 and rounding down.
    """
    vectors = (
        read_corpus_table(spark, folder, "embeddings")
        .filter(is_finite_vector("embedding"))
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
        )
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
