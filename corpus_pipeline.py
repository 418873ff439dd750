"""Prepare training sequences from raw documents: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the corpus directory. Both filters
are trained on that directory's labelled documents. Every stage except the last returns rows of its
input unchanged, including any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.jaccard import JaccardJoin
from marketlens.llm.lattice import PieceVocabulary
from marketlens.llm.quality import train_quality_model
from marketlens.llm.queries import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    read_documents,
    read_labels,
    build_training_mixture,
)
from marketlens.llm.segmentation import sample_segmentations
from marketlens.llm.toxicity_training import train_toxicity_model
from marketlens.session import resolve_output_dir, session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below the toxicity threshold. Null text is scored as empty."""
    model = train_toxicity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at or above the quality threshold. Null text is scored as empty."""
    labels = read_labels(spark, sf_dir, "quality")
    model = train_quality_model(read_documents(spark, sf_dir), labels)
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Documents match at a Jaccard similarity of at least 80% on five-word shingles. Documents with
    no words are kept.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. Null is its own category."""
    return build_training_mixture().sample(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to three distinct SentencePiece encodings per document.

    A document with no text gets one empty encoding.
    """
    return sample_segmentations(docs, PieceVocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output under ``target``."""
    target = resolve_output_dir(spark, target)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="a new folder, which gets a subfolder for each stage"
    )
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.corpus, args.target)


if __name__ == "__main__":
    main()
