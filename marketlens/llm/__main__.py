"""Run one corpus job over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketlens.llm import queries
from marketlens.session import session_builder

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.quality_scores,
        queries.language_model_scores,
        queries.document_fingerprints,
        queries.jaccard_classes,
        queries.mixed_sources,
        queries.sampled_pieces,
        queries.token_records,
        queries.nearest_vectors,
        queries.chat_transcripts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("python -m marketlens.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument(
        "target", help="the result goes into a new subfolder named after the job"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    job = JOBS[args.job]
    options = (
        {"target": f"{args.target}/token_files"} if job is queries.token_records else {}
    )
    job(spark, args.corpus, **options).write.parquet(f"{args.target}/{args.job}")


if __name__ == "__main__":
    main()
