"""Test the production query settings and the corpus pipeline on the sample corpus."""

import zlib
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marketlens.crosscheck import get_crosscheck_sql
from marketlens.llm import queries
from marketlens.llm.__main__ import main
from marketlens.llm.token_files import read_index
from tests.builders import read_rows
from tests.llm.corpora import (
    area_under_roc,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.llm.test_jaccard import (
    brute_force_similar_pairs,
    brute_force_connected_components,
)
from tests.llm.test_token_files import encode_with_reference_tokenizer
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    collect_records,
    rows,
    collect_concurrently,
    run_duckdb_query,
    get_sample_data_path,
)


def test_language_model_outperforms_unigram_baseline(spark, sample):
    scores_pdf = pd.DataFrame(
        collect_records(queries.language_model_scores(spark, sample))
    )
    expected = run_duckdb_query(sample, get_crosscheck_sql("unigram_baseline"))
    assert_same_records(scores_pdf[list(expected[0])].to_dict("records"), expected)
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert 10 ** (-held_out_pdf.score.sum() / held_out_pdf.n_subwords.sum()) < 60
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


@pytest.mark.parametrize("query", [queries.jaccard_classes, queries.nearest_vectors])
def test_exact_queries_match_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), sample, get_crosscheck_sql(query.__name__))


def test_cli_token_records_match_reference_tokenizer(spark, sample, target):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample, "documents")
    )
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        docs, encode_with_reference_tokenizer(text for _, text in docs)
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    main(["token_records", sample, target])
    assert rows(spark.read.parquet(f"{target}/token_records")) == expected
    assert read_index(spark, f"{target}/token_files").count() == len(docs)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_documents(spark, query, label):
    source_dir = get_sample_data_path("sf0.1")
    scores_pdf = pd.DataFrame(collect_records(query(spark, source_dir)))
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.DataFrame(read_rows(source_dir, "labels"))
    )
    assert area_under_roc(held_out_pdf[label], held_out_pdf.score) > 0.97
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() > 0.98


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample, target):
    encoded_df = corpus_pipeline.run(spark, sample, target)
    stage_outputs = [
        pd.read_parquet(f"{target}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic_ids, high_quality_ids, deduplicated_ids, sampled_ids = (
        set(pdf.doc_id) for pdf in stage_outputs
    )
    assert non_toxic_ids > high_quality_ids > deduplicated_ids > sampled_ids

    labels_pdf = pd.DataFrame(read_rows(sample, "labels"))
    is_clean = (labels_pdf.toxic == 0) & (labels_pdf.quality == 1)
    assert (labels_pdf.doc_id.isin(high_quality_ids) == is_clean).mean() > 0.97

    ids, texts = zip(*sorted(zip(stage_outputs[1].doc_id, stage_outputs[1].text)))
    representative_indices = brute_force_connected_components(
        len(ids), brute_force_similar_pairs(texts, 5, 0.8)
    )
    assert deduplicated_ids == {ids[index] for index in representative_indices}
    assert 0.4 < stage_outputs[3].n_chars.sum() / stage_outputs[2].n_chars.sum() < 0.6
    assert set(rows(encoded_df, "doc_id", "decodes")) == {
        (doc_id, True) for doc_id in sampled_ids
    }


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, sample):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows())).selectExpr(
        "*", "if(doc_id % 2 = 0, 'en', NULL) AS lang", "string(NULL) AS source"
    )
    jobs = {
        (name, has_rows): partial(stage, spark, docs_df.where(lit(has_rows)), sample)
        for name, stage in corpus_pipeline.STAGES
        for has_rows in (True, False)
    }
    input_records = collect_records(docs_df)
    for (name, has_rows), future in collect_concurrently(jobs).items():
        assert bool(future.result()) == has_rows
        assert name == "sentencepiece" or all(
            row in input_records for row in future.result()
        )
