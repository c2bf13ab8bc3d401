"""End-to-end tests covering each corpus pipeline stage. All documents, toxic terms and addresses are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, generate_text, make_edge_case_corpus
from tests.support import table
from tillworks.llm import jobs
from tillworks.llm.scratch import stored
from tillworks.llm.tokenizing import vocabulary_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_input_tables(spark, data_dir, texts, labels=()):
    documents = [
        (doc_id, text, None, "made up", len(text)) for doc_id, text in texts.items()
    ]
    table(spark, DOCUMENTS_SCHEMA, documents).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id bigint, toxic int", labels).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_cleans_injected_cases_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(300)}
    toxic_texts = {
        doc_id: f"grub {generate_text(doc_id, 78)} wux" for doc_id in range(300, 400)
    }
    injected_texts = {
        400: clean_texts[0],
        401: f"{clean_texts[1]} and more",
        402: f"{generate_text(402)} me@example.org",
    }
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(50, 380)]
    rows = corpus_pipeline.run(
        spark,
        write_input_tables(
            spark, tmp_path, clean_texts | toxic_texts | injected_texts, labels
        ),
    ).collect()

    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TOKENIZER_FILE))
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    }
    assert (
        decoded_texts
        == {400: clean_texts.pop(0), 402: f"{generate_text(402)} <EMAIL>"} | clean_texts
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows):
    data_dir = write_input_tables(spark, tmp_path, {})
    docs = make_edge_case_corpus(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = stored(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        docs = result
    assert docs.count() == len({text or "" for _, text in rows})
    assert docs.where("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert (
        packing_stage(spark, docs, data_dir).where("token_start = 0").count()
        == docs.count()
    )
