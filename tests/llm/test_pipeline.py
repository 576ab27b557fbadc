"""Test the pipeline end to end on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest

import corpus_pipeline
from alertloom.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
    get_reference_token_ids,
    generate_prose,
    write_corpus,
)

CLEAN_DOCS = {
    doc_id: generate_prose(100 + doc_id, seed=doc_id) for doc_id in range(200)
}
QUESTION = generate_prose(18, seed=1000)
UNIQUE_LINE = generate_prose(180, seed=1001)
INJECTED_DOCS = {
    **{300 + n: CLEAN_DOCS[n].upper().replace(" ", "### ") for n in range(30)},
    400: CLEAN_DOCS[7],
    401: f"{CLEAN_DOCS[8]}\n{UNIQUE_LINE}",
    402: CLEAN_DOCS[150].replace(".", " edited.", 1),
    403: f"{generate_prose(144, seed=1002)} {QUESTION}",
    404: None,
}


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), (0, CLEAN_DOCS[0])]
    return write_corpus(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        labels=[{"doc_id": doc_id, "quality": 1} for doc_id in range(0, 200, 2)],
        benchmark=[{"item_id": 1, "text": QUESTION}],
    )


def test_removes_injected_cases_and_packs_clean_documents_once(spark, data_dir):
    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )

    expected = CLEAN_DOCS | {401: UNIQUE_LINE}
    expected_token_ids = get_reference_token_ids(WORD_TOKENIZER, expected.values())
    assert list(token_ids_by_doc) == list(expected)
    assert list(token_ids_by_doc.values()) == [[*ids, 1] for ids in expected_token_ids]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, data_dir, stage):
    docs = documents(spark, [*make_edge_case_rows(), *CLEAN_DOCS.items()])
    docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'extra' AS line_counts"
    )
    result = stage(spark, docs, data_dir)
    output_rows = result.collect()

    assert result.dtypes == docs.dtypes
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )
    assert_extra_columns_unchanged(output_rows)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
