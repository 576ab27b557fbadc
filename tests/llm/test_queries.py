"""Tests for the corpus queries: output schemas, parity with reference SQL, and physical plans."""

import re

import pytest

from alertloom.llm import queries, statements
from tests.llm.corpus import make_edge_case_rows, run_sql, write_corpus
from tests.support import assert_same_rows, get_physical_plan

EXPECTED_SCHEMAS = {
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.deduplicated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.personal_data: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string"
    ),
    queries.stored_tokens: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.packed_pieces: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    "query",
    [
        q
        for q in EXPECTED_SCHEMAS
        if q not in (queries.nearest_embeddings, queries.packed_pieces)
    ],
)
def test_returns_one_populated_row_per_edge_case_row(spark, tmp_path, query):
    rows = make_edge_case_rows()
    data_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": i, "text": t, "lang": "xx" if t else None} for i, t in rows
        ],
        benchmark=[{}, {"item_id": 1, "text": "one"}, {"text": "one"}],
        labels=[{}, *({"doc_id": i, "quality": 1} for i, _ in rows), {"doc_id": 1}],
    )
    result = query(spark, data_dir).drop("doc_id", "held_out").collect()
    assert len(result) == len(rows)
    assert sum(None in tuple(row) for row in result) == (
        query is queries.near_duplicates
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["neighbours", "lines", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, statement))


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.quality_scores,
        queries.personal_data,
        queries.languages,
    ],
)
def test_plan_has_single_arrow_udf_and_no_shuffle(spark, tmp_path, query):
    plan = get_physical_plan(query(spark, write_corpus(tmp_path)))
    assert plan.count("ArrowEvalPython") == plan.count("apply(") == 1
    assert not re.search("Exchange|BatchEvalPython", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
