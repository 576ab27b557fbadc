"""Tests for query plans: column pruning, predicate pushdown and shuffles."""

import re

import pytest

from alertloom.ml.store import ModelStore
from alertloom.operators.index import make_documents
from alertloom.operators.messages import read_messages
from alertloom.plans.catalog import QUERIES
from alertloom.sources.gazetteer import read_gazetteer
from alertloom.sources.tables import read_table, table_path
from tests.support import get_physical_plan, settings, write_tables


def test_make_documents_runs_in_one_pass_without_shuffle_or_python_udfs(spark, odd_dir):
    documents_df = make_documents(
        read_messages(read_table(spark, odd_dir, "bus_records")),
        read_gazetteer(spark, table_path(odd_dir, "gazetteer")),
        ModelStore(spark, odd_dir).newest(),
    )
    plan = get_physical_plan(
        documents_df.filter("located").select("id", "geo", "prediction")
    )
    probe_side_plan, _ = plan.split("BroadcastExchange")

    assert not re.search("Exchange|Python", probe_side_plan)
    assert probe_side_plan.count("from_json") == 1
    assert probe_side_plan.count("regexp_replace") == 1
    assert "ReadSchema: struct<payload:binary>" in probe_side_plan


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        (
            "heatmap_smoothed",
            "lat:double,lng:double,prediction:string",
            "EqualTo(lat,0.0)",
        ),
        ("noise_report", "author:string,lang:string,text:string", "EqualTo(lang,en)"),
        (
            "confusion_matrix",
            "tweet:string,sentiment:int",
            "LessThanOrEqual(sentiment,3)",
        ),
    ],
)
def test_scan_uses_column_pruning_and_filter_pushdown(
    spark, odd_dir, name, columns, pushed_filter
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert pushed_filter in plan


@pytest.mark.parametrize(
    "name",
    [
        "geocode_free_form",
        "holdout_evaluation",
        "incident_clusters",
        "merge_label_files",
        "ranked_text_search",
        "tfidf_vectors",
        "tune_regularization",
        "weekly_backtest",
    ],
)
def test_queries_with_eager_actions_handle_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
