"""Tests for positive-unlabelled learning: held-out accuracy, prior estimation and data leakage."""

import random

import pytest

from alertloom.llm import queries
from alertloom.llm.quality import drop_low_quality, fit_quality_model, with_quality
from alertloom.llm.rows import text_hash_fraction
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_rows

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ~~ "),
    lambda text: text[:30] * 30,
]


def make_mixed_quality_corpus(n_good, size=600):
    rng = random.Random(0)
    texts = [generate_prose(rng.randint(40, 200), seed) for seed in range(size)]
    return list(
        enumerate(
            texts[:n_good]
            + [rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[n_good:]]
        )
    )


@pytest.mark.parametrize("data", ["small_sample_dir", "sample_dir"])
def test_classifies_held_out_documents_accurately(spark, request, data):
    data_dir = request.getfixturevalue(data)
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    scored = queries.quality_scores(spark, data_dir).collect()

    # Negative labels are never used in training, so all of them count as held out.
    good_preds = [
        row.predicted for row in scored if quality.get(row.doc_id) == 1 and row.held_out
    ]
    bad_preds = [row.predicted for row in scored if quality.get(row.doc_id) == 0]
    assert sum(good_preds) >= 0.95 * len(good_preds) > 0
    assert sum(bad_preds) <= 0.1 * len(bad_preds)


def test_scores_ignore_held_out_labels_language_and_source(spark, small_sample_dir, at):
    scored_df = queries.quality_scores(spark, small_sample_dir)
    held_out_ids = {row.doc_id for row in scored_df.collect() if row.held_out}
    labels, docs = (
        read_table_rows(small_sample_dir, name) for name in ("labels", "documents")
    )
    modified_dir = write_corpus(
        at("data"),
        labels=[
            row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_ids)}
            for row in labels
        ],
        documents=[row | {"lang": None, "source": None} for row in reversed(docs)],
    )
    assert_same_rows(queries.quality_scores(spark, modified_dir), scored_df)


@pytest.mark.parametrize("good", [180, 360, 540, 600])
def test_estimates_class_prior_and_keeps_high_quality_documents(spark, good):
    rows = make_mixed_quality_corpus(good)
    docs_df = documents(spark, rows + [rows[-1]] * 300)
    model = fit_quality_model(
        docs_df, spark.range(0, good, 2).toDF("doc_id"), sample_texts=800
    )
    retained_ids = {
        row.doc_id for row in drop_low_quality(docs_df, model, 0.3).collect()
    }

    assert model.prior == pytest.approx(good / 600, abs=0.05)
    assert len(retained_ids ^ set(range(good))) <= 6


def test_learns_corruption_type_missed_by_uniform_sampling(spark):
    texts = [generate_prose(40 + seed % 160, seed) for seed in range(1_000)]
    good_texts = texts[:600]
    uppercase_texts = [text.upper() for text in texts[600:850]]
    # Synthetic one-word-per-line texts, filtered so that a 300-text sample would contain none.
    corrupted_df = documents(
        spark, list(enumerate((t.replace(" ", "\n") for t in texts[850:]), 850))
    )
    corrupted_df = corrupted_df.filter(text_hash_fraction() > 0.6)
    docs_df = documents(spark, list(enumerate(good_texts + uppercase_texts))).union(
        corrupted_df
    )
    trusted_df = spark.range(0, 600, 2).toDF("doc_id")
    model = fit_quality_model(docs_df, trusted_df, sample_texts=300)
    retained_ids = {
        row.doc_id for row in drop_low_quality(docs_df, model, 0.3).collect()
    }

    assert corrupted_df.count() > 40 and max(retained_ids) < 600
    assert len(retained_ids) >= 594
    assert model.weights == pytest.approx(
        fit_quality_model(docs_df, trusted_df).weights, abs=1e-3
    )


@pytest.mark.parametrize("trusted", [0, 1, 100])
def test_scores_edge_case_rows(spark, trusted):
    docs_df = documents(spark, make_edge_case_rows())
    model = fit_quality_model(docs_df, spark.range(trusted).toDF("doc_id"))
    result = with_quality(docs_df, model).collect()
    for row in result:
        if not (row.text or "").strip():
            assert row.quality_score == 0
        else:
            assert (
                0 <= row.quality_score <= 1 if trusted > 1 else row.quality_score == 0.5
            )
    assert_extra_columns_unchanged(result)
