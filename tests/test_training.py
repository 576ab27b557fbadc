"""Test fitted models against reference implementations, exact optima and held-out labels."""

import random
import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from alertloom import schemas
from alertloom.jobs import labels as label_jobs
from alertloom.jobs import training as jobs
from alertloom.ml import penalized
from alertloom.ml import store as store_module
from alertloom.ml.holdout import mark_held_out
from alertloom.ml.store import ModelStore
from alertloom.ml.training import count_terms, fit_classifier
from alertloom.ml.validation import tune_penalty
from alertloom.plans import live, training
from alertloom.plans.catalog import QUERIES
from alertloom.sources.tables import table_path
from alertloom.sources.versions import resolve_latest_version
from tests import plain_model
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    run_sql,
    collect_stage_metrics,
    run_reference_query,
    parse_utc,
    write_tables,
)

CLASS_WORDS = [
    "fire smoke blaze",
    "robbed wallet gunpoint",
    "crash tow lanes",
    "shots fight chase",
]
MONDAY = parse_utc("2024-03-04")


def generate_labels(count, classes=(0, 0, 0, 1, 2, 2, 3), seed=9):
    """Generate three weeks of noisy labels, including an empty, a blank and a very long tweet."""
    rng = random.Random(seed)
    vocabulary = " ".join([*CLASS_WORDS, "the crew now"]).split()
    rows = []
    for i in range(count):
        label = rng.choice(classes)
        words = rng.choices(CLASS_WORDS[label].split(), k=2) + rng.choices(
            vocabulary, k=2
        )
        rows.append(
            {
                "columnid": str(i),
                "id": rng.choice([None, *[str(rng.randrange(count))] * 9]),
                "created_at": (
                    MONDAY + timedelta(hours=rng.randrange(21 * 24))
                ).isoformat(),
                "tweet": {0: "", 1: " ", 2: "fire crash " * 900}.get(
                    i, " ".join(words)
                ),
                "sentiment": label if rng.random() < 0.9 else rng.choice(classes),
            }
        )
    return rows


def generate_labels_with_rare_words(count):
    """Generate short labelled tweets that each contain a unique token."""
    rows = generate_labels(count + 3)[3:]
    return [row | {"tweet": f"{row['tweet']} unit{row['columnid']}"} for row in rows]


def measure_driver_result_mb(spark, job):
    return sum(stage.resultSize() for stage in collect_stage_metrics(spark, job)) / 1e6


def share_right(rows, column="prediction"):
    return fmean(row[column] == row["sentiment"] for row in rows)


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def test_training_job_scores_all_valid_records_with_saved_model(
    spark, sample_dir, at, capsys
):
    label_jobs.land_deliveries(
        spark, table_path(sample_dir, "label_files"), at("files")
    )
    scored = collect_rows(
        jobs.train_model(spark, at("files"), at("models"), at("quarantine"))
    )

    records = run_reference_query(sample_dir, "read_label_files")
    valid = [
        row
        for row in records
        if row["tweet"] is not None and row["sentiment"] in range(4)
    ]
    assert_same_rows([{name: row[name] for name in valid[0]} for row in scored], valid)
    quarantined_df = spark.read.parquet(at("quarantine", "unusable_labels"))
    assert quarantined_df.count() == len(records) - len(valid)
    assert "only showing top 10 rows" in capsys.readouterr().out

    model = ModelStore(spark, at("models")).newest()
    for row in scored:
        assert row["probability"] == pytest.approx(
            plain_model.probabilities(model, row["tweet"])
        )
        assert row["class_no"] == np.argmax(row["probability"])
    assert scored[0]["accuracy"] == pytest.approx(share_right(scored, "class_no"))
    assert scored[0]["accuracy"] >= 0.8


def test_identical_tokens_get_identical_probabilities_on_edge_case_data(spark, odd_dir):
    scored = collect_rows(training.train_incident_model(spark, odd_dir))
    results = {
        (*plain_model.extract_terms(row["tweet"]), *row["probability"])
        for row in scored
    }
    assert len(results) == len({result[:-4] for result in results})
    assert all(sum(row["probability"]) == pytest.approx(1) for row in scored)


@pytest.mark.parametrize("classes", [(0,), (2,), (0, 1)])
def test_model_trained_on_class_subset_returns_four_probabilities(spark, classes):
    labels_df = make_dataframe(
        spark, schemas.LABELS, generate_labels(40, classes)
    ).coalesce(1)
    for row in fit_classifier(count_terms(labels_df)).classify(labels_df).collect():
        assert len(row.probability) == 4
        assert sum(row.probability[class_no] for class_no in classes) == pytest.approx(
            1
        )


def test_fit_classifier_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no usable label"):
        fit_classifier(count_terms(make_dataframe(spark, schemas.LABELS, [])))


def test_import_of_latest_export_matches_mllib_probabilities(
    spark, odd_dir, tmp_path, at
):
    rows = generate_labels(200)
    data_dir = write_tables(tmp_path / "data", training_set=rows)
    for source in (odd_dir, data_dir):
        jobs.export_mllib_model(
            spark, table_path(source, "training_set"), at("exported")
        )
    jobs.import_mllib_model(spark, at("exported"), at("models"))

    labels_df = make_dataframe(spark, schemas.LABELS, rows)
    expected = (
        PipelineModel.load(resolve_latest_version(spark, at("exported")))
        .transform(labels_df)
        .collect()
    )
    actual_df = ModelStore(spark, at("models")).newest().classify(labels_df)
    assert_same_rows(
        actual_df.select("columnid", "probability"),
        (
            {"columnid": row.columnid, "probability": row.probability.tolist()}
            for row in expected
        ),
    )


@pytest.mark.parametrize("long_messages", [0, 12])
def test_balanced_fit_converges_to_exact_optimum(spark, tmp_path, long_messages):
    rows = generate_labels(300, classes=(0, 0, 0, 0, 0, 0, 1, 3, 3))
    for i, row in enumerate(rows[10 : 10 + long_messages]):
        row["tweet"] = ["fire" + " " * 20_000 + "crew", "tow " * 5_000][i % 2]
    data_dir = write_tables(tmp_path, training_set=[*rows, {"columnid": "unusable"}])
    scored = {
        row.columnid: row
        for row in training.fit_balanced_model(spark, data_dir).collect()
    }

    labels = [row["sentiment"] for row in rows]
    weights = np.array([1 / (3 * labels.count(label)) for label in labels])
    features, _ = plain_model.build_tfidf_matrices([row["tweet"] for row in rows], [])
    expected_probs = plain_model.fit_newton(features, labels, weights, penalty=0.01)(
        features
    )
    assert len(scored) == len(rows)
    for row, expected in zip(rows, expected_probs, strict=True):
        actual = scored[row["columnid"]]
        assert actual.probability == pytest.approx(expected, abs=1e-3)
        assert actual.probability[2] == 0
        assert actual.prediction == np.argmax(actual.probability)


def test_balanced_fit_limits_driver_result_size_with_many_rare_words(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path, training_set=generate_labels_with_rare_words(5_000)
    )
    with caplog.at_level("INFO", "alertloom"):
        result_mb = measure_driver_result_mb(
            spark, lambda: training.fit_balanced_model(spark, data_dir)
        )
    assert "model 1 converged" in caplog.text
    assert result_mb < 6


def test_fit_reports_non_convergence_at_max_iterations(spark):
    labels_df = make_dataframe(spark, schemas.LABELS, generate_labels(50))
    fit = penalized.TrainingSet.of(count_terms(labels_df)).fit(
        0.01, 1e-9, max_iterations=2
    )
    assert (fit.iterations, fit.converged) == (2, False)


def test_penalized_fit_on_single_class_predicts_probability_one(spark):
    labels_df = make_dataframe(spark, schemas.LABELS, generate_labels(20, classes=(2,)))
    fit = penalized.TrainingSet.of(count_terms(labels_df), balanced=True).fit(
        0.01, 1e-9
    )
    assert fit.classifier.classify(labels_df).first().probability == [0, 0, 1, 0]


def test_tuning_reports_log_loss_at_exact_optima(spark, tmp_path):
    rows = generate_labels(300)
    undated = {
        "columnid": "undated",
        "created_at": "n/a",
        "tweet": "fire",
        "sentiment": 1,
    }
    data_dir = write_tables(tmp_path, training_set=[*rows, undated])
    report = collect_rows(training.tune_regularization(spark, data_dir))

    assert len(report) == 9
    for result in report:
        test = [
            row for row in rows if int(row["created_at"][8:10]) % 3 == result["fold"]
        ]
        train = [row for row in rows if row not in test]
        texts = ([row["tweet"] for row in split] for split in (train, test))
        x_train, x_test = plain_model.build_tfidf_matrices(*texts)
        labels = [row["sentiment"] for row in train]
        weights = np.full(len(train), 1 / len(train))
        probs = plain_model.fit_newton(
            x_train, labels, weights, float(result["penalty"])
        )(x_test)
        label_probs = probs[range(len(test)), [row["sentiment"] for row in test]]
        assert (result["train_rows"], result["test_rows"]) == (len(train), len(test))
        assert result["log_loss"] == pytest.approx(
            -np.log(label_probs.clip(1e-15)).mean(), rel=0.005
        )

    by_penalty = group_rows_by(report, "penalty")
    best = min(
        by_penalty,
        key=lambda penalty: fmean(r["log_loss"] for r in by_penalty[penalty]),
    )
    assert all(result["chosen"] == (result["penalty"] == best) for result in report)


def test_tuning_limits_driver_result_size_with_many_rare_words(spark):
    labels_df = make_dataframe(
        spark, schemas.LABELS, generate_labels_with_rare_words(5_000)
    ).coalesce(2)
    assert (
        measure_driver_result_mb(
            spark, lambda: tune_penalty(labels_df, [Decimal("0.1")])
        )
        < 12
    )


def test_penalized_fit_without_informative_terms_predicts_class_priors(spark):
    rows = [{"tweet": "fire", "sentiment": label} for label in (0, 0, 0, 3)]
    labels_df = make_dataframe(spark, schemas.LABELS, rows)
    fit = penalized.TrainingSet.of(count_terms(labels_df)).fit(0.01, 1e-9)
    assert fit.converged
    assert fit.classifier.classify(labels_df).first().probability == pytest.approx(
        [0.75, 0, 0, 0.25]
    )


def test_holdout_accuracy_meets_threshold(spark, sample_dir):
    scored = collect_rows(training.holdout_evaluation(spark, sample_dir))
    splits = group_rows_by(scored, "held_out")

    assert len(scored) == len(run_sql(sample_dir, "FROM {training_set | usable}"))
    assert not {row["id"] for row in splits[True]} & {
        row["id"] for row in splits[False]
    } - {None}
    for split in splits.values():
        assert [*{row["accuracy"] for row in split}] == [
            pytest.approx(share_right(split))
        ]
    assert 0.72 <= share_right(splits[True]) < share_right(splits[False])


def test_holdout_fraction_is_stable_with_skewed_post_ids(spark):
    rows = generate_labels(9_000)
    for row in rows[::3]:
        row.update(id="hot", sentiment=0)
    split_df = mark_held_out(make_dataframe(spark, schemas.LABELS, rows))

    for class_rows in group_rows_by(collect_rows(split_df), "sentiment").values():
        assert 0.15 <= fmean(row["held_out"] for row in class_rows) <= 0.25
    assert_same_rows(
        mark_held_out(make_dataframe(spark, schemas.LABELS, rows[::-1])), split_df
    )


def test_weekly_backtest_trains_only_on_earlier_weeks(spark, tmp_path):
    rows = generate_labels(600)
    last_monday = MONDAY + timedelta(weeks=2)
    for row in rows:
        if row["created_at"] >= last_monday.isoformat():
            row["tweet"] = f"giveaway{row['sentiment']}"
    scored_df = training.weekly_backtest(
        spark, write_tables(tmp_path, training_set=rows)
    )
    weeks = group_rows_by(collect_rows(scored_df), "week_start")

    second_week, third_week = sorted(weeks)
    assert third_week == last_monday.date()
    for week_start, week in weeks.items():
        train_count = sum(row["created_at"] < week_start.isoformat() for row in rows)
        assert {row["train_rows"] for row in week} == {train_count}
        assert [*{row["week_accuracy"] for row in week}] == [
            pytest.approx(share_right(week))
        ]
    assert share_right(weeks[second_week]) >= 0.7
    assert len({row["prediction"] for row in weeks[third_week]}) == 1


def test_candidate_is_promoted_only_if_accuracy_improves(spark, odd_dir, tmp_path, at):
    rows = generate_labels(400)
    test_from = MONDAY + timedelta(weeks=2)
    labels_path = table_path(
        write_tables(tmp_path / "data", training_set=rows), "training_set"
    )
    ModelStore(spark, odd_dir).copy_to(at("models"))
    serving_store = ModelStore(spark, at("models"))
    initial_ids = serving_store.model_ids()

    first_run = collect_rows(
        jobs.retrain_and_promote(spark, labels_path, at("models"), test_from)
    )
    assert len(first_run) == sum(
        row["created_at"] >= test_from.isoformat() for row in rows
    )
    assert share_right(first_run, "candidate_class") > share_right(
        first_run, "saved_class"
    )
    assert {row["promoted"] for row in first_run} == {True}

    rerun = collect_rows(
        jobs.retrain_and_promote(spark, labels_path, at("models"), test_from)
    )
    assert all(
        row["saved_class"] == row["candidate_class"] and not row["promoted"]
        for row in rerun
    )
    assert serving_store.model_ids() == [*initial_ids, initial_ids[-1] + 1]
    assert ModelStore(spark, at("models", "candidates")).model_ids() == [1, 2]
    decisions = (
        jobs.get_decision_log_table(spark, at("models"))
        .read()
        .orderBy("candidate_id")
        .collect()
    )
    assert [decision.promoted for decision in decisions] == [True, False]
    assert decisions[0].saved_accuracy == pytest.approx(
        share_right(first_run, "saved_class")
    )


def test_models_meet_accuracy_thresholds_on_sample_data(spark, sample_dir):
    assert share_right(collect_rows(training.model_roundtrip(spark, sample_dir))) >= 0.8
    scored = collect_rows(training.retrain_and_promote(spark, sample_dir))
    assert share_right(scored, "candidate_class") >= 0.72
    weeks = group_rows_by(
        collect_rows(training.weekly_backtest(spark, sample_dir)), "week_start"
    )
    assert min(map(share_right, weeks.values())) >= 0.7


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_training_on_cleaned_labels_excludes_rows_dropped_by_preprocessing(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    scored = collect_rows(training.train_on_cleaned_labels(spark, data_dir))
    expected = run_sql(
        data_dir,
        """WITH labelled AS (SELECT * RENAME (tweet AS text)
            FROM {label_files | label_records | usable})
        SELECT file_id, columnid, sentiment, text AS clean_tweet FROM {labelled | preprocessed}""",
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    assert not [row for row in scored if "www." in row["clean_tweet"]]
    for same_text_rows in group_rows_by(scored, "clean_tweet").values():
        assert len({tuple(row["probability"]) for row in same_text_rows}) == 1
    assert scored[0]["accuracy"] == pytest.approx(share_right(scored))
    assert data == "odd_dir" or scored[0]["accuracy"] >= 0.8


def test_interrupted_save_keeps_previous_model_active(spark, odd_dir, at, monkeypatch):
    old_model, new_model = map(ModelStore(spark, odd_dir).load, (2, 9))
    store = ModelStore(spark, at("models"))
    store.add(old_model)
    original_append = ModelStore._append

    def fail_on_model_row_write(self, name, rows):
        if name == "saved_models":
            raise InterruptedError
        original_append(self, name, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelStore, "_append", fail_on_model_row_write)
        store.add(new_model)
    assert np.array_equal(store.newest().idf, old_model.idf)
    assert store.add(new_model) == 3
    assert np.array_equal(store.newest().idf, new_model.idf)


@pytest.mark.parametrize(
    "name", ["class_metrics", "compare_model_versions", "stream_model_switch"]
)
def test_models_can_be_loaded_in_batches(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(store_module, "MODELS_AT_ONCE", 2)
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_query(odd_dir, name))


def test_newly_trained_model_meets_accuracy_threshold_on_stream(spark, sample_dir):
    scored_df = live.train_and_score_stream(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        """SELECT partition_no, offset_no, id, created_at, text, lat, lng, tweet
        FROM {bus_records | messages | split | geocoded}""",
    )
    assert_same_rows(scored_df.drop("probability", "prediction"), expected)

    labels = group_rows_by(
        run_sql(sample_dir, "FROM {training_set | usable} WHERE id NOT NULL"), "id"
    )
    matched = [row for row in scored_df.collect() if row.id in labels]
    correct = (
        row.prediction in {label["sentiment"] for label in labels[row.id]}
        for row in matched
    )
    assert fmean(correct) >= 0.7
