"""Tests that streaming output is independent of arrival order, batching and restarts."""

import json
import logging
import os
import random
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from alertloom import folders, schemas
from alertloom.ml.store import ModelStore
from alertloom.operators.index import get_latest_documents
from alertloom.operators.messages import read_messages
from alertloom.sinks import versioned_table
from alertloom.sinks.append_table import AppendTable
from alertloom.sources.tables import table_path
from alertloom.streaming import collector, episodes, indexer, live_views, scoring
from alertloom.streaming.notifications import (
    NOTIFICATIONS_SCHEMA,
    notify_saved_searches,
)
from alertloom.streaming.runner import Pace
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    collect_stage_metrics,
    run_reference_query,
    read_table_rows,
    parse_utc,
    write_tables,
)

NUM_INPUT_BATCHES = 3


def write_file_atomically(directory, table_name, rows):
    """Write a Parquet file atomically, since a stream may be watching the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(Path(directory).iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table(schemas.TABLES[table_name], rows),
        Path(directory, f"_{filename}"),
    )
    Path(directory, f"_{filename}").rename(Path(directory, filename))


def make_bus_record(offset, sent_at, **message):
    payload = json.dumps({"text": "Elm St & Oak Ave\nfire", **message}).encode()
    return {
        "payload": payload,
        "partition_no": 0,
        "offset_no": offset,
        "sent_at": sent_at,
    }


def assert_matches_reference_query(table, data_dir, query_name):
    expected = run_reference_query(data_dir, query_name)
    assert_same_rows(table.read().select(*expected[0]), expected)


@pytest.fixture
def run_with_stops(odd_dir, at, monkeypatch):
    """Return a function that writes input tables in randomized batches and runs a job after each.

    On the second batch, the job fails after every commit and is restarted until it succeeds.
    Merge targets are treated as large tables, so changes accumulate as deltas without a rewrite.
    """
    monkeypatch.setattr(versioned_table, "REWRITE_BELOW_BYTES", 0)
    original_rename = folders.OwnedFolder.rename

    def rename_then_fail(self, target):
        original_rename(self, target)
        raise InterruptedError("stopped by the test")

    def count_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(folders.OwnedFolder, "rename", rename_then_fail)
            for num_restarts in range(10):
                try:
                    job()
                    return num_restarts
                except StreamingQueryException as error:
                    assert "stopped by the test" in str(error)
        raise AssertionError("the job publishes the same batch again and again")

    def run(job, *table_names):
        rows_by_table = {
            table: read_table_rows(odd_dir, table) for table in table_names
        }
        for table in table_names:
            random.Random(10).shuffle(rows_by_table[table])
        for batch_index in range(NUM_INPUT_BATCHES):
            for table in table_names:
                write_file_atomically(
                    at(table),
                    table,
                    rows_by_table[table][batch_index::NUM_INPUT_BATCHES],
                )
            if batch_index == 1:
                assert count_restarts(job) > 0
            else:
                job()

    return run


def test_dashboard_pipeline_recovers_from_failure_at_every_stage(
    spark, odd_dir, at, run_with_stops
):
    inputs = at("search_responses"), table_path(odd_dir, "gazetteer"), odd_dir
    outputs = map(at, ["bus", "index", "counts", "quarantine", "checkpoint"])
    args = [*inputs, *outputs]
    run_with_stops(
        lambda: indexer.collect_to_dashboard(spark, *args), "search_responses"
    )

    counts_table = indexer.dashboard_counts(spark, at("counts"))
    assert_matches_reference_query(counts_table, odd_dir, "collect_to_dashboard")
    quarantined_df = spark.read.parquet(at("quarantine", "responses"))
    assert_same_rows(
        quarantined_df.select("response_id", "http_status", "body"),
        run_sql(
            odd_dir,
            """SELECT response_id, http_status, body FROM {search_responses | answered}
            WHERE answer IS NULL""",
        ),
    )


def test_each_record_is_indexed_or_quarantined_exactly_once(
    spark, odd_dir, at, run_with_stops
):
    inputs = at("bus_records"), table_path(odd_dir, "gazetteer"), odd_dir
    outputs = at("index"), at("quarantine"), at("checkpoint")
    run_with_stops(
        lambda: indexer.index_alerts(spark, *inputs, *outputs), "bus_records"
    )

    index_table = AppendTable(spark, at("index"), indexer.LIVE_INDEX_SCHEMA)
    assert_matches_reference_query(index_table, odd_dir, "index_alert_stream")
    assert_same_rows(
        spark.read.parquet(at("quarantine")).select("offset_no", "reason"),
        run_sql(
            odd_dir,
            "SELECT offset_no, status AS reason FROM {bus_records | decoded} WHERE status <> 'ok'",
        ),
    )


def test_upserts_are_order_independent_and_idempotent(
    spark, odd_dir, at, run_with_stops
):
    def upsert(checkpoint="checkpoint"):
        docs_path = table_path(odd_dir, "index_docs")
        gazetteer_path = table_path(odd_dir, "gazetteer")
        outputs = at("index"), at("quarantine"), at(checkpoint)
        indexer.upsert_alerts(
            spark, docs_path, at("bus_records"), gazetteer_path, odd_dir, *outputs
        )

    index_table = indexer.keyed_index(spark, at("index"))
    run_with_stops(upsert, "bus_records")
    assert_matches_reference_query(index_table, odd_dir, "upsert_index_stream")
    upsert("replay")
    assert_matches_reference_query(index_table, odd_dir, "upsert_index_stream")


@pytest.mark.parametrize("cap", [None, 100])
def test_deduplicates_posts_across_restarts(spark, odd_dir, at, run_with_stops, cap):
    args = at("bus_records"), at("posts"), at("checkpoint"), Pace(cap)
    run_with_stops(lambda: collector.deduplicate_messages(spark, *args), "bus_records")
    assert_same_rows(
        spark.read.parquet(at("posts")).select("id"),
        run_sql(
            odd_dir,
            "SELECT DISTINCT id FROM {bus_records | messages} WHERE id IS NOT NULL",
        ),
    )


def test_clean_bus_emits_each_original_post_exactly_once(
    spark, odd_dir, at, run_with_stops
):
    paths = at("feed_records"), at("cleaned"), at("quarantine"), at("checkpoint")
    language_options = {"english_from": table_path(odd_dir, "training_set")}
    run_with_stops(
        lambda: collector.clean_bus(spark, *paths, **language_options), "feed_records"
    )
    cleaned_df = read_messages(
        AppendTable(spark, at("cleaned"), schemas.BUS_RECORDS).read()
    )
    expected = run_reference_query(odd_dir, "stream_clean_messages")
    assert_same_rows(cleaned_df.select(*expected[0]), expected)


def test_saved_search_is_notified_once_per_post_across_restarts(
    spark, odd_dir, at, run_with_stops
):
    gazetteer_path = table_path(odd_dir, "gazetteer")
    searches_path = table_path(odd_dir, "saved_searches")
    paths = (
        at("bus_records"),
        gazetteer_path,
        odd_dir,
        searches_path,
        at("sent"),
        at("checkpoint"),
    )
    run_with_stops(lambda: notify_saved_searches(spark, *paths), "bus_records")
    notifications_table = AppendTable(spark, at("sent"), NOTIFICATIONS_SCHEMA)
    assert_matches_reference_query(
        notifications_table, odd_dir, "stream_search_notifications"
    )


def test_hourly_counts_and_late_records_are_exact(spark, odd_dir, at, run_with_stops):
    paths = at("bus_records"), odd_dir, at("counts"), at("late"), at("checkpoint")
    run_with_stops(
        lambda: live_views.count_classes_hourly(spark, *paths), "bus_records"
    )

    counts_table = live_views.hourly_counts(spark, at("counts"))
    assert_matches_reference_query(counts_table, odd_dir, "stream_hourly_class_counts")
    late_count = sum(row.late for row in counts_table.read().collect())
    assert spark.read.parquet(at("late")).count() == late_count


def test_sliding_heatmap_is_exact_and_never_double_counts(
    spark, odd_dir, at, run_with_stops
):
    def run_heatmap(checkpoint="checkpoint"):
        inputs = at("bus_records"), table_path(odd_dir, "gazetteer")
        live_views.slide_heatmap(spark, *inputs, at("counts"), at(checkpoint))

    run_with_stops(run_heatmap, "bus_records")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_heatmap("another")
    counts_table = live_views.heatmap_counts(spark, at("counts"))
    assert_matches_reference_query(counts_table, odd_dir, "stream_sliding_heatmap")


def test_older_post_does_not_overwrite_place_marker(spark, odd_dir, at, run_with_stops):
    paths = (
        at("bus_records"),
        table_path(odd_dir, "gazetteer"),
        at("markers"),
        at("checkpoint"),
    )
    run_with_stops(
        lambda: live_views.mark_latest_per_place(spark, *paths), "bus_records"
    )
    markers_table = live_views.place_markers(spark, at("markers"))
    assert_matches_reference_query(markers_table, odd_dir, "stream_latest_per_place")


def test_late_records_are_merged_into_episodes(spark, odd_dir, at, run_with_stops):
    paths = at("bus_records"), at("episodes"), at("checkpoint")
    run_with_stops(lambda: episodes.follow_episodes(spark, *paths), "bus_records")
    episodes_table = episodes.episode_table(spark, at("episodes"))
    assert_matches_reference_query(episodes_table, odd_dir, "stream_place_episodes")


def make_post_record(post_id, minute, **message):
    posted_at = parse_utc("2024-03-01") + timedelta(minutes=minute)
    return make_bus_record(
        minute,
        posted_at,
        **{"id": post_id, "created_at": posted_at.isoformat(), **message},
    )


def test_episode_state_is_updated_once_per_batch(spark, at):
    write_file_atomically(
        at("bus"),
        "bus_records",
        [make_post_record("1", 0), make_post_record("2", 5), make_post_record("3", 90)],
    )
    write_file_atomically(
        at("bus"),
        "bus_records",
        [
            make_post_record("1", 30),
            make_post_record("4", 35),
            make_post_record("5", 60),
        ],
    )
    trigger = Pace(interval_seconds=0.1, max_files=1)
    job = episodes.follow_episodes(
        spark, at("bus"), at("episodes"), at("checkpoint"), trigger
    )
    try:
        job.process_available()
        [query] = spark.streams.active
        batches = [batch for batch in query.recentProgress if batch.numInputRows]
    finally:
        job.stop()

    num_posts, num_time_buckets = 3, 2
    assert [batch.stateOperators[0].numRowsUpdated for batch in batches] == [
        num_posts + num_time_buckets
    ] * 2


def test_posts_with_unchanged_event_time_are_counted_without_join(
    spark, at, written_plans
):
    records = [
        make_post_record(str(n), n, text=f"{n % 20} Mill Rd\ncrash") for n in range(100)
    ]
    write_file_atomically(at("bus"), "bus_records", records * 2)
    episodes.follow_episodes(spark, at("bus"), at("episodes"), at("checkpoint"))

    [plan] = written_plans
    episodes_df = episodes.episode_table(spark, at("episodes")).read()
    assert "Join" not in plan
    assert [row.alerts for row in episodes_df.collect()] == [5] * 20
    assert len(episodes_df.inputFiles()) == 1


def test_episodes_count_each_post_once_and_skip_invalid_records(spark, at):
    # The invalid records are synthetic.
    invalid_records = [
        make_post_record(None, 45),
        make_post_record("7", 45, text=None),
        make_post_record("7", 45, text=""),
        make_post_record("7", 45, created_at="soon"),
        make_post_record("7", 45) | {"payload": None},
        make_post_record("7", 45) | {"payload": b"{"},
    ]
    other_place_record = make_post_record("1", 10, text="Mill Rd\ncrash")
    input_batches = [
        invalid_records,
        [
            *invalid_records,
            other_place_record,
            make_post_record("1", 0),
            make_post_record("1", 0),
            make_post_record("2", -20),
        ],
        [
            make_post_record("1", 50),
            make_post_record("3", 55),
            make_post_record("3", 110),
            make_post_record("2", -25),
        ],
        [make_post_record("4", 25), other_place_record],
        [
            make_post_record("1", 80),
            make_post_record("5", 81),
            make_post_record("5", 82),
            make_post_record("6", 141),
        ],
    ]
    episodes_table = episodes.episode_table(spark, at("episodes"))
    sent_records = []
    for batch_index, records in enumerate(input_batches):
        write_file_atomically(at("bus"), "bus_records", records)
        episodes.follow_episodes(spark, at("bus"), at("episodes"), at("checkpoint"))
        sent_records += records
        snapshot_dir = write_tables(at(f"sent-{batch_index}"), bus_records=sent_records)
        assert_same_rows(
            episodes_table.read(),
            run_reference_query(snapshot_dir, "stream_place_episodes"),
        )
    assert sorted(row.alerts for row in episodes_table.read().collect()) == [1, 1, 5]


def test_records_and_labels_are_matched_in_any_arrival_order(
    spark, odd_dir, at, run_with_stops
):
    paths = (
        at("bus_records"),
        at("training_set"),
        odd_dir,
        at("figures"),
        at("checkpoint"),
    )
    run_with_stops(
        lambda: scoring.watch_accuracy(spark, *paths), "bus_records", "training_set"
    )
    metrics_table = scoring.accuracy_figures(spark, at("figures"))
    assert_matches_reference_query(metrics_table, odd_dir, "stream_live_accuracy")


def test_label_matching_keeps_only_counts_in_state_and_avoids_per_key_udfs(
    spark, odd_dir, at, capsys
):
    for file_index in range(4):
        post_ids = [str(file_index), *["hot"] * 500]
        write_file_atomically(
            at("bus"),
            "bus_records",
            [
                make_bus_record(0, parse_utc("2024-03-01"), id=post_id)
                for post_id in post_ids
            ],
        )
        write_file_atomically(
            at("labels"),
            "training_set",
            [{"id": post_id, "sentiment": 0} for post_id in post_ids],
        )
    paths = at("bus"), at("labels"), odd_dir, at("figures"), at("checkpoint")
    job = scoring.watch_accuracy(spark, *paths, Pace(interval_seconds=0.1))
    try:
        job.process_available()
        [query] = spark.streams.active
        query.explain()
        [state_operator] = query.recentProgress[0].stateOperators
    finally:
        job.stop()

    assert (
        scoring.accuracy_figures(spark, at("figures")).read().first().pair_count
        == 2_000**2 + 4
    )
    assert "InPandas" not in capsys.readouterr().out
    assert state_operator.numRowsUpdated == 2 * 5


def test_restarted_scoring_job_reuses_its_model(spark, odd_dir, at, run_with_stops):
    labels_path = table_path(odd_dir, "training_set")
    gazetteer_path = table_path(odd_dir, "gazetteer")
    inputs = labels_path, at("models"), at("bus_records"), gazetteer_path
    outputs = at("scores"), at("quarantine"), at("checkpoint")
    run_with_stops(
        lambda: scoring.train_and_score(spark, *inputs, *outputs), "bus_records"
    )

    scores_df = spark.read.parquet(at("scores"))
    expected = run_sql(
        odd_dir, "SELECT offset_no, tweet FROM {bus_records | messages | split}"
    )
    assert_same_rows(scores_df.select("offset_no", "tweet"), expected)
    assert ModelStore(spark, at("models")).model_ids() == [1]
    distinct_scores_df = scores_df.select("tweet", "probability").distinct()
    assert distinct_scores_df.count() == len({row["tweet"] for row in expected})


def test_running_stream_loads_newly_saved_model(spark, odd_dir, at):
    far_future = parse_utc("2200-01-01")
    write_file_atomically(at("bus"), "bus_records", [make_bus_record(0, far_future)])
    paths = at("bus"), at("models"), at("scores"), at("checkpoint")
    job = scoring.score_with_model_in_service(
        spark, *paths, Pace(5, interval_seconds=0.1)
    )
    try:
        job.process_available()
        ModelStore(spark, at("models")).add(ModelStore(spark, odd_dir).newest())
        write_file_atomically(
            at("bus"),
            "bus_records",
            [
                make_bus_record(1, far_future),
                make_bus_record(2, parse_utc("2000-01-01")),
            ],
        )
        job.process_available()
    finally:
        job.stop()

    scores_df = (
        spark.read.parquet(at("scores"))
        .orderBy("offset_no")
        .select("model_id", "prediction")
    )
    assert scores_df.collect() == [(None, None), (1, "fires"), (None, None)]


def test_max_records_limits_batch_size_and_can_change_between_runs(
    spark, odd_dir, at, caplog
):
    records = read_table_rows(odd_dir, "bus_records")
    paths = at("bus"), at("landed"), at("checkpoint")
    write_file_atomically(at("bus"), "bus_records", records[:250])
    with caplog.at_level(logging.INFO, "alertloom"):
        collector.land_bus(spark, *paths, Pace(max_records=100)).wait()
    batch_sizes = [entry.args[1] for entry in caplog.records if "landed" in entry.msg]
    assert sorted(batch_sizes) == [50, 100, 100]

    for new_records in ([], records[250:]):
        write_file_atomically(at("bus"), "bus_records", new_records)
        collector.land_bus(spark, *paths)
    assert_same_rows(
        AppendTable(spark, at("landed"), schemas.BUS_RECORDS).read(), records
    )


def get_landed_batch_sizes(spark, path):
    batch_counts = spark.read.parquet(path).groupBy("batch").count().collect()
    return sorted(size for _, size in batch_counts)


@pytest.mark.parametrize(
    ("before", "after", "sizes"),
    [(150, 40, [20, 40, 40, 150]), (None, 40, [250]), (100, None, [100, 150])],
)
def test_max_records_change_on_restart_applies_to_all_but_replayed_batch(
    spark, odd_dir, at, monkeypatch, before, after, sizes
):
    def inject_failure(*_):
        raise InterruptedError("stopped by the test")

    records = read_table_rows(odd_dir, "bus_records")[:250]
    paths = at("the bus"), at("landed"), at("checkpoint")
    for chunk in (records[:120], records[120:]):
        write_file_atomically(at("the bus", "day=[1%]"), "bus_records", chunk)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(collector.log, "info", inject_failure)
        collector.land_bus(spark, *paths, Pace(before))
    collector.land_bus(spark, *paths, Pace(after))

    assert get_landed_batch_sizes(spark, at("landed")) == sizes
    assert_same_rows(
        AppendTable(spark, at("landed"), schemas.BUS_RECORDS).read(), records
    )
    assert not list(Path(at("checkpoint")).rglob("*.parquet"))


def test_job_can_be_stopped_while_waiting_between_rate_limited_batches(
    spark, odd_dir, at
):
    paths = at("bus"), at("landed"), at("checkpoint")
    write_file_atomically(
        at("bus"), "bus_records", read_table_rows(odd_dir, "bus_records")[:30]
    )
    job = collector.land_bus(spark, *paths, Pace(max_records=10, interval_seconds=600))
    deadline = time.monotonic() + 60
    while (
        not folders.count_entries(spark, at("landed")) and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    time.sleep(2)
    job.stop()
    job.wait()
    assert get_landed_batch_sizes(spark, at("landed")) == [10]

    collector.land_bus(spark, *paths)
    assert get_landed_batch_sizes(spark, at("landed")) == [10, 20]


def test_small_files_are_batched_up_to_max_records(spark, odd_dir, at):
    records = read_table_rows(odd_dir, "bus_records")[:120]
    for file_index in range(12):
        write_file_atomically(at("bus"), "bus_records", records[file_index::12])
    collector.land_bus(
        spark, at("bus"), at("landed"), at("checkpoint"), Pace(max_records=100)
    )
    assert get_landed_batch_sizes(spark, at("landed")) == [20, 100]


def test_reads_new_file_with_old_modification_time(spark, at):
    for offset in range(2):
        write_file_atomically(
            at("bus"), "bus_records", [make_bus_record(offset, parse_utc("2024-03-01"))]
        )
        if offset:
            os.utime(
                at("bus", f"{offset}.parquet"), (0, parse_utc("2001-01-01").timestamp())
            )
        collector.land_bus(spark, at("bus"), at("landed"), at("checkpoint"))
    assert sorted(
        row.offset_no for row in spark.read.parquet(at("landed")).collect()
    ) == [0, 1]


def test_max_records_can_be_enabled_on_later_run(spark, odd_dir, at):
    records = read_table_rows(odd_dir, "bus_records")
    for chunk, max_records in ((records[:150], None), (records[150:300], 100)):
        write_file_atomically(at("bus"), "bus_records", chunk)
        collector.land_bus(
            spark, at("bus"), at("landed"), at("checkpoint"), Pace(max_records)
        )
    assert get_landed_batch_sizes(spark, at("landed")) == [50, 100, 150]


def test_stateful_job_respects_max_records_without_retaining_bus_copy(spark, at):
    records = [
        make_bus_record(offset, parse_utc("2024-03-01"), id=str(offset % 25))
        for offset in range(40)
    ]
    for chunk, max_records in ((records[:20], 8), (records[20:], 15)):
        write_file_atomically(at("bus"), "bus_records", chunk)
        collector.deduplicate_messages(
            spark, at("bus"), at("posts"), at("checkpoint"), Pace(max_records)
        )

    assert get_landed_batch_sizes(spark, at("posts")) == [4, 5, 8, 8]
    assert folders.count_entries(spark, at("checkpoint", "relay")) == 2
    assert not spark.streams.active


def test_rejects_unenforceable_max_records(spark, at):
    folders.make_folder(spark, at("bus"))
    paths = at("bus"), at("posts"), at("checkpoint")
    collector.deduplicate_messages(spark, *paths)
    with pytest.raises(ValueError, match="max_records"):
        collector.deduplicate_messages(spark, *paths, Pace(max_records=100))


@pytest.mark.parametrize(("files", "cap"), [(1, None), (3, None), (3, 1)])
def test_edited_post_gets_higher_doc_no_than_original(spark, odd_dir, at, files, cap):
    records = [
        make_bus_record(1, parse_utc("2024-03-02"), id="7", text="newest")
        | {"partition_no": 1},
        make_bus_record(6, parse_utc("2024-03-01"), id="7", text="newer"),
        make_bus_record(5, parse_utc("2024-03-01"), id="7", text="old"),
    ]
    for file_index in range(files):
        write_file_atomically(at("bus"), "bus_records", records[file_index::files])
    inputs = at("bus"), table_path(odd_dir, "gazetteer"), odd_dir
    indexer.index_alerts(
        spark, *inputs, at("index"), at("bad"), at("checkpoint"), pace=Pace(cap)
    )

    index_df = spark.read.parquet(at("index"))
    assert [row.tweet for row in index_df.orderBy("doc_no").collect()] == [
        "old",
        "newer",
        "newest",
    ]
    assert get_latest_documents(index_df).first().tweet == "newest"


@pytest.mark.parametrize(
    ("option", "located", "reasons"),
    [
        (None, 1, []),
        ("clean", 2, ["retweet"]),
        ("english_from", 1, ["not_english", "retweet"]),
    ],
)
def test_indexer_applies_optional_cleaning_and_language_filter(
    spark, odd_dir, at, capsys, option, located, reasons
):
    texts = [
        "Évry Park @desk\nfire #now",
        "Évry Park\nincendio en un almacén",
        "RT @desk: fire",
    ]
    records = [
        make_bus_record(offset, parse_utc("2024-03-01"), text=text)
        for offset, text in enumerate(texts)
    ]
    write_file_atomically(at("bus"), "bus_records", records)
    inputs = at("bus"), table_path(odd_dir, "gazetteer"), odd_dir
    option_values = {"clean": True, "english_from": table_path(odd_dir, "training_set")}
    options = {option: option_values[option]} if option else {}
    indexer.index_alerts(
        spark, *inputs, at("index"), at("bad"), at("checkpoint"), **options
    )

    assert (
        sorted(row.reason for row in spark.read.parquet(at("bad")).collect()) == reasons
    )
    assert spark.read.parquet(at("index")).where("located").count() == located
    assert "Évry Park" in capsys.readouterr().out


def test_free_form_batches_do_not_leak_checkpoints(spark, odd_dir, at):
    def count_new_checkpoints(run_name, num_batches):
        checkpoint_dir = Path(folders.get_checkpoint_dir(spark))
        existing_checkpoints = set(checkpoint_dir.glob("*/*"))
        write_file_atomically(
            at(run_name),
            "bus_records",
            [make_bus_record(n, parse_utc("2024-03-01")) for n in range(num_batches)],
        )
        inputs = at(run_name), table_path(odd_dir, "gazetteer"), odd_dir
        outputs = (at(f"{run_name}-{name}") for name in ("index", "bad", "checkpoint"))
        indexer.index_alerts(
            spark, *inputs, *outputs, free_form=True, pace=Pace(max_records=1)
        )
        return len(set(checkpoint_dir.glob("*/*")) - existing_checkpoints)

    assert count_new_checkpoints("busy", num_batches=2) == count_new_checkpoints(
        "idle", num_batches=0
    )


def count_rows_read(spark, job):
    """Run a job and return the total rows its stages read from files, caches and shuffles."""
    stages = collect_stage_metrics(spark, job)
    return sum(stage.inputRecords() + stage.shuffleReadRecords() for stage in stages)


def test_indexer_logs_batch_sizes_and_assigns_doc_no_without_rereading_output(
    spark, odd_dir, at, monkeypatch, caplog
):
    # The invalid records are synthetic.
    invalid_records = [
        make_post_record("7", 0, text=None),
        make_post_record("7", 1) | {"payload": None},
    ]
    valid_records = [make_post_record(None, 2), *[make_post_record("7", 3)] * 999]
    for records in (valid_records + invalid_records, invalid_records, valid_records):
        write_file_atomically(at("bus"), "bus_records", records)
    inputs = at("bus"), table_path(odd_dir, "gazetteer"), odd_dir
    paths = *inputs, at("index"), at("bad"), at("checkpoint")
    monkeypatch.setattr(indexer, "preview", lambda *_: None)
    with caplog.at_level(logging.INFO, "alertloom"):
        stages = collect_stage_metrics(
            spark, lambda: indexer.index_alerts(spark, *paths, pace=Pace(max_files=1))
        )

    batch_sizes = [entry.args[1] for entry in caplog.records if "indexed" in entry.msg]
    assert sorted(batch_sizes) == [0, 1_000, 1_000]
    assert spark.read.parquet(at("index")).select("doc_no").distinct().count() == 2_000
    assert sum(stage.inputRecords() >= 1_000 for stage in stages) == 2


@pytest.mark.parametrize("name", ["episodes", "accuracy"])
def test_incremental_rows_read_is_independent_of_history_size(spark, odd_dir, at, name):
    def make_alert_record(offset, post_id):
        posted_at = parse_utc("2024-03-01") + timedelta(milliseconds=offset)
        return make_bus_record(
            offset, posted_at, id=post_id, created_at=posted_at.isoformat()
        )

    def count_incremental_rows_read(history_size):
        bus_path, labels_path, *outputs = (
            at(str(history_size), n) for n in ("bus", "labels", "out", "progress")
        )
        post_ids = ["hot" if i % 3 == 0 else str(i) for i in range(history_size)]
        write_file_atomically(
            bus_path,
            "bus_records",
            list(map(make_alert_record, range(history_size), post_ids)),
        )
        write_file_atomically(
            labels_path,
            "training_set",
            [{"id": post_id, "sentiment": 0} for post_id in post_ids],
        )
        run_job = {
            "episodes": lambda: episodes.follow_episodes(spark, bus_path, *outputs),
            "accuracy": lambda: scoring.watch_accuracy(
                spark, bus_path, labels_path, odd_dir, *outputs
            ),
        }[name]
        run_job()
        write_file_atomically(
            bus_path, "bus_records", [make_alert_record(history_size, "hot")]
        )
        return count_rows_read(spark, run_job)

    assert 0 < count_incremental_rows_read(3_000) == count_incremental_rows_read(30)


def test_hourly_counts_expire_old_windows_and_ignore_future_timestamps(
    spark, odd_dir, at
):
    noon = parse_utc("2024-03-01T12:00:00")
    paths = at("bus"), odd_dir, at("counts"), at("late"), at("checkpoint")
    for offset, days in enumerate([(0, 9, 10, 70_000), (0, 9)]):
        timestamps = [noon + timedelta(days=day) for day in days]
        records = [
            make_bus_record(offset, sent_at, created_at=sent_at.isoformat())
            for sent_at in timestamps
        ]
        write_file_atomically(at("bus"), "bus_records", records)
        live_views.count_classes_hourly(spark, *paths, forget_after="7 days")

    counts_table = live_views.hourly_counts(spark, at("counts"))
    assert [
        row.on_time for row in counts_table.read().orderBy("hour_start").collect()
    ] == [1, 2, 1]
    assert_same_rows(
        counts_table.left_out().select("hour_start", "records"),
        [
            {"hour_start": noon + timedelta(days=day), "records": 1}
            for day in (0, 70_000)
        ],
    )
