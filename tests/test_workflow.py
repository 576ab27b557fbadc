"""End-to-end CLI tests verifying that downstream jobs can read each job's output."""

from collections import Counter

import pytest

from alertloom import cli
from alertloom.ml.store import ModelStore
from alertloom.plans import dashboard
from alertloom.plans.catalog import QUERIES
from alertloom.sinks import versioned_table
from alertloom.sources.tables import read_table, table_path
from alertloom.sources.versions import list_current_parts
from alertloom.streaming import indexer
from tests.support import (
    assert_same_rows,
    run_sql,
    run_reference_query,
    read_table_rows,
    parse_utc,
)


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command, passing keyword arguments as options."""
    monkeypatch.setattr(cli, "get_session", lambda name: spark)

    def run_command(command, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([command, *flags])

    return run_command


def test_polled_posts_reach_dashboard_via_bus_index_and_compaction(
    spark, odd_dir, at, run
):
    compacted_path = table_path(at("data"), "index_docs")
    run(
        "publish-responses",
        responses=table_path(odd_dir, "search_responses"),
        bus=at("bus"),
        quarantine=at("bad-responses"),
        checkpoint=at("publishing"),
    )
    run(
        "index-alerts",
        bus=at("bus"),
        gazetteer=table_path(odd_dir, "gazetteer"),
        models=odd_dir,
        index=at("index"),
        quarantine=at("bad-records"),
        checkpoint=at("indexing"),
    )
    run("compact-index", index=at("index"), compacted=compacted_path)
    run("refresh-dashboard", index=compacted_path, output=at("panels"))

    indexed = sorted(
        spark.read.parquet(at("index")).collect(), key=lambda row: row.doc_no
    )
    latest_docs = {row.doc_no if row.id is None else row.id: row for row in indexed}
    assert len(latest_docs) < len(indexed) == len({row.doc_no for row in indexed})
    panel_df = spark.read.parquet(at("panels", "class_panel")).select("bucket", "docs")
    assert dict(panel_df.collect()) == Counter(
        row.prediction for row in latest_docs.values()
    )
    alerts = dashboard.latest_alerts(spark, at("data")).collect()
    assert alerts and all(row.doc_no == latest_docs[row.id].doc_no for row in alerts)


def test_merged_labels_can_be_used_as_training_set(spark, odd_dir, at, run):
    merged_path = table_path(at("data"), "training_set")
    run(
        "merge-labels",
        training_set=table_path(odd_dir, "training_set"),
        label_files=table_path(odd_dir, "label_files"),
        merged=merged_path,
        quarantine=at("quarantine"),
    )
    run("export-mllib-model", training_set=merged_path, location=at("exported"))
    run("import-mllib-model", location=at("exported"), models=at("data"))

    ids = [
        row.columnid for row in read_table(spark, at("data"), "training_set").collect()
    ]
    assert (
        len(set(ids))
        == len(ids)
        == len(run_reference_query(odd_dir, "merge_label_files"))
    )
    assert ModelStore(spark, at("data")).model_ids() == [1]
    with pytest.raises(ValueError, match="cannot follow"):
        run(
            "land-bus",
            bus=merged_path,
            output=at("landed"),
            checkpoint=at("checkpoint"),
        )


def test_rescored_index_yields_same_dashboard_regardless_of_rewrite_threshold(
    spark, odd_dir, at, run, monkeypatch
):
    docs_path = table_path(odd_dir, "index_docs")
    for index, rewrite_threshold in (("small", 2**30), ("index", 0)):
        monkeypatch.setattr(versioned_table, "REWRITE_BELOW_BYTES", rewrite_threshold)
        run("rescore-index", documents=docs_path, models=odd_dir, index=at(index))
        for job in ("build-tiles", "refresh-dashboard"):
            run(job, index=at(index), output=at(f"from-{index}"))
    assert len(list_current_parts(spark, at("index"))) == 2
    for table in ("tiles", "class_panel", "hour_panel", "cell_panel"):
        assert_same_rows(
            *(spark.read.parquet(at(f"from-{i}", table)) for i in ("index", "small"))
        )

    run("snapshot-table", kind="rescored_index", table=at("index"), output=at("plain"))
    assert_same_rows(
        spark.read.parquet(at("plain", "rescored_index")).select(
            "doc_no", "prediction"
        ),
        run_sql(
            odd_dir,
            "SELECT doc_no, class_name AS prediction FROM {index_docs | classified}",
        ),
    )
    with pytest.raises(LookupError):
        run(
            "snapshot-table",
            kind="hourly_counts",
            table=at("nothing"),
            output=at("plain"),
        )


def test_only_superseded_versions_are_listed_as_outdated(odd_dir, at, run, capsys):
    for outdated in ([], [at("index", "v00000000-00000000-compaction")]):
        run(
            "compact-index",
            index=table_path(odd_dir, "index_docs"),
            compacted=at("index"),
        )
        run("list-outdated-versions", table=at("index"))
        assert capsys.readouterr().out.splitlines() == outdated


def test_cli_runs_jobs_and_queries(spark, odd_dir, at, run, capsys):
    bus_path = table_path(odd_dir, "bus_records")
    run("land-bus", bus=bus_path, output=at("landed"), checkpoint=at("checkpoint"))
    run("query", name="poll_health", data_dir=odd_dir, output=at("reports"))
    run("queries")

    assert spark.read.parquet(at("landed")).count() == len(
        read_table_rows(odd_dir, "bus_records")
    )
    report_df = spark.read.parquet(at("reports", "poll_health"))
    assert_same_rows(report_df, run_reference_query(odd_dir, "poll_health"))
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)


def test_cli_parses_rate_limits_flags_and_timestamps():
    def parse(line):
        return cli.build_parser().parse_args(line.split())

    path_args = (
        "--bus b --gazetteer g --models m --index i --quarantine q --checkpoint c"
    )
    args = parse(f"index-alerts {path_args} --max-records 100 --interval-seconds 180")
    assert (args.job, args.max_records, args.interval_seconds) == (
        indexer.index_alerts,
        100,
        180,
    )
    assert (
        not args.free_form and parse(f"index-alerts {path_args} --free-form").free_form
    )
    promotion_args = parse(
        "retrain-and-promote --training-set t --models m --test-from 2024-03-18"
    )
    assert promotion_args.test_from == parse_utc("2024-03-18")
