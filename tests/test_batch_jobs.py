"""Tests that batch jobs are idempotent and that interrupted runs do not lose or corrupt data."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from alertloom import folders, schemas
from alertloom.jobs import archive, index, labels
from alertloom.operators.index import compact
from alertloom.sinks import versioned_table
from alertloom.sinks.tables import create_table
from alertloom.sinks.versioned_table import VersionedTable
from alertloom.sources.label_files import read_label_folder
from alertloom.sources.tables import read_parquet, table_path
from alertloom.sources.versions import MergeRule
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    run_reference_query,
    read_table_rows,
    parse_utc,
    write_tables,
)


@pytest.fixture
def stop_midway(monkeypatch):
    """Return a runner that interrupts a job just before it commits a version with a given label."""
    original_rename = folders.OwnedFolder.rename

    def run(job, label):
        def rename_or_raise(self, target):
            if label in Path(target).name:
                raise InterruptedError
            original_rename(self, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(folders.OwnedFolder, "rename", rename_or_raise)
            job()

    return run


def test_rerun_overwrites_output_tables_and_preserves_other_files(
    spark, odd_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        cleaned_df = archive.clean_archive(
            spark, table_path(odd_dir, "posts"), str(tmp_path)
        )
        panels_df = index.refresh_dashboard(
            spark, table_path(odd_dir, "index_docs"), str(tmp_path)
        )

    assert_same_rows(cleaned_df, run_reference_query(odd_dir, "clean_posts"))
    assert_same_rows(panels_df, run_reference_query(odd_dir, "dashboard_refresh"))
    tables = {"clean_posts", "class_panel", "hour_panel", "cell_panel"}
    assert {entry.name for entry in tmp_path.iterdir()} == {"notes.txt", *tables}


def test_backfill_overwrites_only_affected_days(spark, odd_dir, at):
    def backfill(name, day_by_id):
        post = {"lang": "en", "text": "fire", "fetched_at": parse_utc("2024-04-01")}
        posts = [
            {**post, "id": n, "created_at": f"{day}T12:00:00Z"}
            for n, day in day_by_id.items()
        ]
        archive_path = table_path(write_tables(at(name), posts=posts), "posts")
        gazetteer_path = table_path(odd_dir, "gazetteer")
        return archive.backfill_index(
            spark, archive_path, gazetteer_path, odd_dir, at("index")
        )

    backfill("first", {"a": "2024-03-01", "b": "2024-03-02"})
    docs_df = backfill("second", {"c": "2024-03-02", "d": "2024-02-30"})
    assert sorted(row.id for row in docs_df.collect()) == ["a", "c"]
    invalid_timestamps_df = spark.read.parquet(at("index", "unreadable_times"))
    assert [row.id for row in invalid_timestamps_df.collect()] == ["d"]


def test_label_merge_is_idempotent_and_survives_interruption(
    spark, odd_dir, at, stop_midway
):
    input_paths = table_path(odd_dir, "training_set"), table_path(
        odd_dir, "label_files"
    )
    merge = partial(
        labels.merge_labels, spark, *input_paths, at("merged"), at("quarantine")
    )
    first_run_df = merge()
    assert_same_rows(
        first_run_df.drop("columnid"), run_reference_query(odd_dir, "merge_label_files")
    )

    expected = collect_rows(first_run_df)
    stop_midway(merge, "merge")
    assert_same_rows(
        labels.get_merged_labels_table(spark, at("merged")).read(), expected
    )
    assert_same_rows(merge(), expected)
    assert_same_rows(
        spark.read.parquet(at("quarantine", "refused_labels")).select(
            "file_id", "columnid"
        ),
        run_sql(
            odd_dir,
            """SELECT file_id, columnid FROM {label_files | label_records}
            WHERE id IS NULL OR tweet IS NULL OR (sentiment BETWEEN 0 AND 3) IS NOT TRUE""",
        ),
    )


def test_interrupted_rescore_preserves_documents_and_rerun_completes(
    spark, odd_dir, at, stop_midway
):
    source_path = table_path(odd_dir, "index_docs")
    rescore = partial(index.rescore_index, spark, source_path, odd_dir, at("index"))
    table = index.numbered_index(spark, at("index"))

    stop_midway(rescore, "model")
    assert_same_rows(table.read(), read_table_rows(odd_dir, "index_docs"))
    assert_same_rows(rescore(), run_reference_query(odd_dir, "rescore_index"))
    assert_same_rows(
        table.read(),
        run_sql(
            odd_dir,
            """SELECT doc_no, id, created_at, lat, lng, tweet, geo, class_name AS prediction
            FROM {index_docs | classified}""",
        ),
    )


def test_interrupted_archiving_loses_no_rows_and_rerun_adds_no_duplicates(
    spark, small_sample_dir, at, stop_midway
):
    def run_archiving(day):
        source_path = table_path(small_sample_dir, "index_docs")
        index.archive_alerts(
            spark, source_path, at("index"), at("archive"), parse_utc(f"{day}T12:00")
        )

    def read_docs(name):
        return read_parquet(spark, at(name), schemas.INDEX_DOCS)

    run_archiving("2024-02-26")
    rows_before = collect_rows(read_docs("index"))
    stop_midway(lambda: run_archiving("2024-03-04"), "archiving")
    assert_same_rows(read_docs("index"), rows_before)

    expected = run_reference_query(small_sample_dir, "archive_old_alerts")
    for day in ("2024-03-04", "2024-03-04", "2024-02-20"):
        run_archiving(day)
    for name in ("index", "archive"):
        expected_keys = (
            {"doc_no": row["doc_no"]} for row in expected if row["stored_in"] == name
        )
        assert_same_rows(read_docs(name).select("doc_no"), expected_keys)
    assert "archive_day=2024-02-26" in folders.list_names(spark, at("archive"))


def test_export_and_landing_overwrite_previous_output(
    spark, odd_dir, small_sample_dir, at
):
    for data_dir in (small_sample_dir, odd_dir):
        exported_df = index.export_index(
            spark, table_path(data_dir, "index_docs"), at("export")
        )
        labels.land_deliveries(spark, table_path(data_dir, "label_files"), at("files"))

    assert_same_rows(exported_df, run_reference_query(odd_dir, "export_search_bulk"))
    landed_df = read_label_folder(spark, at("files")).drop("record_no")
    assert_same_rows(landed_df, run_reference_query(odd_dir, "read_label_files"))


def test_interrupted_compaction_preserves_previous_index(
    spark, odd_dir, small_sample_dir, at, stop_midway
):
    def run_compaction(data_dir):
        return index.compact_index(
            spark, table_path(data_dir, "index_docs"), at("index")
        )

    run_compaction(odd_dir)
    stop_midway(lambda: run_compaction(small_sample_dir), "compaction")
    previous_df = index.get_compacted_index_table(spark, at("index")).read()
    assert_same_rows(previous_df, run_reference_query(odd_dir, "compact_index"))
    assert (
        compact(previous_df.drop("copies", "variants")).count() == previous_df.count()
    )
    assert_same_rows(
        run_compaction(small_sample_dir),
        run_reference_query(small_sample_dir, "compact_index"),
    )


def test_nonconforming_and_rejected_records_are_quarantined_unchanged(
    spark, odd_dir, at
):
    index.conform_index(spark, table_path(odd_dir, "index_docs"), at("out"))
    archive.decode_bus(spark, table_path(odd_dir, "bus_records"), at("out"))

    for table, source, query_name, key in (
        ("misfits", "index_docs", "conform_index_docs", "doc_no"),
        ("rejected_records", "bus_records", "decode_bus_records", "offset_no"),
    ):
        invalid_keys = {
            row[key]
            for row in run_reference_query(odd_dir, query_name)
            if row["status"] != "ok"
        }
        quarantined_df = spark.read.parquet(at("out", table)).drop("status", "reason")
        assert_same_rows(
            quarantined_df,
            (
                row
                for row in read_table_rows(odd_dir, source)
                if row[key] in invalid_keys
            ),
        )


def test_create_table_is_idempotent_and_rejects_schema_mismatch(spark, at):
    for _ in range(2):
        create_table(spark, at("table"), schemas.MESSAGE)
    assert spark.read.parquet(at("table")).count() == 0
    with pytest.raises(ValueError, match="expected"):
        create_table(spark, at("table"), schemas.POSTS)


def test_small_merges_do_not_rewrite_large_table(spark, at, monkeypatch):
    def open_table():
        rule = MergeRule(["id"], removed="value IS NULL")
        return VersionedTable(spark, at("t"), "id bigint, value int", rule)

    def make_updates(ids, value):
        return spark.range(ids.start, ids.stop, 1, 1).withColumn(
            "value", lit(value).cast("int")
        )

    monkeypatch.setattr(versioned_table, "REWRITE_BELOW_BYTES", 0)
    open_table().replace(make_updates(range(50_000), -1), "load")
    [base_version] = folders.list_names(spark, at("t"))

    table = open_table()
    expected = dict.fromkeys(range(50_000), -1)
    for step in range(14):
        ids, value = range(step, step + 3), None if step % 4 == 0 else step
        assert table.merge(make_updates(ids, value), f"step{step}")
        assert not table.merge(make_updates(ids, 99), f"step{step}")
        expected.update(dict.fromkeys(ids, value))

    assert dict(table.read().collect()) == {
        key: v for key, v in expected.items() if v is not None
    }
    assert_same_rows(read_parquet(spark, at("t"), "id bigint, value int"), table.read())
    assert base_version in folders.list_names(spark, at("t"))
    assert len(folders.list_names(spark, at("t"))) <= 7


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
