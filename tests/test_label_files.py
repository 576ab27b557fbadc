"""Tests that small label files are packed into shared partitions but parsed independently."""

import gzip

import pytest

from alertloom.plans.catalog import QUERIES
from alertloom.sources.label_files import read_label_folder
from tests.support import (
    assert_same_rows,
    settings,
    collect_stage_metrics,
    run_reference_query,
    write_tables,
)

# All labels in this module are synthetic.
HEADER = "Columnid,id,created_at,Tweet,location,type_incident,sentiment"
NUM_FILES = 200
FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.leafNodeDefaultParallelism": "2",
}
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    for key, value in FILE_SPLIT_CONF.items():
        isolated_session.conf.set(key, value)
    return isolated_session


@pytest.fixture(scope="module")
def small_files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    for file_id in range(NUM_FILES):
        (folder / f"file_id={file_id}").mkdir()
        text = f'{HEADER}\n0,7,,"Elm St\nfire",,,0\n1,7,,crash,,,2\n'
        (folder / f"file_id={file_id}" / "labels.csv").write_text(text)
    return str(folder)


def test_small_files_share_partitions_and_preserve_record_order(session, small_files):
    df = read_label_folder(session, small_files)
    assert df.rdd.getNumPartitions() == 2

    rows = df.orderBy("file_id", "record_no").select("file_id", "tweet").collect()
    assert rows == [
        (n, tweet) for n in range(NUM_FILES) for tweet in ("Elm St\nfire", "crash")
    ]
    assert df.select("record_no").distinct().count() == 2 * NUM_FILES


def test_scan_respects_session_conf_without_modifying_it(session, small_files):
    original_conf = session.conf.getAll
    assert read_label_folder(session, small_files).sparkSession is session
    assert session.conf.getAll == original_conf
    with settings(session, {OPEN_COST_KEY: "16m"}):
        assert (
            read_label_folder(session, small_files).rdd.getNumPartitions() == NUM_FILES
        )


def test_edge_case_file_does_not_affect_other_files_in_partition(session, tmp_path):
    csv_texts = [
        None,
        "",
        HEADER,
        f"{HEADER}\n0,7,,fire,,,0\n\n0,7,,fire,,,0",
        f'{HEADER}\r\n1,,"","say ""hi""\r\nC:\\",,,x\r\n',
        f"{HEADER}\n2,8\n3,9,,crash,,,+2,extra\n",
    ]
    files = [
        {"file_id": file_id, "csv_text": text}
        for file_id, text in enumerate(csv_texts * 8)
    ]
    data_dir = write_tables(tmp_path, label_files=files)
    df = QUERIES["read_label_files"](session, data_dir)
    assert_same_rows(df, run_reference_query(data_dir, "read_label_files"))


def test_small_files_use_small_input_buffer(session, small_files):
    plan = read_label_folder(session, small_files)._jdf.queryExecution().analyzed()
    options = plan.collectLeaves().last().relation().options()
    assert options.contains("inputBufferSize")
    assert int(options.apply("inputBufferSize")) < 2**18


def test_large_and_compressed_files_are_read_once_without_data_loss(session, tmp_path):
    # The parser drops a NUL in a quoted field if the field extends past the end of its buffer.
    short_text = "fire,\0 here"
    long_text = "fire,\0 here" * 30_000
    files = [
        ("a.csv", short_text),
        ("a.csv", long_text),
        ("a.csv.gz", long_text),
        ("a", short_text),
    ]
    for file_id, (filename, tweet) in enumerate(files):
        data = f'{HEADER}\n0,7,,"{tweet}",,,0\n\n0,7,,"",,,0\n'.encode()
        (folder := tmp_path / f"file_id={file_id}").mkdir()
        (folder / filename).write_bytes(
            gzip.compress(data) if filename.endswith(".gz") else data
        )

    rows = []
    stages = collect_stage_metrics(
        session,
        lambda: rows.extend(read_label_folder(session, str(tmp_path)).collect()),
    )
    rows.sort(key=lambda row: (row.file_id, row.record_no))
    assert [row.tweet for row in rows] == [
        text for _, tweet in files for text in (tweet, None)
    ]
    assert sum(stage.inputRecords() for stage in stages) == len(rows)
