"""Tests that records published to the message bus decode to exactly the source data."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, now

from alertloom import schemas
from alertloom.jobs import index
from alertloom.operators.messages import decode_records
from alertloom.operators.responses import read_responses, response_payloads
from alertloom.plans import ingest
from alertloom.sinks import search_cluster
from alertloom.sinks.bus import send_records
from alertloom.sources.kafka import KafkaTopic, as_bus_records
from alertloom.sources.tables import read_parquet, table_path
from alertloom.streaming.indexer import LIVE_INDEX_SCHEMA
from tests.support import assert_same_rows, make_dataframe, run_sql, read_table_rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def decode_sorted(payload, **options):
    def check_keys_sorted(pairs):
        assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
        return dict(pairs)

    return json.loads(payload, object_pairs_hook=check_keys_sorted, **options)


def extract_posts(response):
    try:
        body = json.loads(response["body"] or "")
    except ValueError:
        return []
    is_valid = response["http_status"] == 200 and isinstance(body, dict)
    return (is_valid and body.get("data")) or []


def test_publishes_every_polled_post_intact_with_sorted_keys(spark, data_dir):
    expected = {
        (response["response_id"], position): post
        for response in read_table_rows(data_dir, "search_responses")
        for position, post in enumerate(extract_posts(response))
    }
    published_rows = ingest.publish_search_results(spark, data_dir).collect()

    assert sorted(row[:2] for row in published_rows) == sorted(expected)
    for row in published_rows:
        post = expected[row.response_id, row.item_no]
        assert decode_sorted(row.payload) == post
        assert row.id == (None if post.get("id") is None else str(post["id"]))
        assert (row.created_at, row.text) == (post.get("created_at"), post.get("text"))
        assert row.topic == "congestion"


def build_bodies_and_payloads(spark, values):
    bodies = [f'{{"data": [{{"z": {v}, "a": [{v} ,{{"n":{v}}}]}}]}}' for v in values]
    responses = [
        {"response_id": n, "http_status": 200, "body": b} for n, b in enumerate(bodies)
    ]
    published_df = response_payloads(
        read_responses(make_dataframe(spark, schemas.SEARCH_RESPONSES, responses))
    )
    return bodies, [row.payload for row in sorted(published_df.collect())]


def test_publishing_preserves_numeric_precision_and_escapes(spark):
    numbers = ["1234567890" * 4 + "123", "1e400", "-1.50E-400", "0." + "3" * 60]
    texts = [r'"cut \ud83d"', r'"\uDE00\ud83d😀"', r'"\\ud83d \\\ud83d \" 1e5, $1 \\"']
    long_list = json.dumps([7, 0.5, "\N{FIRE}", True] * 20_000)
    bodies, payloads = build_bodies_and_payloads(spark, [*numbers, *texts, long_list])

    assert [decode_sorted(payload, parse_float=Decimal) for payload in payloads] == [
        json.loads(body, parse_float=Decimal)["data"][0] for body in bodies
    ]


def test_rejects_invalid_numbers_and_escapes(spark):
    invalid_values = [
        "01.5",
        ".5",
        "1.",
        "1e",
        "+1.5",
        "1.5 2.5",
        "{1.5: 2}",
        r'"\ud8zz"',
        r'"\Ud83d"',
    ]
    assert build_bodies_and_payloads(spark, invalid_values)[1] == []


def test_rejects_payload_with_forged_end_sentinel(spark):
    # Synthetic payloads that mimic the sentinel appended to the text during parsing.
    sentinels = [
        '{"_alertloom_end_of_text":true}',
        '{"_alertloom_end":true}',
        '{"_alertloom_end":1}',
    ]
    payloads = [
        f'{{"text":"a"}},{sentinel}{suffix}'.encode()
        for sentinel in sentinels
        for suffix in ("", "]")
    ]
    records_df = make_dataframe(
        spark, schemas.BUS_RECORDS, [{"payload": payload} for payload in payloads]
    )
    assert {row.status for row in decode_records(records_df).collect()} == {"bad_json"}


def test_replay_publishes_latest_fetch_of_each_account_post(spark, odd_dir):
    fetched_posts = sorted(
        read_table_rows(odd_dir, "posts"), key=lambda post: post["fetched_at"]
    )
    expected = {
        post["id"]: {name: post[name] for name in ("id", "created_at", "text")}
        for post in fetched_posts
        if post["author"] == "desk"
    }
    replayed_df = ingest.replay_account_posts(spark, odd_dir, account="desk")
    assert_same_rows(replayed_df.select("id", "created_at", "text"), expected.values())
    assert_same_rows(
        [decode_sorted(row.payload) for row in replayed_df.collect()], expected.values()
    )


def test_deduplication_keeps_one_input_record_per_post(spark, data_dir):
    input_rows = run_sql(
        data_dir,
        "SELECT id, created_at, text FROM {bus_records | messages} WHERE id IS NOT NULL",
    )
    deduplicated_rows = ingest.stream_dedup_messages(spark, data_dir).collect()
    assert sorted(row.id for row in deduplicated_rows) == sorted(
        {row["id"] for row in input_rows}
    )
    assert set(map(tuple, deduplicated_rows)) <= {
        tuple(row.values()) for row in input_rows
    }


def test_file_bus_offsets_are_unique_and_increase_across_batches(spark, at):
    for label in ("a", "b", "a"):
        messages_df = spark.range(50).select(
            lit(label).alias("payload"), now().alias("sent_at")
        )
        send_records(messages_df, at("bus"), label)

    records = read_parquet(spark, at("bus"), schemas.BUS_RECORDS).collect()
    assert (
        len({(row.partition_no, row.offset_no) for row in records})
        == len(records)
        == 100
    )
    first_offsets, second_offsets = (
        [row.offset_no for row in records if row.payload == p] for p in (b"a", b"b")
    )
    assert max(first_offsets) < min(second_offsets)
    assert {row.record_key for row in records} == {None}


def test_parses_kafka_url_into_connector_options():
    assert KafkaTopic.at("/data/bus") is None
    assert KafkaTopic.at("kafka://a.example:9092,b.example:9092/alerts").read_options(
        100, 8
    ) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "alerts",
        "startingOffsets": "earliest",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "100",
    }
    with pytest.raises(ValueError, match="topic"):
        KafkaTopic.at("kafka://a.example:9092")


def test_converts_kafka_rows_to_bus_record_schema(spark):
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records_df = as_bus_records(make_dataframe(spark, connector_schema, []))
    assert records_df.dtypes == make_dataframe(spark, schemas.BUS_RECORDS, []).dtypes


def test_parses_search_url_into_connector_options():
    assert search_cluster.connector_options("https://search.example:9200/alerts") == {
        "es.nodes": "search.example:9200",
        "es.net.ssl": "true",
        "es.resource": "alerts",
        "es.mapping.id": "doc_no",
    }
    with pytest.raises(ValueError, match="index"):
        search_cluster.connector_options("https://search.example:9200")


def test_search_document_fields_are_mapped_and_in_live_index_schema(spark):
    assert list(search_cluster.FIELD_TYPES) == schemas.column_names(schemas.INDEX_DOCS)
    assert set(search_cluster.FIELD_TYPES) < set(
        schemas.column_names(LIVE_INDEX_SCHEMA)
    )


def test_bulk_requests_pair_each_document_with_its_id(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(search_cluster, "DOCUMENTS_PER_REQUEST", 100)
    export_dir = tmp_path / "export"
    index.export_index(spark, table_path(odd_dir, "index_docs"), str(export_dir))
    [export_dir] = export_dir.iterdir()

    exported_ids = []
    for request_file in export_dir.glob("requests/part-*"):
        *lines, trailing_text = request_file.read_text(encoding="utf-8").split("\n")
        assert trailing_text == "" and len(lines) <= 200
        for action, source in zip(lines[::2], lines[1::2], strict=True):
            exported_ids.append(json.loads(source)["doc_no"])
            assert json.loads(action) == {"index": {"_id": str(exported_ids[-1])}}

    rejected_ids = [
        row.doc_no for row in spark.read.parquet(str(export_dir / "refused")).collect()
    ]
    stored_ids = [row["doc_no"] for row in read_table_rows(odd_dir, "index_docs")]
    assert rejected_ids and sorted(exported_ids + rejected_ids) == sorted(stored_ids)
    [mapping_file] = export_dir.glob("mapping/part-*")
    assert json.loads(mapping_file.read_text())["mappings"]["properties"]["geo"] == {
        "type": "geo_point"
    }
