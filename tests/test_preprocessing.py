"""Tests that language detection uses the full label vocabulary and explicit non-English signals."""

import json
from itertools import islice, product
from string import ascii_lowercase

import pytest

from alertloom import schemas
from alertloom.operators.preprocessing import Preprocessor
from alertloom.scaling import joins
from alertloom.sources.preprocessing import read_preprocessor
from alertloom.sources.tables import table_path
from alertloom.streaming.intake import good_messages
from tests.support import make_dataframe, run_sql, collect_stage_metrics, write_tables

# All labels and messages in this module are synthetic.
RARE_LABELS = [
    "Theater burning",
    "medic en route",
    "fire at café",
    "de la un via",
    "на складе",
]
EXPECTED_OUTCOMES = {
    "Elm St\nTheater burning at Zorvik": "kept",
    "en route Zorvik Yarvik": "kept",
    "fire at Café de la Zorvik": "kept",
    "fire at café 北京": "kept",
    "仓库起火, 请绕行 at Theater": "not_english",
    "Elm St\n10-75": "kept",
    "Theater Zorvik Zorvik": "not_english",
    "incendio en un almacén, evite la zona via @desk": "not_english",
    "Пожар на складе": "not_english",
    "RT @desk: Theater burning": "retweet",
}


@pytest.fixture(scope="module")
def many_labels(spark, tmp_path_factory):
    words = [
        "q" + "".join(word)
        for word in islice(product(ascii_lowercase, repeat=4), 120_000)
    ]
    tweets = [" ".join(words[start::100]) for start in range(100)] + RARE_LABELS
    labels = [{"tweet": tweet} for tweet in tweets]
    return write_tables(tmp_path_factory.mktemp("labels"), training_set=labels)


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_rare_word_in_large_vocabulary_counts_as_english(
    spark, many_labels, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    expected = [*EXPECTED_OUTCOMES.items(), (None, "no_text")] * 2
    rows = [{"n": n, "text": text} for n, (text, _) in enumerate(expected)]
    preprocessor = read_preprocessor(
        spark, True, table_path(many_labels, "training_set")
    )
    with preprocessor.judge(
        make_dataframe(spark, "n int, text string", rows), "text"
    ) as result_df:
        assert result_df.columns == ["n", "text", "clean_text", "outcome"]
        assert [
            (row.text, row.outcome) for row in sorted(result_df.collect())
        ] == expected


def test_reference_sql_keeps_expected_texts(many_labels):
    values = ", ".join(f"('{text}')" for text in EXPECTED_OUTCOMES)
    input_cte = f"WITH sent AS (SELECT text, text AS original FROM (VALUES {values}) AS v(text))"
    rows = run_sql(
        many_labels, input_cte + " SELECT original FROM {sent | preprocessed}"
    )
    assert {row["original"] for row in rows} == {
        t for t in EXPECTED_OUTCOMES if EXPECTED_OUTCOMES[t] == "kept"
    }


@pytest.fixture
def fire_only(spark):
    return Preprocessor(make_dataframe(spark, "word string", [{"word": "fire"}]))


def payload_of(text):
    return json.dumps({"id": None, "text": text}).encode()


def make_bus_batch(spark, payloads):
    records = [{"offset_no": 7, "payload": payload} for payload in payloads]
    return make_dataframe(spark, schemas.BUS_RECORDS, records)


def get_cache_sizes(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {info.id(): info.memSize() + info.diskSize() for info in rdd_infos}


def test_preprocessed_batch_is_cached_once(spark, at, fire_only):
    payloads = [payload_of(f"{i} {'fire ' * 1_000}") for i in range(200)]
    initial_sizes = get_cache_sizes(spark)
    with good_messages(
        make_bus_batch(spark, payloads), at("bad"), "a", preprocessor=fire_only
    ) as valid_df:
        assert valid_df.count() == len(payloads)
        cached_bytes = sum(
            size
            for rdd_id, size in get_cache_sizes(spark).items()
            if rdd_id not in initial_sizes
        )
    # Each text is stored twice: in the raw payload (needed for quarantine) and as cleaned text.
    assert round(cached_bytes / sum(map(len, payloads))) == 2


@pytest.mark.parametrize("copies", [0, 3])
@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_edge_cases_and_duplicates_are_each_processed_once(
    spark, at, fire_only, monkeypatch, limit, copies
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    raw_to_clean = {"fire #now": "fire", "fire": "fire", "": "", "#now": ""}
    reject_reasons = {
        None: "no_payload",
        b"{": "bad_json",
        payload_of(None): "no_text",
        payload_of("@desk"): "name_only",
        payload_of("RT @desk: incendio"): "retweet",
        payload_of("RT : incendio"): "not_english",
    }
    batch_df = make_bus_batch(
        spark, [*map(payload_of, raw_to_clean), *reject_reasons] * copies
    )
    with good_messages(batch_df, at("bad"), "a", preprocessor=fire_only) as valid_df:
        assert not any(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, valid_df.collect)
        )
        assert sorted(row.text for row in valid_df.collect()) == sorted(
            [*raw_to_clean.values()] * copies
        )

    quarantined_rows = (
        spark.read.parquet(at("bad")).select("payload", "reason").collect()
    )
    assert sorted(map(tuple, quarantined_rows), key=repr) == sorted(
        [*reject_reasons.items()] * copies, key=repr
    )


def test_already_rejected_texts_skip_vocabulary_lookup(spark, fire_only):
    def count_shuffled_rows(num_retweets):
        texts = [
            "fire",
            "incendio",
            *(f"RT @desk: incendio {n}" for n in range(num_retweets)),
        ]
        df = make_dataframe(
            spark, "text string", [{"text": text} for text in texts]
        ).coalesce(2)

        def run_preprocessor():
            with fire_only.judge(df, "text") as result_df:
                outcomes = sorted(row.outcome for row in result_df.collect())
            assert outcomes == ["kept", "not_english", *["retweet"] * num_retweets]

        return sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, run_preprocessor)
        )

    assert count_shuffled_rows(num_retweets=500) == count_shuffled_rows(num_retweets=5)


def test_counts_stop_words_once_and_non_latin_words_per_occurrence(spark):
    vocabulary_df = make_dataframe(
        spark, "word string", [{"word": word} for word in ("fire", "la", "de")]
    )
    expected = {
        "la la la": "kept",
        "la LA de": "not_english",
        "fire fire la de": "kept",
        "fire fire café naïve": "kept",
        "fire fire fire на на": "not_english",
        "на на\nfire": "kept",
        "": "kept",
        None: "no_text",
    }
    df = make_dataframe(spark, "text string", [{"text": text} for text in expected] * 2)
    with Preprocessor(vocabulary_df).judge(df, "text") as result_df:
        assert [(row.text, row.outcome) for row in result_df.collect()] == [
            *expected.items()
        ] * 2
