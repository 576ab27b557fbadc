"""Tests for column expressions. All input text, including malformed text, is synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, lit, struct

from alertloom.functions.addresses import address_words
from alertloom.functions.classes import class_name
from alertloom.functions.cleaning import NOISE_RULES
from alertloom.functions.geo import geo_point
from alertloom.functions.json_text import escape_lossy_values, to_sorted_json
from alertloom.functions.text import (
    line_count,
    extract_message_line,
    normalized,
    extract_place_line,
)
from alertloom.functions.times import parse_time, week_start
from alertloom.ml.features import with_bucket, with_terms
from alertloom.operators.cleaning import with_clean_text
from tests.plain_model import bucket_of, stop_words, extract_terms
from tests.support import make_dataframe, collect_rows, parse_utc


def evaluate_cases(spark, column_fn, cases, data_type="string"):
    input_df = make_dataframe(
        spark, f"value {data_type}", ({"value": value} for value in cases)
    )
    result_df = input_df.withColumn("result", column_fn(col("value")))
    return {row["value"]: row["result"] for row in collect_rows(result_df)}


def test_splits_post_into_place_and_message(spark):
    expected = {
        "Fire": (1, "", "Fire"),
        "Loc\nBody": (2, "Loc", "Body"),
        "Loc\nBody\nmore": (3, "Loc", "Body"),
        "\nLoc\nBody": (2, "", "Loc"),
        "Loc\n\nBody": (2, "Loc", ""),
        "Loc\n": (1, "", "Loc\n"),
        " \nB": (2, " ", "B"),
        "A\r\nB": (2, "A\r", "B"),
        "": (0, "", ""),
        None: (0, "", ""),
    }
    actual = evaluate_cases(
        spark,
        lambda t: struct(line_count(t), extract_place_line(t), extract_message_line(t)),
        expected,
    )
    assert {text: tuple(parts.values()) for text, parts in actual.items()} == expected


def test_normalized_preserves_accents_and_non_breaking_spaces(spark):
    expected = {" ÉVRY \t Park\r": "évry park", "a b": "a b", "\x0b\x0c": ""}
    assert evaluate_cases(spark, normalized, expected) == expected


def test_noise_rules_are_applied_in_order(spark):
    expected = {
        "see https://t.example/a#b  now": "see now",
        "<b>Fire</b> &amp; smoke 🔥": "Fire smoke",
        "@<i>desk</i> said #<i>x</i>": "said",
        "ETA < 3 min\t \nHTTP://kept": "ETA < 3 min\t \nHTTP://kept",
        "#atención": "ón",
    }
    df = make_dataframe(spark, "text string", ({"text": text} for text in expected))
    assert dict(with_clean_text(df).collect()) == expected


def test_markup_removal_matches_reference_regex_with_unclosed_tags(spark):
    rng = random.Random(11)
    texts = {
        "".join(rng.choices("<>&;aé🔥", k=rng.randrange(14))) for _ in range(3_000)
    }
    [markup] = (rule for rule in NOISE_RULES if rule.name == "markup")
    actual = evaluate_cases(
        spark, lambda t: struct(markup.removed_from(t), markup.count_in(t)), texts
    )
    for text, result in actual.items():
        assert tuple(result.values()) == re.subn("<[^>]+>|&[A-Za-z]+;", "", text)


def test_cleans_a_million_unclosed_tags_in_one_pass(spark):
    unclosed_tags = "<" * 1_000_000
    df = make_dataframe(spark, "text string", [{"text": f"<b>{unclosed_tags}&amp;"}])
    assert with_clean_text(df).first().clean_text == unclosed_tags


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    noon = parse_utc("2024-03-01T12:00:00")
    expected = {
        "2024-03-01T12:00:00.000Z": noon,
        "2024-03-01 12:00:00": noon,
        "2024-03-01T06:30:00-05:30": noon,
        "2024-03-02T11:00:00+23:00": noon,
        "2024-02-29T00:00:00.000001Z": parse_utc("2024-02-29T00:00:00.000001"),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-03-01T25:00:00",
        "2024-03-01",
        "",
        "now",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate_cases(spark, parse_time, expected) == expected


def test_weeks_start_on_monday_in_utc(spark):
    expected = {
        "2024-03-10T23:59:59Z": "2024-03-04",
        "2024-03-11T00:00:00Z": "2024-03-11",
    }
    assert (
        evaluate_cases(
            spark, lambda t: week_start(parse_time(t)).cast("string"), expected
        )
        == expected
    )


def test_class_name_defaults_to_crime_for_unknown_ids(spark):
    expected = {0: "fires", 1: "robbery", 2: "accident"} | dict.fromkeys(
        [3, 7, -1, None], "crime"
    )
    assert evaluate_cases(spark, class_name, expected, "int") == expected


def test_geo_point_is_longitude_first_and_single_precision(spark):
    point = spark.range(1).select(geo_point(lit(40.7128), lit(-73.98765432))).first()[0]
    assert point == [-73.98765563964844, 40.712799072265625]


@pytest.mark.parametrize("number", [5, 2**63 + 1, 10**45 + 1])
def test_to_sorted_json_preserves_id_precision(spark, number):
    message = {"z": {"b": None, "a": [{"d": "é\n", "c": True}]}, "id": number}
    json_col = to_sorted_json(escape_lossy_values(lit(json.dumps(message))))
    expected = json.dumps(
        message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert spark.range(1).select(json_col).first()[0] == expected


def test_address_words_normalizes_spelling(spark):
    expected = {
        "Near Elm Street and Oak Avenue": "elm st & oak ave",
        "corner of Elm St./Oak Av.": "elm st & oak ave",
        "RT @desk: 39 Évry Pier 🔥": "evry pier",
        "42 St &amp; 5th Ave": "42 st & 5th ave",
    }
    assert evaluate_cases(spark, address_words, expected) == expected


def test_tokenization_preserves_inner_and_leading_empty_tokens(spark):
    expected = {
        "Fire at  5th\nAve  ": ["fire", "at", "", "5th", "ave"],
        " The I'M now,": ["", "the", "i'm", "now,"],
        "": [""],
        "\n": [],
    }
    df = make_dataframe(spark, "tweet string", ({"tweet": text} for text in expected))
    rows = with_terms(df).collect()
    assert {row.tweet: row.tokens for row in rows} == expected
    assert all(row.terms == extract_terms(row.tweet) for row in rows)
    assert len(stop_words()) == 181


def test_term_hash_buckets_match_saved_models(spark):
    expected = {"fire": 26263, "fires": 16562, "5th": 45661, "": 52572, "é": 33439}
    df = make_dataframe(spark, "term string", ({"term": term} for term in expected))
    assert dict(with_bucket(df).collect()) == expected
    assert {term: bucket_of(term) for term in expected} == expected
