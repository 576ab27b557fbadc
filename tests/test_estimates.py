"""Tests that approximate aggregates stay within their error bounds, even beyond sketch capacity."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from alertloom.plans import dashboard, ingest
from tests.plain_model import extract_terms
from tests.support import (
    collect_rows,
    run_sql,
    read_table_rows,
    parse_utc,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    start = parse_utc("2024-03-01")
    documents = [
        {
            "doc_no": doc_no,
            "id": str(rng.randrange(10**5)),
            "created_at": start + timedelta(days=rng.choice([0, 1, 6, 7])),
            "lat": rng.randrange(300) / 100,
            "lng": rng.randrange(300) / 100,
            "tweet": f"w{int(rng.paretovariate(0.5))} rare{doc_no}",
            "prediction": "fires",
        }
        for doc_no in range(60_000)
    ]
    records = [
        {
            "payload": json.dumps(
                {"id": n, "created_at": start.isoformat(), "text": ""}
            ).encode(),
            "partition_no": 0,
            "offset_no": n,
            "sent_at": start + timedelta(seconds=rng.expovariate(0.01)),
        }
        for n in range(60_000)
    ]
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(folder, index_docs=documents, bus_records=records)


@pytest.fixture(params=["odd_dir", "sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_alerts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "index_docs"):
        if row["created_at"]:
            groups[row["created_at"].date(), row["prediction"]].append(row)

    estimates = dashboard.approx_distinct_alerts(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for day, prediction, doc_count, approx_alerts, approx_locations in estimates:
        window_days = (day - timedelta(days_ago) for days_ago in range(7))
        window_rows = [
            row for date in window_days for row in groups.get((date, prediction), [])
        ]
        points = {(row["lat"], row["lng"]) for row in window_rows} - {(0, 0)}
        exact_locations = sum(abs(lat) <= 90 and abs(lng) <= 180 for lat, lng in points)
        exact_alerts = len({row["id"] for row in groups[day, prediction]} - {None})
        assert doc_count == len(groups[day, prediction])
        assert approx_alerts == pytest.approx(exact_alerts, rel=0.05, abs=2)
        assert approx_locations == pytest.approx(exact_locations, rel=0.05, abs=2)


def test_approx_frequent_words_are_complete_and_within_error_bounds(spark, data_dir):
    counts = defaultdict(Counter)
    for row in read_table_rows(data_dir, "index_docs"):
        counts[row["prediction"]].update(filter(None, extract_terms(row["tweet"])))
    totals = {label: words.total() for label, words in counts.items()}

    estimates = dashboard.approx_frequent_words(spark, data_dir).collect()
    reported = {row[:2] for row in estimates}
    assert len(reported) == len(estimates)
    for label, word, occurrences, total in estimates:
        assert total == totals[label]
        assert counts[label][word] >= 0.008 * total
        assert abs(occurrences - counts[label][word]) <= 0.002 * total
    for label, words in counts.items():
        assert {
            (label, word) for word, n in words.items() if n >= 0.01 * totals[label]
        } <= reported


def test_approx_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    daily_rows = run_sql(
        data_dir,
        """SELECT sent_at::DATE AS day, list((epoch_us(sent_at) - epoch_us(posted)) / 1e6) AS delays
        FROM (
            SELECT * FROM {bus_records | messages | timed}
            WHERE id IS NOT NULL AND posted IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY id ORDER BY sent_at, partition_no, offset_no
            ) = 1
        )
        GROUP BY ALL""",
    )
    delays_by_day = {row["day"]: sorted(row["delays"]) for row in daily_rows}

    estimates = collect_rows(ingest.approx_delay_quantiles(spark, data_dir))
    assert sorted(row["sent_day"] for row in estimates) == sorted(delays_by_day)
    for row in estimates:
        delays = delays_by_day[row["sent_day"]]
        assert row["post_count"] == len(delays)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [
                rank for rank, delay in enumerate(delays, 1) if delay == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(delays)) for rank in ranks)
                <= 0.005 * len(delays) + 1
            )
