"""Generate a small dataset of edge-case rows.

All posts, accounts, places and corrupted payloads here are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import timedelta
from itertools import cycle

from tests.plain_model import bucket_of
from tests.support import parse_utc, write_tables

START_TIME = parse_utc("2024-03-09T22:00:00")

PLACES = [
    ("Elm St & Oak Ave", 40.70, -74.00, 0.5),
    ("ELM ST  & OAK AVE ", 41.70, -75.00, 0.5),
    ("elm st & oak ave", 42.70, -76.00, None),
    ("Évry Park", 40.7021, -74.0001, 0.0),
    ("Évry Park", 10.0, 10.0, None),
    ("Évry Park West", 40.7021, -74.0001, 0.9),
    ("Evry Parc", 40.71, -74.01, 0.2),
    ("Null Island", 0.0, 0.0, 1.0),
    ("Date Line Pier", 10.0, 180.0, 0.3),
    ("Pole Station", 89.999, 45.0, 0.3),
    ("Q", 40.5, -73.9, 0.1),
    (" ", 40.6, -73.8, 1.0),
]

PLACE_LINES = [
    *(
        "Elm St & Oak Ave",
        " elm\tst &\x0boak ave\r",
        "ÉVRY PARK",
        "Null Island",
        "Date Line Pier",
    ),
    *(
        "Elm St & Oak Ave",
        "Elm St & Oka Ave",
        "Evry Park",
        "Évry Prak Wst",
        "🔥vry Park",
    ),
    *("Nowhere", "xy", "xyz", "", " ", "near Évry Park West", "RT @desk: Évry Park"),
]

MESSAGES = [
    *(
        "Fire at  5th Ave  ",
        "FIRE fire smoke",
        "robbed at gunpoint",
        "crash on the bridge",
    ),
    *(
        "stabbing now, I'M told",
        " lead crash",
        "the of and",
        "",
        " ",
        "\t",
        "fire crash",
    ),
    *(
        "fire crash",
        "Café blaze 🔥‍️",
        "街头斗殴",
        "smoke " * 4_000,
        'a "quoted" \\ crash',
    ),
    *(
        "see https://t.example/a#b and www.x.example",
        "<b>fire</b> &amp; ETA < 3 > 2",
        "# @ lone",
    ),
    *(
        "mail a@b.example #tag",
        "http://\x0bfire",
        "at évry park west or elm st & oak ave today",
    ),
    # These terms hash to the same buckets as 'fire' and the empty term.
    "unit42614 fire é853",
]

POST_TEMPLATES = [
    "{p}\n{m}",
    "{p}\n{m}",
    "{p}\r\n{m}\nmore",
    "\n{p}\n{m}",
    "{p}\n\n{m}",
    "{m}\n",
    "{m}",
]
EDGE_CASE_TEXTS = [
    None,
    "\n",
    "@only",
    " @only\n",
    "RT @a: fire",
    "RT @ noon",
    "rt @a fire",
    "@a @b",
]

EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "2024-02-30T00:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10T01:00:60Z",
    ),
    *(
        "2024-03-10",
        "2024-03-10T01:00:00Z\n",
        " 2024-03-10T01:00:00",
        "0000-00-00 00:00:00",
    ),
    *(
        "2024-03-10T01:00:00.1234567Z",
        "2024-03-10t01:00:00z",
        "Sun Mar 10 01:00:00 +0000 2024",
    ),
    *(
        "2024-03-10 01:00:00",
        "2024-03-09T20:00:00.5-05:00",
        "2024-03-10T20:45:00.000001+19:45",
    ),
    *("1969-12-31T23:59:59.999999Z", "2024-03-10T00:30:00-00:30"),
]

BAD_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"12",
        b'"text"',
        b"plain text",
        b"{}",
        b"[]",
        b"\xff\xfe\x00",
    ),
    *(
        b'[{"id": "1", "text": "x"}]',
        b'{"id": "1", "text": "cut',
        b'{"id": "1", "text": "x"',
    ),
    *(
        b'{"id": "1", "text": "x"} tail',
        b'{"text": "x"}{"text": "y"}',
        b'{"text": "x"},{}',
    ),
    *(b"{'text': 'x'}", b'{"id": "1", "text": "\xe9"}', b'{"ID": "1", "Text": "x"}'),
    *(b'{"id": "1", "text": "raw\nline"}', b'{"id": "1", "more": {"text": "nested"}}'),
]

TERM_WEIGHTS = {
    "fire": (2.0, -1.0, -0.5, -0.5),
    "smoke": (1.5, -1.0, 0.0, 0.0),
    "robbed": (-1.0, 2.5, 0.0, 0.5),
    "crash": (-0.5, -0.5, 2.25, 0.0),
    "stabbing": (0.0, 0.0, -1.0, 2.0),
    "told": (0.0, 0.0, 0.0, 2.0),
    "": (0.0, 0.125, 0.0, 0.0),
}


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    return write_tables(
        folder,
        posts=_generate_posts(rng),
        search_responses=_generate_responses(rng),
        bus_records=_generate_bus_records(rng),
        training_set=[_generate_label(rng, i) for i in range(150)],
        label_files=_generate_label_files(rng),
        index_docs=_generate_documents(rng),
        gazetteer=[
            {
                "place_id": 50 - i,
                "place_name": name,
                "lat": lat,
                "lng": lng,
                "importance": weight,
            }
            for i, (name, lat, lng, weight) in enumerate(PLACES)
        ],
        districts=_make_districts(),
        saved_searches=_searches(),
        feed_records=_generate_bus_records(rng),
        **_make_models(),
    )


def _id(rng):
    """Return a random ID, skewed so that one hot key gets about a third of the rows."""
    return "7" if rng.random() < 1 / 3 else str(rng.randrange(100, 160))


def _generate_timestamp(rng):
    """Return a time on a five-minute grid, so ties and exact 30- or 60-minute gaps are common."""
    return START_TIME + timedelta(minutes=5 * rng.randrange(150))


def _generate_timestamp_string(rng):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return _generate_timestamp(rng).strftime("%Y-%m-%dT%H:%M:%S.000Z")


def _generate_text(rng):
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_TEXTS)
    return rng.choice(POST_TEMPLATES).format(
        p=rng.choice(PLACE_LINES), m=rng.choice(MESSAGES)
    )


def _generate_message(rng):
    message = {
        "text": _generate_text(rng),
        "id": _id(rng),
        "created_at": _generate_timestamp_string(rng),
    }
    variant = rng.randrange(12)
    if variant == 0:
        message["id"] = int(message["id"])
    elif variant == 1:
        del message[rng.choice(list(message))]
    elif variant == 2:
        message["extra"] = {"z": None, "text": "inner", "a": [{"y": 1, "b": 2.5}]}
    elif variant == 3:
        message["id"] = rng.choice([None, "", "007", 2**63 + 5])
    return message


def _generate_posts(rng):
    rows = [
        {
            "id": rng.choice([_id(rng), str(1_000 + i)]),
            "author": rng.choice(["desk", "desk", "desk", "desk", "Desk", "", None]),
            "lang": rng.choice(["en", "en", "en", "EN", "es", "und", None]),
            "created_at": _generate_timestamp_string(rng),
            "text": _generate_text(rng),
            "fetched_at": START_TIME
            + timedelta(seconds=rng.randrange(10**6), microseconds=i),
        }
        for i in range(500)
    ]
    return rows + rows[::5]


def _generate_responses(rng):
    pages = [
        [_generate_message(rng) for _ in range(rng.randrange(1, 12))] for _ in range(24)
    ]
    pages += [
        [{"id": first_id + n, "text": "fire"} for n in range(100)]
        for first_id in (0, 900, 2_000)
    ]
    responses = [(200, json.dumps({"meta": {}, "data": page})) for page in pages]
    valid_body = responses[0][1]
    responses += [(status, valid_body) for status in (None, 401, 429, 503)]
    responses += [
        (200, body) for body in (None, "", "<html>", "{}", "[]", valid_body[:-1])
    ]
    responses += [
        (200, f'{{"data": {data}}}') for data in ("null", "[]", "[{}]", "[]} {")
    ]
    return [
        {
            "response_id": i,
            "polled_at": START_TIME + timedelta(minutes=20 * (i // 3)),
            "search_query": rng.choice(["from:desk", "from:Desk"]),
            "http_status": status,
            "body": body,
        }
        for i, (status, body) in enumerate(responses)
    ]


def _generate_bus_records(rng):
    payloads = [
        json.dumps(_generate_message(rng), ensure_ascii=n % 2 == 0).encode()
        for n in range(450)
    ]
    payloads += [*BAD_PAYLOADS, b' \n{"text": "fire", "id": 7} ']
    rng.shuffle(payloads)
    return [
        {
            "record_key": rng.choice([None, None, b"key", b"\xff", b""]),
            "payload": payload,
            "topic": "congestion",
            "partition_no": rng.randrange(3),
            "offset_no": i**7,
            "sent_at": _generate_timestamp(rng)
            + timedelta(days=rng.choice([0, 0, 0, 2])),
            "timestamp_type": 0,
        }
        for i, payload in enumerate(payloads)
    ]


def _generate_label(rng, row_index):
    return {
        "columnid": str(row_index),
        "id": rng.choice([_id(rng), _id(rng), str(rng.randrange(300, 400)), None]),
        "created_at": _generate_timestamp_string(rng),
        "tweet": rng.choice(
            [*MESSAGES, None, "two\nlines", "two\r\nlines\r", "a,b", '"']
        ),
        "location": rng.choice([*PLACE_LINES, None]),
        "type_incident": rng.choice(["fires", " Crime ", "accident\t", "other", None]),
        "sentiment": rng.choice([0, 0, 1, 2, 3, 3, -1, 4, None]),
    }


def _generate_label_files(rng):
    header = "Columnid,id,created_at,Tweet,location,type_incident,sentiment"
    texts = [None, "", header, header + "\r\n"]
    for line_endings in (
        ["\n"],
        ["\r\n"],
        ["\n", "\r\n", "\n\n", "\r\n\r\n"],
        ["\r\n", "\n"],
    ):
        lines = [
            header,
            " ",
            ",",
            "#1,7,,hash",
            *(_generate_csv_line(rng, n) for n in range(30)),
        ]
        text = "".join(
            line + ending for line, ending in zip(lines, cycle(line_endings))
        )
        texts += [text, text.rstrip("\r\n").replace("fire", "blaze")]
    return [
        {
            "file_id": 5 - i,
            "file_name": "labels.csv",
            "delivered_at": START_TIME + timedelta(days=i % 2),
            "csv_text": text,
        }
        for i, text in enumerate(texts)
    ]


def _generate_csv_line(rng, row_index):
    label = _generate_label(rng, row_index)
    if rng.random() < 0.3:
        label["sentiment"] = rng.choice(
            ["+1", "002", " 1", "1.0", "fire", "2147483648", "٣"]
        )
    fields = [*label.values(), "extra"][: rng.choice([7, 7, 7, 8, 4, 2])]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def _generate_documents(rng):
    points = [(lat, lng) for _, lat, lng, _ in PLACES]
    points += [
        (0.0, 12.5),
        (10.001, -179.999),
        (90.0, -100.0),
        (-85.05, 180.0),
        (407.0, -74.0),
    ]
    rows = []
    for i in range(500):
        nearby_point = 40.7 + rng.uniform(0, 0.012), -74.0 + rng.uniform(-0.006, 0.006)
        lat, lng = rng.choice([rng.choice(points), points[0], nearby_point])
        edge_case_id = rng.choice(
            [None, "", "+5", "1e3", "12 ", str(2**63 - 1), str(2**63)]
        )
        rows.append(
            {
                "doc_no": 1_000 - 3 * i,
                "id": edge_case_id if rng.random() < 0.15 else _id(rng),
                "created_at": None if rng.random() < 0.05 else _generate_timestamp(rng),
                "lat": lat,
                "lng": lng,
                "tweet": rng.choice(MESSAGES),
                "geo": rng.choice(
                    [[lng, lat]] * 9 + [[], [lng, None], [lng, lat, 0.0]]
                ),
                "prediction": rng.choice(
                    ["fires", "fires", "crime", "accident", "Fires"]
                ),
            }
        )
    return rows


def _make_districts():
    concave_vertex = -74.001, 40.701
    concave_polygon = [
        (-74.01, 40.69),
        (-73.99, 40.69),
        (-73.99, 40.72),
        concave_vertex,
        (-74.01, 40.72),
    ]
    polygons = [
        concave_polygon,
        concave_polygon[::-1],
        [
            (-74.0103, 40.7003),
            (-73.99, 40.7131),
            (-73.99, 40.7003),
            (-74.0103, 40.7131),
        ],
        [(-500.0, -200.0), (500.0, -200.0), (0.0, 900.0)],
        [(5.0, 5.0), (5.0, 5.0), (5.0, 5.0)],
    ]
    return [
        {
            "district_id": district_id,
            "district_name": f"District {district_id}" if district_id else None,
            "outline": [{"lng": lng, "lat": lat} for lng, lat in polygon],
        }
        for district_id, polygon in enumerate(polygons)
    ]


def _searches():
    conditions = [
        *({}, {"phrase": "?!"}, {"phrase": "zeppelin"}, {"phrase": "Smoke, FIRE fire"}),
        *(
            {"phrase": "café"},
            {"phrase": "cafe"},
            {"phrase": "the 5th"},
            {"class_name": "Fires"},
        ),
        *(
            {"class_name": ""},
            {"phrase": "crash", "class_name": "crime", "min_lat": 40.7},
        ),
        *(
            {"min_lat": 0.0, "max_lat": 0.0},
            {"max_lng": -74.0},
            {"min_lat": 50.0, "max_lat": 40.0},
        ),
        {"min_lat": 40.7, "max_lat": 40.705, "min_lng": -74.003, "max_lng": -74.0},
        {"min_lat": -1e3, "max_lat": 1e3, "min_lng": -1e3, "max_lng": 1e3},
        {
            "from_time": START_TIME + timedelta(hours=1),
            "to_time": START_TIME + timedelta(hours=3),
        },
        {"from_time": START_TIME + timedelta(hours=3), "to_time": START_TIME},
        {"from_time": parse_utc("1900-01-01"), "to_time": parse_utc("2200-01-01")},
        {"to_time": START_TIME + timedelta(hours=2)},
    ]
    return [{"search_id": i, **condition} for i, condition in enumerate(conditions)]


def _make_models():
    """Build model tables with IDs out of save order, a timestamp tie and a model with no weights."""
    hours_and_idf_by_model = {2: (8, 0.5), 3: (2, 0.25), 5: (2, 0.0), 9: (5, 1.0)}
    return {
        "saved_models": [
            {"model_id": model_id, "saved_at": START_TIME + timedelta(hours=hours)}
            | {
                f"intercept_{n}": value
                for n, value in enumerate((0.0, 0.25, 0.25, -0.5))
            }
            for model_id, (hours, _) in hours_and_idf_by_model.items()
        ],
        "model_weights": [
            {"model_id": model_id, "bucket_no": bucket_of(term), "idf": idf}
            | {f"weight_{n}": weight for n, weight in enumerate(weights)}
            for model_id, (_, idf) in hours_and_idf_by_model.items()
            for term, weights in TERM_WEIGHTS.items()
            if idf
        ],
    }
