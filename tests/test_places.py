"""Tests for geocoding and clustering, with inputs designed to stress their grids and indexes."""

import math
import random
from datetime import timedelta

import pytest

from alertloom.operators import incidents
from alertloom.plans import dashboard, index, places
from alertloom.scaling import components, joins
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    run_reference_query,
    read_table_rows,
    parse_utc,
    write_tables,
)

NOON = parse_utc("2024-03-01T12:00:00")
METERS_PER_DEGREE = 111_195


def make_posts(place_lines):
    return [
        {"id": str(post_id), "text": f"{line}\nFire", "fetched_at": NOON}
        for post_id, line in enumerate(place_lines)
    ]


def make_documents(points):
    return [
        {
            "doc_no": doc_no,
            "lat": lat,
            "lng": lng,
            "created_at": created_at,
            "prediction": "fires",
        }
        for doc_no, (lat, lng, created_at) in enumerate(points)
    ]


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def add_typos(rng, name, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        insertions, deletions = rng.choice([(1, 0), (0, 1), (1, 1)])
        name = name[:pos] + rng.choice(alphabet) * insertions + name[pos + deletions :]
    return name


def test_fuzzy_geocoding_matches_all_names_within_two_edits(spark, tmp_path):
    # The names and their misspellings are synthetic.
    rng, alphabet = random.Random(3), "abcé🔥"
    names = ["".join(rng.choices(alphabet, k=rng.randrange(1, 18))) for _ in range(60)]
    lines = {
        add_typos(rng, name, edits, alphabet)
        for name in names * 6
        for edits in (1, 2, 3)
    }
    entries = [
        {"place_id": place_id, "place_name": name, "lat": 1.0, "lng": 2.0}
        for place_id, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, posts=make_posts(lines), gazetteer=entries)

    expected = {}
    for line in lines - {"", *names}:
        closest = min(
            (edit_distance(line, name), place_id) for place_id, name in enumerate(names)
        )
        expected[line] = closest if closest[0] <= 2 else (None, None)
    rows = places.geocode_misspelt_places(spark, data_dir).collect()
    assert {row.place: (row.edits, row.place_id) for row in rows} == expected


def test_free_form_places_resolve_to_source_gazetteer_entry(
    spark, sample_dir, tmp_path
):
    rng = random.Random(4)
    gazetteer = read_table_rows(sample_dir, "gazetteer")

    def parse_streets(name):
        return frozenset(" ".join(name.lower().split()).split(" & "))

    # The name variants and the accounts they mention are synthetic.
    variant_fns = [
        lambda name: name.upper(),
        lambda name: f"{rng.randrange(1, 999)} {name}",
        lambda name: " & ".join(reversed(name.split(" & "))),
        lambda name: f"{name}, Sometown",
        lambda name: "near " + name.replace("&", "and"),
        lambda name: name.replace(" St ", " Street ").replace(" & ", "/"),
        lambda name: f"RT @some_desk: {name.replace(' ', chr(0xA0), 1)}",
        lambda name: f"Avoid {name} until further notice",
        lambda name: f"@some_desk {add_typos(rng, name, 1, 'xq')}, Sometown",
    ]
    names = [entry["place_name"] for entry in gazetteer if entry["place_name"].strip()]
    expected = {fn(name): name for fn in variant_fns for name in rng.sample(names, 60)}
    unresolvable = [
        "",
        "*UPDATE*",
        "Citywide",
        "near Unheard Lane",
        "St & Ave",
        "12",
        "🔥",
    ]
    data_dir = write_tables(
        tmp_path, posts=make_posts([*expected, *unresolvable] * 2), gazetteer=gazetteer
    )

    rows = collect_rows(places.geocode_free_form(spark, data_dir))
    located = [row for row in rows if row["located"]]
    assert len(rows) == 2 * (len(expected) + len(unresolvable))
    assert not [row for row in located if row["place"] in unresolvable]
    num_correct = sum(
        parse_streets(row["place_name"]) == parse_streets(expected[row["place"]])
        for row in located
    )
    assert num_correct >= 0.97 * 2 * len(expected)
    assert num_correct >= 0.99 * len(located)


def test_street_address_resolves_to_middle_intersection(spark, tmp_path):
    # The streets, addresses and misspelling are synthetic.
    lat_by_cross_street = {
        "Ash": 40.60,
        "Birch": 40.61,
        "Cedar": 40.62,
        "Fir": 40.63,
        "Oak": 85.0,
    }
    entries = [
        {"place_name": f"{cross_street} Ave & Marigold St", "lat": lat}
        for cross_street, lat in lat_by_cross_street.items()
    ] + [{"place_name": "Marigold Sq", "lat": 41.0}]
    gazetteer = [
        {**entry, "place_id": n, "lng": -74.0} for n, entry in enumerate(entries)
    ]
    expected = {
        "12 Marigold St": ("street", "Cedar Ave & Marigold St"),
        "300 block of Marigold Street, Sometown": ("street", "Cedar Ave & Marigold St"),
        "7 Oak Avenue": ("street", "Oak Ave & Marigold St"),
        "7 Marigold Square": ("reworded", "Marigold Sq"),
        "Marigold St. & Brich Ave": ("misspelt", "Birch Ave & Marigold St"),
        "Marigold St & Unheard Rd": ("unresolved", None),
        "12 Unheard Rd": ("unresolved", None),
    }
    data_dir = write_tables(tmp_path, posts=make_posts(expected), gazetteer=gazetteer)
    rows = places.geocode_free_form(spark, data_dir).collect()
    assert {row.place: (row.method, row.place_name) for row in rows} == expected


def test_fuzzy_match_on_longer_name_takes_priority_over_substring_match(
    spark, odd_dir, tmp_path
):
    # The place lines are synthetic.
    expected = {"Évry Park Wst": "Évry Park West", "avoid Évry Park today": "Évry Park"}
    gazetteer = read_table_rows(odd_dir, "gazetteer")
    data_dir = write_tables(tmp_path, posts=make_posts(expected), gazetteer=gazetteer)
    rows = places.geocode_free_form(spark, data_dir).collect()
    assert {row.place: row.place_name for row in rows} == expected


def test_free_form_indexing_only_adds_locations(spark, monkeypatch, odd_dir):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    exact_by_offset = {
        row["offset_no"]: row
        for row in collect_rows(index.index_alert_stream(spark, odd_dir))
    }
    free_form_rows = collect_rows(index.index_free_form_stream(spark, odd_dir))

    assert sorted(row["offset_no"] for row in free_form_rows) == sorted(exact_by_offset)
    newly_located = set()
    for row in free_form_rows:
        exact_row = exact_by_offset[row["offset_no"]]
        if changed_columns := {
            column for column in exact_row if exact_row[column] != row[column]
        }:
            assert changed_columns == {"lat", "lng", "geo"} and exact_row["geo"] == [
                0,
                0,
            ]
            newly_located.add(row["place"].strip())
    assert {
        "Elm St & Oka Ave",
        "near Évry Park West",
        "RT @desk: Évry Park",
    } <= newly_located
    assert "Nowhere" not in newly_located


def generate_nearby_point(rng, lat, lng, meters):
    """Return a random point up to `meters` away on each axis, handling poles and the date line."""
    north, east = (rng.uniform(-meters, meters) / METERS_PER_DEGREE for _ in range(2))
    if abs(lat) == 90:
        return math.copysign(90 - math.hypot(north, east), lat), rng.uniform(-180, 180)
    return lat + north, (lng + east / math.cos(math.radians(lat)) + 180) % 360 - 180


CENTRES = [(40.7, -74.0), (90, 0), (-90, 0), (-33.0, 180.0), (0.0, 0.0)]


def test_nearest_place_matches_reference_including_poles_and_date_line(spark, tmp_path):
    rng = random.Random(5)
    place_coords = [
        generate_nearby_point(rng, *centre, 2_000) for centre in CENTRES * 20
    ]
    entries = [
        {"place_id": -i, "place_name": str(i), "lat": lat, "lng": lng}
        for i, (lat, lng) in enumerate(place_coords + place_coords[:10])
    ]
    points = [
        (*generate_nearby_point(rng, *centre, 2_000), NOON) for centre in CENTRES * 200
    ]
    data_dir = write_tables(
        tmp_path, index_docs=make_documents(points), gazetteer=entries
    )
    assert_same_rows(
        places.nearest_place(spark, data_dir),
        run_reference_query(data_dir, "nearest_place"),
    )


@pytest.mark.parametrize("max_spot_pairs", [2, incidents.MAX_SPOT_PAIRS])
def test_incident_clusters_match_all_pairs_reference(
    spark, monkeypatch, tmp_path, max_spot_pairs
):
    rng, points = random.Random(6), []
    for centre in CENTRES * 30:
        cluster_centre = generate_nearby_point(rng, *centre, 700)
        start_minute = rng.randrange(150)
        for _ in range(rng.choice([1, 3, 25])):
            created_at = NOON + timedelta(minutes=start_minute + rng.randrange(12))
            lat, lng = generate_nearby_point(rng, *cluster_centre, 25)
            points.append((max(-90, min(90, lat)), lng, created_at))
    points += [(10.0, 10.0, NOON + timedelta(minutes=30 * step)) for step in range(120)]
    rng.shuffle(points)
    data_dir = write_tables(tmp_path, index_docs=make_documents(points))

    monkeypatch.setattr(incidents, "MAX_SPOT_PAIRS", max_spot_pairs)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    clusters_df = dashboard.incident_clusters(spark, data_dir)
    assert_same_rows(clusters_df, run_reference_query(data_dir, "incident_clusters"))


@pytest.mark.parametrize(("meters", "incident_count"), [(299.5, 1), (300.5, 2)])
def test_clusters_merge_when_one_pair_is_within_radius(
    spark, tmp_path, meters, incident_count
):
    rng, points = random.Random(12), []
    for edge, direction in ((0, -1), (meters, 1)):
        for distance in (0, *(rng.uniform(1, 20) for _ in range(400))):
            created_at = NOON + timedelta(seconds=rng.randrange(1_000))
            points.append(
                (
                    40.7 + (edge + direction * distance) / METERS_PER_DEGREE,
                    -74.0,
                    created_at,
                )
            )
    data_dir = write_tables(tmp_path, index_docs=make_documents(points))
    rows = dashboard.incident_clusters(spark, data_dir).collect()
    assert [row.incident_docs for row in rows] == [len(points) // incident_count] * len(
        points
    )


def test_hotspot_regions_merge_irregular_chains_of_adjacent_cells(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(7)
    cells = [
        (y, x) for y in range(-15, 15) for x in range(-15, 15) if rng.random() < 0.4
    ]
    cells += [(100, 89_999), (100, -90_000), (101, -90_000)]
    points = [((y + 0.5) / 500, (x + 0.5) / 500, None) for y, x in cells * 3]
    data_dir = write_tables(tmp_path, index_docs=make_documents(points))

    monkeypatch.setattr(components, "LINKS_PER_SHARE", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        regions_df = dashboard.hotspot_regions(spark, data_dir)
    assert_same_rows(regions_df, run_reference_query(data_dir, "hotspot_regions"))
