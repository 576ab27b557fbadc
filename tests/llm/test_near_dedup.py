"""Test near-duplicate detection against brute force, and SuperMinHash's theoretical properties."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from alertloom.llm import near_dedup, queries, superminhash
from alertloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from alertloom.llm.similarity import Similarity
from alertloom.llm.superminhash import build_shingle_sets, compute_signatures
from alertloom.scaling import joins
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
    generate_words,
)
from tests.support import read_table_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def find_near_duplicates_brute_force(rows, shingle_size):
    shingle_sets = [set(map(hash, shingles(text, shingle_size))) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups, strict=True):
        component_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingle_set), component_id, doc_id == component_id


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build a near-threshold cluster, a long transitive chain, templated pages and exact copies."""
    original, chain, template = (generate_words(n, seed=n) for n in (100, 400, 80))
    texts = [
        *(apply_random_edits(original, 2 + seed % 4, seed) for seed in range(120)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(
            " ".join(template + generate_words(5 + seed // 2, seed))
            for seed in range(60)
        ),
        *["The same  words\nagain"] * 30,
        "the SAME words again",
        "a b c d e",
        "a b c d e f",
        "ONE",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, start=100), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("size", "block_weight"), [(2, 3_000), (5, near_dedup.BLOCK_WEIGHT)]
)
def test_groups_match_brute_force(spark, monkeypatch, size, block_weight):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", block_weight)
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rows = make_near_duplicate_rows()
    result = find_near_duplicates(documents(spark, rows), Similarity(size)).collect()
    assert Counter(map(tuple, result)) == Counter(
        find_near_duplicates_brute_force(rows, size)
    )


@pytest.fixture
def seats(monkeypatch):
    """Capture the number of tile assignments from each ``_deal_into_tiles`` call in a list."""
    original, counts = near_dedup._deal_into_tiles, []

    def count_assignments(members, chained):
        assignments_df = original(members, chained)
        counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(near_dedup, "_deal_into_tiles", count_assignments)
    return counts


def test_shared_passage_creates_no_hot_bucket_tile_assignments(
    spark, monkeypatch, seats
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 1_000)
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", 0)
    passage = generate_words(100, seed=0)
    rows = [
        (n, " ".join(passage + [f"{n}-{k}" for k in range(15 + n % 30)]))
        for n in range(600)
    ]

    assert all(
        row.kept for row in find_near_duplicates(documents(spark, rows)).collect()
    )
    assert seats[0] < 2 * len(rows) and seats[1] == 0


def test_copies_similar_only_to_original_get_one_tile_assignment_each(spark, seats):
    words = generate_words(300, seed=0)
    rows = [
        (n, apply_random_edits(words, 0 if n == 77 else 5, seed=n)) for n in range(400)
    ]
    result = find_near_duplicates(documents(spark, rows)).collect()

    assert {row.component_id for row in result} == {0}
    assert seats == [len(rows), 0]


def test_chained_tiles_connect_large_cluster_without_central_document(
    spark, monkeypatch, seats
):
    def generate_filled_form(seed):
        rng = random.Random(seed)
        words = generate_words(300, seed=0)
        words[7::15] = rng.choices(["yes", "no"], k=20)
        return " ".join(words)

    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 30_000)
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", 1)
    rows = [(n, generate_filled_form(n)) for n in range(700)]
    result = find_near_duplicates(documents(spark, rows)).collect()
    _, num_chained, num_remaining = seats

    assert Counter(map(tuple, result)) == Counter(
        find_near_duplicates_brute_force(rows, 5)
    )
    assert (
        num_chained <= 2 * Similarity().bands * len(rows)
        and num_remaining < num_chained / 10
    )


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    result = queries.near_duplicates(spark, sample_dir).collect()
    assert sorted(map(tuple, result)) == sorted(
        find_near_duplicates_brute_force(rows, 2)
    )


def test_keeps_one_row_per_group_with_duplicate_input_rows(spark):
    words = generate_words(200, seed=0)
    original = apply_random_edits(words, 0, seed=0)
    near_copy = apply_random_edits(words, 1, seed=0)
    rows = [
        (2, original),
        (2, original),
        (None, original),
        (3, near_copy),
        (4, None),
        (5, ""),
    ]
    result = drop_near_duplicates(documents(spark, [*rows, (None, "alone")])).collect()

    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [(2, original), (4, None), (5, ""), (None, "alone")]
    )
    assert_extra_columns_unchanged(result)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        " ".join(f"{p}-{n}" for n in range(a, a + 30))
        for p in range(500)
        for a in (0, 10)
    ]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 1), slots=160)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)

    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


def test_early_stopping_does_not_change_signatures(monkeypatch):
    texts = pa.array(
        [" ".join(generate_words(count, seed=count)) for count in (1, 0, 7, 300)]
    )
    expected = compute_signatures(build_shingle_sets(texts, 2), slots=40)
    monkeypatch.setattr(superminhash, "PORTION", 1)
    assert (
        compute_signatures(build_shingle_sets(texts, 2), slots=40) == expected
    ).all()
