"""Test that sequence packing preserves all tokens in order and chooses optimal cut points."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from alertloom.llm import ordering, queries
from alertloom.llm.ordering import map_ordered_runs
from alertloom.llm.packing import (
    PackingConfig,
    choose_cuts,
    pack_sequences,
    explode_pieces,
)
from alertloom.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    sort_by_id,
    get_reference_token_ids,
    generate_prose,
)

LAYOUT = PackingConfig(length=128, end_id=1, pad_id=9)


def pack_rows(spark, rows, num_partitions=3):
    docs = documents(spark, rows, num_partitions)
    return pack_sequences(
        docs, get_tokenizer_path(WORD_TOKENIZER), LAYOUT, run_text_bytes=5_000
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_pieces_contain_all_token_ids_in_order_without_gaps(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_prose(n % 70, seed=n)) for n in range(100, 200)),
    ]
    pieces = (
        explode_pieces(pack_rows(spark, rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )

    rebuilt_docs, sequence_lengths = [], Counter()
    for piece in pieces:
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, piece.offset) == (
            len(rebuilt_docs[-1][2]),
            sequence_lengths[piece.sequence_id],
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(piece))
        sequence_lengths[piece.sequence_id] += piece.length

    rows = sort_by_id(rows)
    expected = zip(
        rows,
        get_reference_token_ids(WORD_TOKENIZER, [text for _, text in rows]),
        strict=True,
    )
    assert rebuilt_docs == [
        (doc_id, len(ids) + 1, [*ids, 1]) for (doc_id, _), ids in expected
    ]
    assert max(sequence_lengths.values()) == LAYOUT.length


def test_sequences_end_at_sentence_boundaries_and_are_independent_of_partitioning(
    spark,
):
    rows = [(n, generate_prose(n, seed=n)) for n in range(150)]
    baseline, repartitioned = (
        sorted(pack_rows(spark, rows, num_partitions).collect())
        for num_partitions in (1, 5)
    )
    [[full_stop_id]] = get_reference_token_ids(WORD_TOKENIZER, ["."])

    assert baseline == repartitioned
    assert {unpack_token_ids(row)[row.n_tokens - 1] for row in baseline} == {
        full_stop_id,
        LAYOUT.end_id,
    }


@pytest.mark.parametrize(("words", "padding"), [(0, 0), (2, 125), (63, 0), (64, 63)])
def test_pads_sequences_unless_length_is_power_of_two(spark, words, padding):
    [sequence] = pack_rows(spark, [(1, "the " * words)]).collect()
    assert (
        unpack_token_ids(sequence)[words:]
        == [LAYOUT.end_id] + [LAYOUT.pad_id] * padding
    )


def test_sample_data_has_low_padding_overhead(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.985 * capacity


@pytest.mark.parametrize("seed", range(25))
def test_choose_cuts_minimizes_cost(seed):
    rng = np.random.default_rng(seed)
    positions = np.append(0, rng.integers(1, 9, size=10).cumsum())
    penalties = rng.choice([0, 3, 25], size=11)
    penalty_at = dict(zip(positions, penalties, strict=True))

    def compute_cost(cuts):
        padding = 20 - np.diff(cuts)
        return (
            padding.sum() + sum(map(penalty_at.get, cuts[1:]))
            if padding.min() >= 0
            else np.inf
        )

    candidates = (
        inner for size in range(10) for inner in combinations(positions[1:-1], size)
    )
    chosen_cuts = choose_cuts(positions, penalties, length=20)
    assert (chosen_cuts[0], chosen_cuts[-1]) == (0, positions[-1])
    assert compute_cost(chosen_cuts) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


@pytest.mark.parametrize("max_ranges", [2, ordering.MAX_RANGES])
def test_run_size_is_bounded_with_skewed_doc_ids(spark, monkeypatch, max_ranges):
    def describe_run(run_number, doc_ids, texts):
        return pa.record_batch(
            {"number": [run_number], "doc_ids": [doc_ids.to_pylist()]}
        )

    monkeypatch.setattr(ordering, "MAX_RANGES", max_ranges)
    rows = [(7 if n % 3 == 0 else n**5, f"{n:84}") for n in range(900)]
    runs = map_ordered_runs(
        documents(spark, rows),
        describe_run,
        "number bigint, doc_ids array<bigint>",
        3_000,
    )
    runs = [doc_ids for _, doc_ids in sorted(runs.collect())]

    assert [doc_id for run in runs for doc_id in run] == sorted(
        doc_id for doc_id, _ in rows
    )
    assert max(map(len, runs)) <= 60
