"""Test the decontamination set join against a brute-force sliding-window search."""

import random
import re
from collections import Counter, defaultdict

import pytest

from alertloom.llm import rows as shared_rows
from alertloom.llm.decontamination import drop_contaminated, mark_contamination
from alertloom.scaling import joins
from tests.llm.corpus import (
    TABLES,
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
    generate_prose,
)
from tests.support import make_dataframe

QUESTION = "Which of these twelve words is the longest one in this question?"


def generate_two_word_vocab_text(count, seed):
    return " ".join(random.Random(seed).choices(["la", "di"], k=count))


BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"Answer briefly: {QUESTION}"),
    (2, "Ünïcödé"),
    (3, "leading AND"),
    (4, "a short item of six words"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
    (7, generate_prose(60_000, seed=3)[-300:]),
    (8, generate_two_word_vocab_text(30, seed=0)),
    (9, "la " * 12),
]
ROWS = [
    *make_edge_case_rows(),
    (101, QUESTION.upper().replace(" ", "_-\n")),
    (102, "of these twelve words is the longest one in"),
    (103, f"so {QUESTION} and {QUESTION[:-10]}"),
    (104, "short item of six words, a short item of six"),
    (105, "A short item of six words"),
    (106, "ünïcödé, a nameless item"),
    (107, "la " * 500),
    *(
        (doc_id, generate_two_word_vocab_text(40, seed=doc_id))
        for doc_id in range(200, 260)
    ),
]


def find_contamination_brute_force(rows, benchmark_items):
    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)

    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    hit_positions.update(range(start, end))
                    matched_ids |= item_ids_by_ngram[words[start:end]] - {None}
        yield doc_id, text, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids)
        ), bool(hit_positions)


@pytest.fixture
def benchmark(spark):
    return make_dataframe(
        spark,
        TABLES["benchmark"],
        [{"item_id": i, "text": t} for i, t in BENCHMARK_ITEMS],
    )


@pytest.mark.parametrize("benchmark_is_huge", [False, True])
def test_marks_every_benchmark_ngram_occurrence(
    spark, monkeypatch, benchmark, benchmark_is_huge
):
    if benchmark_is_huge:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
        monkeypatch.setattr(shared_rows, "BLOOM_CELLS", 1)
    result = mark_contamination(documents(spark, ROWS), benchmark).collect()

    assert Counter(
        (
            r.doc_id,
            r.text,
            r.n_words,
            tuple(r.hit_words),
            tuple(r.item_ids),
            r.contaminated,
        )
        for r in result
    ) == Counter(find_contamination_brute_force(ROWS, BENCHMARK_ITEMS))
    assert_extra_columns_unchanged(result)


def test_keeps_exactly_the_uncontaminated_rows(spark, benchmark):
    result = drop_contaminated(documents(spark, ROWS), benchmark).collect()
    expected = [
        (doc_id, text)
        for doc_id, text, *_, contaminated in find_contamination_brute_force(
            ROWS, BENCHMARK_ITEMS
        )
        if not contaminated
    ]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    assert_extra_columns_unchanged(result)
