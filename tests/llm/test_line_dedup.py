"""Test line deduplication against a brute-force reference implementation."""

from collections import Counter, defaultdict

import pytest

from alertloom.llm.line_dedup import remove_repeated_lines
from alertloom.scaling import joins
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
)

ROWS = [
    *make_edge_case_rows(),
    (101, "Home | About us\nfirst page\n\nHome | About us\nnine char"),
    (102, " \thome | ABOUT us\x0b\r\nsecond page\nnine char\n"),
    (103, "HOME | about US"),
    (104, "Éclair à la crème\n\u00a0Home | About us\n😀😀😀😀😀😀😀😀😀"),
    (105, "éclair à la crème\nÉCLAIR à LA CRèME\n😀😀😀😀😀😀😀😀😀"),
    (106, "only in one place\nonly in one place"),
    *(
        (doc_id, "\n".join(f"line {n:08}" for n in range(30_000)))
        for doc_id in (107, 108)
    ),
    *(
        (doc_id, f"page {doc_id} of many\nAll rights reserved")
        for doc_id in range(200, 300)
    ),
]


def deduplicate_lines_brute_force(rows, min_documents):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 10
            or len(doc_ids) < min_documents
            or doc_id == min(doc_ids)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_documents", [2, 3])
def test_keeps_duplicate_lines_only_in_first_document(
    spark, monkeypatch, min_documents
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    result = remove_repeated_lines(documents(spark, ROWS), min_documents).collect()

    actual = Counter((row.doc_id, row.text, *row.line_counts) for row in result)
    assert actual == Counter(deduplicate_lines_brute_force(ROWS, min_documents))
    assert (102, "second page\nnine char\n", 4, 1) in actual
    assert_extra_columns_unchanged(result)
