"""Test pattern-based and tagger-based PII detection. All names, numbers and keys are fictitious."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from alertloom.llm import queries
from alertloom.llm.pii import fit_tagger, mask_pii, with_pii_spans
from alertloom.llm.pii_examples import OUTSIDE, generate_labelled_examples
from alertloom.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
)
from tests.support import make_dataframe, read_table_rows


def find_pii_with_regex(text):
    def passes_luhn(digits):
        doubled = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
        )
        return sum(map(int, doubled)) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_labelled_examples(spark))


def extract_tagged_spans(tagger, text):
    [spans] = tagger.find(pa.array([text])).to_pylist()
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


def test_pattern_spans_match_reference_regex_search():
    fragments = [*"@.-+ ()aé😀\n٣", *"4242 42424242 0 255. 256. 1. 007. b.c +1".split()]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(20_000)]
    expected = [
        (n, span) for n, text in enumerate(texts) for span in find_pii_with_regex(text)
    ]

    assert {span[0] for _, span in expected} == {"email", "ip", "card", "phone"}
    assert sorted(find_pattern_spans(pa.array(texts))) == sorted(expected)


def test_long_near_matches_take_linear_time():
    text = " x ".join(
        ["a" * 10**6, "9" * 10**6, "0" * 10**4 + "1.2.3.4", "a@b.example"]
    )
    assert [span.kind for _, span in find_pattern_spans(pa.array([text]))] == [
        "email",
        "ip",
    ]


def test_tagger_detects_pii_not_covered_by_patterns(tagger):
    text = (
        "Café owner Dr. Zoë Quillfeather, born on 03/11/1984, lives at 12 Thistle Lane.\n"
        "Write to zoe@mail.example, ring +1 (555) 010-0199 or call 555-010-0123.\n"
        'The form shows 000-12-3456 and token = "0123456789abcdef0123456789abcdef01234567" too.'
    )
    assert extract_tagged_spans(tagger, text) == [
        ("name", "Zoë Quillfeather"),
        ("birthdate", "03/11/1984"),
        ("address", "12 Thistle Lane"),
        ("email", "zoe@mail.example"),
        ("phone", "+1 (555) 010-0199"),
        ("phone", "555-010-0123"),
        ("ssn", "000-12-3456"),
        ("secret", "0123456789abcdef0123456789abcdef01234567"),
    ]


def test_no_false_positives_on_text_resembling_pii(tagger):
    text = (
        "Released under the General Public License, Version 3.0, on 2021-04-05.\n"
        "The Northern Lights Festival drew 1200 people (up 15%) down the street in 2019."
    )
    assert extract_tagged_spans(tagger, text) == []


def test_tagger_is_accurate_on_held_out_lines(spark, tagger):
    lines = generate_labelled_examples(spark, rows=500, seed=1).collect()
    spans = tagger.find(pa.array([" ".join(line.words) for line in lines])).to_pylist()
    correct = [
        [span["kind"] for span in line_spans if span["learned"]]
        == list(set(line.labels) - {OUTSIDE})
        for line, line_spans in zip(lines, spans, strict=True)
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_tagger_learns_custom_labels(spark):
    labels = [OUTSIDE, "badge", OUTSIDE]
    rows = [
        {"words": ["badge", f"#{n}{n}", "seen"], "labels": labels} for n in range(9)
    ]
    invalid_rows = [
        {},
        {"words": ["a"], "labels": []},
        {"words": [None], "labels": ["O"]},
    ]
    schema = "words array<string>, labels array<string>"
    text = "the badge #42 was seen"
    assert extract_tagged_spans(
        fit_tagger(make_dataframe(spark, schema, rows + invalid_rows)), text
    ) == [("badge", "#42")]
    assert (
        extract_tagged_spans(
            fit_tagger(make_dataframe(spark, schema, invalid_rows)), text
        )
        == []
    )


def test_finds_no_pii_in_edge_case_rows(spark, tagger):
    result = with_pii_spans(documents(spark, make_edge_case_rows()), tagger).collect()
    assert [row.pii for row in result] == [[]] * len(make_edge_case_rows())
    assert_extra_columns_unchanged(result)


def test_masking_replaces_only_pii_spans(spark, tagger):
    masked_by_text = {
        "😀 Ask Dr. Zoë Quillfeather, or zoe@mail.example.": "😀 Ask Dr. [NAME], or [EMAIL].",
        "root@10.0.0.1.example is inside": "[EMAIL] is inside",
        "+1 555 010 0199@sms.example overlaps": "[PHONE] overlaps",
    }
    docs = documents(
        spark, [*make_edge_case_rows(), *enumerate(masked_by_text, start=100)]
    )
    result = mask_pii(docs, tagger).collect()

    expected = [*make_edge_case_rows(), *enumerate(masked_by_text.values(), start=100)]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    assert_extra_columns_unchanged(result)


def test_tagger_preserves_pattern_spans_and_adds_only_secrets_on_sample_data(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    for row in queries.personal_data(spark, sample_dir).collect():
        pattern_spans = sorted(
            find_pii_with_regex(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        tagger_spans = [
            span
            for span in row.spans.split(",")
            if span and span not in serialized_spans
        ]

        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(pattern_spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
        secrets = re.findall(r'token = "|password=|AKIA', texts[row.doc_id])
        assert [span.split(":")[0] for span in tagger_spans] == ["secret"] * len(
            secrets
        )
