"""Tests that token counts and token files match the output of the tokenizers library."""

import json
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertloom.llm import memo, queries, varbyte
from alertloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from alertloom.llm.token_counts import TokenCounter, count_merges, with_token_counts
from alertloom.llm.token_files import decode_shard, read_token_files, write_token_files
from alertloom.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
    sort_by_id,
    get_reference_token_ids,
    generate_prose,
)
from tests.support import read_table_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u205f\u3000\u1680\u0301.,'!1aAséΣİ中😀",
    *["  ", "the", "'ll", "<|endoftext|>", "<|"],
]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunked_encoding_matches_full_text_ids_and_counts(monkeypatch, name):
    monkeypatch.setattr(memo, "MEMO_STRINGS", 8_000)
    definition = read_tokenizer(get_tokenizer_path(name))
    rng = np.random.default_rng(0)
    encoder = Encoder(definition, end_id=7)
    counter = TokenCounter(definition)
    for _ in range(5):
        texts = [
            "".join(rng.choice(FRAGMENTS, n)) for n in rng.integers(12, size=3_000)
        ]
        expected = get_reference_token_ids(name, texts)
        ids, offsets, _ = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            [*e, 7] for e in expected
        ]
        assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spacing.json").write_text(json.dumps(config), encoding="utf-8")
    with pytest.raises(ValueError, match="across words"):
        read_tokenizer(str(tmp_path / "spacing.json"))


def test_counts_tokens_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    count_rows = with_token_counts(
        documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER)
    ).collect()
    expected = zip(
        rows,
        get_reference_token_ids(WORD_TOKENIZER, [text for _, text in rows]),
        strict=True,
    )

    assert Counter(
        (row.doc_id, row.n_bytes, row.n_tokens) for row in count_rows
    ) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in expected
    )
    assert_extra_columns_unchanged(count_rows)


def test_sample_counts_and_stored_tokens_match_reference_tokenizer(
    spark, small_sample_dir
):
    rows = sort_by_id(
        (r["doc_id"], r["text"]) for r in read_table_rows(small_sample_dir, "documents")
    )
    texts = [text for _, text in rows]
    count_rows = sorted(queries.token_counts(spark, small_sample_dir).collect())
    assert [(row.n_tokens, row.over_limit) for row in count_rows] == [
        (len(ids), len(ids) > 2048)
        for ids in get_reference_token_ids(WORD_TOKENIZER, texts)
    ]

    expected = [
        np.array([*ids, 0], "<u4")
        for ids in get_reference_token_ids(BYTE_TOKENIZER, texts)
    ]
    start_offsets = accumulate(map(len, expected), initial=0)
    assert sorted(
        map(tuple, queries.stored_tokens(spark, small_sample_dir).collect())
    ) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, start_offsets, expected, strict=False)
    ]


def test_token_files_round_trip_all_rows_in_id_order(spark, at):
    rows = [
        *make_edge_case_rows(),
        *((1000 * n, generate_prose(50, seed=n)) for n in range(1, 100)),
    ]
    write_token_files(
        documents(spark, rows), at("out"), get_tokenizer_path(BYTE_TOKENIZER), 0, 2_000
    )
    stored_rows = read_token_files(spark, at("out")).orderBy("start").collect()

    rows = sort_by_id(rows)
    expected = [
        [*ids, 0]
        for ids in get_reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    ]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(map(len, expected[:-1])),
    ]

    shards = [path.read_bytes() for path in Path(at("out", "shards")).glob("part-*")]
    n_tokens = sum(len(decode_shard(shard)[1]) for shard in shards)
    assert len(shards) > 10 and n_tokens == sum(map(len, expected))
    assert sum(map(len, shards)) < 1.6 * n_tokens


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_varbyte_round_trips_all_byte_widths(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_varbyte_stores_lengths_in_control_bytes_and_validates_them():
    control, data = varbyte.encode(np.array([1, 0x0203, 0x040506, 0x0708090A]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == [1, 3, 2, 6, 5, 4, 10, 9, 8, 7]
    with pytest.raises(ValueError, match="do not match"):
        varbyte.decode(control, data[:-1], 4)
