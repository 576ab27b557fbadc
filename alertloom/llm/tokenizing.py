"""Encode full texts as token ids, tokenizing each distinct word once per worker.

A BPE tokenizer never merges across pre-tokenizer boundaries. Texts are therefore split into
*chunks* where the pre-tokenizer is guaranteed to split too, and each chunk's token ids are cached.
"""

import string
from itertools import chain
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from alertloom.llm.batches import (
    as_list,
    lengths_to_offsets,
    byte_lookup_table,
    is_space,
    pack_binary_array,
    iter_text_slices,
    unpack_binary_array,
)
from alertloom.llm.memo import DirectMappedCache

ID_TYPE = np.dtype("<u4")

# Chunks matching this pattern can be concatenated and will split at the same boundaries again.
_JOINABLE_PATTERN = r"\A[ \n][\pL!-~]+\z"
_CHUNKS_PER_CALL = 100

_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_IS_SENTENCE_END = byte_lookup_table(b".!?")
_IS_CLOSING_PUNCTUATION = byte_lookup_table(b"\"')]")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = byte_lookup_table(b"\xc2\x9a\x80\x81")

_PROBE_TEXT = "It's 3.14,  e.g. so.\n\nNaïve   words,\tthen\r\n more!\n a... 中文 "


class Chunks(NamedTuple):
    """Chunk ``i`` is ``distinct[codes[i]]`` and begins at ``data[starts[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array
    codes: np.ndarray


class EncodedBatch(NamedTuple):
    """Token ids for a batch of texts, with text offsets and sentence start offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_starts: np.ndarray


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file on the driver, so executors do not need access to it.

    Raises ``ValueError`` if a probe text yields different ids when encoded in chunks and whole.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = _load(tokenizer_json)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    chunks = split_chunks(pa.array([probe]))
    expected_ids, *ids_by_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *as_list(chunks.distinct.take(chunks.codes))]
    )
    if expected_ids != [token_id for ids in ids_by_chunk for token_id in ids]:
        raise ValueError(
            f"{path} makes tokens that reach across words, which is not supported"
        )
    return tokenizer_json


def split_chunks(texts: pa.Array) -> Chunks:
    """Split texts where whitespace begins, and between a letter and a period or comma."""
    text_offsets, data = unpack_binary_array(texts)
    space_mask = is_space(data)
    space_starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_starts[
            ~(
                _IS_UNICODE_SPACE_BYTE[data[space_starts - 2]]
                & (data[space_starts - 1] >= 0x80)
            )
        ]
    ] = True
    is_boundary[punct_indices[_IS_LETTER[data[punct_indices - 1]]]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    encoded = pack_binary_array(boundaries, data).dictionary_encode()
    distinct = encoded.dictionary.view(pa.large_string())
    offsets = np.searchsorted(boundaries, text_offsets)
    return Chunks(data, boundaries[:-1], offsets, distinct, encoded.indices.to_numpy())


class Encoder:
    """Encodes texts as ``tokenizers`` does without special tokens, and appends ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = _load(tokenizer_json)
        self._end_id = end_id
        self._ids_of = DirectMappedCache(self._tokenize)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode one or more texts as token ids."""
        batches = [
            self._encode_slice(texts[text_slice])
            for text_slice in iter_text_slices(texts)
        ]
        batch_offsets = lengths_to_offsets([len(batch.ids) for batch in batches])[:-1]
        return EncodedBatch(
            np.concatenate([batch.ids for batch in batches]),
            lengths_to_offsets(
                np.concatenate([np.diff(batch.bounds) for batch in batches])
            ),
            np.concatenate(
                [
                    batch.sentence_starts + offset
                    for batch, offset in zip(batches, batch_offsets, strict=True)
                ]
            ),
        )

    def _encode_slice(self, texts: pa.Array) -> EncodedBatch:
        chunks = split_chunks(texts)
        byte_offsets, id_bytes = unpack_binary_array(
            self._ids_of(chunks.distinct).take(chunks.codes)
        )
        token_offsets = byte_offsets // ID_TYPE.itemsize
        text_offsets = token_offsets[chunks.bounds]
        ids = np.insert(id_bytes.view(ID_TYPE), text_offsets[1:], self._end_id)

        sentence_starts = _find_sentence_starts(chunks)
        text_indices = np.searchsorted(chunks.bounds, sentence_starts, "right") - 1
        return EncodedBatch(
            ids,
            text_offsets + np.arange(len(text_offsets)),
            token_offsets[sentence_starts] + text_indices,
        )

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids, packed as bytes."""
        joinable = pc.match_substring_regex(chunks, _JOINABLE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        unjoined_ids = self._tokenize_singly(chunks.filter(~joinable))
        all_ids = pa.concat_arrays(
            [unjoined_ids, self._tokenize_joined(chunks.filter(joinable))]
        )
        indices = (
            np.where(
                joinable, len(unjoined_ids) + joinable.cumsum(), (~joinable).cumsum()
            )
            - 1
        )
        return all_ids.take(indices)

    def _tokenize_singly(self, chunks: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = [encode(chunk, add_special_tokens=False).ids for chunk in as_list(chunks)]
        return pack_binary_array(
            lengths_to_offsets([*map(len, ids)]),
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
        )

    def _tokenize_joined(self, chunks: pa.Array) -> pa.Array:
        """Tokenize concatenated chunks, since per-call overhead costs as much as encoding a word."""
        chunk_list = as_list(chunks)
        char_offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        ids = []
        token_offsets = np.zeros(len(char_offsets), np.int64)
        for start in range(0, len(chunk_list), _CHUNKS_PER_CALL):
            batch_slice = slice(start, start + _CHUNKS_PER_CALL)
            encoding = self._tokenizer.encode(
                "".join(chunk_list[batch_slice]), add_special_tokens=False
            )
            token_starts = char_offsets[start] + np.fromiter(
                map(itemgetter(0), encoding.offsets), np.int64
            )
            token_offsets[1:][batch_slice] = len(ids) + token_starts.searchsorted(
                char_offsets[1:][batch_slice]
            )
            ids += encoding.ids
        return pack_binary_array(token_offsets, np.array(ids, ID_TYPE))


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_sentence_starts(chunks: Chunks) -> np.ndarray:
    """Return indices of chunks that start with a line break or with whitespace after a sentence."""
    first_byte, prev_byte, prev2_byte = (
        chunks.data.take(chunks.starts - n, mode="clip") for n in range(3)
    )
    follows_sentence = _IS_SENTENCE_END[prev_byte] | (
        _IS_CLOSING_PUNCTUATION[prev_byte] & _IS_SENTENCE_END[prev2_byte]
    )
    return np.flatnonzero(
        (follows_sentence & is_space(first_byte))
        | (first_byte == ord("\n"))
        | (first_byte == ord("\r"))
    )
