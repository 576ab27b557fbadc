"""Pack documents into fixed-length training sequences, preserving order and limiting splits.

Token ids are concatenated into one stream in ``doc_id`` order. Ending a sequence costs nothing at
a document boundary, a penalty at a sentence boundary, and a higher penalty inside a long sentence.
Dynamic programming finds the cuts that minimize padding plus penalties in each run of documents.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from alertloom.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    pack_binary_array,
    cache_per_worker,
)
from alertloom.llm.ordering import map_ordered_runs
from alertloom.llm.tokenizing import ID_TYPE, EncodedBatch, Encoder, read_tokenizer

# Runs are packed in parallel. The last sequence of each is half empty on average, which at this
# run size adds about 0.1% padding for sequences of 2,048 tokens.
RUN_TEXT_BYTES = 2 * 2**20

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens.

    A sentence longer than ``stride`` tokens may be cut at every multiple of ``stride``.
    """

    length: int
    end_id: int
    pad_id: int = 0
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    stride: int = 32

    def __post_init__(self):
        if not 1 <= self.stride <= self.length:
            raise ValueError(
                "the stride must lie between 1 and the length of a sequence"
            )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig,
    run_text_bytes: int = RUN_TEXT_BYTES,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian uint32 token ids, padded to ``config.length`` unless their count
    is a power of two. Each piece covers ``length`` tokens from ``start`` in a document of
    ``doc_tokens`` tokens, placed at ``offset`` in the sequence. Sequence ids increase with
    ``doc_id`` but are not consecutive.

    A null or empty text encodes to just the end token, and long texts span multiple sequences.
    All rows are packed, including duplicates. Null ids sort last, and other columns are dropped.
    Ties between cuts are broken in favour of the later one.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_tokenizer(tokenizer_path), config.end_id
    )

    def pack_run(first_id: int, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        encoded = get_encoder().encode(texts)
        cuts = choose_cuts(*find_candidate_cuts(encoded, config), config.length)
        return pa.record_batch(
            {
                "sequence_id": first_id + np.arange(len(cuts) - 1),
                "n_tokens": np.diff(cuts),
                "ids": _pad_ids(encoded.ids, cuts, config),
                "pieces": _build_pieces(doc_ids, encoded.bounds, cuts),
            }
        )

    return map_ordered_runs(docs, pack_run, SEQUENCES_SCHEMA, run_text_bytes)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    first_byte = (col("offset") * ID_TYPE.itemsize + 1).cast("int")
    token_ids = substring(
        "ids", first_byte, (col("length") * ID_TYPE.itemsize).cast("int")
    )
    return sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", token_ids
    )


def find_candidate_cuts(
    encoded: EncodedBatch, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions, in ascending order from 0, and their penalties."""
    is_boundary = np.zeros(len(encoded.ids) + 1, bool)
    is_boundary[encoded.bounds] = is_boundary[encoded.sentence_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    sentence_offsets = lengths_to_offsets(-(-np.diff(boundaries) // config.stride))
    sentence_idx = parent_indices(sentence_offsets)
    stride_idx = np.arange(len(sentence_idx)) - sentence_offsets[sentence_idx]
    positions = np.append(
        boundaries[sentence_idx] + stride_idx * config.stride, boundaries[-1]
    )

    penalties = np.full(len(positions), config.truncation_penalty)
    penalties[sentence_offsets] = config.sentence_penalty
    penalties[np.searchsorted(positions, encoded.bounds)] = 0
    return positions, penalties


def choose_cuts(
    positions: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Select the positions, including the first and last, that minimize padding plus penalties.

    The padding up to a cut is ``length`` times the number of sequences, minus the cut's position.
    The position is the same for every path to that cut, so the best predecessor is the cheapest
    one within ``length`` tokens. A monotonic queue tracks this sliding window minimum, so the
    search runs in linear time.
    """
    queue = deque([(0, int(positions[0]), 0)])
    predecessors = [0]
    candidates = zip(positions[1:].tolist(), penalties[1:].tolist(), strict=True)
    for cut_idx, (position, penalty) in enumerate(candidates, start=1):
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, predecessor = queue[0]
        predecessors.append(predecessor)
        cost += length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, cut_idx))

    best_path = [len(positions) - 1]
    while best_path[-1]:
        best_path.append(predecessors[best_path[-1]])
    return positions[best_path[::-1]]


def _pad_ids(
    token_ids: np.ndarray, cuts: np.ndarray, config: PackingConfig
) -> pa.Array:
    lengths = np.diff(cuts)
    padding = np.where(lengths & (lengths - 1), config.length - lengths, 0)
    padded = np.insert(token_ids, np.repeat(cuts[1:], padding), config.pad_id)
    return pack_binary_array(lengths_to_offsets(lengths + padding), padded).cast(
        pa.binary()
    )


def _build_pieces(
    doc_ids: pa.Array, doc_offsets: np.ndarray, cuts: np.ndarray
) -> pa.Array:
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(offsets, starts, "right") - 1 for offsets in (doc_offsets, cuts)
    )
    pieces = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "offset": starts - cuts[sequence_idx],
        }
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, cuts), pieces.to_struct_array()
    )
