"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from alertloom.llm.batches import (
    as_list,
    lengths_to_offsets,
    map_texts,
    pack_binary_array,
    cache_per_worker,
    unpack_binary_array,
)
from alertloom.llm.memo import DirectMappedCache
from alertloom.llm.rows import text_or_empty
from alertloom.llm.tokenizing import read_tokenizer, split_chunks

# With these BPE options, the token count is not simply the symbol count minus the merge count.
_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, using a byte-level BPE ``tokenizers`` file.

    BOS and EOS tokens are not added; a special token's string inside a text counts as one token.
    Null and empty texts have no tokens. Each row is counted independently and without
    truncation, regardless of its id or length. No shuffle is required.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    model = json.loads(tokenizer_json)["model"]
    if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")

    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, tokenizer_json)
    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("bigint"),
            "n_tokens": map_texts(lambda texts: get_counter().count(texts), "bigint"),
        }
    )


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    Symbols are stored in a doubly linked list and their pairs in a heap, so a word of n symbols
    takes O(n log n) steps. Heap entries invalidated by an earlier merge are skipped when popped.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)

    # The empty string is in no pair, so it is a sentinel for both list ends and for merged symbols.
    symbols = [*symbols, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens by applying a tokenizer's merge rules to the output of its pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._counts_of = DirectMappedCache(self._count_chunks)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        chunks = split_chunks(texts)
        counts = unpack_binary_array(self._counts_of(chunks.distinct))[1].view(np.int32)
        return pa.array(
            np.diff(lengths_to_offsets(counts[chunks.codes])[chunks.bounds])
        )

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        counts = np.fromiter(map(self._count_chunk, as_list(chunks)), np.int32)
        return pack_binary_array(np.arange(len(counts) + 1), counts)

    def _count_chunk(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._pre_tokenize(self._normalize(segment)):
                symbols = [*word[:-1], word[-1] + self._word_end]
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens
