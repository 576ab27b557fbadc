"""Near-duplicate detection for texts, evaluated one tile of candidates at a time.

A *tile* is a bounded batch of candidates. Its query rows (``asks`` is true) are compared with
the remaining rows, and also with each other if ``inward`` is true.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from alertloom.llm.batches import pack_binary_array, unpack_binary_array
from alertloom.llm.superminhash import SLOT_TYPE, build_shingle_sets, compute_signatures

SKETCH_SCHEMA = "fingerprint binary, n_shingles bigint, signature binary"
EDGES_SCHEMA = "node_a bigint, node_b bigint"

# Prune a pair if its signature match count is more than this many standard deviations below the
# threshold. This causes far fewer false negatives than LSH banding does.
_NUM_STD_DEVS = 6


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    With the default LSH bands, the probability that a pair shares no band is three in a million
    at exactly 80% similarity, and less than one in a billion at 87%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 5

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SKETCH_SCHEMA`` struct for each text."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        signatures = pack_binary_array(
            np.arange(len(texts) + 1) * self.slots,
            compute_signatures(shingle_sets, self.slots).ravel(),
        )
        columns = {
            "fingerprint": shingle_sets.fingerprints(),
            "n_shingles": np.diff(shingle_sets.bounds),
            "signature": signatures.cast(pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            shingle_sets.bounds, shingle_sets.hashes.view(np.int64)
        )

    def screen(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Filter a tile to rows in a candidate pair, whose texts are needed for verification."""
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in self._plausible_pairs(
            tile, tile["component"].to_numpy()
        ):
            is_candidate[row] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def confirm(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``EDGES_SCHEMA`` edges between components, verified on the full shingle sets.

        Components are merged as edges are found, and rows in the same component are not
        compared, so there are fewer edges than rows.
        """
        shingle_sets = build_shingle_sets(tile["text"], self.shingle_words)
        shingles, shingle_ids = np.unique(shingle_sets.hashes, return_inverse=True)
        row_shingles = np.split(shingle_ids, shingle_sets.bounds[1:-1])
        sizes = np.diff(shingle_sets.bounds)
        in_query = np.zeros(len(shingles), bool)

        roots = tile["component"].to_numpy().copy()
        edges = []
        for row, candidates in self._plausible_pairs(tile, roots):
            in_query[row_shingles[row]] = True
            is_shared = in_query[
                np.concatenate(
                    [row_shingles[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_query[row_shingles[row]] = False
            starts = np.cumsum(sizes[candidates]) - sizes[candidates]
            n_shared = np.add.reduceat(is_shared, starts, dtype=np.int64)
            is_similar = 100 * n_shared >= self.percent * (
                sizes[row] + sizes[candidates] - n_shared
            )
            for root in set(roots[candidates[is_similar]].tolist()):
                edges.append((roots[row], root))
                roots[roots == root] = roots[row]

        node_a, node_b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.record_batch({"node_a": node_a, "node_b": node_b})

    def _plausible_pairs(
        self, tile: pa.RecordBatch, roots: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query row with rows in other components that pass size and signature filters.

        A pair that shares an earlier band is skipped, since that band's tile handles it.
        """
        sizes = tile["n_shingles"].to_numpy()
        signatures = (
            unpack_binary_array(tile["signature"])[1]
            .view(SLOT_TYPE)
            .reshape(len(tile), -1)
        )
        by_slot = np.ascontiguousarray(signatures.T)
        n_queries = tile["asks"].true_count
        compare_queries = tile["inward"][0]
        band = tile["band"][0].as_py()
        min_matches = self._least_agreement()

        for row in range(n_queries):
            start = row + 1 if compare_queries.as_py() else n_queries
            slot_matches = by_slot[:, start:] == by_slot[:, row, None]
            match_indices = np.flatnonzero(
                slot_matches.sum(axis=0, dtype=np.uint16) >= min_matches
            )
            match_indices = match_indices[roots[start + match_indices] != roots[row]]
            if not len(match_indices):
                continue
            earlier_bands = slot_matches.reshape(self.bands, self.band_slots, -1)[:band]
            candidates = (
                start
                + match_indices[~earlier_bands.all(axis=1).any(axis=0)[match_indices]]
            )
            min_sizes = np.minimum(sizes[candidates], sizes[row])
            max_sizes = np.maximum(sizes[candidates], sizes[row])
            candidates = candidates[100 * min_sizes >= self.percent * max_sizes]
            if len(candidates):
                yield row, candidates

    def _least_agreement(self) -> float:
        threshold = self.percent / 100
        return threshold * self.slots - _NUM_STD_DEVS * math.sqrt(
            threshold * (1 - threshold) * self.slots
        )
