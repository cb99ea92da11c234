"""Per-task kernels for the n-gram join: hash texts into incidence matrix rows and multiply pairs of row blocks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexibind.llm.batches import Pieces, list_array, positions_within_runs, hash_strings

# Columns contributing to at least this fraction of a tile's cells use dense multiplication; the rest use scatter-add.
DENSITY_THRESHOLD = 1 / 256
PANEL_COLUMNS = 1024

TILE_LINKS_SCHEMA = "doc_id bigint, root_id bigint, n_links bigint"


class Incidence(NamedTuple):
    """A sparse binary matrix, stored as the row index and column key of each nonzero entry."""

    rows: np.ndarray
    keys: np.ndarray
    height: int

    @classmethod
    def of(cls, lists: pa.ChunkedArray) -> "Incidence":
        """Build a matrix with one row per list of distinct keys."""
        rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        keys = pc.list_flatten(lists).to_numpy()
        sort_order = np.argsort(keys)
        return cls(rows[sort_order], keys[sort_order], len(lists))

    def columns(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``keys`` and the row index of each nonzero entry in those columns."""
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        key_indices = np.repeat(np.arange(len(keys)), ends - starts)
        return (
            key_indices,
            self.rows[starts[key_indices] + positions_within_runs(ends - starts)],
        )

    def dense(self, keys: np.ndarray) -> np.ndarray:
        """Return the columns selected by ``keys`` as a dense matrix."""
        panel = np.zeros((len(keys), self.height), np.float32)
        panel[self.columns(keys)] = 1
        return panel.T


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the sorted, distinct 64-bit hashes of each ASCII-lowercased text's ``shingle_words``-word shingles.

    A text with fewer words becomes a single shingle, and a text with no words has no shingles.
    """
    words = Pieces.words(pc.ascii_lower(texts))
    # Release the memory used for tokenisation; otherwise Arrow's pool retains it and NumPy cannot reuse it.
    pa.default_memory_pool().release_unused()
    hashes = hash_strings(words.vocabulary)[words.codes]
    positions = positions_within_runs(words.counts)
    remaining = words.counts[words.owners] - positions
    shingles = np.zeros(len(hashes), np.uint64)
    for offset in range(shingle_words):
        shingles = _splitmix64_finalise(
            shingles + np.roll(hashes, -offset) * (remaining > offset)
        )
    is_start = (remaining >= shingle_words) | (positions == 0)
    shingles = shingles[is_start].view(np.int64)
    text_indices = words.owners[is_start]
    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_indices)) + 1):
        text_shingles.sort()
    is_first = (np.diff(text_indices, prepend=-1) != 0) | (
        shingles != np.roll(shingles, 1)
    )
    return list_array(
        shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))
    )


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def count_pairwise_overlaps(left: Incidence, right: Incidence) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""
    (left_keys, left_counts), (right_keys, right_counts) = (
        np.unique(side.keys, return_counts=True) for side in (left, right)
    )
    shared_keys, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((left.height, right.height), np.int64)
    cell_counts = left_counts[left_idx] * right_counts[right_idx]
    is_dense = cell_counts >= DENSITY_THRESHOLD * overlaps.size
    for panel in np.split(
        shared_keys[is_dense], range(PANEL_COLUMNS, is_dense.sum(), PANEL_COLUMNS)
    ):
        overlaps += (left.dense(panel) @ right.dense(panel).T).astype(np.int64)
    # Batch the sparse columns so that each batch materialises roughly as many cells as one tile.
    batch_ids = np.cumsum(cell_counts[~is_dense]) // max(overlaps.size, 1)
    for panel in np.split(
        shared_keys[~is_dense], np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        key_indices, left_rows = left.columns(panel)
        entry_indices, right_rows = right.columns(panel[key_indices])
        np.add.at(overlaps, (left_rows[entry_indices], right_rows), 1)
    return overlaps


def find_tile_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """Multiply a tile's two row blocks and aggregate the pairs that meet the Jaccard similarity threshold.

    Pairs are aggregated within the task and never emitted. Returns one row per linked document, with its link
    count and the smallest id in its connected component within the tile. To avoid double counting, pairs that
    share an earlier bucket or belong to the same clique are skipped.
    """
    left = tile.filter(tile["is_left"])
    right = tile.filter(tile["is_right"])
    left_ids = left["doc_id"].to_numpy()
    right_ids = right["doc_id"].to_numpy()
    overlaps = count_pairwise_overlaps(
        Incidence.of(left["shingles"]), Incidence.of(right["shingles"])
    )
    size_sums = np.add.outer(
        left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
    )
    is_link = (100 + min_percent) * overlaps >= min_percent * size_sums
    is_link &= np.not_equal.outer(left["clique"].to_numpy(), right["clique"].to_numpy())
    is_link &= (
        count_pairwise_overlaps(
            Incidence.of(left["earlier_buckets"]),
            Incidence.of(right["earlier_buckets"]),
        )
        == 0
    )
    if len(left) + len(right) > len(tile):
        is_link &= np.less.outer(left_ids, right_ids)
    left_rows, right_rows = np.nonzero(is_link)
    ids, nodes = np.unique(np.append(left_ids, right_ids), return_inverse=True)
    endpoints = nodes[left_rows], nodes[len(left) + right_rows]
    n_links = np.bincount(
        endpoints[0], right["copies"].to_numpy()[right_rows], len(ids)
    )
    n_links += np.bincount(endpoints[1], left["copies"].to_numpy()[left_rows], len(ids))
    result = pa.table(
        {
            "doc_id": ids,
            "root_id": ids[_find_component_roots(len(ids), *endpoints)],
            "n_links": n_links.astype(np.int64),
        }
    )
    return result.filter(n_links > 0)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, treating edges as undirected."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
