"""Build one prefix trie shard as a double-array trie and compute its partial aggregates for each node."""

import hashlib

import numpy as np
import pyarrow as pa

from lexibind.llm.double_array import ROOT, DoubleArray

# A path is a sequence of symbols. A turn's symbol is a 128-bit digest followed by its text length in four bytes.
SYMBOL_DTYPE = np.dtype([("digest", "V16"), ("n_bytes", ">u4")])

# Per-node partial aggregates. All are additive across the shards that share a node.
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

SHARD_NODES_SCHEMA = f"""
    key binary, parent_key binary, band bigint, level bigint, conv_id bigint, parent_conv_id bigint,
    first_end_id bigint, {", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)}
"""


def build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Return the nodes on the shard's own paths, with the shard's partial sums for ``TOTAL_COLUMNS``.

    Each path starts with its band's anchor symbol, the node at ``level`` 0. ``is_own`` is false for the previous
    shard's last path, which is included to avoid double counting; ``is_handed_on`` marks the path copied to the next
    shard. Only nodes on these two boundary paths can appear in other shards, so only they get a ``key``.
    """
    shard = shard.sort_by("path")
    paths = shard["path"].to_pylist()
    columns = {
        name: shard[name].to_numpy()
        for name in shard.column_names
        if name not in ("path", "first_end_id")
    }
    symbols = np.frombuffer(b"".join(paths), SYMBOL_DTYPE)
    lengths = np.array([len(path) // SYMBOL_DTYPE.itemsize for path in paths])
    codes = _assign_dense_ids(symbols)
    trie = DoubleArray.pack(
        [path_codes.tolist() for path_codes in np.split(codes, np.cumsum(lengths)[:-1])]
    )

    size, parents = len(trie.check), trie.check
    n_convs, n_bytes, level, path_by_node, is_counted, is_shared = np.zeros(
        (6, size), np.int64
    )
    conv_id = np.full(size, np.iinfo(np.int64).max)
    end_nodes = np.zeros(len(paths), np.int64)
    nodes_by_level = []
    for depth, (active_paths, symbol_offsets, nodes) in enumerate(
        trie.walk(codes, lengths)
    ):
        is_own = columns["is_own"][active_paths]
        np.add.at(n_convs, nodes[is_own], columns["n_convs"][active_paths[is_own]])
        np.minimum.at(conv_id, nodes[is_own], columns["conv_id"][active_paths[is_own]])
        n_bytes[nodes], level[nodes], path_by_node[nodes] = (
            symbols["n_bytes"][symbol_offsets],
            depth,
            active_paths,
        )
        is_counted[nodes[~is_own]] = is_shared[
            nodes[columns["is_handed_on"][active_paths]]
        ] = True
        end_nodes[active_paths] = nodes
        nodes_by_level.append(np.unique(nodes))

    nodes = np.concatenate(nodes_by_level)
    n_children = np.bincount(parents[nodes[is_counted[nodes] == 0]], minlength=size)
    n_leaves = (np.bincount(parents[nodes], minlength=size) == 0).astype(np.int64)
    saved_tokens = (n_convs - 1 + is_counted) * n_bytes
    for total, name in (
        (n_children, "more_children"),
        (n_leaves, "more_leaves"),
        (saved_tokens, "more_saved"),
    ):
        total[end_nodes] += columns[name] * columns["is_own"]
    for level_nodes in reversed(nodes_by_level):
        np.add.at(n_leaves, parents[level_nodes], n_leaves[level_nodes])
        np.add.at(saved_tokens, parents[level_nodes], saved_tokens[level_nodes])
    n_leaves -= is_counted

    keys = np.full(size, None)
    for node in np.flatnonzero(is_shared):
        keys[node] = hashlib.sha256(
            paths[path_by_node[node]][: (level[node] + 1) * SYMBOL_DTYPE.itemsize]
        ).digest()
    path_by_end_node = np.full(size, -1)
    path_by_end_node[end_nodes[columns["is_own"]]] = np.flatnonzero(columns["is_own"])
    nodes = nodes[n_convs[nodes] > 0]
    return pa.table(
        {
            "key": pa.array(keys[nodes], pa.binary()),
            "parent_key": pa.array(keys[parents[nodes]], pa.binary()),
            "band": columns["band"][path_by_node[nodes]],
            "level": level[nodes],
            "conv_id": conv_id[nodes],
            "parent_conv_id": pa.array(
                conv_id[parents[nodes]], mask=parents[nodes] == ROOT
            ),
            "first_end_id": shard["first_end_id"].take(
                pa.array(path_by_end_node[nodes], mask=path_by_end_node[nodes] < 0)
            ),
            **{
                name: total[nodes]
                for name, total in zip(
                    TOTAL_COLUMNS,
                    (n_convs, n_children, n_leaves, saved_tokens),
                    strict=True,
                )
            },
        }
    )


def _assign_dense_ids(symbols: np.ndarray) -> np.ndarray:
    """Dictionary-encode symbols as dense 0-based IDs, in order of first occurrence."""
    values = pa.Array.from_buffers(
        pa.binary(SYMBOL_DTYPE.itemsize),
        len(symbols),
        [None, pa.py_buffer(symbols.tobytes())],
    )
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
