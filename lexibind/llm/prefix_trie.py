"""Build a prefix trie over conversation turns to measure the savings from prefix caching or shared packing.

Each turn is encoded as a fixed-width symbol to avoid shuffling text, and each conversation as a path of symbols.
Paths are deduplicated, sorted and split into equal-sized shards, so a common prefix can span multiple shards.
Each shard is packed into a double-array trie and traversed. Only the nodes on its two boundary paths are shared
with other shards, and their totals are merged in a single aggregation.

Each row holds at most one band of a conversation's turns. The path of a deeper band starts with an anchor, a
digest of all preceding turns. Totals from deeper bands are rolled up into the last node of the preceding path.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.llm.dialogues import with_position
from lexibind.llm.trie_shards import (
    SHARD_NODES_SCHEMA,
    SYMBOL_DTYPE,
    TOTAL_COLUMNS,
    build_shard_nodes,
)
from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_running_totals
from lexibind.sources.scratch import stage

# Totals from deeper bands that are added to the last node of a path.
_DESCENDANT_TOTAL_COLUMNS = ("more_children", "more_leaves", "more_saved")


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``endings``, which maps each conversation to the ``first_end_id`` of its last node.

    A node is a distinct prefix of turns, keyed by ``depth`` and ``conv_id``, the minimum ID among the ``n_convs``
    conversations with that prefix. It has ``parent_conv_id`` (null at the root), ``n_children`` and
    ``first_end_id``, the minimum ID of any conversations that end there. Two totals cover the subtree, including
    the node itself: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` counts the UTF-8 bytes saved by storing
    each node's text once instead of once per conversation.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 2**14,
    band_turns: int = 1024,
) -> PrefixTrie:
    """Build the prefix trie from the ``conv_id`` (an integer), ``turn``, ``role`` and ``text`` columns of ``turns``.

    ``conversations`` may supply additional IDs; a conversation without turns ends at the root. ``shard_turns`` and
    ``band_turns`` control how the work is partitioned and do not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by symbol. Duplicate rows count as separate turns.
    A null role or text is treated as empty. Turns are compared by a 128-bit digest and their length, without
    truncation. Rows with a null ``conv_id`` are dropped, and other columns are not read. If there are no
    conversations, the trie is empty and has no root.
    """
    if not 0 < band_turns < shard_turns:
        raise ValueError("band_turns must be at least 1 and less than shard_turns.")
    segments = stage(_split_into_bands(turns, conversations, band_turns))
    if segments.filter("band > 0").isEmpty():
        segments = segments.withColumns(
            {"anchor": _encode_symbol(F.lit("")), "is_final": F.lit(True)}
        )
    else:
        segments = stage(_with_anchors(segments, band_turns))
        segments = stage(
            _with_descendant_totals(
                segments,
                _merge_shard_nodes(
                    _deduplicate_paths(segments.filter("band > 0")), shard_turns
                ),
            )
        )
    paths = _deduplicate_paths(segments)
    nodes = _merge_shard_nodes(paths, shard_turns).filter("level > 0 or band = 0")
    depth = (F.col("band") * band_turns + F.col("level")).alias("depth")
    output_nodes = nodes.select(
        "conv_id", depth, "parent_conv_id", *TOTAL_COLUMNS, "first_end_id"
    )
    return PrefixTrie(output_nodes, _get_conversation_endings(segments, paths))


def _encode_symbol(content: Column, n_bytes: Column | int = 0) -> Column:
    return F.unhex(F.concat(F.md5(content), F.lpad(F.hex(F.lit(n_bytes)), 8, "0")))


def _split_into_bands(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one segment per conversation and ``band``, with its turns encoded as ``symbols``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    symbol = _encode_symbol(
        F.concat_ws(":", F.octet_length(role), role, text), F.octet_length(text)
    )
    conv_id = F.col("conv_id").cast("bigint")
    encoded_turns = stage(
        turns.filter("conv_id is not null").select(
            conv_id, "turn", symbol.alias("symbol")
        )
    )
    ordered_symbols = F.sort_array(
        F.collect_list(F.struct("position", F.hex("symbol").alias("symbol")))
    )["symbol"]
    segments = (
        with_position(encoded_turns, [F.col("turn"), F.col("symbol")])
        .groupBy("conv_id", F.expr(f"(position - 1) div {band_turns}").alias("band"))
        .agg(F.unhex(F.array_join(ordered_symbols, "")).alias("symbols"))
    )
    if conversations is None:
        return segments
    first_band_keys = (
        conversations.select(conv_id, F.lit(0).alias("band")).dropna().distinct()
    )
    return segments.join(first_band_keys, ["conv_id", "band"], "full").withColumn(
        "symbols", F.coalesce("symbols", F.lit(b""))
    )


def _with_anchors(segments: DataFrame, band_turns: int) -> DataFrame:
    """Add ``anchor``, a digest of the preceding turns, and the ``is_final`` flag to each segment.

    A conversation that ends exactly on a band boundary gets an extra empty segment, so that the anchor there
    covers every conversation with that prefix.
    """
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), "band", "symbols").cast("decimal(28)")
        for seed in (1, 2)
    }
    next_band_lookup = Lookup(
        segments.filter("band > 0").selectExpr("conv_id", "band - 1 as band"),
        "conv_id",
        "band",
    )
    hashed_segments = with_running_totals(
        segments, ["conv_id"], [F.col("band")], hashes
    )

    def build_segment(
        band: Column, symbols: Column, prefix_hashes: list[Column], is_final: Column
    ) -> Column:
        anchor = _encode_symbol(F.concat_ws(":", band, *prefix_hashes))
        fields = {
            "band": band,
            "symbols": symbols,
            "anchor": anchor,
            "is_final": is_final,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    preceding_hashes = [F.col(name) - band_hash for name, band_hash in hashes.items()]
    current_segment = build_segment(
        F.col("band"), F.col("symbols"), preceding_hashes, F.isnull("next")
    )
    empty_segment = build_segment(
        F.col("band") + 1, F.lit(b""), list(map(F.col, hashes)), F.lit(False)
    )
    ends_at_anchor = F.isnull("next") & (
        F.length("symbols") == band_turns * SYMBOL_DTYPE.itemsize
    )
    return next_band_lookup.attach(
        hashed_segments, "conv_id", "band", name="next"
    ).select(
        "conv_id",
        F.inline(
            F.when(ends_at_anchor, F.array(current_segment, empty_segment)).otherwise(
                F.array(current_segment)
            )
        ),
    )


def _with_descendant_totals(
    segments: DataFrame, descendant_nodes: DataFrame
) -> DataFrame:
    """Assign each anchor's totals to its conversation with the minimum ID and roll them up to earlier bands.

    That conversation passes through every ancestor of the anchor, so each ancestor counts the totals exactly once.
    """
    anchor_totals = descendant_nodes.filter("level = 0").selectExpr(
        "conv_id",
        "band - 1 as band",
        "n_children as more_children",
        "n_leaves - 1 as more_leaves",
        "saved_tokens as more_saved",
    )
    joined = stage(
        segments.join(anchor_totals.hint("merge"), ["conv_id", "band"], "left").fillna(
            0, list(_DESCENDANT_TOTAL_COLUMNS)
        )
    )
    rollup_columns = {name: F.col(name) for name in ("more_leaves", "more_saved")}
    return with_running_totals(joined, ["conv_id"], [F.desc("band")], rollup_columns)


def _deduplicate_paths(segments: DataFrame) -> DataFrame:
    """Aggregate identical segments into one row per band and path."""
    descendant_aggs = (
        (F.sum(name) if name in segments.columns else F.lit(0)).alias(name)
        for name in _DESCENDANT_TOTAL_COLUMNS
    )
    return stage(
        segments.groupBy("band", F.concat("anchor", "symbols").alias("path")).agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.min(F.when(F.col("is_final"), F.col("conv_id"))).alias("first_end_id"),
            *descendant_aggs,
        )
    )


def _merge_shard_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Return one row per trie node in ``paths``, with totals aggregated across shards."""

    def traverse_shard(shard: pa.Table) -> pa.Table:
        return build_shard_nodes(shard)

    path_length = f"length(path) div {SYMBOL_DTYPE.itemsize}"
    start_shard = f"(end - {path_length}) div {shard_turns}"
    end_shard = f"end div {shard_turns}"
    sharded_paths = (
        with_running_totals(paths, [], [F.col("path")], {"end": F.expr(path_length)})
        .selectExpr("*", f"explode(sequence({start_shard}, {end_shard})) as shard")
        .selectExpr(
            "*",
            f"shard = {start_shard} as is_own",
            f"{start_shard} < {end_shard} as is_handed_on",
        )
    )
    shard_nodes = stage(
        sharded_paths.groupBy("shard").applyInArrow(traverse_shard, SHARD_NODES_SCHEMA)
    )
    min_id_aggs = (
        F.min(name).alias(name)
        for name in ("conv_id", "parent_conv_id", "first_end_id")
    )
    shared_nodes = stage(
        shard_nodes.filter("key is not null")
        .groupBy("key", "parent_key", "band", "level")
        .agg(*min_id_aggs, *(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    nodes = shard_nodes.filter("key is null").unionByName(shared_nodes)
    # The parent of a shared node is also shared, and any non-shared parent is already resolved within its shard.
    nodes_with_parent = Lookup(shared_nodes.select("key", "conv_id"), "key").attach(
        nodes.filter("parent_key is not null"), "parent_key", name="parent"
    )
    resolved_nodes = nodes_with_parent.withColumn(
        "parent_conv_id", F.col("parent.conv_id")
    ).drop("parent")
    return nodes.filter("parent_key is null").unionByName(resolved_nodes)


def _get_conversation_endings(segments: DataFrame, paths: DataFrame) -> DataFrame:
    duplicate_lookup = Lookup(
        paths.filter("n_convs > 1").selectExpr("md5(path) as digest", "first_end_id"),
        "digest",
    )
    final_segments = segments.filter("is_final").selectExpr(
        "conv_id", "md5(concat(anchor, symbols)) as digest"
    )
    return duplicate_lookup.attach(final_segments, "digest", name="copies").select(
        "conv_id", F.coalesce("copies.first_end_id", "conv_id").alias("first_end_id")
    )
