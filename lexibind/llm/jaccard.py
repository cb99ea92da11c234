"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A times its transpose contains every pairwise overlap. Set-size
bounds prove that most overlaps are too small for a link, so only some blocks are computed:

1. Identical rows are deduplicated.
2. A row is pruned if too many of its shingles are unique to it to reach the threshold.
3. Rows of equal size that differ only in unique shingles, such as pages from one template, are equivalent
   (``twins``). They have the same overlap with every other row, so only one representative is compared.
4. Prefix filtering: two similar rows must share one of their rarest shingles, with the prefix length determined by
   set size. Rows are bucketed by those shingles, so frequent ones, such as boilerplate, produce no candidate pairs.
5. Rows so close to one text that size bounds prove them all linked form a clique. Their links are counted without
   pairwise comparison.
6. Each bucket is split into row blocks, and each pair of blocks is one tile of the product, computed in one task.
   Tiles within the bucket's largest clique are skipped.

No bound causes false negatives. The cost is linear for exact duplicates, equivalent rows and cliques.
Near-duplicates with similarity close to the threshold need an all-pairs comparison; those tiles are bounded in size
and distributed across the cluster.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lexibind.llm.batches import apply_arrow_batches
from lexibind.llm.bit_set import bloom_prefilter, bloom_anti_join
from lexibind.llm.cliques import find_clique_links
from lexibind.llm.id_numbers import SurrogateKeys
from lexibind.llm.overlaps import TILE_LINKS_SCHEMA, find_tile_links, shingle_sets
from lexibind.llm.repeats import find_frequent_values, with_occurrence_number
from lexibind.operators.components import build_star_edges, with_component
from lexibind.operators.lookup import LargeLookup, Lookup
from lexibind.session import SMALL_ARROW_BATCHES, get_shuffle_partitions, unless_set
from lexibind.sources.scratch import owns_scratch, stage

# Bounds on the average row block size. Below the upper limits, buckets are split further only to increase parallelism.
MIN_BLOCK_ROWS = 24
MAX_BLOCK_ROWS = 1024
MAX_BLOCK_SHINGLES = 2**20

# Tiles are hash-partitioned, so each task needs several to balance the load.
TILES_PER_TASK = 4

# Pruning only needs to sample the percentage of columns in which a linked row may differ, plus this margin.
SPARE_COLUMN_PERCENT = 15


@owns_scratch
def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per ``doc_id`` with ``n_shingles``, its set size; ``component_id``, the smallest id in its
    connected component; and ``n_links``, the number of other documents linked to it. Shingles are compared by
    64-bit hashes, and whole sets by 128-bit fingerprints.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no shingles or
    links. Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the text with the lowest
    hash. Ids may be integers or strings, which are ordered by code point. Texts are never truncated. Only
    ``doc_id`` and ``text`` are read, and empty input gives an empty result.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words at least 1."
        )
    if not isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
        keys = SurrogateKeys(docs)
        return _restore_doc_ids(
            jaccard_join(keys.numbered_texts(docs), shingle_words, min_percent), keys
        )
    shingles = apply_arrow_batches(
        partial(shingle_sets, shingle_words=shingle_words), "array<bigint>", "text"
    ).alias("shingles")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("digest")
    )
    matrix = texts.filter("doc_id is not null").select("doc_id", "digest", shingles)

    # Python workers retain the memory of their largest batch, even while the intermediate shuffles fill the heap.
    with unless_set(docs.sparkSession, SMALL_ARROW_BATCHES):
        members = stage(_get_fingerprints(matrix))
        distinct_sets = stage(_group_identical_sets(members, min_percent))
        candidates = Lookup(
            _prune_isolated_rows(distinct_sets, matrix, min_percent), "doc_id", "digest"
        )
        prefiltered = bloom_prefilter(texts, candidates, "doc_id")
        candidate_texts = candidates.attach(
            prefiltered, "doc_id", "digest", name="class", how="inner"
        )
        distinct_texts = candidate_texts.select("doc_id", "text", "class.*").distinct()
        rows = stage(
            distinct_texts.select(
                "doc_id", "n_shingles", "min_overlap", "copies", shingles
            )
        )
        prefixes = stage(_select_prefix_shingles(rows))
        twins = stage(_group_equivalent_rows(rows, prefixes, min_percent))
        representatives = twins.filter("doc_id = lead_id").selectExpr(
            "doc_id", "n_shingles", "all_copies as copies"
        )
        buckets = stage(_assign_buckets(representatives, prefixes))
        clique_links = stage(find_clique_links(rows, buckets, min_percent))
        tile_links = stage(
            _multiply(
                _replicate_to_tiles(rows, _assign_blocks(buckets, clique_links)),
                min_percent,
            )
        )
    return _build_document_results(
        members, distinct_sets, twins, clique_links.unionByName(tile_links)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each ``jaccard_join`` component unchanged.

    One row is kept for each repeated id. Rows with a null id cannot be distinguished and are all kept.
    """
    duplicate_ids = (
        jaccard_join(docs, shingle_words, min_percent)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    filtered = bloom_anti_join(docs, Lookup(duplicate_ids, "doc_id"), "doc_id").select(
        "doc_id", F.struct("*").alias("row")
    )
    order_by = [F.xxhash64("row.text"), F.md5(F.to_json("row"))]
    ranked = with_occurrence_number(
        filtered, "doc_id", find_frequent_values(docs, "doc_id"), order_by
    )
    return ranked.filter("occurrence = 1").select("row.*")


def _restore_doc_ids(results: DataFrame, keys: SurrogateKeys) -> DataFrame:
    """Restore the original ids and recompute component ids, since surrogate keys sort in a different order."""
    restored = stage(
        results.withColumnRenamed("doc_id", "number").join(
            keys.table.hint("merge"), "number"
        )
    )
    min_ids = Lookup.smallest(
        restored.filter("n_links > 0"), "component_id", payload=["doc_id"]
    )
    return min_ids.attach(restored, "component_id", name="smallest").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest.doc_id, doc_id) as component_id",
        "n_links",
    )


def _get_fingerprints(matrix: DataFrame) -> DataFrame:
    fingerprints = matrix.selectExpr(
        "doc_id",
        "digest",
        "bigint(size(shingles)) as n_shingles",
        "struct(xxhash64(1, shingles) as high, xxhash64(2, shingles) as low) as fingerprint",
    )
    min_digest_row = F.min(F.struct("digest", "n_shingles", "fingerprint")).alias(
        "chosen"
    )
    per_id = fingerprints.groupBy("doc_id").agg(
        min_digest_row, (F.count("*") > 1).alias("is_repeated")
    )
    return per_id.select("doc_id", "is_repeated", "chosen.*")


def _group_identical_sets(members: DataFrame, min_percent: int) -> DataFrame:
    """Return each distinct set's first document, its document count, and the minimum overlap required for a link."""
    first = F.min(F.struct("doc_id", "digest", "is_repeated")).alias("first")
    sets = (
        members.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(first, F.count("*").alias("copies"))
    )
    return sets.selectExpr(
        "*", "first.*", f"(n_shingles * {min_percent} + 99) div 100 as min_overlap"
    ).drop("first")


def _prune_isolated_rows(
    distinct_sets: DataFrame, matrix: DataFrame, min_percent: int
) -> DataFrame:
    """Drop rows that provably have no link, using a sample of the matrix's columns.

    A shingle unique to one document contributes to no overlap. Counting these in the sample gives a lower bound
    on the total, so no row is dropped incorrectly and most of the matrix is never shuffled.
    """
    is_sampled = F.pmod("shingle", 100) < 100 - min_percent + SPARE_COLUMN_PERCENT
    entries = matrix.select("doc_id", F.explode("shingles").alias("shingle")).filter(
        is_sampled
    )
    frequencies = entries.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders")
    )
    unique_counts = (
        frequencies.filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_unshared"))
    )
    joined = distinct_sets.join(unique_counts.hint("merge"), "doc_id", "left")
    candidates = joined.filter(
        "is_repeated or n_shingles - coalesce(n_unshared, 0) >= min_overlap"
    )
    return candidates.select("doc_id", "digest", "n_shingles", "min_overlap", "copies")


def _select_prefix_shingles(rows: DataFrame) -> DataFrame:
    """Return each row's prefix: its shared shingles, excluding the ``min_overlap - 1`` most frequent.

    Linked rows always have a prefix shingle in common. Each row's first entry also carries ``shared``: the count
    and a 128-bit hash of all its shared shingles.
    """
    entries = rows.select(
        "doc_id", "min_overlap", F.explode("shingles").alias("shingle")
    )
    frequencies = LargeLookup(
        entries.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency.count"), "shingle"
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "size": F.count("*"),
        "high": F.bit_xor("shingle"),
        "low": F.bit_xor(F.xxhash64("shingle")),
    }
    shared_signature = F.struct(
        *(agg.over(doc_window).alias(name) for name, agg in aggregates.items())
    )
    return (
        frequencies.attach(entries, "shingle", name="frequency", how="inner")
        .withColumns(
            {"rank": F.row_number().over(frequency_window), "shared": shared_signature}
        )
        .filter("rank >= min_overlap")
        .selectExpr(
            "doc_id", "shingle", "if(rank = min_overlap, shared, null) as shared"
        )
    )


def _group_equivalent_rows(
    rows: DataFrame, prefixes: DataFrame, min_percent: int
) -> DataFrame:
    """Return each row with its group's representative, document count, and whether its rows link to each other."""
    group_keys = ["shared", "n_shingles"]
    signatures = prefixes.filter("shared is not null").join(
        rows.select("doc_id", "n_shingles", "copies"), "doc_id"
    )
    groups = signatures.groupBy(*group_keys).agg(
        F.min("doc_id").alias("lead_id"), F.sum("copies").alias("all_copies")
    )
    are_linked = f"{100 + min_percent} * shared.size >= {2 * min_percent} * n_shingles as are_linked"
    joined = Lookup(groups, *group_keys).attach(signatures, *group_keys, name="family")
    return joined.selectExpr("doc_id", "n_shingles", "family.*", are_linked)


def _assign_buckets(representatives: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per representative and ``bucket``. Linked representatives always share a bucket.

    Shingles with the same first document form one bucket, so even long documents are assigned to few buckets.
    """
    edges = build_star_edges(
        stage(prefixes.drop("shared").join(representatives, "doc_id", "semi")),
        ["shingle"],
        "doc_id",
    )
    return edges.toDF("doc_id", "bucket").distinct().join(representatives, "doc_id")


def _assign_blocks(buckets: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return each row's ``clique`` and its block assignments, ``seats``.

    An assignment holds a bucket, the row's ``own`` block, and the number of blocks that block is paired with.
    The bucket's largest clique fills the inner blocks, which are numbered last and paired only with outer blocks.
    A row outside all cliques is treated as a singleton clique.
    """
    bucket_rows = buckets.join(cliques, "doc_id", "left").withColumn(
        "clique", F.coalesce("root_id", "doc_id")
    )
    n_outer = F.coalesce("blocks.n_outer", F.lit(1))
    n_inner = F.coalesce("blocks.n_inner", F.lit(0))
    is_inner = F.col("clique") == F.col("blocks.clique")
    id_hash = F.xxhash64("doc_id")
    assignment = F.struct(
        "bucket",
        F.when(is_inner, n_outer + F.pmod(id_hash, n_inner))
        .otherwise(F.pmod(id_hash, n_outer))
        .alias("own"),
        F.when(is_inner, n_outer).otherwise(n_outer + n_inner).alias("n_met"),
    )
    with_blocks = (
        _plan_bucket_blocks(bucket_rows)
        .attach(bucket_rows, "bucket", name="blocks")
        .filter(n_outer > 0)
    )
    return with_blocks.groupBy("doc_id", "copies", "clique").agg(
        F.sort_array(F.collect_list(assignment)).alias("seats")
    )


def _plan_bucket_blocks(bucket_rows: DataFrame) -> Lookup:
    """Return each bucket's largest ``clique``, if any, and its block counts ``n_inner`` and ``n_outer``.

    Buckets that consist of a single outer block are omitted.
    """
    blocks_to_fill_tasks = math.isqrt(
        2 * TILES_PER_TASK * get_shuffle_partitions(bucket_rows.sparkSession)
    )

    def get_block_count(n_rows: Column, n_shingles: Column) -> Column:
        return F.greatest(
            F.ceil(n_rows / MAX_BLOCK_ROWS),
            F.least(F.ceil(n_shingles / MAX_BLOCK_SHINGLES), n_rows),
            F.least(F.ceil(n_rows / MIN_BLOCK_ROWS), F.lit(blocks_to_fill_tasks)),
        )

    size_cols = ["n_rows", "n_shingles"]
    totals = [F.sum(name).alias(name) for name in size_cols]
    largest = F.max(F.when(F.col("n_rows") > 1, F.struct(*size_cols, "clique"))).alias(
        "largest"
    )
    clique_sizes = (
        bucket_rows.withColumn("n_rows", F.lit(1))
        .groupBy("bucket", "clique")
        .agg(*totals)
    )
    inner_sizes = [F.coalesce(f"largest.{name}", F.lit(0)) for name in size_cols]
    outer_sizes = [
        F.col(name) - inner_size
        for name, inner_size in zip(size_cols, inner_sizes, strict=True)
    ]
    block_counts = [
        get_block_count(*inner_sizes).alias("n_inner"),
        get_block_count(*outer_sizes).alias("n_outer"),
    ]
    block_plan = (
        clique_sizes.groupBy("bucket")
        .agg(*totals, largest)
        .select("bucket", "largest.clique", *block_counts)
    )
    return Lookup(block_plan.filter("n_inner > 0 or n_outer > 1"), "bucket")


def _replicate_to_tiles(rows: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each row to every tile it belongs to. A tile is identified by a ``bucket`` and two of its blocks."""
    return (
        rows.drop("copies")
        .join(seats.hint("merge"), "doc_id")
        .selectExpr("*", "posexplode(seats) as (turn, seat)")
        .selectExpr("*", "seat.own", "explode(sequence(0, seat.n_met - 1)) as other")
        .selectExpr(
            "seat.bucket",
            "least(own, other) as left_block",
            "greatest(own, other) as right_block",
            "own <= other as is_left",
            "own >= other as is_right",
            "slice(seats.bucket, 1, turn) as earlier_buckets",
            *("doc_id", "clique", "n_shingles", "copies", "shingles"),
        )
    )


def _multiply(tiles: DataFrame, min_percent: int) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, min_percent)

    return tiles.groupBy("bucket", "left_block", "right_block").applyInArrow(
        find_links, TILE_LINKS_SCHEMA
    )


def _build_document_results(
    members: DataFrame, distinct_sets: DataFrame, twins: DataFrame, links: DataFrame
) -> DataFrame:
    """Merge the per-tile components and propagate each result to equivalent rows and their exact duplicates."""
    link_totals = Lookup(
        links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")), "doc_id"
    )
    linked_rows = link_totals.attach(twins, "lead_id", name="outside").filter(
        "are_linked or outside is not null"
    )
    link_counts = distinct_sets.join(linked_rows, "doc_id", "left").selectExpr(
        "fingerprint",
        "coalesce(lead_id, doc_id) as node",
        "if(are_linked, all_copies, copies) - 1 + coalesce(outside.n_links, 0) as n_links",
    )
    components = with_component(
        link_counts.filter("n_links > 0"), "node", links.select("doc_id", "root_id")
    )
    results = Lookup(components.drop("node"), "fingerprint")
    return results.attach(members, "fingerprint", name="outcome").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(outcome.component, doc_id) as component_id",
        "coalesce(outcome.n_links, 0) as n_links",
    )
