"""Detect cliques of near-duplicate documents in linear time.

For any set P, the overlap of two rows is at least the sum of their overlaps with P minus the size of P. Rows that
are similar enough to the same P therefore form a clique, and their block of the matrix product can be skipped. Here
P is the majority shingles of a candidate cluster (``crowd``), which represent the common source text even if no
document contains it. The choice of clusters and of P affects only performance, never which rows are linked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import stage

# For smaller buckets, the matrix product is as fast as clique detection.
MIN_LARGE_BUCKET_ROWS = 24


def find_clique_links(
    shingles_df: DataFrame, buckets_df: DataFrame, min_similarity_pct: int
) -> DataFrame:
    """Return ``root_id`` and ``n_links`` for each ``doc_id`` that belongs to a clique.

    ``root_id`` is the smallest id in the clique, and ``n_links`` is the total ``copies`` of all other members.
    ``shingles_df`` provides each document's ``shingles``; ``buckets_df`` provides its ``copies`` and every
    ``bucket`` it belongs to. Each document is in at most one clique.
    """
    clusters_df = stage(_assign_largest_buckets(buckets_df))
    joined_df = Lookup(clusters_df, "doc_id").attach(
        shingles_df, "doc_id", name="place", how="inner"
    )
    members_df = joined_df.select("doc_id", "n_shingles", "shingles", "place.*")
    with_majority_df = _get_majority_shingles(members_df, clusters_df).attach(
        members_df, "crowd", name="typical", how="inner"
    )
    majority_overlap = F.size(F.array_intersect("shingles", "typical.shingles")).cast(
        "bigint"
    )
    overlap_lower_bound = 2 * majority_overlap - F.size("typical.shingles")
    is_clique_member = (
        100 + min_similarity_pct
    ) * overlap_lower_bound >= 2 * min_similarity_pct * F.col("n_shingles")
    clique_members_df = stage(
        with_majority_df.filter(is_clique_member).select("doc_id", "copies", "crowd")
    )
    cliques_df = clique_members_df.groupBy("crowd").agg(
        F.min("doc_id").alias("root_id"), F.sum("copies").alias("copies")
    )
    return (
        Lookup(cliques_df, "crowd")
        .attach(clique_members_df, "crowd", name="clique")
        .selectExpr("doc_id", "clique.root_id", "clique.copies - copies as n_links")
        .filter("n_links > 0")
    )


def _assign_largest_buckets(buckets_df: DataFrame) -> DataFrame:
    """Return the documents in large buckets, each with its largest bucket as its cluster (``crowd``)."""
    large_bucket_lookup = Lookup(
        buckets_df.groupBy("bucket")
        .count()
        .filter(F.col("count") >= MIN_LARGE_BUCKET_ROWS),
        "bucket",
    )
    largest_bucket = F.max(F.struct("size.count", "bucket"))["bucket"].alias("crowd")
    return (
        large_bucket_lookup.attach(buckets_df, "bucket", name="size", how="inner")
        .groupBy("doc_id", "copies")
        .agg(largest_bucket)
    )


def _get_majority_shingles(members_df: DataFrame, clusters_df: DataFrame) -> Lookup:
    """Return the shingles found in over half of each cluster's rows. Their count is under twice the per-row mean."""
    shingle_counts_df = (
        members_df.select("crowd", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    cluster_size_lookup = Lookup(clusters_df.groupBy("crowd").count(), "crowd")
    majority_df = cluster_size_lookup.attach(
        shingle_counts_df, "crowd", name="voters"
    ).filter("2 * count > voters.count")
    return Lookup(
        majority_df.groupBy("crowd").agg(F.collect_list("shingle").alias("shingles")),
        "crowd",
    )
