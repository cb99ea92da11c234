"""Exact similarity joins on text.

These joins neither compare all pairs nor cap the number of candidates. Each derives blocking keys that similar
texts are guaranteed to share, joins on those keys, and verifies the candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibind.functions.text import char_ngrams
from lexibind.operators.components import build_star_edges
from lexibind.operators.lookup import Lookup
from lexibind.session import get_shuffle_partitions
from lexibind.sources.scratch import stage

# More segments give more keys per text, and fewer entries per key.
NUM_SEGMENTS = 7


def join_within_two_edits(
    texts: DataFrame, text_col: str, entries: DataFrame, entry_col: str
) -> DataFrame:
    """Join each row of ``texts`` to the ``entries`` within edit ``distance`` 2. May return duplicate pairs.

    Two edits affect at most two of an entry's segments, and each changes the length by at most one. Entries
    are therefore indexed by what remains after removing any two segments, and each text probes every such
    combination. Keys cover most of the text, so a common substring like "university of" does not generate
    candidates, and the number of keys is independent of text length.
    """
    length_delta = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    index = _explode_segment_pairs(entries).select(
        *entries.columns, _hash_remaining_segments(entry_col, F.lit(0), F.lit(0))
    )
    max_entry_length = entries.agg(F.max(F.length(entry_col))).first()[0] or 0
    probes = (
        _explode_segment_pairs(texts.filter(F.length(text_col) <= max_entry_length + 2))
        .withColumn("first_growth", length_delta)
        .withColumn("second_growth", length_delta)
        .select(
            *texts.columns,
            _hash_remaining_segments(
                text_col, F.col("first_growth"), F.col("second_growth")
            )
        )
    )
    return (
        Lookup(index, "rest")
        .attach(probes, "rest", name="candidate", how="inner")
        .select(*texts.columns, "candidate.*")
        .withColumn("distance", F.levenshtein(text_col, entry_col, 2))
        .filter("distance >= 0")
    )


def build_one_edit_edges(
    nodes: DataFrame, text_col: str, group_cols: list[str]
) -> DataFrame:
    """Build edges between ``id`` values that connect all texts one edit apart in the same group.

    Texts that differ only by a substituted or missing character at one position share a bucket and are all
    one edit apart, so a star graph over the bucket gives the same connectivity as all pairwise edges.

    The bucket key is a 128-bit hash of the prefix and suffix around that position. It is a running XOR of
    per-character hashes, indexed from either end, so the cost is linear in text length.
    """
    prefix_window = (
        Window.partitionBy("id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("position"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    insertion_keys, substitution_keys = {}, {}
    for name in ("hash1", "hash2"):
        forward_hash = F.xxhash64(F.lit(name), "position", "character")
        backward_hash = F.xxhash64(
            F.lit(name), F.col("position") - F.col("length"), "character"
        )
        prefix_hash = F.coalesce(F.bit_xor(forward_hash).over(prefix_window), F.lit(0))
        insertion_keys[name] = prefix_hash.bitwiseXOR(
            F.bit_xor(backward_hash).over(suffix_window)
        )
        substitution_keys[name] = F.col(name).bitwiseXOR(backward_hash).alias(name)
    # Append a sentinel so that an insertion at the end of the text needs no special case.
    characters = F.split(F.concat(text_col, F.lit("$")), "")
    bucket_members = (
        nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "id")
        .withColumn("length", F.length(text_col) + 1)
        .select(
            "id",
            *group_cols,
            "length",
            F.posexplode(characters).alias("position", "character")
        )
        .withColumns(insertion_keys)
        .select(
            "id",
            *group_cols,
            F.inline(
                F.array(
                    F.struct(*insertion_keys), F.struct(*substitution_keys.values())
                )
            )
        )
    )
    return build_star_edges(bucket_members, [*group_cols, *insertion_keys], "id")


def spelling_key(text_col: Column | str) -> Column:
    """Hash the text by XORing the hashes of its (position, character) pairs."""
    hashes = F.transform(
        F.split(text_col, ""),
        lambda character, position: F.xxhash64(position, character),
    )
    return F.aggregate(
        hashes,
        F.lit(0).cast("bigint"),
        lambda acc, char_hash: acc.bitwiseXOR(char_hash),
    )


def generate_typo_keys(df: DataFrame, text_col: str, *id_cols: str) -> DataFrame:
    """Return ``id_cols`` with the ``spelling_key`` of the text and of each single-character deletion.

    Texts one typo apart share one of these keys. Each ``key`` combines a running XOR of the characters before
    the deletion with another of those after it, shifted left by one position. The deletion variants are never
    materialised, so the cost is linear in text length.
    """
    prefix_window = (
        Window.partitionBy(*id_cols)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash, shifted_hash = (
        F.xxhash64(F.col("_place") - shift, "_character") for shift in (0, 1)
    )
    # Append a null sentinel so that deleting the last element gives the key of the full text.
    shifted_hash = F.when(F.isnotnull("_character"), shifted_hash).otherwise(0)
    characters = F.array_append(F.split(text_col, ""), F.lit(None).cast("string"))
    prefix_correction = F.coalesce(
        F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(prefix_window), F.lit(0)
    )
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *id_cols)
        .select(*id_cols, F.posexplode(characters).alias("_place", "_character"))
        .select(
            *id_cols,
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(shifted_hash)
            .bitwiseXOR(prefix_correction)
            .alias("key")
        )
    )


def join_by_trigram_similarity(
    texts: DataFrame,
    text_col: str,
    entries: DataFrame,
    entry_col: str,
    threshold: float,
) -> DataFrame:
    """Join distinct ``texts`` to the distinct ``entries`` whose trigram ``similarity`` is at least ``threshold``.

    Similarity is the Jaccard index. Candidates come from prefix filtering: with trigrams ordered rarest first,
    the first one that two similar texts share must lie near the start of both (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). Only those rare trigrams are used as join keys, so
    common ones generate no candidates. Each text also hashes its trigrams into a 64-bit bitmap, ``bits``; a bit
    set for only one text implies a trigram that the other lacks.
    """
    # Trigram rows carry only a digest of the text; the full text is joined back to verify candidate pairs.
    texts = stage(
        repartition_for_explode(texts).withColumn("digest", F.unhex(F.md5(text_col)))
    )
    entries = repartition_for_explode(entries).withColumn(
        "digest", F.unhex(F.md5(entry_col))
    )
    trigram_counts = (
        entries.select(F.explode(char_ngrams(entry_col, 3)).alias("gram"))
        .groupBy("gram")
        .count()
    )
    frequency_lookup = Lookup(trigram_counts, "gram")

    def get_prefix_trigrams(df: DataFrame, column: str) -> DataFrame:
        """Return the trigrams that pass the prefix filter. ``rest`` counts each trigram and those after it."""
        frequency_window = Window.partitionBy("digest").orderBy(
            F.asc_nulls_first("used.count"), "gram"
        )
        full_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            frequency_lookup.attach(
                df.select("digest", F.explode(char_ngrams(column, 3)).alias("gram")),
                "gram",
                name="used",
            )
            .withColumns(
                {
                    "size": F.count("*").over(full_window),
                    "rest": F.count("*").over(full_window)
                    - F.row_number().over(frequency_window)
                    + 1,
                    "bits": F.expr("bit_or(shiftleft(1L, pmod(hash(gram), 64)))").over(
                        full_window
                    ),
                }
            )
            .filter(F.isnotnull("used") & (F.col("rest") / F.col("size") >= threshold))
            .drop("used")
        )

    def jaccard(overlap: Column) -> Column:
        return overlap / (F.col("sizes") - overlap)

    max_overlap = F.expr(
        "least(rest, other.rest, (sizes - bit_count(bits ^ other.bits)) div 2)"
    )
    return (
        Lookup(get_prefix_trigrams(entries, entry_col), "gram")
        .attach(
            repartition_for_explode(get_prefix_trigrams(texts, text_col)),
            "gram",
            name="other",
            how="inner",
        )
        .withColumn("sizes", F.col("size") + F.col("other.size"))
        .filter(jaccard(max_overlap) >= threshold)
        .selectExpr("digest", "other.digest as entry_digest", "sizes")
        .distinct()
        .transform(Lookup(entries, "digest").attach, "entry_digest", name="other")
        .join(texts, "digest")
        .select(*texts.drop("digest").columns, "other.*", "sizes")
        .withColumn(
            "similarity",
            jaccard(
                F.size(
                    F.array_intersect(
                        char_ngrams(text_col, 3), char_ngrams(entry_col, 3)
                    )
                )
            ),
        )
        .filter(F.col("similarity") >= threshold)
        .drop("sizes")
    )


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Distribute distinct rows across all shuffle partitions before an explode.

    Adaptive query execution sizes tasks by their input, and would concentrate the exploded rows in a few tasks.
    """
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), F.xxhash64(*df.columns)
    )


def _explode_segment_pairs(df: DataFrame) -> DataFrame:
    return (
        repartition_for_explode(df)
        .withColumn(
            "first_cut", F.explode(F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 2)))
        )
        .withColumn(
            "second_cut",
            F.explode(F.sequence(F.col("first_cut") + 1, F.lit(NUM_SEGMENTS - 1))),
        )
    )


def _hash_remaining_segments(
    text_col: str, first_delta: Column, second_delta: Column
) -> Column:
    """Hash the text outside the two removed segments, assuming edits changed their lengths by the given deltas."""
    first = F.col("first_cut")
    second = F.col("second_cut")
    length = F.length(text_col) - first_delta - second_delta

    def start_offset(segment: Column) -> Column:
        return (segment * length / NUM_SEGMENTS).cast("int")

    prefix = F.left(text_col, start_offset(first))
    middle = F.substr(
        text_col,
        start_offset(first + 1) + first_delta + 1,
        start_offset(second) - start_offset(first + 1),
    )
    suffix = F.substr(
        text_col, start_offset(second + 1) + first_delta + second_delta + 1
    )
    return F.xxhash64(length, first, second, prefix, middle, suffix).alias("rest")
