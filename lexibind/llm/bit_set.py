"""A Bloom filter built from column expressions, used to drop most non-matching rows before a shuffle.

All bits for a key are stored in one 64-bit word, as in Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters" (2007), so a membership test is one array access. The bit array is sent to tasks as a scalar subquery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import stage
from lexibind.sources.tables import unique_column_name

KEYS_PER_WORD = 2
BITS_PER_KEY = 6

# Caps the data sent to tasks at 32 MiB. Above roughly eight million keys the false positive rate rises, but there
# are still no false negatives.
MAX_WORDS = 2**22

WORDS_PER_CHUNK = 4096


class BloomFilter:
    """Bloom filter over a column of 64-bit hashes, with a false positive rate of about 1 in 2,000."""

    def __init__(self, df: DataFrame, hash_col: str):
        n_keys = df.agg(F.approx_count_distinct(hash_col)).first()[0]
        self._n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        zeros_df = df.sparkSession.range(self._n_words).selectExpr(
            "id as place", "0L as part"
        )
        masks_df = zeros_df.union(df.select(self._place(hash_col), _bit_mask(hash_col)))
        words_df = masks_df.groupBy("place").agg(F.bit_or("part").alias("part"))
        sorted_parts = F.sort_array(F.collect_list(F.struct("place", "part")))["part"]
        chunks_df = (
            words_df.groupBy(F.expr(f"place div {WORDS_PER_CHUNK}"))
            .agg(sorted_parts)
            .toDF("place", "part")
        )
        self._words = stage(chunks_df.agg(F.flatten(sorted_parts).alias("words")))

    def may_hold(self, hash_col: str) -> Column:
        """Test ``hash_col`` for membership. False means the value is definitely not in the set."""
        return F.get(self._words.scalar(), self._place(hash_col)).bitwiseAND(
            _bit_mask(hash_col)
        ) == _bit_mask(hash_col)

    def _place(self, hash_col: str) -> Column:
        return (F.shiftrightunsigned(hash_col, 6 * BITS_PER_KEY) % self._n_words).cast(
            "int"
        )


def with_optimiser_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimiser cannot inline it into every term of a downstream filter."""
    return F.explode(F.array(value))


def bloom_anti_join(df: DataFrame, lookup: Lookup, on: str) -> DataFrame:
    """Return ``lookup.unmatched(df, on)``, letting rows that cannot match bypass the shuffle if one is needed."""
    if lookup.is_broadcast:
        return lookup.unmatched(df, on)
    keyed_df = df.selectExpr("struct(*) as row", f"{on} as key")
    hashed_df = keyed_df.withColumn("hash", with_optimiser_barrier(_hash_key("key")))
    may_match = _build_first_key_filter(lookup).may_hold("hash")
    return (
        hashed_df.filter(~may_match)
        .union(lookup.unmatched(stage(hashed_df.filter(may_match)), "key"))
        .select("row.*")
    )


def bloom_prefilter(df: DataFrame, lookup: Lookup, on: str) -> DataFrame:
    """Keep rows whose ``on`` column may match the first join key of ``lookup``. No-op for a broadcast lookup."""
    if lookup.is_broadcast:
        return df
    hash_col = unique_column_name(df, "hash")
    return (
        df.withColumn(hash_col, with_optimiser_barrier(_hash_key(on)))
        .filter(_build_first_key_filter(lookup).may_hold(hash_col))
        .drop(hash_col)
    )


def _build_first_key_filter(lookup: Lookup) -> BloomFilter:
    return BloomFilter(
        lookup.entries.select(_hash_key(lookup.keys[0]).alias("hash")), "hash"
    )


def _hash_key(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def _bit_mask(hash_col: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_col} >>> {6 * bit} & 63))"
            for bit in range(BITS_PER_KEY)
        )
    )
