"""Skew-tolerant joins between a large table and a lookup table of any size.

A single name, a single study or the null key may account for a large share of all rows. A lookup known to be
small is broadcast to avoid a shuffle. Any other uses a shuffle join, with hot keys salted across all
partitions.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.functions.measures import min_struct
from lexibind.session import get_shuffle_partitions
from lexibind.sources.scratch import stage
from lexibind.sources.tables import (
    estimate_bytes,
    get_optimised_plan,
    unique_column_name,
)

BROADCAST_LIMIT_SETTING = "spark.lexibind.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Hash table memory estimates: expansion per byte of compressed input, and overhead per row.
MEMORY_EXPANSION_FACTOR = 16
BYTES_PER_ROW = 64

# Hot keys are detected by sampling, which affects only partitioning, never the join result. A key outside
# the top thousand accounts for under 0.1% of the rows, and is left to AQE's skew join handling.
KEY_SAMPLE_FRACTION = 0.01
MAX_SALTED_KEYS = 1000

# A stream's key frequencies are not known in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16

_SALT_COLUMN = "_lookup_salt"


class Lookup:
    """A lookup table keyed by ``keys``; the remaining columns are the payload. Null keys never match.

    The join methods take a DataFrame, then one SQL expression over it for each join key. All input columns
    are preserved, regardless of their names. A lookup may be staged on first use, so it should not outlive
    the scratch space in which that happens.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.keys = keys
        self.rows = df.filter(" and ".join(f"{key} is not null" for key in keys))

    @classmethod
    def of_keys(cls, df: DataFrame, *keys: str) -> "Lookup":
        """Build a lookup of the distinct values of ``keys``, without a payload."""
        return cls(df.select(*keys).distinct(), *keys)

    @classmethod
    def smallest(cls, df: DataFrame, *keys: str, payload: list[str]) -> "Lookup":
        """Build a lookup of the minimum ``payload`` per key, nulls last, so that ties break deterministically."""
        if len(payload) == 1:
            return cls(
                df.groupBy(*keys).agg(F.min(payload[0]).alias(payload[0])), *keys
            )
        min_per_key = df.groupBy(*keys).agg(min_struct(*payload).alias("first"))
        return cls(min_per_key.selectExpr(*keys, "first.*"), *keys)

    def attach(
        self, df: DataFrame, *on: str, name: str, how: str = "left"
    ) -> DataFrame:
        """Join the payload onto ``df`` as the struct column ``name``, which is null for unmatched rows."""
        payload = ", ".join(
            column for column in self.rows.columns if column not in self.keys
        )
        return self._join(df, on, how, f"struct({payload or 'true'}) as {name}")

    def matched(self, df: DataFrame, *on: str) -> DataFrame:
        """Return the rows of ``df`` that have a match (left semi join)."""
        return self._join(df, on, "left_semi")

    def unmatched(self, df: DataFrame, *on: str) -> DataFrame:
        """Return the rows of ``df`` that have no match (left anti join), including those with a null key."""
        return self._join(df, on, "left_anti")

    @property
    def is_broadcast(self) -> bool:
        """Whether the lookup is small enough for a broadcast join."""
        return self._sized[1]

    @property
    def entries(self) -> DataFrame:
        """The lookup rows used in joins, exposed so that a large lookup is computed only once."""
        return self._sized[0]

    def _join(
        self, df: DataFrame, on: Sequence[str], how: str, *payload: str
    ) -> DataFrame:
        entries, can_broadcast = self._sized
        keys = [
            unique_column_name(df, f"_lookup_key_{i}") for i in range(len(self.keys))
        ]
        entries = entries.selectExpr(
            *(f"{col} as {key}" for col, key in zip(self.keys, keys, strict=True)),
            *payload,
        )
        join_condition = " and ".join(
            f"({expr}) = {key}" for expr, key in zip(on, keys, strict=True)
        )
        if can_broadcast:
            return df.join(F.broadcast(entries), F.expr(join_condition), how).drop(
                *keys
            )
        salt_cols = [
            unique_column_name(df, f"{_SALT_COLUMN}_of_{side}")
            for side in ("row", "entry")
        ]
        df, entries = _salt(df, on, entries, keys, salt_cols)
        # Without the hint, Spark may broadcast ``df`` instead, based on a size estimate that ignores ``explode``.
        joined = df.join(
            entries.hint("merge"),
            F.expr(f"{join_condition} and {' = '.join(salt_cols)}"),
            how,
        )
        return joined.drop(*keys, *salt_cols)

    @cached_property
    def _sized(self) -> tuple[DataFrame, bool]:
        """The rows to join, and whether they fit the broadcast limit.

        The input file size is enough to decide for most vocabularies. Other lookups are staged once, then
        measured row by row unless the staged files already exceed the limit.
        """
        limit = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        if estimate_bytes(self.rows) * MEMORY_EXPANSION_FACTOR < limit:
            return self.rows, True
        staged = stage(self.rows)
        return staged, estimate_bytes(staged) < limit and _measure_bytes(staged) < limit


class LargeLookup(Lookup):
    """A lookup that scales with the table it is joined to, so it skips the size check and is never broadcast."""

    @cached_property
    def _sized(self) -> tuple[DataFrame, bool]:
        return self.rows, False


def _measure_bytes(df: DataFrame) -> int:
    return (
        df.selectExpr(
            f"sum(octet_length(string(struct(*))) + {BYTES_PER_ROW})"
        ).first()[0]
        or 0
    )


def _salt(
    df: DataFrame,
    row_key: Sequence[str],
    entries: DataFrame,
    entry_key: Sequence[str],
    salt_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows with hot keys, and replicate those keys' lookup entries across all salt values."""
    if df.isStreaming:
        n_salts = STREAM_SALT_BUCKETS
        row_is_hot = F.lit(True)
        entry_is_hot = F.lit(True)
    else:
        # Sampling re-executes the plan of ``df``. Stage it so chained salted joins do not recompute earlier ones.
        df = stage(df) if _SALT_COLUMN in get_optimised_plan(df) else df
        n_salts = get_shuffle_partitions(df.sparkSession)
        hot_hashes = _find_skewed_key_hashes(df, row_key, min_share=0.5 / n_salts)
        row_is_hot = F.expr(_key_hash_expr(row_key)).isin(hot_hashes)
        entry_is_hot = F.expr(_key_hash_expr(entry_key)).isin(hot_hashes)
    # Derive the salt from the row's content and partition id, so that task retries are deterministic and
    # identical rows stay as widely distributed as they were in the input.
    raw_salt = F.pmod(F.xxhash64(_row_identity(df)), n_salts) + F.spark_partition_id()
    salt = F.when(row_is_hot, raw_salt % n_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(entry_is_hot, n_salts - 1).otherwise(0))
    row_salt_col, entry_salt_col = salt_cols
    return df.withColumn(row_salt_col, salt), entries.withColumn(
        entry_salt_col, F.explode(all_salts)
    )


def _row_identity(df: DataFrame) -> Column:
    """Identify rows by their id columns, or else by all columns. Spark hashes maps and variants only as strings."""
    columns = [column for column in ("id", "origin_id") if column in df.columns] or [
        "*"
    ]
    types = df.select(columns).schema.simpleString()
    return (
        F.struct(*columns).cast("string")
        if "map<" in types or "variant" in types
        else F.struct(*columns)
    )


def _find_skewed_key_hashes(
    df: DataFrame, key: Sequence[str], min_share: float
) -> list[int]:
    sample = df.selectExpr(f"{_key_hash_expr(key)} as key_hash").sample(
        KEY_SAMPLE_FRACTION, seed=0
    )
    counts = sample.rollup("key_hash").count()
    top_counts = dict(
        counts.orderBy(F.desc("count"), "key_hash").take(MAX_SALTED_KEYS + 1)
    )
    total = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count > max(total * min_share, 1)
    ]


def _key_hash_expr(key: Sequence[str]) -> str:
    """Build SQL that hashes the key as strings, so equal numbers of different widths get the same hash."""
    return f"xxhash64({', '.join(f'string({part})' for part in key)})"
