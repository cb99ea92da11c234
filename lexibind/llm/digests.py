"""Streaming checksums for sequences that may not fit in memory."""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DIGESTS_PER_BATCH = 10_000


def aggregate_sha256(
    df: DataFrame, key: str, order_col: str, value_col: str, separator: str
) -> DataFrame:
    """Return the lowercase hex ``sha256`` of the non-null ``value_col`` strings for each ``key``.

    Values are sorted by ``order_col`` and joined with ``separator``. SHA-256 does not support partial aggregation,
    so all values for a key must pass through one hasher. They are streamed from a sort that can spill to disk, so
    they never need to be in memory at once.
    """
    schema = StructType([df.schema[key]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_group(group: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(group)[1].encode())
        for _, text in group:
            hasher.update((separator + text).encode())
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        digests = (
            {key: group_key, "sha256": hash_group(group)}
            for group_key, group in groupby(pairs, itemgetter(0))
        )
        for digest_batch in batched(digests, DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    sorted_df = (
        df.select(key, order_col, value_col)
        .dropna(subset=value_col)
        .repartition(key)
        .sortWithinPartitions(key, order_col)
    )
    return sorted_df.select(key, value_col).mapInArrow(hash_partition, schema)
