"""Content-based file fingerprints, independent of file name, date and encoding.

Each row is hashed and the hashes are summed. Sums are order-independent, so Spark can hash a large file across many
tasks and shuffle only one small row per file and task. Sums can also be combined across files, so the same rows
are recognised even after being repartitioned into different files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column holding each row's source file path.
FILE_COLUMN = "_file"

# Null fields are omitted from the JSON, so columns present only in the table's other files do not affect the digest.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Digest inputs: the row count and the sum of row hashes for each of two seeds.
_HASH_SEEDS = {"first_sum": 1, "second_sum": 2}
_SUM_COLUMNS = ("n_rows", *_HASH_SEEDS)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the source file path as ``FILE_COLUMN``. Call this directly after reading the files."""
    return df.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def compute_file_digests(df: DataFrame) -> DataFrame:
    """Return the ``digest``, ``n_rows`` and first ``path`` of the files in ``df``, deduplicated by content.

    Files have the same content if they contain the same multiset of rows, regardless of row and column order.
    """
    columns = (f"`{name}`" for name in sorted(df.columns) if name != FILE_COLUMN)
    json_df = df.select(
        F.col(FILE_COLUMN).alias("path"),
        F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS).alias("row"),
    )
    sums = (
        F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(28)")).alias(name)
        for name, seed in _HASH_SEEDS.items()
    )
    file_sums = json_df.groupBy("path").agg(F.count("*").alias("n_rows"), *sums)
    return _with_digest(
        file_sums.groupBy(*_SUM_COLUMNS).agg(F.min("path").alias("path"))
    )


def combine_digests(digests: DataFrame, *group_cols: str) -> DataFrame:
    """Combine ``compute_file_digests`` output into one digest per group, as if its files were concatenated."""
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _SUM_COLUMNS)
    return _with_digest(
        digests.groupBy(*group_cols).agg(*sums, F.min("path").alias("path"))
    )


def _with_digest(sums: DataFrame) -> DataFrame:
    return sums.withColumn("digest", F.md5(F.concat_ws(":", *_SUM_COLUMNS)))
