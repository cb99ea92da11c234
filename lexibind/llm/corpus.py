"""Helpers for reading corpus tables, and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.sources.tables import table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def type_token_ratio(text: Column | str) -> Column:
    """Return the ratio of distinct words to total words in ``text``, or null if it has no words."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.try_divide(F.size(F.array_distinct(words)), F.size(words))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % N_FOLDS == 0, F.lit(True))


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Return a pseudorandom number in (0, 1) that depends only on ``key_cols``, so it is stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / float(2**52)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a deterministic uniform sample of up to ``max_rows`` rows with ``doc_id``, ``text`` and ``label_col``.

    Rows with a null id, text or label are dropped. Ids are deduplicated, keeping the minimum label and text.
    """
    deduped_labels_df = (
        labels_df.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.min(label_col).alias(label_col))
    )
    doc_id_lookup = Lookup.of_keys(
        Lookup(deduped_labels_df, "doc_id").matched(docs_df.select("doc_id"), "doc_id"),
        "doc_id",
    )
    sampled_df = (
        doc_id_lookup.matched(deduped_labels_df, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", "text").dropna()
    joined_df = Lookup(sampled_df, "doc_id").attach(
        texts_df, "doc_id", name="drawn", how="inner"
    )
    return joined_df.groupBy(
        "doc_id", F.col(f"drawn.{label_col}").alias(label_col)
    ).agg(F.min("text").alias("text"))
