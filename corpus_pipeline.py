"""Training data pipeline: language filtering, quality filtering, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the previous stage's output and the data directory. The first four stages are
filters that return rows unchanged, including any extra columns. The first stage drops null or empty text, and the
third deduplicates repeated rows. Null languages and sources are allowed, and IDs may be integers or strings.
Documents are evaluated without truncation. The last stage adds ``size``, ``source_size``, ``target``, ``copies`` and
``copy``, overwriting existing columns with those names. Empty input produces empty output.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lexibind.llm.corpus import is_held_out, read_table, word_count, type_token_ratio
from lexibind.llm.decontamination import drop_contaminated
from lexibind.llm.jaccard import drop_near_duplicates
from lexibind.llm.jobs import SOURCE_WEIGHTS
from lexibind.llm.language import LanguageIdentifier, filter_by_language
from lexibind.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from lexibind.llm.quality_rules import filter_by_rules, learn_rules
from lexibind.sources.scratch import owns_scratch, scratch_space, stage


@owns_scratch
def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents in ``languages`` (default: all in the labelled corpus). Code and encoded data are dropped."""
    train_docs = read_table(spark, sf_dir, "documents").filter(~is_held_out())
    return filter_by_language(docs, LanguageIdentifier.fit(train_docs), languages)


@owns_scratch
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or flagged by a rule learned from the labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_rules(
        docs, learn_rules(read_table(spark, sf_dir, "documents"), labels)
    )


@owns_scratch
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


@owns_scratch
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@owns_scratch
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, roughly preserving the total word count. Return one row per document ``copy``."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return explode_copies(
        mix_sources(
            docs,
            weights,
            word_count("text"),
            preference=type_token_ratio("text"),
            by_rank=True,
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared scratch directory and deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space() as scratch:
        for _, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return scratch.hand_on(docs)
