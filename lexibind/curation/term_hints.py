"""Code suggestions for unmatched keywords and conditions."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.text import words
from lexibind.operators.lookup import Lookup
from lexibind.operators.similarity import join_by_trigram_similarity
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Store

MIN_HEADING_SIMILARITY = 0.7


@owns_scratch
def find_terms_in_conditions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find known disease terms inside condition phrases that fail to match as a whole.

    Matching is leftmost-longest on word boundaries, and matches do not overlap.
    """
    store = Store(spark, data_dir, store_dir)
    code_lookup = _build_code_lookup(Vocabulary(store.read), "icd_terms")
    terms_df = code_lookup.rows.select(
        "code", words("match_name").alias("words")
    ).filter(F.size("words") > 0)
    term_lengths = F.lit(terms_df.agg(F.collect_set(F.size("words"))).first()[0]).cast(
        "array<int>"
    )
    uncoded_df = store.read("study_conditions").filter("icd_code is null")
    phrases_df = stage(
        _count_unmatched_texts(uncoded_df, "phrase", code_lookup).withColumn(
            "phrase_id", F.md5("phrase")
        )
    )
    # Slice the word n-grams before exploding, to avoid copying the full phrase into every row.
    ngrams_expr = "transform(sequence(1, size(words) - n_words + 1), start -> (start, slice(words, start, n_words)))"
    matches_df = (
        phrases_df.select("phrase_id", words("phrase").alias("words"))
        .withColumn("n_words", F.explode(term_lengths))
        .filter("n_words <= size(words)")
        .selectExpr("phrase_id", "n_words", f"inline({ngrams_expr}) as (word_no, run)")
        .transform(
            Lookup.smallest(terms_df, "words", payload=["code"]).attach,
            "run",
            name="term",
            how="inner",
        )
        .selectExpr("phrase_id", "word_no", "n_words", "term.code as icd_code")
    )
    non_overlapping_df = phrases_df.join(
        _drop_overlapping_matches(matches_df), "phrase_id"
    )
    return non_overlapping_df.select(
        "phrase", "word_no", "n_words", "icd_code", "n_rows"
    )


@owns_scratch
def suggest_topic_headings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Pair each unmatched keyword with all MeSH entries that meet the trigram similarity threshold."""
    store = Store(spark, data_dir, store_dir)
    code_lookup = _build_code_lookup(Vocabulary(store.read), "mesh")
    keywords_df = _count_unmatched_texts(
        store.read("topics").filter("mesh_code is null"), "keyword", code_lookup
    )
    return join_by_trigram_similarity(
        keywords_df.select("keyword"),
        "keyword",
        code_lookup.rows.toDF("entry", "mesh_code"),
        "entry",
        MIN_HEADING_SIMILARITY,
    )


def _build_code_lookup(vocabulary: Vocabulary, name: str) -> Lookup:
    return Lookup.smallest(
        vocabulary.terms(name).filter("code is not null"),
        "match_name",
        payload=["code"],
    )


def _count_unmatched_texts(df: DataFrame, name: str, code_lookup: Lookup) -> DataFrame:
    texts_df = df.filter("original_value is not null").withColumn(
        name, F.lower("original_value")
    )
    return (
        code_lookup.unmatched(texts_df, name)
        .groupBy(name)
        .agg(F.count("*").alias("n_rows"))
    )


def _drop_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Keep the leftmost-longest non-overlapping matches in one pass, tracking only where the last kept match ends."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_phrase_id, last_match_end = None, 0
        for batch in batches:
            keep_mask = []
            for phrase_id, start, length in zip(
                *batch.select(["phrase_id", "word_no", "n_words"]).to_pydict().values()
            ):
                keep_mask.append(phrase_id != last_phrase_id or start >= last_match_end)
                if keep_mask[-1]:
                    last_phrase_id = phrase_id
                    last_match_end = start + length
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    sorted_df = matches_df.repartition("phrase_id").sortWithinPartitions(
        "phrase_id", "word_no", F.desc("n_words")
    )
    return sorted_df.mapInArrow(filter_batches, matches_df.schema)
