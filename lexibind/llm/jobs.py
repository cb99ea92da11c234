"""Jobs that run the operators with production settings on the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.llm.chat import render_speaker_views
from lexibind.llm.corpus import is_held_out, read_table, word_count, type_token_ratio
from lexibind.llm.decontamination import find_contamination
from lexibind.llm.jaccard import jaccard_join
from lexibind.llm.language import LanguageIdentifier
from lexibind.llm.mixing import assign_cyclic_weights, mix_sources
from lexibind.llm.personal_data import PersonalDataFinder, redact
from lexibind.llm.prefix_trie import build_prefix_trie
from lexibind.llm.quality_classifier import GOOD, QualityClassifier, grades_from_flags
from lexibind.llm.quality_rules import apply_rules, learn_rules
from lexibind.llm.repair import repair_conversations, get_repaired_turns
from lexibind.llm.reports import audit_repairs, list_trie_nodes, summarise_spans
from lexibind.llm.style_tree import extract_main_text
from lexibind.llm.token_counts import TokenCounter, compute_length_histogram
from lexibind.llm.url_lists import classify_captures, build_validity_intervals
from lexibind.sources.scratch import owns_scratch, stage

SOURCE_WEIGHTS = (5, 2, 1)


@owns_scratch
def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word count ``taken`` from each document for a corpus-sized mix, cycling source weights 5, 2, 1.

    Among documents of similar length, those with a higher type-token ratio are more likely to get the extra copy.
    """
    docs = read_table(spark, data_dir, "documents")
    metrics = word_count("text").alias("size"), type_token_ratio("text").alias(
        "variety"
    )
    doc_stats = stage(docs.select("doc_id", "source", *metrics))
    weights = assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    mixed = mix_sources(
        doc_stats, weights, F.col("size"), preference=F.col("variety"), by_rank=True
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "source",
    )


@owns_scratch
def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


@owns_scratch
def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


@owns_scratch
def profile_token_lengths(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute a histogram of document token counts, with totals for each length used as a context limit."""
    return compute_length_histogram(
        read_table(spark, data_dir, "documents"), TokenCounter(vocabulary_path)
    )


@owns_scratch
def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation turn by turn from each participant's perspective, with offsets and loss masks."""
    return render_speaker_views(read_table(spark, data_dir, "conversations"))


@owns_scratch
def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. Documents marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = LanguageIdentifier.fit(docs.filter(~is_held_out())).predict("text")
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


@owns_scratch
def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the training labels, and return each document's statistics and rule result."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(
        docs,
        learn_rules(docs, read_table(spark, data_dir, "labels").filter(~is_held_out())),
    )


@owns_scratch
def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using a 90% Jaccard threshold on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=90
    )


@owns_scratch
def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels, then predict each document's expected grade and probability of being good."""
    docs = read_table(spark, data_dir, "documents")
    ratings = grades_from_flags(
        read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return QualityClassifier.fit(docs, ratings).grade(docs, min_grade=GOOD)


@owns_scratch
def filter_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of ``captures`` against ``url_list`` as of its fetch time."""
    intervals = build_validity_intervals(read_table(spark, data_dir, "url_list"))
    return classify_captures(read_table(spark, data_dir, "captures"), intervals)


@owns_scratch
def mend_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant alternate."""
    return get_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


@owns_scratch
def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects and the edits needed to repair it."""
    turns = read_table(spark, data_dir, "conversations")
    return audit_repairs(repair_conversations(turns), turns)


@owns_scratch
def index_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with the bytes that deduplicating it would save."""
    return list_trie_nodes(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


@owns_scratch
def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the types and offsets of the PII spans in each document."""
    docs = read_table(spark, data_dir, "documents")
    return summarise_spans(
        docs.select("doc_id", PersonalDataFinder.fit(docs).spans("text").alias("spans"))
    )


@owns_scratch
def redact_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each PII span in ``text`` replaced by the name of its type."""
    docs = read_table(spark, data_dir, "documents")
    return docs.withColumn(
        "text", redact("text", PersonalDataFinder.fit(docs).spans("text"))
    )
