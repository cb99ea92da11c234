"""Entity linking for noisy organisation names, trained on names that already have an id.

Blocking pairs each name with the aliases whose rarest word it contains, allowing for a typo. A logistic
regression then scores each alias against the full name, and the top-scoring candidate is selected.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import most_frequent
from lexibind.functions.text import words
from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_new_ids
from lexibind.operators.similarity import (
    spelling_key,
    repartition_for_explode,
    generate_typo_keys,
)
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import new_scratch_path, owns_scratch, stage
from lexibind.sources.store import Store

# The model abstains below this threshold, since many unmatched names belong to no known organisation.
MIN_CONFIDENCE = 0.2

# Round scores to this precision so that the order of a distributed sum cannot change a prediction.
CONFIDENCE_DECIMALS = 4


@owns_scratch
def learn_organisation_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict an organisation, or abstain, for each name that matches no alias and has no id in any row.

    Labelled names whose length is a multiple of 4 are held out and returned with their true id.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    name_stats = stage(
        store.read("org_mentions")
        .filter(F.col("org_name") != "")
        .groupBy(F.lower("org_name").alias("match_name"), "org_id")
        .agg(F.count("*").alias("n_rows"), F.count("org_id").alias("n_labelled"))
        .groupBy("match_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            most_frequent("org_id", "n_labelled").alias("true_org_id"),
        )
    )
    subset = (
        F.when(F.isnull("true_org_id"), "unmatched")
        .when(F.length("match_name") % 4 == 0, "holdout")
        .otherwise("training")
    )
    names = vocabulary.organisation_by_alias.unmatched(name_stats, "match_name").select(
        "match_name", subset.alias("subset"), "true_org_id"
    )
    names = stage(with_new_ids(names, above=F.lit(0)))
    pairs = stage(
        _build_candidate_pairs(
            names, stage(_build_alias_profiles(vocabulary, name_stats))
        )
    )
    best_matches = (
        _train_and_score(pairs, model_dir)
        .groupBy("id")
        .agg(
            most_frequent("org_id", "confidence").alias("org_id"),
            F.max("confidence").alias("confidence"),
        )
    )
    return (
        names.filter("subset <> 'training'")
        .join(best_matches, "id", "left")
        .select(
            *names.drop("id").columns,
            F.when(F.col("confidence") >= MIN_CONFIDENCE, F.col("org_id")).alias(
                "predicted_org_id"
            ),
            F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
        )
    )


def _words(text: Column | str) -> Column:
    """Split text into words, first removing combining accents so they are not treated as separators."""
    return words(F.regexp_replace(text, r"\p{M}", ""))


def _build_alias_profiles(vocabulary: Vocabulary, name_stats: DataFrame) -> DataFrame:
    """Return one row per ``alias``, with the most mentioned of the ``n_sharing`` organisations that share it.

    ``n_mentions`` counts the rows that match any alias of that organisation. It does not use the rows' id labels.
    """
    alias_usage = Lookup(
        name_stats.select("match_name", "n_rows"), "match_name"
    ).attach(vocabulary.aliases.distinct(), "match_name", name="used")
    mention_counts = alias_usage.groupBy("org_id").agg(
        F.coalesce(F.sum("used.n_rows"), F.lit(0)).alias("n_mentions")
    )
    return (
        Lookup(mention_counts, "org_id")
        .attach(vocabulary.aliases.distinct(), "org_id", name="organisation")
        .select(F.col("match_name").alias("alias"), "org_id", "organisation.n_mentions")
        .groupBy("alias")
        .agg(
            most_frequent("org_id", "n_mentions").alias("org_id"),
            F.max("n_mentions").alias("n_mentions"),
            F.count("*").alias("n_sharing"),
        )
    )


def _build_candidate_pairs(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return pairs that share a blocking key, with the name's id and label, the alias's ``org_id`` and features."""
    alias_words = aliases.withColumn(
        "word", F.explode(F.array_distinct(_words("alias")))
    )
    known_words = Lookup(
        alias_words.groupBy("word").agg(F.count("*").alias("n_aliases")), "word"
    )
    indexed_aliases = stage(
        known_words.attach(alias_words, "word", name="known")
        .groupBy(aliases.columns)
        .agg(F.min(F.struct("known.n_aliases", "word")).alias("rarest"))
        .select(
            *aliases.columns,
            "rarest.*",
            _words("alias").alias("alias_words"),
            F.md5("alias").alias("alias_id"),
        )
    )
    pairs = (
        Lookup(_build_alias_blocking_keys(indexed_aliases), "key")
        .attach(
            _build_name_blocking_keys(names, known_words),
            "key",
            name="found",
            how="inner",
        )
        .groupBy("id", "found.alias_id")
        .agg(F.min("position").alias("position"))
    )
    parsed_names = names.withColumns(
        {
            "name_words": _words("match_name"),
            "name_letters": F.array_join(_words("match_name"), ""),
            "words_in_first_affiliation": F.size(
                _words(F.substring_index("match_name", ";", 1))
            ),
        }
    )
    # Join the names last so that their text is shuffled once rather than once per candidate.
    return (
        parsed_names.join(
            Lookup(indexed_aliases, "alias_id")
            .attach(pairs, "alias_id", name="found")
            .hint("merge"),
            "id",
        )
        .select("*", "found.*")
        .withColumns(
            {
                feature: value.cast("double")
                for feature, value in _build_feature_columns().items()
            }
        )
        .select("id", "subset", "true_org_id", "org_id", *_build_feature_columns())
    )


def _build_alias_blocking_keys(aliases: DataFrame) -> DataFrame:
    """Build blocking keys from each alias's rarest ``word``, including typo variants, and its concatenated words."""
    concatenated_key = spelling_key(F.array_join("alias_words", "")).alias("key")
    return generate_typo_keys(aliases, "word", "alias_id").union(
        aliases.select("alias_id", concatenated_key)
    )


def _build_name_blocking_keys(names: DataFrame, known_words: Lookup) -> DataFrame:
    """Build a blocking key and ``position`` for each word of a name, adding typo variants for words in no alias.

    Position 0 is the concatenation of all words, which handles missing and extra spaces.
    """
    tokens = (
        repartition_for_explode(names)
        .withColumn("words", _words("match_name"))
        .select(
            "id",
            F.posexplode(F.array_prepend("words", F.array_join("words", ""))).alias(
                "position", "token"
            ),
        )
    )
    unknown_tokens = known_words.unmatched(tokens.filter("position > 0"), "token")
    exact_keys = tokens.select("id", "position", spelling_key("token").alias("key"))
    return exact_keys.union(
        generate_typo_keys(unknown_tokens, "token", "id", "position")
    )


def _build_feature_columns() -> dict[str, Column]:
    name = F.col("name_letters")
    alias = F.array_join("alias_words", "")
    n_shared_words = F.size(F.array_intersect("name_words", "alias_words"))
    return {
        "has_rarest_word": F.array_contains("name_words", F.col("word")),
        "contains_alias": F.contains(name, alias),
        "share_of_alias_words": n_shared_words / F.size("alias_words"),
        "share_of_name_words": n_shared_words
        / F.greatest(F.size("name_words"), F.lit(1)),
        "is_same_but_for_spacing": name == alias,
        "is_within_one_edit": F.levenshtein(name, alias, 1) >= 0,
        "is_within_two_edits": F.levenshtein(name, alias, 2) >= 0,
        "in_later_affiliation": F.col("position") > F.col("words_in_first_affiliation"),
        "is_one_word_alias": F.size("alias_words") == 1,
        "is_one_word_name": F.size("name_words") == 1,
        "word_position": F.log1p("position"),
        "word_length": F.log1p(F.length("word")),
        "word_frequency": F.log("n_aliases"),
        "alias_ambiguity": F.log("n_sharing"),
        "popularity": F.log1p("n_mentions"),
    }


def _train_and_score(pairs: DataFrame, model_dir: str | None) -> DataFrame:
    """Fit on the training pairs, save the model, and use it to add a ``confidence`` score to the other pairs."""
    training_df = pairs.filter("subset = 'training'")
    inference_df = pairs.filter("subset <> 'training'").drop("true_org_id")
    if training_df.isEmpty():
        return inference_df.withColumn("confidence", F.lit(0.0))
    labelled_df = training_df.withColumn(
        "label", (F.col("org_id") == F.col("true_org_id")).cast("double")
    )
    stages = [
        VectorAssembler(inputCols=list(_build_feature_columns()), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.001, maxIter=25),
    ]
    model_dir = model_dir or new_scratch_path(pairs.sparkSession, "linking-model")
    Pipeline(stages=stages).fit(labelled_df).save(model_dir)
    scored_df = PipelineModel.load(model_dir).transform(inference_df)
    return scored_df.withColumn(
        "confidence", F.round(vector_to_array("probability")[1], CONFIDENCE_DECIMALS)
    )
