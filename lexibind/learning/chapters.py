"""Predict the disease chapter (the first character of a disease code) for uncoded records.

Chapters are used to route work to the curator for that field. Both jobs hold out a fixed subset of the labelled
rows and return its predictions alongside the true chapter, so the accuracy of each run can be evaluated.
Naive Bayes needs only counts: it trains in one pass and produces the same model under any partitioning. Its
confidence is suitable for ranking predictions but is not a calibrated probability.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import most_frequent
from lexibind.functions.text import char_ngrams, is_list, words
from lexibind.operators.records import STUDY_KEY
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import new_scratch_path, owns_scratch, stage
from lexibind.sources.store import Store

HASHED_FEATURES = 2**16


@owns_scratch
def learn_condition_chapters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on character n-grams of the disease terms and predict a chapter for each unmatched condition.

    Terms whose length is a multiple of 5 are held out.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    examples = (
        vocabulary.terms("icd_terms")
        .filter((F.col("match_name") != "") & _is_single_code("code"))
        .groupBy(F.col("match_name").alias("phrase"))
        .agg(_extract_chapter(F.min("code")).alias("true_chapter"))
        .withColumn(
            "subset",
            F.when(F.length("phrase") % 5 == 0, "holdout").otherwise("training"),
        )
    )
    unmatched = (
        store.read("study_conditions")
        .filter(F.isnull("icd_code") & (F.col("original_value") != ""))
        .select(
            F.lower("original_value").alias("phrase"),
            F.lit("unmatched").alias("subset"),
        )
        .distinct()
        .transform(vocabulary.all_diseases_by_text.unmatched, "phrase")
    )
    padded = F.concat(F.lit(" "), F.array_join(words("phrase"), " "), F.lit(" "))
    phrases = examples.unionByName(unmatched, allowMissingColumns=True).select(
        "phrase",
        "subset",
        "true_chapter",
        F.concat(char_ngrams(padded, 4), char_ngrams(padded, 6)).alias("tokens"),
    )
    return _train_and_predict(phrases, NaiveBayes(smoothing=0.02), model_dir)


@owns_scratch
def learn_study_chapter_from_topics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the words in each study's topics and predict the main chapter of uncoded studies.

    Studies whose key ends in 0 or 5 are held out. Complement naive Bayes is used because it best handles
    the class imbalance between chapters.
    """
    store = Store(spark, data_dir, store_dir)
    labels = (
        store.read("study_conditions")
        .filter(_is_single_code("icd_code"))
        .groupBy(*STUDY_KEY, _extract_chapter(F.col("icd_code")).alias("chapter"))
        .count()
        .groupBy(*STUDY_KEY)
        .agg(most_frequent("chapter", "count").alias("true_chapter"))
    )
    # Hash words before collect_set so the set size is bounded regardless of how many topics a study has.
    topic_tokens = (
        store.read("topics")
        .filter(
            "source_table = 'study_topics' and sd_sid is not null and original_value is not null"
        )
        .select(*STUDY_KEY, F.explode_outer(words("original_value")).alias("word"))
        .groupBy(*STUDY_KEY)
        .agg(F.collect_set(F.pmod(F.hash("word"), HASHED_FEATURES)).alias("tokens"))
    )
    subset = (
        F.when(F.isnull("true_chapter"), "uncoded")
        .when(F.substring("sd_sid", -1, 1).isin("0", "5"), "holdout")
        .otherwise("training")
    )
    studies = topic_tokens.join(labels, list(STUDY_KEY), "left").select(
        *STUDY_KEY, subset.alias("subset"), "true_chapter", "tokens"
    )
    return _train_and_predict(studies, NaiveBayes(modelType="complement"), model_dir)


def predict_chapters(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace the ``tokens`` column of ``df`` with ``predicted_chapter`` and ``confidence``."""
    chapters = F.lit(list(model.stages[0].labels))
    return model.transform(df).select(
        *df.drop("tokens").columns,
        chapters[F.col("prediction").cast("int")].alias("predicted_chapter"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _train_and_predict(
    df: DataFrame, classifier: NaiveBayes, model_dir: str | None
) -> DataFrame:
    """Fit on the training ``subset``, save the model, and predict all other rows with the saved model."""
    df = stage(df)
    training_df = df.filter("subset = 'training'").select(
        F.col("true_chapter").alias("chapter"), "tokens"
    )
    inference_df = df.filter("subset <> 'training'")
    if training_df.isEmpty():
        return inference_df.drop("tokens").withColumns(
            {
                "predicted_chapter": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    stages = [
        StringIndexer(
            inputCol="chapter", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        classifier,
    ]
    model_dir = model_dir or new_scratch_path(df.sparkSession, "chapter-model")
    Pipeline(stages=stages).fit(training_df).save(model_dir)
    return predict_chapters(PipelineModel.load(model_dir), inference_df)


def _is_single_code(code: str) -> Column:
    return (F.col(code) != "") & ~is_list(code)


def _extract_chapter(code: Column) -> Column:
    return F.substring(code, 1, 1)
