"""Ingestion and export jobs: validate and partition source data, and publish tables for downstream use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.operators.records import (
    RECORD_KEY,
    STUDY_KEY,
    build_record_lookup,
    with_parent,
)
from lexibind.operators.roles import CONTRIBUTOR_FILTER
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.folders import (
    FOLDER_TABLES,
    read_source_folders,
    write_source_folders,
)
from lexibind.sources.schemas import (
    CODED_TABLES,
    FUNDER_ROLE,
    SPONSOR_ROLE,
    SPONSOR_AND_FUNDER_ROLE,
    with_source_table,
)
from lexibind.sources.scratch import new_scratch_path, owns_scratch
from lexibind.sources.store import Store
from lexibind.sources.tables import union_tables


@owns_scratch
def load_source_folders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write the data under ``root`` as one folder per source and table, then read it back and profile it.

    The profile counts rows, plus nulls, empty strings and characters in each table's main text column, so that
    the loaded data can be reconciled with its source.
    """
    store = Store(spark, data_dir, store_dir)
    root = root or new_scratch_path(spark, "source-folders")
    write_source_folders(
        spark, {table: store.read(table) for table in FOLDER_TABLES}, root
    )
    text_col_by_table = {table: spec.text for table, spec in CODED_TABLES.items()} | {
        "studies": "sd_sid"
    }
    text_lengths_df = union_tables(
        with_source_table(df, table).select(
            "data_source_id",
            "source_table",
            "id",
            F.length(text_col_by_table[table]).alias("length"),
        )
        for table, df in read_source_folders(spark, root).items()
    )
    return text_lengths_df.groupBy("data_source_id", "source_table").agg(
        F.count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_if(F.isnull("length")).alias("n_null"),
        F.count_if(F.col("length") == 0).alias("n_empty"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("n_chars"),
    )


@owns_scratch
def validate_source_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return the rows with an unregistered source or a missing parent study or object."""
    store = Store(spark, data_dir, store_dir)

    def read_foreign_keys(table: str) -> DataFrame:
        df = with_parent(with_source_table(store.read(table), table), table)
        return df.selectExpr(
            f"'{table}' as table_name", "id", "source_table", *RECORD_KEY
        )

    source_lookup = Lookup(store.read("source_parameters").select("id"), "id")
    parent_lookup = build_record_lookup(
        store.read("studies"), store.read("org_mentions")
    )
    problem = (
        F.when(F.isnull("source"), "unknown_source")
        .when(F.isnull("record_key"), "no_key")
        .when(F.isnull("parent"), "no_parent")
    )
    invalid_df = (
        union_tables(map(read_foreign_keys, CODED_TABLES))
        .transform(source_lookup.attach, "data_source_id", name="source")
        .transform(parent_lookup.attach, *RECORD_KEY, name="parent")
        .withColumns({"parent_key": F.col("record_key"), "problem": problem})
        .filter("problem is not null")
        .drop("record_type", "record_key", "source", "parent")
    )
    with store.release() as release:
        release.overwrite("faulty_rows", invalid_df)
    return store.read("faulty_rows")


@owns_scratch
def publish_alias_lookups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return the organisation, country and city aliases as lookups with one row per key.

    ``target_id`` is the id that coding assigns, and ``n_targets`` is the number of distinct candidate ids.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    cities_df = vocabulary.places("city_names").filter("country_id is not null")
    alias_dfs = [
        vocabulary.aliases.withColumns(
            {"vocabulary": F.lit("org_names"), "target": F.col("org_id")}
        ),
        vocabulary.places("country_names").withColumn("target", F.col("country_id")),
        cities_df.withColumns(
            {"within_country_id": F.col("country_id"), "target": F.col("city_id")}
        ),
    ]
    lookups_df = (
        union_tables(alias_dfs)
        .filter("match_name is not null and target is not null")
        .groupBy("vocabulary", "match_name", "within_country_id")
        .agg(
            F.min("target").alias("target_id"),
            F.count_distinct("target").alias("n_targets"),
        )
    )
    with store.release() as release:
        release.overwrite("alias_lookups", lookups_df)
    return store.read("alias_lookups")


@owns_scratch
def build_coded_study_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return one record per study with all its codes and a count of its uncoded child rows.

    Studies and their child rows are unioned and aggregated together to avoid joins. Only distinct codes
    are shuffled, regardless of how many rows a study has.
    """
    store = Store(spark, data_dir, store_dir)

    def read_child_rows(
        table: str, condition: str = "true", *extra_cols: str
    ) -> DataFrame:
        code_col = CODED_TABLES[table].code
        return (
            store.read(table)
            .filter(condition)
            .select(
                *STUDY_KEY,
                code_col,
                *extra_cols,
                F.isnull(code_col).alias("is_uncoded"),
            )
        )

    def collect_sorted_set(codes: Column | str) -> Column:
        return F.sort_array(F.collect_set(codes))

    def org_id_for_role(role: int) -> Column:
        return F.when(
            F.col("contrib_type_id").isin(role, SPONSOR_AND_FUNDER_ROLE),
            F.col("org_id"),
        )

    input_dfs = [
        store.read("studies").select(*STUDY_KEY, F.lit(True).alias("is_study")),
        read_child_rows("org_mentions", CONTRIBUTOR_FILTER, "contrib_type_id"),
        read_child_rows("study_places"),
        read_child_rows("topics", "source_table = 'study_topics'"),
        read_child_rows("study_conditions"),
    ]
    profiles_df = (
        union_tables(input_dfs)
        .filter("sd_sid is not null")
        .groupBy(*STUDY_KEY)
        .agg(
            F.bool_or("is_study").alias("is_stored"),
            collect_sorted_set(org_id_for_role(SPONSOR_ROLE)).alias("sponsor_ids"),
            collect_sorted_set(org_id_for_role(FUNDER_ROLE)).alias("funder_ids"),
            collect_sorted_set("country_id").alias("country_ids"),
            collect_sorted_set("mesh_code").alias("mesh_codes"),
            collect_sorted_set("icd_code").alias("icd_codes"),
            F.count("is_uncoded").alias("n_children"),
            F.count_if("is_uncoded").alias("n_uncoded"),
        )
        .filter("is_stored")
        .drop("is_stored")
    )
    with store.release() as release:
        release.overwrite("study_profiles", profiles_df)
    return store.read("study_profiles")
