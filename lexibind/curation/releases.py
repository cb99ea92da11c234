"""Impact report for upgrading to the next vocabulary release."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.operators.vocabulary import USABLE_ALIAS_FILTER
from lexibind.sources.schemas import CODED_TABLES, REVISED_TABLES, SCHEMAS
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Store
from lexibind.sources.tables import read_parquet, union_tables, table_path

KEY = ("vocabulary", "match_key", "scope_id")


class _VocabularySpec(NamedTuple):
    """A vocabulary's source table, with SQL expressions for its match key, target and optional key scope."""

    table: str
    key: str
    target: str
    scope: str = "null"


class _UsageSpec(NamedTuple):
    """The coded table matched against a vocabulary, with SQL expressions for its match key and scope."""

    table: str
    key: str
    scope: str = "null"


VOCABULARIES = {
    "organisations": (
        _VocabularySpec("organisations", "id", "default_name"),
        _UsageSpec("org_mentions", "org_id"),
    ),
    "org_names": (
        _VocabularySpec("org_names", "lower(name)", "org_id"),
        _UsageSpec("org_mentions", "lower(org_name)"),
    ),
    "org_locations": (
        _VocabularySpec("place_lookup", "org_id", "city_id"),
        _UsageSpec("study_places", "facility_org_id"),
    ),
    "country_names": (
        _VocabularySpec("place_lookup", "lower(alt_name)", "country_id"),
        _UsageSpec("study_places", "lower(country_name)"),
    ),
    "city_names": (
        _VocabularySpec("place_lookup", "lower(alt_name)", "city_id", "country_id"),
        _UsageSpec("study_places", "lower(city_name)", "country_id"),
    ),
    "mesh": (
        _VocabularySpec("term_lookup", "entry", "code"),
        _UsageSpec("topics", "lower(original_value)"),
    ),
    "icd_terms": (
        _VocabularySpec("term_lookup", "lower(entry)", "code"),
        _UsageSpec("study_conditions", "lower(original_value)"),
    ),
    "icd_codes": (
        _VocabularySpec("term_lookup", "entry", "code", "entry_type_id"),
        _UsageSpec("study_conditions", "original_ct_code", "original_ct_type_id"),
    ),
    "periodicals": (
        _VocabularySpec("term_lookup", "entry", "org_id"),
        _UsageSpec("journal_details", "journal_nlm_id"),
    ),
}


@owns_scratch
def compare_vocabulary_releases(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each key added, removed or remapped by the revised vocabularies, with affected row counts.

    A key with several targets resolves to the smallest, as in coding. ``n_pending`` counts rows affected
    in the next run, and ``n_stamped`` counts rows affected only by a recode.
    """
    store = Store(spark, data_dir, store_dir)

    def read_entries(table: str) -> DataFrame:
        revised_df = read_parquet(
            spark, table_path(data_dir, REVISED_TABLES[table]), SCHEMAS[table]
        )
        combined_df = (
            store.read(table)
            .withColumn("is_new", F.lit(False))
            .union(revised_df.withColumn("is_new", F.lit(True)))
        )
        return _select_vocabulary_entries(combined_df, table)

    changes_df = stage(
        union_tables(map(read_entries, REVISED_TABLES))
        .groupBy(*KEY)
        .agg(
            F.expr("min(target) filter (where not is_new)")["text"].alias("old_target"),
            F.expr("min(target) filter (where is_new)")["text"].alias("new_target"),
        )
        .filter("not old_target <=> new_target")
    )
    usages_df = union_tables(
        _select_vocabulary_usages(store.read(table), table) for table in CODED_TABLES
    )
    counts_df = (
        Lookup.of_keys(changes_df, *KEY[:2])
        .matched(usages_df, *KEY[:2])
        .groupBy(F.struct(*KEY).alias("key"))
        .agg(
            F.count_if(F.isnull("coded_on")).alias("n_pending"),
            F.count("coded_on").alias("n_stamped"),
        )
    )
    return changes_df.join(
        counts_df, F.struct(*KEY) == F.col("key"), "left"
    ).selectExpr(
        *KEY,
        "if(old_target is null, 'added', if(new_target is null, 'removed', 'changed')) as change_type",
        "old_target",
        "new_target",
        *(
            f"coalesce({count_col}, 0) as {count_col}"
            for count_col in ("n_pending", "n_stamped")
        ),
    )


def _select_vocabulary_entries(df: DataFrame, table: str) -> DataFrame:
    """Select the keys and targets of every vocabulary in ``table``. Numeric targets sort numerically."""
    column_types = dict(df.dtypes)

    def build_when_clause(name: str, spec: _VocabularySpec) -> str:
        vocabulary_filter = {
            "organisations": "true",
            "org_names": USABLE_ALIAS_FILTER,
        }.get(name, f"vocabulary = '{name}'")
        not_null_filter = " and ".join(
            f"{expr} is not null" for expr in spec[1:] if expr != "null"
        )
        numeric_sort_key = (
            spec.target if column_types[spec.target] == "bigint" else "0L"
        )
        target_expr = f"struct({numeric_sort_key} as number, string({spec.target}) as text) as target"
        return f"when {vocabulary_filter} and {not_null_filter} then array(struct({_key_columns_sql(name, spec)}, {target_expr}))"

    when_clauses = " ".join(
        build_when_clause(name, spec)
        for name, (spec, _) in VOCABULARIES.items()
        if spec.table == table
    )
    return df.selectExpr("is_new", f"inline(case {when_clauses} end)")


def _select_vocabulary_usages(df: DataFrame, table: str) -> DataFrame:
    """Explode each row of a coded table into one row per vocabulary it is matched against."""
    key_structs = ", ".join(
        f"struct({_key_columns_sql(name, spec)})"
        for name, (_, spec) in VOCABULARIES.items()
        if spec.table == table
    )
    return df.selectExpr("id", "coded_on", f"inline(array({key_structs}))")


def _key_columns_sql(vocabulary: str, spec: _VocabularySpec | _UsageSpec) -> str:
    return f"'{vocabulary}' as vocabulary, string({spec.key}) as match_key, bigint({spec.scope}) as scope_id"
