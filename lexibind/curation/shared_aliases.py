"""Disambiguate organisations that share an alias, using study context.

Each piece of evidence is a ``kind`` and a ``value``, the id of an organisation, city or country. Evidence is
collected for each candidate of an alias and for each study, and candidates are ranked on the evidence that matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.operators.coding import Scope
from lexibind.operators.lookup import Lookup
from lexibind.operators.organisations import ALIAS_RESOLUTION_FILTER
from lexibind.operators.places import with_stated_country
from lexibind.operators.records import OBJECT_KEY, RECORD_KEY, data_objects, with_record
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Store

# Evidence linking a candidate to a study, strongest first: the study mentions the candidate elsewhere, uses it
# as a facility, has a site in one of its cities, or runs in one of its countries. ``kind`` indexes this list.
EVIDENCE_KINDS = ["contributor", "facility", "city", "country"]

_EVIDENCE_COLUMNS = ("kind", "value")
_HAS_SHARED_ALIAS = "alias.n_candidates > 1"


@owns_scratch
def resolve_shared_aliases_by_context(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Select an organisation for each pending row whose id would be resolved from a shared alias.

    ``default_org_id`` is the smallest id, which coding would assign. ``org_id`` is the candidate with the strongest
    evidence, with ties broken by unambiguous mention count. ``basis`` is the evidence kind, falling back to 'usage'
    or 'smallest_id'. Object rows use the object's study as context, or the object itself if it has no study.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    aliases_df = vocabulary.aliases.distinct()
    alias_stats_df = aliases_df.groupBy("match_name").agg(
        F.min("org_id").alias("org_id"), F.count("*").alias("n_candidates")
    )
    alias_lookup = Lookup(stage(alias_stats_df), "match_name")
    mentions_df = stage(_get_mention_context(store.read("org_mentions"), alias_lookup))
    candidates_df = stage(_get_alias_candidates(aliases_df, alias_lookup, mentions_df))
    ambiguous_df = mentions_df.filter("match_name is not null")
    matched_evidence_df = _match_evidence(
        ambiguous_df.select(*RECORD_KEY, "match_name").distinct(),
        stage(
            _select_best_candidates(
                _get_candidate_evidence(candidates_df, vocabulary),
                "match_name",
                *_EVIDENCE_COLUMNS,
            )
        ),
        stage(
            _get_record_evidence(
                mentions_df, store.read("study_places"), alias_lookup, vocabulary
            )
        ),
    )
    best_by_evidence = Lookup(
        _select_best_candidates(matched_evidence_df, *RECORD_KEY, "match_name"),
        *RECORD_KEY,
        "match_name",
    )
    best_by_usage = Lookup(
        _select_best_candidates(
            candidates_df.selectExpr("*", "int(null) as kind"), "match_name"
        ),
        "match_name",
    )
    basis = F.coalesce(
        F.get(F.lit(EVIDENCE_KINDS), "choice.kind"),
        F.when(F.col("choice.n_mentions") > 0, "usage").otherwise("smallest_id"),
    )
    return (
        ambiguous_df.transform(
            best_by_evidence.attach, *RECORD_KEY, "match_name", name="by_clues"
        )
        .transform(best_by_usage.attach, "match_name", name="by_usage")
        .withColumn("choice", F.coalesce("by_clues", "by_usage"))
        .select(
            "id",
            "data_source_id",
            "source_table",
            "match_name",
            "alias.n_candidates",
            F.col("alias.org_id").alias("default_org_id"),
            "choice.org_id",
            basis.alias("basis"),
        )
    )


def _unambiguous_org_id_sql(stored_id_col: str) -> str:
    """Return SQL for a row's organisation id, or null if its alias is shared and so cannot count as evidence."""
    return f"if({_HAS_SHARED_ALIAS}, null, coalesce(alias.org_id, {stored_id_col}))"


def _get_mention_context(mentions_df: DataFrame, alias_lookup: Lookup) -> DataFrame:
    """Return each mention's record key with its ``certain_id``, or its ``match_name`` if it is ambiguous."""
    study_by_object = Lookup.smallest(
        data_objects(mentions_df), *OBJECT_KEY, payload=["sd_sid"]
    )
    is_ambiguous = (
        f"{Scope.PENDING} and ({ALIAS_RESOLUTION_FILTER}) and {_HAS_SHARED_ALIAS}"
    )
    return (
        alias_lookup.attach(mentions_df, "lower(org_name)", name="alias")
        .selectExpr(
            "*",
            f"{_unambiguous_org_id_sql('org_id')} as certain_id",
            f"if({is_ambiguous}, lower(org_name), null) as match_name",
        )
        .filter("certain_id is not null or match_name is not null")
        .transform(study_by_object.attach, *OBJECT_KEY, name="object")
        .withColumn("sd_sid", F.coalesce("sd_sid", "object.sd_sid"))
        .transform(with_record, "sd_sid is not null")
        .select("id", "source_table", *RECORD_KEY, "certain_id", "match_name", "alias")
    )


def _get_alias_candidates(
    aliases_df: DataFrame, alias_lookup: Lookup, mentions_df: DataFrame
) -> DataFrame:
    """Return each candidate ``org_id`` of a shared ``match_name``, with its unambiguous mention count."""
    usage_lookup = Lookup(mentions_df.groupBy("certain_id").count(), "certain_id")
    return (
        alias_lookup.attach(aliases_df, "match_name", name="alias")
        .filter(_HAS_SHARED_ALIAS)
        .transform(usage_lookup.attach, "org_id", name="usage")
        .selectExpr("match_name", "org_id", "coalesce(usage.count, 0) as n_mentions")
    )


def _unpivot_evidence(
    df: DataFrame, id_cols: Sequence[str], **expr_by_kind: str
) -> DataFrame:
    evidence_structs = ", ".join(
        f"struct({EVIDENCE_KINDS.index(kind)} as kind, {expr} as value)"
        for kind, expr in expr_by_kind.items()
    )
    return df.selectExpr(*id_cols, f"inline(array({evidence_structs}))").filter(
        "value is not null"
    )


def _get_candidate_evidence(
    candidates_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the evidence that would support each candidate."""
    location_lookup = Lookup(
        vocabulary.places("org_locations")
        .select("org_id", "city_id", "country_id")
        .distinct(),
        "org_id",
    )
    candidate_locations_df = location_lookup.attach(
        candidates_df, "org_id", name="seat"
    )
    return _unpivot_evidence(
        candidate_locations_df,
        candidates_df.columns,
        contributor="org_id",
        facility="org_id",
        city="seat.city_id",
        country="seat.country_id",
    )


def _get_record_evidence(
    mentions_df: DataFrame,
    places_df: DataFrame,
    alias_lookup: Lookup,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return the distinct evidence found in each record's mentions and places."""
    places_df = (
        with_stated_country(places_df, vocabulary)
        .transform(alias_lookup.attach, "lower(facility)", name="alias")
        .transform(
            vocabulary.city_by_alias.attach,
            "lower(city_name)",
            "country_id",
            name="city",
        )
        .transform(with_record, "true")
    )
    city_id_expr = "coalesce(city_id, city.city_id)"
    place_evidence_df = _unpivot_evidence(
        places_df,
        RECORD_KEY,
        facility=_unambiguous_org_id_sql("facility_org_id"),
        city=city_id_expr,
        country="country_id",
    )
    return (
        _unpivot_evidence(mentions_df, RECORD_KEY, contributor="certain_id")
        .union(place_evidence_df)
        .distinct()
    )


def _match_evidence(
    pairs_df: DataFrame, alias_evidence_df: DataFrame, record_evidence_df: DataFrame
) -> DataFrame:
    """Return the evidence common to both sides of each (record, alias) pair, with the candidate it supports.

    A study may have thousands of evidence rows, and an alias thousands of candidates. To limit join fan-out,
    each pair expands only its smaller evidence set and looks those rows up in the larger one.
    """

    def build_count_lookup(evidence_df: DataFrame, *key_cols: str) -> Lookup:
        return Lookup(evidence_df.groupBy(*key_cols).count(), *key_cols)

    def join_evidence(
        df: DataFrame, evidence_df: DataFrame, *key_cols: str
    ) -> DataFrame:
        joined_df = Lookup(
            evidence_df.select(*key_cols, *_EVIDENCE_COLUMNS), *key_cols
        ).attach(df, *key_cols, name="clue", how="inner")
        return joined_df.select(*pairs_df.columns, "clue.*")

    counts_df = build_count_lookup(alias_evidence_df, "match_name").attach(
        pairs_df, "match_name", name="of_alias", how="inner"
    )
    counts_df = build_count_lookup(record_evidence_df, *RECORD_KEY).attach(
        counts_df, *RECORD_KEY, name="of_record", how="inner"
    )
    return (
        join_evidence(
            counts_df.filter("of_alias.count <= of_record.count"),
            alias_evidence_df,
            "match_name",
        )
        .transform(
            Lookup(record_evidence_df, *RECORD_KEY, *_EVIDENCE_COLUMNS).matched,
            *RECORD_KEY,
            *_EVIDENCE_COLUMNS,
        )
        .union(
            join_evidence(
                counts_df.filter("of_alias.count > of_record.count"),
                record_evidence_df,
                *RECORD_KEY,
            )
        )
        .transform(
            Lookup(alias_evidence_df, "match_name", *_EVIDENCE_COLUMNS).attach,
            "match_name",
            *_EVIDENCE_COLUMNS,
            name="rival",
            how="inner",
        )
        .select(*pairs_df.columns, "kind", "rival.*")
    )


def _select_best_candidates(candidates_df: DataFrame, *key: str) -> DataFrame:
    """Select the top candidate per ``key``, ranked by strongest evidence, most mentions, then smallest id."""
    best_candidate = F.expr(
        "min_by(struct(kind, n_mentions, org_id), struct(kind, -n_mentions, org_id)) as best"
    )
    payload_cols = [
        f"best.{name}" for name in ("kind", "n_mentions", "org_id") if name not in key
    ]
    return candidates_df.groupBy(*key).agg(best_candidate).select(*key, *payload_cols)
