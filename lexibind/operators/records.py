"""Studies and data objects, the parent records of all other rows, and test cohort selection.

A record is identified by its source, its ``record_type`` ('study' or 'object') and its ``record_key``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup

STUDY_KEY = ("data_source_id", "sd_sid")
OBJECT_KEY = ("data_source_id", "sd_oid")
RECORD_KEY = ("data_source_id", "record_type", "record_key")


def with_record(rows: DataFrame, is_study: str) -> DataFrame:
    """Add ``record_type`` and ``record_key``, using ``sd_sid`` where ``is_study`` is true, otherwise ``sd_oid``."""
    study_key, object_key = (
        key if key in rows.columns else "null" for key in ("sd_sid", "sd_oid")
    )
    return rows.selectExpr(
        "*",
        f"if({is_study}, 'study', 'object') as record_type",
        f"if({is_study}, {study_key}, {object_key}) as record_key",
    )


def with_parent(rows: DataFrame, table: str) -> DataFrame:
    """Add the parent record columns to a coded table: a study for ``study_*`` tables, otherwise an object."""
    source_table = "source_table" if "source_table" in rows.columns else f"'{table}'"
    return with_record(rows, f"startswith({source_table}, 'study_')")


def data_objects(mentions: DataFrame) -> DataFrame:
    """Return the ``org_mentions`` rows that represent the data objects themselves."""
    return mentions.filter("source_table = 'data_objects'")


def build_record_lookup(studies: DataFrame, mentions: DataFrame) -> Lookup:
    """Build a lookup of the keys of all stored studies and objects."""
    return Lookup.of_keys(
        _union_record_keys(studies, data_objects(mentions)), *RECORD_KEY
    )


def get_cohort_members(
    tracking: DataFrame, registry: DataFrame, studies: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return the keys of the records that a test run may recode.

    For a study source these are the stored studies flagged for testing, and their objects. For any other
    source they are the stored objects that are flagged directly.
    """
    sources = Lookup(registry.select("id", "source_type"), "id")
    flagged = sources.attach(
        tracking.filter("for_testing"), "data_source_id", name="source", how="inner"
    )
    in_study_source = F.col("source.source_type").eqNullSafe("study")
    objects = data_objects(mentions)

    def semi_join(
        rows: DataFrame, keys_df: DataFrame, join_keys: tuple[str, str]
    ) -> DataFrame:
        return Lookup.of_keys(keys_df, *join_keys).matched(rows, *join_keys)

    flagged_studies = semi_join(studies, flagged.filter(in_study_source), STUDY_KEY)
    study_objects = semi_join(objects, flagged_studies, STUDY_KEY)
    flagged_objects = semi_join(objects, flagged.filter(~in_study_source), OBJECT_KEY)
    members = _union_record_keys(
        flagged_studies, study_objects.unionByName(flagged_objects)
    )
    return members.filter("record_key is not null").distinct()


def flag_cohort(rows: DataFrame, table: str, cohort: Lookup) -> DataFrame:
    """Add the ``in_cohort`` flag used by ``Scope.COHORT`` to the rows of a coded table."""
    joined = cohort.attach(with_parent(rows, table), *RECORD_KEY, name="in_cohort")
    return joined.withColumn("in_cohort", F.isnotnull("in_cohort")).drop(
        "record_type", "record_key"
    )


def _union_record_keys(studies: DataFrame, objects: DataFrame) -> DataFrame:
    return (
        with_record(studies, "true")
        .select(*RECORD_KEY)
        .union(with_record(objects, "false").select(*RECORD_KEY))
    )
