"""Table schemas and the type codes used in their rows.

Tables from all data sources are unioned and distinguished by ``data_source_id``. Source tables with similar schemas
are also unioned, distinguished by ``source_table``, as are vocabularies, by ``vocabulary``. ``sd_sid`` identifies a
study and ``sd_oid`` a data object; both are unique only within a source. Timestamps are timezone-naive UTC.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()

# Values of contrib_type_id: the role of an organisation in a study.
SPONSOR_ROLE = 54
FUNDER_ROLE = 58
UNQUEUED_ROLE = 70
SPONSOR_AND_FUNDER_ROLE = 112

# The qualifier_id of aliases excluded from matching, the topic_type_id of keywords that name a country,
# and the identifier_type_id of publisher-issued identifiers.
EXCLUDED_ALIAS = 10
GEOGRAPHIC_TOPIC = 16
PUBLISHER_IDENTIFIER = 34


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _build_coded_schema(**types: DataType) -> StructType:
    return _build_schema(
        id=BIGINT, data_source_id=BIGINT, **types, added_on=TIME, coded_on=TIME
    )


IMPORTED_SCHEMAS = {
    "org_mentions": _build_coded_schema(
        source_table=TEXT,
        sd_sid=TEXT,
        sd_oid=TEXT,
        contrib_type_id=INT,
        identifier_type_id=INT,
        org_name=TEXT,
        org_id=BIGINT,
        ror_id=TEXT,
    ),
    "journal_details": _build_coded_schema(
        sd_oid=TEXT, journal_nlm_id=TEXT, publisher=TEXT, publisher_id=BIGINT
    ),
    "study_places": _build_coded_schema(
        source_table=TEXT,
        sd_sid=TEXT,
        facility=TEXT,
        facility_org_id=BIGINT,
        facility_ror_id=TEXT,
        city_name=TEXT,
        city_id=BIGINT,
        country_name=TEXT,
        country_id=BIGINT,
    ),
    "topics": _build_coded_schema(
        source_table=TEXT,
        sd_sid=TEXT,
        sd_oid=TEXT,
        topic_type_id=INT,
        original_value=TEXT,
        original_ct_type_id=INT,
        original_ct_code=TEXT,
        mesh_code=TEXT,
        mesh_value=TEXT,
    ),
    "study_conditions": _build_coded_schema(
        sd_sid=TEXT,
        original_value=TEXT,
        original_ct_type_id=INT,
        original_ct_code=TEXT,
        icd_code=TEXT,
        icd_name=TEXT,
    ),
    "studies": _build_schema(
        id=BIGINT, data_source_id=BIGINT, sd_sid=TEXT, added_on=TIME
    ),
    "source_data": _build_schema(
        id=BIGINT,
        data_source_id=BIGINT,
        sd_sid=TEXT,
        sd_oid=TEXT,
        for_testing=BOOLEAN,
        last_coding_id=BIGINT,
        last_coded=TIME,
    ),
    "source_parameters": _build_schema(
        id=BIGINT,
        source_type=TEXT,
        database_name=TEXT,
        has_study_tables=BOOLEAN,
        has_study_organisations=BOOLEAN,
        has_study_people=BOOLEAN,
        has_study_countries=BOOLEAN,
        has_study_locations=BOOLEAN,
        has_study_topics=BOOLEAN,
        has_study_conditions=BOOLEAN,
        has_object_identifiers=BOOLEAN,
        has_object_instances=BOOLEAN,
        has_object_people=BOOLEAN,
        has_object_organisations=BOOLEAN,
        has_journal_details=BOOLEAN,
    ),
    "organisations": _build_schema(id=BIGINT, default_name=TEXT, ror_id=TEXT),
    "org_names": _build_schema(org_id=BIGINT, name=TEXT, qualifier_id=INT),
    "place_lookup": _build_schema(
        vocabulary=TEXT,
        alt_name=TEXT,
        org_id=BIGINT,
        city_id=BIGINT,
        city_name=TEXT,
        country_id=BIGINT,
        country_name=TEXT,
    ),
    "term_lookup": _build_schema(
        vocabulary=TEXT,
        entry=TEXT,
        entry_type_id=INT,
        code=TEXT,
        term=TEXT,
        org_id=BIGINT,
    ),
}

# Maps each vocabulary table to the table holding its next release. Places and terms are unioned in one table.
REVISED_TABLES = {
    "organisations": "revised_organisations",
    "org_names": "revised_org_names",
    "place_lookup": "revised_lookups",
    "term_lookup": "revised_lookups",
}

# Lineage columns of a condition: the stored row it was derived from, and its position in a split compound value.
LINEAGE_SCHEMA = _build_schema(origin_table=TEXT, origin_id=BIGINT, piece=INT)

# Reserved column names: coding adds these internally, so imported rows must not contain them.
WORKING_COLUMNS = {
    *LINEAGE_SCHEMA.names,
    "change_type",
    "deleted",
    "hit",
    "in_cohort",
    "is_settled",
    "misled",
    "stored",
}

_OCCURRENCE_STATS_SCHEMA = _build_schema(
    number_of=BIGINT, first_seen=TIME, last_seen=TIME
)
_CHANGE_TYPE_FIELD = StructField("change_type", TEXT)

DERIVED_SCHEMAS = {
    "review_queue": _build_schema(
        queue_name=TEXT,
        data_source_id=BIGINT,
        source_table=TEXT,
        raw_value=TEXT,
        number_of=BIGINT,
    ),
    "coverage": _build_schema(
        run_time=TIME,
        data_source_id=BIGINT,
        source_table=TEXT,
        field_name=TEXT,
        n_rows=BIGINT,
        n_coded=BIGINT,
        pct=DOUBLE,
    ),
    "coding_events": _build_schema(
        data_source_id=BIGINT,
        event_id=BIGINT,
        time_started=TIME,
        time_ended=TIME,
        num_orgs_to_match=BIGINT,
        num_countries_to_match=BIGINT,
        num_cities_to_match=BIGINT,
        num_topics_to_match=BIGINT,
        num_conditions_to_match=BIGINT,
        num_publishers_to_match=BIGINT,
    ),
    "delivered_files": _build_schema(
        delivery=INT, table_name=TEXT, digest=TEXT, n_rows=BIGINT, path=TEXT
    ),
    "delivered_packings": _build_schema(table_name=TEXT, digest=TEXT),
    "open_studies": _build_schema(data_source_id=BIGINT, sd_sid=TEXT),
    "undone_codings": _build_schema(
        run_time=TIME,
        table_name=TEXT,
        id=BIGINT,
        match_name=TEXT,
        reason=TEXT,
        old_org_id=BIGINT,
        org_name=TEXT,
        org_id=BIGINT,
        ror_id=TEXT,
        city_name=TEXT,
        city_id=BIGINT,
        country_name=TEXT,
        country_id=BIGINT,
        coded_on=TIME,
    ),
    "topic_changes": StructType([*IMPORTED_SCHEMAS["topics"], _CHANGE_TYPE_FIELD]),
    "condition_changes": StructType(
        [*IMPORTED_SCHEMAS["study_conditions"], *LINEAGE_SCHEMA, _CHANGE_TYPE_FIELD]
    ),
    "faulty_rows": _build_schema(
        table_name=TEXT,
        id=BIGINT,
        data_source_id=BIGINT,
        source_table=TEXT,
        parent_key=TEXT,
        problem=TEXT,
    ),
    "alias_lookups": _build_schema(
        vocabulary=TEXT,
        match_name=TEXT,
        within_country_id=BIGINT,
        target_id=BIGINT,
        n_targets=BIGINT,
    ),
    "study_profiles": _build_schema(
        data_source_id=BIGINT,
        sd_sid=TEXT,
        sponsor_ids=ArrayType(BIGINT),
        funder_ids=ArrayType(BIGINT),
        country_ids=ArrayType(BIGINT),
        mesh_codes=ArrayType(TEXT),
        icd_codes=ArrayType(TEXT),
        n_children=BIGINT,
        n_uncoded=BIGINT,
    ),
    "topic_tallies": _build_schema(
        data_source_id=BIGINT,
        topic_value=TEXT,
        all_rows=_OCCURRENCE_STATS_SCHEMA,
        stamped_rows=_OCCURRENCE_STATS_SCHEMA,
    ),
    "live_topic_queue": StructType(
        [
            *_build_schema(data_source_id=BIGINT, topic_value=TEXT),
            *_OCCURRENCE_STATS_SCHEMA,
        ]
    ),
    "country_tallies": _build_schema(
        data_source_id=BIGINT,
        week_start=TIME,
        match_name=TEXT,
        n_rows=BIGINT,
        n_with_id=BIGINT,
    ),
    "weekly_coverage": _build_schema(
        data_source_id=BIGINT,
        week_start=TIME,
        n_rows=BIGINT,
        n_coded=BIGINT,
        pct=DOUBLE,
    ),
    "role_merges": _build_schema(
        data_source_id=BIGINT,
        sd_sid=TEXT,
        org_id=BIGINT,
        uncoded_name=TEXT,
        sponsor_row_id=BIGINT,
        funder_row_id=BIGINT,
    ),
    "pending_objects": _build_schema(id=BIGINT, data_source_id=BIGINT, sd_oid=TEXT),
    "object_publishers": _build_schema(
        id=BIGINT,
        data_source_id=BIGINT,
        sd_oid=TEXT,
        publisher_id=BIGINT,
        publisher=TEXT,
        n_journal_rows=BIGINT,
    ),
}

SCHEMAS = IMPORTED_SCHEMAS | DERIVED_SCHEMAS


@dataclass(frozen=True)
class CodedTable:
    """Metadata for a table whose free text is coded: its main text column, code column and source tables."""

    text: str
    code: str
    source_tables: tuple[str, ...]


CODED_TABLES = {
    "org_mentions": CodedTable(
        "org_name",
        "org_id",
        (
            "study_identifiers",
            "study_organisations",
            "study_people",
            "data_objects",
            "object_identifiers",
            "object_instances",
            "object_organisations",
            "object_people",
        ),
    ),
    "journal_details": CodedTable("publisher", "publisher_id", ("journal_details",)),
    "study_places": CodedTable(
        "country_name", "country_id", ("study_countries", "study_locations")
    ),
    "topics": CodedTable(
        "original_value", "mesh_code", ("study_topics", "object_topics")
    ),
    "study_conditions": CodedTable("original_value", "icd_code", ("study_conditions",)),
}

# The columns that a run may update in a stored row.
MUTABLE_COLUMNS = {
    "org_mentions": ("contrib_type_id", "org_name", "org_id", "ror_id", "coded_on"),
    "journal_details": ("publisher", "publisher_id", "coded_on"),
    "study_places": (
        *("facility", "facility_org_id", "facility_ror_id"),
        *("city_name", "city_id", "country_name", "country_id", "coded_on"),
    ),
    "topics": ("topic_type_id", "mesh_code", "mesh_value", "coded_on"),
    "study_conditions": ("icd_code", "icd_name", "coded_on"),
    "source_data": ("last_coding_id", "last_coded"),
}


def with_source_table(df: DataFrame, table: str) -> DataFrame:
    """``rows`` of ``table`` with a ``source_table``: the table's own name, unless it stacks several."""
    return (
        df
        if "source_table" in df.columns
        else df.withColumn("source_table", F.lit(table))
    )
