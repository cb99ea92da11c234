"""Tests for individual coding rules against hand-computed results."""

import pytest

from lexibind.jobs import organisations, places, review, terms
from tests.support import EARLIER, NOW, to_multiset, make_records
from tests.vocabularies import VOCABULARIES


def collect_sorted_by_id(df, columns):
    return [tuple(row) for row in df.orderBy("id").select(columns.split()).collect()]


def test_codes_organisation_names(spark, tables):
    cases = {
        ("study_people", "ACME", None, None, None): ("Acme Institute", 1, "ror1", NOW),
        ("study_people", "Acme ", None, None, None): ("Acme ", None, None, None),
        ("study_people", "Hidden", None, None, None): ("Hidden", None, None, None),
        ("study_people", "Blank", None, None, None): ("Blank", None, None, None),
        ("study_people", None, None, None, None): (None, None, None, None),
        ("study_people", "Twin", None, None, None): ("Acme Institute", 1, "ror1", NOW),
        ("study_people", "Ghost", None, None, None): ("Ghost", 9, None, None),
        ("study_people", "Beta", None, "old", None): ("Beta Clinic", 2, None, NOW),
        ("study_people", "Acme", None, None, EARLIER): ("Acme", None, None, EARLIER),
        ("study_people", "Acme", 2, None, None): ("Beta Clinic", 2, None, NOW),
        ("study_organisations", "Acme", 2, None, None): (
            "Acme Institute",
            1,
            "ror1",
            NOW,
        ),
        ("object_instances", "Acme", None, None, None): (
            "Acme Institute",
            1,
            None,
            NOW,
        ),
    }
    columns = "org_name org_id ror_id coded_on"
    data_dir = tables(
        org_mentions=make_records(f"source_table {columns}", *cases), **VOCABULARIES
    )
    assert collect_sorted_by_id(
        organisations.code_organisation_names(spark, data_dir), columns
    ) == list(cases.values())


def test_merges_one_sponsor_funder_pair_per_organisation_in_existing_study(
    spark, tables
):
    rows = make_records(
        "sd_sid org_id org_name contrib_type_id",
        *[("S1", 1, "x", role) for role in (54, 54, 58, 58)],
        *[("S1", None, "Zed", role) for role in (58, 54)],
        *[
            ("S1", None, name, role)
            for name, role in (("Yew", 54), ("YEW", 58), (None, 54), (None, 58))
        ],
        *[("missing", 1, "x", role) for role in (54, 58)],
        source_table="study_organisations",
    )
    data_dir = tables(org_mentions=rows, studies=[{"sd_sid": "S1"}, {"sd_sid": "S1"}])
    roles_by_id = dict(
        collect_sorted_by_id(
            organisations.merge_sponsor_funder_roles(spark, data_dir),
            "id contrib_type_id",
        )
    )
    assert roles_by_id == {
        1: 112,
        2: 54,
        4: 58,
        6: 112,
        7: 54,
        8: 58,
        9: 54,
        10: 58,
        11: 54,
        12: 58,
    }


@pytest.mark.parametrize(
    ("job", "at_seat"),
    [
        (places.code_study_locations, (1, 11, "Old Port", 100, "Old Norland", NOW)),
        (places.recode_study_locations, (1, 11, "Port North", 100, "Norland", NOW)),
    ],
)
def test_codes_study_locations(spark, tables, job, at_seat):
    cases = {
        ("Acme", "Port", "Sudland"): at_seat,
        (None, "port", "nl"): (None, 11, "Port North", 100, "Norland", NOW),
        (None, "Port", "Sudland"): (None, 22, "Port South", 200, "Sudland", NOW),
        ("Beta", "Nowhere", "NL"): (2, None, "Nowhere", 100, "Norland", None),
        (None, "Port", "Atlantis"): (None, None, "Port", None, "Atlantis", None),
        (None, None, None): (None, None, None, None, None, None),
    }
    sites = make_records(
        "facility city_name country_name", *cases, source_table="study_locations"
    )
    coded_df = job(spark, tables(study_places=sites, **VOCABULARIES))
    columns = "facility_org_id city_id city_name country_id country_name coded_on"
    assert collect_sorted_by_id(coded_df, columns) == list(cases.values())


def test_null_place_names_are_queued_with_zero_count(spark, tables):
    sites = make_records(
        "city_name country_name",
        (None, None),
        (None, None),
        source_table="study_locations",
    )
    queued_df = review.queue_place_names(spark, tables(study_places=sites))
    assert to_multiset(queued_df, "queue_name raw_value number_of") == to_multiset(
        [("cities", None, 0), ("countries", None, 0)]
    )


@pytest.mark.parametrize(
    ("job", "winner"), [(terms.code_conditions, "K1"), (terms.recode_conditions, "K2")]
)
def test_coding_prefers_original_code_and_recoding_prefers_text_match(
    spark, tables, job, winner
):
    rows = make_records(
        "original_value original_ct_code original_ct_type_id",
        ("fever", "X1", 14),
        ("other", "X1", 15),
        ("dual", None, None),
    )
    coded_df = job(spark, tables(study_conditions=rows, **VOCABULARIES))
    assert to_multiset(coded_df, "origin_id icd_code") == to_multiset(
        [(1, winner), (2, None), (3, "D1")]
    )


def test_compound_split_pairs_codes_and_names_by_position(spark, tables):
    cases = {
        ("A//B", "a"): [("A", "a"), ("B", None)],
        ("A//B", ""): [("A", None), ("B", None)],
        (" A\t// ", None): [("A\t", None), ("", None)],
        ("A///B", "a//b//c"): [("A", "a"), ("/B", "b"), (None, "c")],
        (" A ", "a//b"): [(" A ", "a//b")],
    }
    split_df = terms.split_compound_conditions(
        spark, tables(study_conditions=make_records("icd_code icd_name", *cases))
    )
    actual = (
        split_df.orderBy("origin_id", "piece").select("icd_code", "icd_name").collect()
    )
    assert actual == [pair for expected in cases.values() for pair in expected]


def test_recoding_duplicates_split_rows_and_collapse_deduplicates_them(
    spark, tables, store_dir
):
    data_dir = tables(
        study_conditions=[{"sd_sid": "S1", "original_value": "combo"}], **VOCABULARIES
    )
    assert terms.code_conditions(spark, data_dir, store_dir).count() == 2
    assert terms.recode_conditions(spark, data_dir, store_dir).count() == 4
    deduplicated_df = terms.collapse_repeated_conditions(spark, data_dir, store_dir)
    assert to_multiset(deduplicated_df, "icd_code n_copies") == to_multiset(
        [("A", 2), ("B", 2)]
    )


def test_codes_keywords_as_topics_or_conditions(spark, tables, store_dir):
    values = ["dual", "Norland", "norland", "ASPIRIN", "Upper"]
    keywords = [
        {"source_table": "study_topics", "original_value": value} for value in values
    ]
    data_dir = tables(topics=keywords, **VOCABULARIES)
    conditions_df = terms.code_topics_then_conditions(spark, data_dir, store_dir)
    assert to_multiset(
        conditions_df, "original_value icd_code coded_on"
    ) == to_multiset([("dual", "D1", NOW), ("dual", "D2", NOW)])
    remaining_topics_df = terms.code_topics(spark, data_dir, store_dir)
    assert collect_sorted_by_id(
        remaining_topics_df, "original_value topic_type_id mesh_code coded_on"
    ) == [
        ("Norland", 16, None, None),
        ("norland", None, None, None),
        ("ASPIRIN", None, "M1", NOW),
        ("Upper", None, None, None),
    ]
