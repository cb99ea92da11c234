"""Tests for reports and audits against hand-computed results, covering nulls, ties and duplicates."""

from lexibind.curation import (
    conflicts,
    organisation_hints,
    place_hints,
    proposals,
    releases,
)
from lexibind.jobs import exchange, organisations, places, review, runs, terms
from lexibind.sources.store import Store
from tests.support import (
    EARLIER,
    NOW,
    to_multiset,
    make_records,
    write_revised_vocabularies,
)
from tests.vocabularies import VOCABULARIES


def make_people_records(columns: str, *rows: tuple) -> list[dict]:
    return make_records(columns, *rows, source_table="study_people")


def make_location_records(columns: str, *rows: tuple) -> list[dict]:
    return make_records(columns, *rows, source_table="study_locations")


def objects(columns: str, *rows: tuple) -> list[dict]:
    return make_records(columns, *rows, source_table="data_objects")


def extend_vocabularies(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    return {
        table: rows + extra_rows.get(table, []) for table, rows in VOCABULARIES.items()
    }


def test_cohort_selection(spark, tables):
    flags = [(1, "S1", None, True)] * 2 + [
        (1, "S2", None, None),
        (1, "S3", None, True),
        (1, None, "O2", True),
    ]
    flags += [(2, "S1", "O4", True), (2, None, "O1", True), (9, None, "O5", True)]
    object_rows = [
        (1, "S1", "O1"),
        (1, "S1", "O1"),
        (1, "S1", None),
        (1, "S2", "O2"),
        (2, "S1", "O3"),
        (2, None, "O4"),
    ]
    data_dir = tables(
        source_parameters=make_records("source_type", ("study",), (None,)),
        source_data=make_records("data_source_id sd_sid sd_oid for_testing", *flags),
        studies=make_records(
            "data_source_id sd_sid",
            (1, "S1"),
            (1, "S1"),
            (1, "S2"),
            (1, None),
            (2, "S3"),
            (2, "S1"),
        ),
        org_mentions=objects(
            "data_source_id sd_sid sd_oid", *object_rows, (9, None, "O5")
        ),
    )
    expected = [(1, "study", "S1"), (1, "object", "O1"), (2, "object", "O4")]
    assert to_multiset(runs.select_test_cohort(spark, data_dir)) == to_multiset(
        expected
    )


def test_tracked_records_get_coding_id_and_timestamp(spark, tables):
    tracked = [
        (1, "S1", None, 7),
        (1, "S1", None, None),
        (1, None, "O1", 7),
        (1, "s1", None, None),
    ]
    tracked += [(2, None, "O2", None), (2, "S1", "O1", None), (9, "S1", None, 40)]
    data_dir = tables(
        source_parameters=make_records("id has_study_tables", (2, None), (1, True)),
        source_data=make_records(
            "data_source_id sd_sid sd_oid last_coding_id", *tracked
        ),
        studies=make_records(
            "data_source_id sd_sid",
            (1, "S1"),
            (1, "S1"),
            (1, None),
            (2, "S1"),
            (9, "S1"),
        ),
        org_mentions=objects("data_source_id sd_oid", (1, "O1"), (2, "O2")),
    )
    expected = [
        (41, NOW),
        (41, NOW),
        (7, None),
        (None, None),
        (42, NOW),
        (None, None),
        (40, None),
    ]
    updated_df = runs.stamp_tracked_records(spark, data_dir)
    assert to_multiset(updated_df, "id last_coding_id last_coded") == to_multiset(
        (n, *values) for n, values in enumerate(expected, 1)
    )


def test_invalid_rows_report_first_validation_error(spark, tables):
    data_dir = tables(
        source_parameters=[{}],
        studies=make_records("data_source_id sd_sid", (1, "S1"), (1, "S1"), (9, "S2")),
        org_mentions=make_people_records(
            "data_source_id sd_sid", (1, "S1"), (1, "S2"), (9, None)
        )
        + objects("sd_oid", ("O1",)),
        journal_details=make_records("sd_oid", ("O1",), (None,)),
    )
    assert to_multiset(exchange.validate_source_rows(spark, data_dir)) == to_multiset(
        [
            ("org_mentions", 2, 1, "study_people", "S2", "no_parent"),
            ("org_mentions", 3, 9, "study_people", None, "unknown_source"),
            ("journal_details", 2, 1, "journal_details", None, "no_key"),
        ]
    )


def test_alias_lookups(spark, tables):
    cities_without_country = make_records(
        "alt_name city_id", ("Nowhere", 5), vocabulary="city_names"
    )
    data_dir = tables(
        **extend_vocabularies(
            org_names=VOCABULARIES["org_names"], place_lookup=cities_without_country
        )
    )
    expected = [
        ("org_names", name, None, *rest)
        for name, *rest in [("acme", 1, 1), ("twin", 1, 2), ("beta", 2, 1)]
    ]
    expected += [
        ("country_names", name, None, n, 1)
        for name, n in [("norland", 100), ("nl", 100), ("sudland", 200)]
    ]
    expected += [("org_names", "ghost", None, 9, 1), ("city_names", "port", 100, 11, 1)]
    assert to_multiset(exchange.publish_alias_lookups(spark, data_dir)) == to_multiset(
        [*expected, ("city_names", "port", 200, 22, 1)]
    )


def test_study_profiles(spark, tables):
    roles = [(54, 7), (54, 7), (112, 3), (58, None), (51, 9)]
    data_dir = tables(
        studies=make_records("sd_sid", ("S1",), ("S1",), ("S2",), (None,)),
        org_mentions=make_records(
            "contrib_type_id org_id",
            *roles,
            source_table="study_organisations",
            sd_sid="S1",
        ),
        study_places=make_location_records(
            "sd_sid country_id", ("S1", 200), ("S3", 100), (None, 100)
        ),
        study_conditions=make_records(
            "icd_code", ("b",), ("A//B",), (None,), sd_sid="S1"
        ),
    )
    assert to_multiset(
        exchange.build_coded_study_profiles(spark, data_dir)
    ) == to_multiset(
        [
            (1, "S1", [3, 7], [3], [200], [], ["A//B", "b"], 9, 2),
            (1, "S2", [], [], [], [], [], 0, 0),
        ]
    )


def test_organisation_recoding_and_coverage(spark, tables):
    rows = [
        ("twin", None, None, None),
        ("Acme", 2, "old", None),
        ("Acme Institute", 1, "ror1", EARLIER),
    ]
    rows += [(None, None, None, None)] * 2 + [("Ghost", None, None, EARLIER)]
    data_dir = tables(
        org_mentions=make_people_records("org_name org_id ror_id coded_on", *rows),
        **VOCABULARIES,
    )
    assert to_multiset(
        organisations.recode_organisation_names(spark, data_dir).drop("source_table")
    ) == to_multiset(
        [
            (1, None, 1, "twin", "Acme Institute", None, "ror1"),
            (2, 2, 2, "Acme", "Beta Clinic", "old", None),
            (6, None, 9, "Ghost", "Ghost", None, None),
        ]
    )
    assert to_multiset(
        organisations.report_organisation_coverage(spark, data_dir)
    ) == to_multiset(
        [
            (1, "study_people", "org_id", 6, 2, 3, 50.0),
            (1, "study_people", "ror_id", 6, 2, 2, 33.3),
        ]
    )


def test_place_coverage_in_standalone_and_run_reports(spark, tables):
    rows = [("Acme", None, None), (None, "Port", "Atlantis"), (None, "Rye", "nl")] + [
        (None, None, None)
    ] * 13
    data_dir = tables(
        source_parameters=[{"has_study_locations": True}],
        study_places=[
            *make_location_records("facility city_name country_name", *rows),
            {"source_table": "study_countries"},
        ],
        **VOCABULARIES,
    )
    expected = [
        ("facility_org_id", 16, 1, 6.3),
        ("city_id", 16, 1, 6.3),
        ("country_id", 16, 2, 12.5),
    ]
    columns = "field_name n_rows n_coded pct"
    assert to_multiset(
        places.report_place_coverage(spark, data_dir), columns
    ) == to_multiset([*expected, ("country_id", 1, 0, 0.0)])
    assert to_multiset(
        runs.report_run_coverage(spark, data_dir), columns
    ) == to_multiset(expected)


def test_term_coverage_and_queues(spark, tables):
    keywords = [
        (1, "aspirin"),
        (1, "Odd"),
        (1, "Odd"),
        (1, "odd "),
        (1, None),
        (2, "dual"),
    ]
    data_dir = tables(
        topics=make_records(
            "data_source_id original_value", *keywords, source_table="study_topics"
        ),
        study_conditions=make_records(
            "original_value", ("combo",), ("Rare",), ("RARE",), ("",)
        ),
        **VOCABULARIES,
    )
    assert to_multiset(terms.report_term_coverage(spark, data_dir)) == to_multiset(
        [
            (1, "study_topics", 5, 5, 1, 20.0, 5),
            (1, "study_conditions", 4, 4, 1, 25.0, 5),
            (2, "study_topics", 1, 0, 0, None, 0),
            (2, "study_conditions", 0, 2, 2, 100.0, 2),
        ]
    )
    expected_queue = [
        ("topics", 1, "Odd", 2),
        ("topics", 1, "odd ", 1),
        ("topics", 1, None, 0),
    ]
    expected_queue += [("conditions", 1, "rare", 2), ("conditions", 1, "", 1)]
    assert to_multiset(
        review.queue_topics_and_conditions(spark, data_dir)
    ) == to_multiset(expected_queue)


def test_condition_conflicts_and_crosswalk(spark, tables):
    conditions = [
        (14, "X1", "FEVER"),
        (14, "X2", "combo"),
        (14, "X1", None),
        (None, "X1", "fever"),
    ]
    conditions += [
        (15, "X1", value) for value in ("fever", "fever", "dual", "Dual", None)
    ] + [(15, "X9", "rare")]
    crosswalk = make_records(
        "entry entry_type_id code",
        *[("X2", 14, "B")] * 2,
        ("X2", 14, None),
        vocabulary="icd_codes",
    )
    data_dir = tables(
        study_conditions=make_records(
            "original_ct_type_id original_ct_code original_value", *conditions
        ),
        **extend_vocabularies(term_lookup=crosswalk),
    )
    expected_conflicts = [
        (1, 1, "FEVER", "K1", "K2", False),
        (2, 1, "combo", "B", "A // B", True),
    ]
    assert to_multiset(
        conflicts.find_condition_conflicts(spark, data_dir)
    ) == to_multiset(expected_conflicts)
    assert to_multiset(
        proposals.derive_condition_crosswalk(spark, data_dir)
    ) == to_multiset([(15, "X1", "D1", 2, 4, 5)])


def test_facility_conflicts_and_organisation_location_proposals(spark, tables):
    locations = [
        ("twin", None, "Sudland", None),
        ("Acme", None, "NL", None),
        ("Acme", None, None, None),
    ]
    locations += [
        ("Acme", None, "Sudland", EARLIER),
        ("Beta", "Rye", "NL", None),
        ("Ghost", None, None, None),
    ]
    locations += [
        ("Beta", "Port", "Sudland", None),
        ("Beta", "port", "NL", EARLIER),
    ] * 2
    data_dir = tables(
        study_places=make_location_records(
            "facility city_name country_name coded_on", *locations
        ),
        **VOCABULARIES,
    )
    assert to_multiset(
        conflicts.find_facility_place_conflicts(spark, data_dir)
    ) == to_multiset([(1, 1, "twin", 1, 200, [100])])
    assert to_multiset(
        proposals.derive_organisation_seats(spark, data_dir)
    ) == to_multiset([(2, 11, 100, 2, 4, 5)])


def test_harvested_aliases_and_aliases_in_affiliations(spark, tables):
    labelled = [
        ("Newco", 2),
        ("NEWCO", 2),
        ("newco", 1),
        ("newco", 1),
        ("Newco", 9),
        ("Newco", None),
    ]
    other_mentions = [
        ("Hidden", 1),
        (None, 1),
        ("", 1),
        ("Unit 3,, TWIN ;acme, Beta\t,beta", None),
        ("Acme", None),
    ]
    data_dir = tables(
        org_mentions=make_people_records("org_name org_id", *labelled, *other_mentions),
        **VOCABULARIES,
    )
    assert to_multiset(
        proposals.harvest_organisation_aliases(spark, data_dir)
    ) == to_multiset([("newco", 1, 2, 4, 1)])
    expected_matches = [(10, 1, 3, "twin"), (10, 2, 6, "beta")]
    assert to_multiset(
        organisation_hints.find_aliases_in_affiliations(spark, data_dir)
    ) == to_multiset(expected_matches)


def test_suggested_countries(spark, tables):
    unresolved_sites = [
        ("S1", "port", None),
        ("S2", "Port", "Atlantis"),
        (None, "Port", None),
        ("S2", "RYE", None),
    ]
    study_countries = [
        ("S1", "Sudland"),
        ("S1", "Sudland"),
        ("S2", "Sudland"),
        ("S2", "NL"),
        (None, "NL"),
    ]
    data_dir = tables(
        study_places=make_location_records(
            "sd_sid city_name country_name", *unresolved_sites, ("S1", "Rye", "NL")
        )
        + make_records(
            "sd_sid country_name", *study_countries, source_table="study_countries"
        ),
        **extend_vocabularies(
            place_lookup=make_records(
                "alt_name country_id", *[("Rye", 100)] * 2, vocabulary="city_names"
            )
        ),
    )
    assert to_multiset(
        place_hints.suggest_site_countries(spark, data_dir)
    ) == to_multiset([(1, 200, 2, "study"), (4, 100, 1, "city")])


def test_release_comparison(spark, tables):
    data_dir = tables(
        org_mentions=make_people_records(
            "org_name org_id coded_on",
            ("ghost", 2, None),
            ("GHOST", 2, None),
            (None, 2, EARLIER),
        ),
        study_places=make_location_records(
            "city_name country_id", ("Port", 200), ("Port", 100), ("Port", None)
        ),
        **VOCABULARIES,
    )
    aliases = make_records(
        "org_id name qualifier_id",
        (10, "Ghost", 1),
        (10, "New", 1),
        (9, "NEW", 1),
        (9, "NEW", 1),
    )
    revised = {
        "organisations": make_records(
            "id default_name", (1, "Acme Institute"), (2, "Beta Hospital"), (3, None)
        ),
        "place_lookup": [
            row for row in VOCABULARIES["place_lookup"] if row.get("city_id") != 22
        ],
    }
    write_revised_vocabularies(
        data_dir, extend_vocabularies(org_names=aliases) | revised
    )
    assert to_multiset(
        releases.compare_vocabulary_releases(spark, data_dir)
    ) == to_multiset(
        [
            ("org_names", "new", None, "added", None, "9", 0, 0),
            (
                "organisations",
                "2",
                None,
                "changed",
                "Beta Clinic",
                "Beta Hospital",
                2,
                1,
            ),
            ("city_names", "port", 200, "removed", "22", None, 1, 0),
        ]
    )


def test_retired_id_with_dangling_alias_stays_in_review_queue(spark, tables, store_dir):
    stale = [
        ("Ghost", 9),
        ("Ghost", 9),
        ("Heir", 8),
        ("Unheard of", 8),
        ("Old name", 2),
    ]
    data_dir = tables(
        source_parameters=[{"has_study_tables": True, "has_study_people": True}],
        org_mentions=[
            {**row, "coded_on": EARLIER}
            for row in make_people_records("org_name org_id", *stale)
        ],
        **extend_vocabularies(
            org_names=make_records(
                "org_id name qualifier_id", (0, "Heir", 1), (2, "Heir", 1)
            )
        ),
    )
    recoded_df = organisations.recode_stale_organisations(spark, data_dir, store_dir)
    assert to_multiset(recoded_df, "id org_id") == to_multiset(
        enumerate([None, None, 2, None, 2], 1)
    )
    expected_queue = to_multiset([("Ghost", 2), ("Unheard of", 1)])
    assert (
        to_multiset(
            Store(spark, data_dir, store_dir).read("review_queue"),
            "raw_value number_of",
        )
        == expected_queue
    )
    assert (
        to_multiset(
            review.queue_organisation_names(spark, data_dir, store_dir),
            "org_name number_of",
        )
        == expected_queue
    )


def test_recoding_stale_rows_replaces_only_affected_planned_slices(
    spark, tables, store_dir
):
    stale_slices = [(1, "data_objects"), (1, "study_people"), (9, "data_objects")]
    data_dir = tables(
        source_parameters=[{}, {}],
        org_mentions=[
            *make_records(
                "data_source_id source_table",
                *stale_slices,
                org_name="Gone",
                org_id=8,
                coded_on=EARLIER,
            ),
            {
                "data_source_id": 2,
                "source_table": "data_objects",
                "org_name": "Untouched",
            },
        ],
    )
    assert (
        organisations.recode_stale_organisations(spark, data_dir, store_dir).count()
        == 3
    )
    assert to_multiset(
        Store(spark, data_dir, store_dir).read("review_queue")
    ) == to_multiset([("orgs", 1, "data_objects", "Gone", 1)])


def test_preview_reports_org_id_nulled_by_journal_lookup(spark, tables):
    data_dir = tables(
        source_parameters=[{"has_journal_details": True}],
        org_mentions=objects(
            "data_source_id sd_oid org_id",
            (1, "O1", 2),
            (1, "O2", 2),
            (1, "O2", None),
            (9, "O1", 2),
        ),
        journal_details=make_records(
            "sd_oid journal_nlm_id", ("O1", "unlisted"), ("O2", "N1")
        ),
        **VOCABULARIES,
    )
    preview_df = conflicts.preview_full_recode(spark, data_dir).filter(
        "field_name = 'org_id'"
    )
    assert to_multiset(
        preview_df, "data_source_id n_rows n_gained n_changed n_lost"
    ) == to_multiset([(1, 3, 1, 1, 1)])
