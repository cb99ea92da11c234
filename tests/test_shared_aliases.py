"""Tests for context-based disambiguation of organisations that share an alias."""

from lexibind.curation.shared_aliases import resolve_shared_aliases_by_context
from tests.support import to_multiset, read_table, make_records


def test_resolves_alias_by_highest_priority_signal(spark, tables):
    shared_aliases = [(org_id, "Twin") for org_id in (1, 2, 3, 4, 5)]
    aliases = [
        *shared_aliases,
        (2, "Second"),
        (3, "Third"),
        (6, "Unused"),
        (7, "Unused"),
    ]
    org_locations = [(4, 44, 400), (5, 55, 400), (1, 11, 100)]
    ambiguous_mentions = [
        (study, None, "twin")
        for study in ("partner", "site", "city", "country", "bare")
    ]
    other_mentions = [
        (None, "O1", "twin"),
        ("bare", None, "Unused"),
        ("partner", None, "Second"),
    ]
    places = [
        ("partner", "Third", None, None),
        ("site", "Third", 55, 400),
        ("city", None, 55, 400),
        ("country", None, None, 400),
    ]
    data_dir = tables(
        org_names=make_records("org_id name", *aliases, qualifier_id=1),
        place_lookup=make_records(
            "org_id city_id country_id", *org_locations, vocabulary="org_locations"
        ),
        org_mentions=[
            *make_records(
                "sd_sid sd_oid org_name",
                *ambiguous_mentions,
                *other_mentions,
                source_table="study_people"
            ),
            {"source_table": "data_objects", "sd_sid": "city", "sd_oid": "O1"},
        ],
        study_places=make_records(
            "sd_sid facility city_id country_id",
            *places,
            source_table="study_locations"
        ),
    )
    assert to_multiset(
        resolve_shared_aliases_by_context(spark, data_dir), "id org_id basis"
    ) == to_multiset(
        [
            (1, 2, "contributor"),
            (2, 3, "facility"),
            (3, 5, "city"),
            (4, 4, "country"),
            (5, 2, "usage"),
            (6, 5, "city"),
            (7, 6, "smallest_id"),
        ]
    )


def test_context_outperforms_smallest_id_baseline_on_labelled_rows(
    spark, large_sample_dir
):
    true_ids = {
        row["id"]: row["org_id"] for row in read_table(large_sample_dir, "org_mentions")
    }
    resolved = resolve_shared_aliases_by_context(spark, large_sample_dir).collect()
    labelled = [row for row in resolved if true_ids[row.id] is not None]

    def compute_accuracy(column):
        return sum(row[column] == true_ids[row.id] for row in labelled) / len(labelled)

    assert compute_accuracy("org_id") > compute_accuracy("default_org_id") + 0.2
