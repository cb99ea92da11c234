"""Tests for the data that individual jobs persist to the store, in addition to the rows they return."""

import pytest

from lexibind.curation.conflicts import preview_full_recode
from lexibind.jobs import organisations, places, review, terms
from lexibind.sources.store import Store
from tests.support import NOW, to_multiset, create_df, read_table, make_records
from tests.vocabularies import VOCABULARIES


def test_contributor_coverage_is_computed_before_merge_and_queue_after(
    spark, tables, store_dir
):
    rows = make_records(
        "org_name contrib_type_id",
        ("Acme", 54),
        ("Zed", 54),
        ("Zed", 58),
        source_table="study_organisations",
        sd_sid="S1",
    )
    data_dir = tables(org_mentions=rows, studies=[{"sd_sid": "S1"}], **VOCABULARIES)
    assert (
        organisations.code_study_organisations(spark, data_dir, store_dir).count() == 2
    )
    store = Store(spark, data_dir, store_dir)
    assert to_multiset(store.read("coverage"), "field_name n_rows pct") == to_multiset(
        [("org_id", 3, 33.3), ("ror_id", 3, 33.3)]
    )
    assert to_multiset(
        store.read("review_queue"), "raw_value number_of"
    ) == to_multiset([("Zed", 1)])


def test_approved_aliases_code_unmatched_rows_idempotently(spark, tables, store_dir):
    mentions = make_records(
        "org_name org_id",
        ("NEWCO", None),
        ("Newco", 2),
        ("Acme", None),
        source_table="study_organisations",
    )
    store = Store(spark, tables(org_mentions=mentions, **VOCABULARIES), store_dir)
    approvals_df = create_df(
        spark,
        "name string, org_id bigint",
        [("Newco", 1), ("Newco", 1), ("Undecided", None)],
    )
    coded_df = review.apply_approved_aliases(store, approvals_df)
    assert to_multiset(coded_df) == to_multiset(
        [(1, "newco", 1, "Acme Institute", "ror1", NOW)]
    )
    assert review.apply_approved_aliases(store, approvals_df).isEmpty()
    assert store.read("org_names").count() == len(VOCABULARIES["org_names"]) + 1
    assert to_multiset(store.read("org_mentions"), "id org_id") == to_multiset(
        [(1, 1), (2, 2), (3, None)]
    )
