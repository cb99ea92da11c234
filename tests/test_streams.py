"""Streams reach the same final state regardless of arrival order or how they are stopped."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from lexibind.jobs.review import apply_approved_aliases
from lexibind.sources.store import Store
from lexibind.streaming.coding import stream_code_organisations
from lexibind.streaming.counts import stream_review_queue
from lexibind.streaming.feed import Pace, prefilter_by_batch_keys
from lexibind.streaming.pairing import stream_merge_roles, stream_publishers_to_objects
from tests.support import to_multiset, create_df, make_records
from tests.vocabularies import VOCABULARIES


def make_failing_release(after_publishing):
    original_release = Store.release

    @contextmanager
    def failing_release(store, marks):
        with original_release(store, marks) as writes:
            yield writes
            if not after_publishing:
                raise ConnectionError
        raise ConnectionError

    return failing_release


def test_interval_trigger_processes_new_files_until_stopped(spark, tables, store_dir):
    def append_keyword():
        return tables(
            topics=[{"source_table": "study_topics", "original_value": "unheard of"}]
        )

    def wait_for_count(count):
        deadline = time.monotonic() + 120
        while to_multiset(
            Store(spark, store_dir=store_dir).read("live_topic_queue"), "number_of"
        ) != to_multiset([(count,)]):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_review_queue,
            spark,
            append_keyword(),
            store_dir,
            Pace(every="1 second"),
        )
        try:
            wait_for_count(1)
            append_keyword()
            wait_for_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def make_sponsor_and_funder_records(
    study_number: int, funder: str = "Acme"
) -> list[dict]:
    rows = [(2 * study_number, "Acme", 54), (2 * study_number + 1, funder, 58)]
    return make_records(
        "id org_name contrib_type_id",
        *rows,
        source_table="study_organisations",
        sd_sid=f"S{study_number}",
    )


@pytest.mark.parametrize(
    ("job", "row_id", "expected"),
    [
        (stream_code_organisations, "id", [2, 4, 5]),
        (stream_merge_roles, "funder_row_id", [5]),
    ],
)
def test_running_stream_picks_up_newly_approved_alias(
    job, row_id, expected, spark, tables, store_dir, tmp_path
):
    studies = make_records("sd_sid", ("S1",), ("S2",))
    curated_dir = f"{tmp_path}/curated"
    data_dir = tables(
        studies=studies,
        org_mentions=make_sponsor_and_funder_records(1, "Newco"),
        **VOCABULARIES,
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while batch_id not in Store(spark, store_dir=store_dir).marks.values():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            job,
            spark,
            data_dir,
            store_dir,
            pace=Pace(every="1 second"),
            vocabulary_dir=curated_dir,
        )
        try:
            wait_for_batch(0)
            approvals_df = create_df(
                spark, "name string, org_id bigint", [("Newco", 1)]
            )
            apply_approved_aliases(Store(spark, data_dir, curated_dir), approvals_df)
            tables(org_mentions=make_sponsor_and_funder_records(2, "Newco"))
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(
        job(spark, data_dir, store_dir).filter("org_id = 1"), row_id
    ) == to_multiset((expected_id,) for expected_id in expected)


def test_staging_folders_do_not_accumulate_across_batches(
    spark, tables, store_dir, staged_folders, monkeypatch
):
    for study_number in range(20):
        data_dir = tables(
            studies=[{"sd_sid": f"S{study_number}"}],
            org_mentions=make_sponsor_and_funder_records(study_number),
        )
    folder_counts = []
    original_release = Store.release

    def release_spy(store, marks):
        folder_counts.append(len(staged_folders()))
        return original_release(store, marks)

    monkeypatch.setattr(Store, "release", release_spy)
    assert (
        stream_merge_roles(spark, data_dir, store_dir, Pace(files_per_batch=1)).count()
        == 20
    )
    assert (folder_counts, staged_folders()) == ([1] * 20, set())


def test_late_arriving_journal_joins_all_objects_sharing_its_key(
    spark, tables, store_dir
):
    objects_per_key = {"alone": 1, "twins": 2, "crowd": 5}
    tables(
        org_mentions=[
            {"source_table": "data_objects", "sd_oid": key}
            for key, n in objects_per_key.items()
            for _ in range(n)
        ]
    )
    assert stream_publishers_to_objects(spark, tables(), store_dir).isEmpty()
    data_dir = tables(
        journal_details=[{"sd_oid": key, "publisher": key} for key in objects_per_key]
    )
    joined_df = stream_publishers_to_objects(spark, data_dir, store_dir)
    assert to_multiset(joined_df, "publisher") == {
        (key,): n_objects for key, n_objects in objects_per_key.items()
    }


def test_prefilter_skips_irrelevant_parquet_pages_for_large_batch(spark, tmp_path):
    studies_df = spark.range(1_000_000).selectExpr(
        "id", "format_string('NCT%08d', id) as sd_sid"
    )
    studies_df.write.parquet(f"{tmp_path}/studies")
    batch_df = studies_df.filter("id between 300000 and 304999 or id >= 995000")
    filtered_df = prefilter_by_batch_keys(
        batch_df, spark.read.parquet(f"{tmp_path}/studies"), "sd_sid"
    )
    assert to_multiset(filtered_df.collect()) == to_multiset(batch_df)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 80_000
