"""Tests that store releases are atomic, durable and non-destructive."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lexibind.sources.scratch import shared_folder
from lexibind.sources.store import WRITES_PER_COMPACTION, Store
from lexibind.sources.tables import SchemaError
from tests.support import to_multiset, create_df, settings

TABLE = "pending_objects"

# Enough rows for the data size to exceed the Parquet footer overhead of many small files.
LARGE_ROW_COUNT = 60_000


@pytest.fixture
def objects(spark):
    return lambda *rows: create_df(
        spark, "id bigint, data_source_id bigint, sd_oid string", rows
    )


def test_unpublished_tables_fall_back_to_imported_data_or_empty(
    spark, tables, store_dir
):
    store = Store(spark, tables(studies=[{"sd_sid": "S1"}]), store_dir)
    assert to_multiset(store.read("studies")) == to_multiset([(1, 1, "S1", None)])
    assert store.read("review_queue").isEmpty()


def test_failed_release_publishes_nothing(spark, store_dir, objects):
    with pytest.raises(ZeroDivisionError), Store(spark, store_dir=store_dir).release(
        {"done": 1}
    ) as release:
        release.append(TABLE, objects((1, 1, "a")))
        raise ZeroDivisionError
    reopened_store = Store(spark, store_dir=store_dir)
    assert reopened_store.read(TABLE).isEmpty()
    assert not reopened_store.marks


def test_snapshot_stays_readable_when_used_to_overwrite_its_table(
    spark, store_dir, objects
):
    store = Store(spark, store_dir=store_dir)
    with store.release() as release:
        release.append(TABLE, objects((1, 1, "a"), (2, 1, "b")))
    snapshot_df, (first_write,) = store.read(TABLE), store.writes(TABLE)
    with store.release() as release:
        release.overwrite(TABLE, snapshot_df.filter("id = 2"))
    assert snapshot_df.count() == 2
    assert to_multiset(Store(spark, store_dir=store_dir).read(TABLE)) == to_multiset(
        [(2, 1, "b")]
    )
    assert store.unused_folders() == [first_write["path"]]


def test_replace_keeps_rows_where_predicate_is_null(spark, store_dir, objects):
    store = Store(spark, store_dir=store_dir)
    with store.release() as release:
        release.append(TABLE, objects((1, 1, "a"), (2, 1, "b"), (3, 1, None)))
        release.replace(TABLE, objects((4, 1, "a")), "sd_oid = 'a'")
        release.replace(TABLE, objects(), "sd_oid = 'b'")
        release.replace(TABLE, objects((5, 1, "a")), "sd_oid = 'a'")
    assert to_multiset(store.read(TABLE)) == to_multiset([(3, 1, None), (5, 1, "a")])
    replaced_df = store.read_slice(TABLE, "sd_oid = 'a'")
    assert to_multiset(replaced_df) == to_multiset([(5, 1, "a")])
    assert {Path(file).parent for file in replaced_df.inputFiles()} == {
        Path(store.writes(TABLE)[-1]["path"])
    }


def test_merge_upserts_and_deletes_with_null_safe_keys(spark, store_dir, objects):
    store = Store(spark, store_dir=store_dir)
    changes_df = objects((7, 1, None), (8, 1, "b"), (9, 1, "c")).selectExpr(
        "*", "sd_oid = 'b' as deleted"
    )
    with store.release() as release:
        release.append(TABLE, objects((1, 1, "a"), (2, 1, "b"), (3, 1, None)))
        release.merge(TABLE, changes_df, key=["sd_oid"])
    assert to_multiset(store.read(TABLE)) == to_multiset(
        [(1, 1, "a"), (7, 1, None), (9, 1, "c")]
    )


def test_repeated_merges_are_compacted(spark, store_dir, objects):
    store = Store(spark, store_dir=store_dir)
    versions = range(WRITES_PER_COMPACTION + 2)
    for version in versions:
        with store.release() as release:
            release.merge(TABLE, objects((version % 3, 1, str(version))), key=["id"])
    assert len(store.writes(TABLE)) < WRITES_PER_COMPACTION
    assert to_multiset(store.read(TABLE)) == to_multiset(
        (version % 3, 1, str(version)) for version in versions[-3:]
    )


def test_append_compaction_preserves_lineage_and_skips_base_data(
    spark, tables, store_dir
):
    store = Store(spark, tables(study_conditions=[{}] * LARGE_ROW_COUNT), store_dir)
    imported_df = store.read("study_conditions").filter("id = 1")
    origin_ids = range(1, WRITES_PER_COMPACTION + 2)
    with store.release() as release:
        for origin_id in origin_ids:
            release.append(
                "study_conditions",
                imported_df.selectExpr("*", f"{origin_id}L as origin_id"),
            )
    first_write, *later_writes = store.writes("study_conditions")
    assert (
        first_write == store.imported("study_conditions")
        and len(later_writes) < WRITES_PER_COMPACTION - 1
    )
    actual_origin_ids = to_multiset(
        store.read("study_conditions", with_lineage=True), "origin_id"
    )
    assert actual_origin_ids == to_multiset(
        (origin_id,) for origin_id in [*[None] * LARGE_ROW_COUNT, *origin_ids]
    )


def test_small_mixed_changes_do_not_rewrite_large_table(spark, store_dir, objects):
    store = Store(spark, store_dir=store_dir)
    rng = random.Random(0)
    expected = {
        row_id: "abc"[row_id] if row_id < 3 else "rest"
        for row_id in range(LARGE_ROW_COUNT)
    }
    with store.release() as release:
        release.append(
            TABLE, objects(*((row_id, 1, key) for row_id, key in expected.items()))
        )
        (large_write,) = release.tables[TABLE]
        for new_id in range(LARGE_ROW_COUNT, LARGE_ROW_COUNT + WRITES_PER_COMPACTION):
            upserted_id, deleted_id = rng.sample(range(12), 2)
            key, revised_key = rng.choices("abc", k=2)
            changes_df = objects(
                (upserted_id, 1, key), (deleted_id, 1, None)
            ).selectExpr("*", "sd_oid is null as deleted")
            release.merge(TABLE, changes_df, key=["id"])
            release.revise(
                TABLE, objects((new_id, 1, "a")), f"sd_oid = '{revised_key}'"
            )
            merged = expected | {upserted_id: key, deleted_id: revised_key}
            expected = {
                row_id: row_key
                for row_id, row_key in merged.items()
                if row_key != revised_key
            } | {new_id: "a"}
    assert (
        store.writes(TABLE)[0] == large_write
        and len(store.writes(TABLE)) < WRITES_PER_COMPACTION
    )
    assert to_multiset(store.read(TABLE), "id sd_oid") == to_multiset(expected.items())


def test_first_write_above_size_threshold_is_partitioned(
    spark, store_dir, objects, monkeypatch
):
    monkeypatch.setattr("lexibind.sources.store.MIN_BYTES_TO_PARTITION", 100)
    store = Store(spark, store_dir=store_dir)
    with store.release() as release:
        release.append(TABLE, objects((1, 7, "a")))
    assert [Path(file).parent.name for file in store.read(TABLE).inputFiles()] == [
        "data_source_id=7"
    ]


def test_large_single_source_partition_is_sorted_and_written_in_parallel(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr("lexibind.sources.store.MIN_BYTES_TO_PARTITION", 0)
    n_rows = 5 * LARGE_ROW_COUNT
    store = Store(spark, store_dir=store_dir)
    columns = ["id", "7L as data_source_id", "md5(string(id)) as sd_oid", "-id as lane"]
    df = spark.range(0, n_rows, numPartitions=1).selectExpr(*columns)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, small_partition_conf), store.release() as release:
        written_df = release.overwrite(TABLE, df)
    files = Path(store_dir).glob("tables/*/*/data_source_id=7/*.parquet")
    keys_by_file = [pq.ParquetFile(file).read()["sd_oid"].to_pylist() for file in files]
    assert all(len(keys) < n_rows / 4 and keys == sorted(keys) for keys in keys_by_file)
    assert sum(map(len, keys_by_file)) == n_rows and df.exceptAll(written_df).isEmpty()


def test_superseded_appends_do_not_accumulate(spark, store_dir, objects):
    store = Store(spark, store_dir=store_dir)
    days = range(WRITES_PER_COMPACTION + 2)
    with store.release() as release:
        for day in days:
            release.append(TABLE, objects((day, 1, "new")))
            release.replace(
                TABLE, release.read(TABLE).replace("new", "seen"), "data_source_id = 1"
            )
    assert len(store.writes(TABLE)) < WRITES_PER_COMPACTION
    assert to_multiset(store.read(TABLE)) == to_multiset(
        (day, 1, "seen") for day in days
    )


def test_conflicting_concurrent_commit_is_rejected(spark, store_dir, objects):
    first_writer = Store(spark, store_dir=store_dir)
    second_writer = Store(spark, store_dir=store_dir)
    with first_writer.release() as release:
        release.append(TABLE, objects((1, 1, "a")))
    with pytest.raises(FileExistsError), second_writer.release() as release:
        release.append(TABLE, objects((2, 1, "b")))
    assert to_multiset(Store(spark, store_dir=store_dir).read(TABLE)) == to_multiset(
        [(1, 1, "a")]
    )


def test_schema_mismatch_is_rejected(spark, store_dir, objects):
    with pytest.raises(SchemaError, match="sd_oid"), Store(
        spark, store_dir=store_dir
    ).release() as release:
        release.append(TABLE, objects((1, 1, "a")).drop("sd_oid"))
    assert not Path(store_dir).exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
