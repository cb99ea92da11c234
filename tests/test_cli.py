"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from lexibind.cli import main
from lexibind.sources.store import Store
from tests.support import to_multiset, make_records, write_tables
from tests.vocabularies import VOCABULARIES


@pytest.fixture
def data_dir(spark, tables):
    mentions = make_records(
        "data_source_id", (1,), (2,), source_table="data_objects", org_name="Acme"
    )
    return tables(
        source_parameters=[{"id": 1}, {"id": 2}], org_mentions=mentions, **VOCABULARIES
    )


@pytest.fixture
def folders(data_dir, store_dir):
    return ["--data", data_dir, "--store", store_dir]


def test_run_accepts_source_level_and_run_time_options(
    spark, data_dir, store_dir, folders
):
    options = "--sources 2 --organisations 1 --run-time 2030-05-06T09:00+02:00".split()
    main(["run", *folders, *options])
    mentions = Store(spark, data_dir, store_dir).read("org_mentions")
    assert to_multiset(mentions, "data_source_id coded_on") == to_multiset(
        [(1, None), (2, datetime(2030, 5, 6, 7))]
    )


def test_unknown_source_exits_with_error_message(folders, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *folders, "--sources", "7"])
    assert "Unknown source ids: [7]" in capsys.readouterr().err


def test_job_writes_result_to_output_path(spark, folders, tmp_path):
    main(["job", "plan_source_tables", *folders, "--output", f"{tmp_path}/result"])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/result"), "data_source_id n_pending"
    ) == to_multiset([(1, 1), (2, 1)])


def test_deliver_is_idempotent_and_approve_codes_delivered_rows(
    spark, data_dir, store_dir, folders, tmp_path
):
    new_rows = make_records(
        "id org_name", (5, 'New, "Co"'), (1, "Other"), source_table="data_objects"
    )
    delivery_dir = write_tables(
        tmp_path / "delivery",
        org_mentions=new_rows,
        organisations=[{"default_name": "Newco"}],
    )
    for _ in range(2):
        main(["deliver", delivery_dir, *folders])
    approvals_path = tmp_path / "approvals.csv"
    approvals_path.write_text('name,org_id\n"new, ""co""",1\n')
    main(["approve", str(approvals_path), *folders])
    mentions = Store(spark, data_dir, store_dir).read("org_mentions")
    assert to_multiset(mentions, "id org_name") == to_multiset(
        [(1, "Acme"), (2, "Acme"), (3, "Other"), (7, "Newco")]
    )


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert "code_topics: Tag pending keywords" in capsys.readouterr().out
