"""Tests that staged tables are cleaned up once neither the owning job nor its result needs them."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from lexibind.operators.components import with_component
from lexibind.session import run_concurrently
from lexibind.sources.scratch import owns_scratch, scratch_space, stage
from lexibind.sources.tables import get_input_paths
from tests.support import to_multiset


def get_input_stage_names(df) -> set[str]:
    return {Path(path).name for path in get_input_paths(df) if "/stage-" in path}


def test_job_retains_result_dependencies_including_subqueries(spark, staged_folders):
    @owns_scratch
    def job():
        doubled_df = stage(
            stage(spark.range(3)).selectExpr("2 * id as id", "id % 2 as parity"),
            partition_by="parity",
        )
        return doubled_df.select(
            F.col("id") + stage(spark.range(5)).agg(F.max("id")).scalar()
        )

    assert to_multiset(job()) == to_multiset([(4,), (6,), (8,)])
    assert len(staged_folders()) == 2


def test_result_dependencies_are_cleaned_up_when_caller_scope_exits(
    spark, staged_folders
):
    job = owns_scratch(
        lambda: run_concurrently(
            spark, [partial(stage, spark.range(n)) for n in (1, 2, 3)]
        )[-1]
    )
    with scratch_space():
        assert job().count() == 3 and len(staged_folders()) == 1
    assert staged_folders() == set()


def test_failed_job_cleans_up_staged_tables_and_partial_writes(spark, staged_folders):
    job = owns_scratch(
        lambda: stage(
            stage(spark.range(9)).filter("id < 8 or raise_error('broken') is null")
        )
    )
    with pytest.raises(SparkRuntimeException, match="broken"):
        job()
    assert staged_folders() == set()


def test_job_deletes_only_its_own_staged_tables(spark, staged_folders):
    input_df = stage(spark.range(4))
    with scratch_space():
        assert owns_scratch(stage)(input_df).count() == 4
    assert staged_folders() == get_input_stage_names(input_df) and input_df.count() == 4


def test_iterative_job_retains_only_final_staged_table(spark, staged_folders):
    edges_df = spark.range(40).selectExpr("id", "id + 1 as next")
    components_df = with_component(spark.range(41), "id", edges_df)
    assert (
        to_multiset(components_df, "component") == to_multiset([(0,)] * 41)
        and len(staged_folders()) == 1
    )
