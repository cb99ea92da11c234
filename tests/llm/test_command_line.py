"""Tests for the command-line interface of the corpus jobs."""

import random
from datetime import datetime

from lexibind.llm.__main__ import main
from lexibind.llm.jobs_sql import CAPTURE_VERDICTS
from tests.llm.support import run_duckdb_query
from tests.support import to_multiset, create_df, read_table


def test_job_writes_output(spark, sample_dir, tmp_path):
    main(["extract_page_texts", "--data", sample_dir, "--output", f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_table(sample_dir, "pages")
    )


def test_filter_captures_matches_reference_sql_and_cleans_up_staging(
    spark, tmp_path, staged_folders
):
    rng = random.Random(0)
    dates = [None, *(datetime(2024, 1, day) for day in range(1, 20))]

    def generate_url() -> str:
        hosts = ["a.example", "WWW.a.example", "ba.example", "c.example"]
        paths = ["", "/", "/x", "/x//y", "/xy"]
        return rng.choice(hosts) + rng.choice(paths)

    actions = ["block", "allow", "remove", "ignore", None]
    captures = [
        (n, f"https://{generate_url()}?q={n % 3}" if n else None, rng.choice(dates))
        for n in range(300)
    ]
    rules = [
        (generate_url(), rng.choice(actions), rng.choice(dates), rng.choice(dates[::9]))
        for _ in range(60)
    ]
    rules_schema = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
    create_df(
        spark, "id int, url string, fetched_at timestamp_ntz", captures
    ).write.parquet(f"{tmp_path}/captures.parquet")
    create_df(spark, rules_schema, rules).write.parquet(f"{tmp_path}/url_list.parquet")
    main(["filter_captures", "--data", str(tmp_path), "--output", f"{tmp_path}/judged"])
    result_df = spark.read.parquet(f"{tmp_path}/judged")
    assert to_multiset(result_df) == to_multiset(
        run_duckdb_query(CAPTURE_VERDICTS, str(tmp_path), "captures url_list")[1]
    )
    assert len(to_multiset(result_df, "verdict")) == 3 and staged_folders() == set()
