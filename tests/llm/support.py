"""Helpers for testing with small corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_text(
    n_words: int, seed: int = 0, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate random pseudo-words, varied enough that texts with different seeds share almost no n-grams."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with IDs starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict[object, Row]:
    """Collect the rows into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_duckdb_query(
    sql: str, data_dir: str, tables: str = "documents"
) -> tuple[str, list[tuple]]:
    """Run ``sql`` in DuckDB over the space-separated ``tables``, and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in tables.split():
            path = Path(f"{data_dir}/{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return " ".join(result.columns), result.fetchall()
