"""Test helpers for building small tables and comparing results."""

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from lexibind.sources.schemas import IMPORTED_SCHEMAS, REVISED_TABLES

NOW = datetime(2025, 1, 1)
EARLIER = datetime(2024, 6, 1)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, creating any other missing imported tables as empty.

    Omitted columns default to null, except ``id`` (sequential from 1) and ``data_source_id`` (1).
    """
    assert tables.keys() <= IMPORTED_SCHEMAS.keys()
    for table, schema in IMPORTED_SCHEMAS.items():
        input_rows = tables.get(table, [])
        assert all(row.keys() <= set(schema.names) for row in input_rows)
        path = output_dir / f"{table}.parquet"
        if input_rows or not path.exists():
            rows = [
                {"id": row_id, "data_source_id": 1, **row}
                for row_id, row in enumerate(input_rows, 1)
            ]
            path.mkdir(parents=True, exist_ok=True)
            # Write then rename, so a running stream never reads a partially written file.
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)),
                path / "_unfinished",
            )
            (path / "_unfinished").rename(path / f"{uuid.uuid4()}.parquet")
    return str(output_dir)


def write_revised_vocabularies(data_dir: str, tables: dict[str, list[dict]]) -> None:
    """Write the vocabulary tables in ``tables`` as the next vocabulary release."""
    for name in set(REVISED_TABLES.values()):
        arrow_tables = [
            pa.Table.from_pylist(
                tables[table], to_arrow_schema(IMPORTED_SCHEMAS[table])
            )
            for table in REVISED_TABLES
            if REVISED_TABLES[table] == name
        ]
        pq.write_table(
            pa.concat_tables(arrow_tables, promote_options="default"),
            f"{data_dir}/{name}.parquet",
        )


def read_table(data_dir: str, table: str) -> list[dict]:
    """Read an imported table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_records(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``, adding ``defaults`` to each."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and local rows."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        make_records(" ".join(struct.names), *rows), to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def to_multiset(
    rows: DataFrame | Iterable[tuple], columns: str | None = None
) -> Counter:
    """Convert rows to a multiset for order-independent comparison, optionally selecting DataFrame ``columns``."""
    if isinstance(rows, DataFrame):
        rows = rows.select(columns.split() if columns else "*").collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the imported tables."""
    with duckdb.connect() as connection:
        for table in {
            *IMPORTED_SCHEMAS,
            *re.findall(r"delivered_rows|revised_\w+", sql),
        }:
            path = Path(f"{data_dir}/{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ignored_columns: Iterable[str] = ()
) -> None:
    """Assert that column names, types and rows match the result of ``sql``, excluding ``ignored_columns``."""
    expected = run_sql(sql, data_dir)
    actual = result_df.drop(*ignored_columns).toArrow()
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    actual_rows, expected_rows = (
        to_multiset(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def scans_in(spark: SparkSession, data_dir: str) -> Iterator[Counter]:
    """Count scans of each ``data_dir`` table in the initial plans of queries run inside the block.

    The yielded counter is only populated when the block exits.
    """

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    previous_executions = get_executions()
    scan_counts = Counter()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield scan_counts
    for execution_id, execution in get_executions().items():
        if execution_id not in previous_executions:
            plan = execution.physicalPlanDescription()
            initial_plan = re.sub(
                r"(?s)== (Final|Current) Plan ==.*?== Initial Plan ==", "", plan
            )
            for node_id, table in re.findall(
                rf"\((\d+)\) Scan parquet.*\n.*\n.*\n.*{data_dir}/(\w+)", plan
            ):
                scan_counts[table] += bool(
                    re.search(rf"Scan parquet +\({node_id}\)", initial_plan)
                )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
