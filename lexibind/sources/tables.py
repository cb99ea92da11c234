"""Helpers for reading Parquet tables and validating them against their declared schemas."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a declared column is missing from stored data or has a different type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an imported table, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` with all columns in schema order, including partition columns."""
    df = spark.read.schema(schema).parquet(path)
    return (
        df
        if df.columns == schema.names
        else df.select(*(f"`{name}`" for name in schema.names))
    )


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of the table at ``path`` from one of its files. Return an empty schema if it has none."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ``SchemaError`` unless the schema inferred from one file at ``path`` has every column of ``schema``.

    Spark reads a missing column as nulls, which would make rows look as if they were never coded.
    """
    check_columns(stored_schema(spark, path), schema, path)


def check_columns(actual: StructType, schema: StructType, origin: str) -> None:
    """Raise ``SchemaError`` unless ``actual`` has every column of ``schema`` with its declared type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{origin}: {'; '.join(mismatches)}")


def estimate_bytes(df: DataFrame) -> float:
    """Return Spark's size estimate for ``df``, based on input file sizes, without triggering a job.

    Joins are overestimated. Spark does not account for ``explode``, so plans containing it return infinity.
    """
    if "Generate " in get_optimised_plan(df):
        return math.inf
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_optimised_plan(df: DataFrame) -> str:
    """Return the optimised logical plan of ``df`` as a string."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def get_input_paths(df: DataFrame) -> set[str]:
    """Return the table paths ``df`` reads. Unlike ``inputFiles``, this covers subqueries and does not list files."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    leaves = [
        leaf
        for subplan in [plan, *to_list(plan.subqueriesAll())]
        for leaf in to_list(subplan.collectLeaves())
    ]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return {
        path.toString()
        for relation in file_relations
        for path in to_list(relation.location().rootPaths())
    }


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser knows is empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
