"""Source folders: one Parquet partition per source and table, so that sources can be exchanged independently.

    <root>/org_mentions.parquet/data_source_id=7/source_table=study_people/
    <root>/studies.parquet/data_source_id=7/source_table=studies/

If a source lacks a table, that partition folder is absent.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexibind.session import run_concurrently
from lexibind.sources import files
from lexibind.sources.schemas import CODED_TABLES, SCHEMAS, with_source_table
from lexibind.sources.tables import check_schema, empty_table, read_parquet, table_path

FOLDER_TABLES = (*CODED_TABLES, "studies")
FOLDER_COLUMNS = ["data_source_id", "source_table"]


def write_source_folders(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> None:
    """Write ``tables`` under ``root``, where they must not already exist.

    Rows are first range-partitioned by the partition columns and id. This spreads a large source across many
    tasks and prevents each task from writing small files to every folder.
    """

    def write_table(table: str, df: DataFrame) -> None:
        partitioned_df = with_source_table(df, table).repartitionByRange(
            *FOLDER_COLUMNS, "id"
        )
        partitioned_df.write.parquet(
            table_path(root, table), partitionBy=FOLDER_COLUMNS
        )

    run_concurrently(
        spark, [partial(write_table, table, df) for table, df in tables.items()]
    )


def read_source_folders(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the tables under ``root``. Raises ``SchemaError`` if any folder has a missing or wrongly typed column."""
    if not files.is_folder(spark, root):
        raise FileNotFoundError(root)
    tables, schema_checks = {}, []
    for table in FOLDER_TABLES:
        path, schema = table_path(root, table), SCHEMAS[table]
        folders = files.glob_paths(spark, f"{path}/data_source_id=*/source_table=*")
        file_schema = StructType(
            [field for field in schema if field.name not in FOLDER_COLUMNS]
        )
        schema_checks += [
            partial(check_schema, spark, folder, file_schema) for folder in folders
        ]
        tables[table] = (
            read_parquet(spark, path, schema) if folders else empty_table(spark, schema)
        )
    run_concurrently(spark, schema_checks)
    return tables
