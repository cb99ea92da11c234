"""Atomic commits across multiple Parquet tables, without modifying files that readers may be using.

Coding moves rows between tables and writes to queues and logs, so a partial commit would lose or duplicate
rows. Every write therefore goes to a new directory, and a small release manifest, created last, lists the
directories that make up each table::

    <store_dir>/tables/<table>/<write id>/
    <store_dir>/releases/0000000001.json

Files are never deleted or overwritten. A store supports only one writing job at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, cached_property, partial
from typing import Any, NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lexibind.session import run_concurrently
from lexibind.sources import files
from lexibind.sources.schemas import (
    BOOLEAN,
    CODED_TABLES,
    IMPORTED_SCHEMAS,
    LINEAGE_SCHEMA,
    SCHEMAS,
    WORKING_COLUMNS,
)
from lexibind.sources.scratch import new_scratch_path
from lexibind.sources.tables import (
    SchemaError,
    check_columns,
    empty_table,
    estimate_bytes,
    read_parquet,
    union_tables,
    stored_schema,
    table_path,
    unique_column_name,
)

# Once a table has this many writes, the latest are compacted into one to keep its read plan small.
WRITES_PER_COMPACTION = 8

# Tables of at least this size are partitioned by source. Partitioning smaller ones would only create tiny files.
MIN_BYTES_TO_PARTITION = 64 * 2**20

# Large writes hash each source's rows into buckets. Runs of consecutive ids stay together to preserve compression.
BUCKETS_PER_SOURCE = 32
IDS_PER_RUN = 4096

# Tables that streams use for point lookups, and which are therefore sorted by the lookup key.
LOOKUP_KEY_BY_TABLE = {"pending_objects": "sd_oid"}

_DELETED_FIELD = StructField("deleted", BOOLEAN)


class Write(TypedDict):
    """A data directory whose rows supersede earlier rows that match ``replaces`` or ``revises``, or share a ``key``."""

    path: str
    replaces: NotRequired[str]
    revises: NotRequired[str]
    key: NotRequired[list[str]]


class Store:
    """The latest published snapshot of the tables in ``store_dir``.

    An imported table that was never published is read from ``data_dir``; any other table starts empty.
    If ``store_dir`` is omitted, a new store is created in the session's shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        store_dir: str | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir and files.to_absolute_path(spark, str(data_dir))
        self._store_dir = store_dir and files.to_absolute_path(spark, str(store_dir))
        self._stored_schema = cache(partial(stored_schema, spark))
        self._published = {"number": 0, "tables": {}, "undeclared": {}, "marks": {}}
        if store_dir and (
            manifest_path := files.find_last_glob_match(
                spark, f"{store_dir}/releases/*.json"
            )
        ):
            self._published |= json.loads(files.read_text(spark, manifest_path))

    @cached_property
    def folder(self) -> str:
        """The root directory of the store."""
        return self._store_dir or new_scratch_path(self.spark, "store")

    @property
    def marks(self) -> Mapping[str, Any]:
        """Progress markers recorded by earlier releases, which let a restarted job skip completed work."""
        return self._published["marks"]

    def writes(self, table: str) -> list[Write]:
        """Return the writes that make up ``table``, oldest first."""
        if table in self._published["tables"]:
            return self._published["tables"][table]
        return [imported] if (imported := self.imported(table)) else []

    def imported(self, table: str) -> Write | None:
        """Return a ``Write`` for the table's path in ``data_dir``, or ``None`` if it is not imported."""
        if self._data_dir and table in IMPORTED_SCHEMAS:
            return Write(path=table_path(self._data_dir, table))
        return None

    def schema(self, table: str) -> StructType:
        """Return the declared schema of ``table``, plus any undeclared input columns if it is a coded table."""
        if table in self._published["undeclared"]:
            return _extend_schema(
                SCHEMAS[table],
                StructType.fromJson(self._published["undeclared"][table]),
            )
        if table in CODED_TABLES and (imported := self.imported(table)):
            return _extend_schema(SCHEMAS[table], self._stored_schema(imported["path"]))
        return SCHEMAS[table]

    def read(self, table: str, with_lineage: bool = False) -> DataFrame:
        """Read a snapshot of ``table`` that is unaffected by later releases.

        ``with_lineage`` adds the lineage columns of moved and split conditions, null where not written.
        """
        schema = (
            _with_lineage(table, self.schema(table))
            if with_lineage
            else self.schema(table)
        )
        return _merge_writes(self.spark, schema, self.writes(table))

    def read_slice(self, table: str, predicate: str) -> DataFrame:
        """Read the rows matching ``predicate``, skipping writes before the last ``replace`` with the same predicate."""
        return _read_slice(
            self.spark, self.schema(table), self.writes(table), predicate
        )

    def read_last_write(self, table: str) -> DataFrame:
        """Read the latest write to ``table``, including lineage columns and rows marked ``deleted``."""
        return _read(
            self.spark, _with_lineage(table, self.schema(table)), self.writes(table)[-1]
        )

    def check_imports(self, tables: Iterable[str]) -> None:
        """Raise ``SchemaError`` if any of ``tables`` is read from ``data_dir`` and does not match its schema."""

        def check_table(table: str) -> None:
            path = self.imported(table)["path"]
            check_columns(self._stored_schema(path), SCHEMAS[table], path)

        imported_tables = [
            table for table in tables if self.imported(table) in self.writes(table)
        ]
        run_concurrently(
            self.spark, [partial(check_table, table) for table in imported_tables]
        )

    def unused_folders(self) -> list[str]:
        """List directories used only by earlier or failed releases. They are safe to delete once no job is running."""
        active_paths = {
            write["path"]
            for writes in self._published["tables"].values()
            for write in writes
        }
        return [
            path
            for path in files.glob_paths(self.spark, f"{self.folder}/tables/*/*")
            if path not in active_paths
        ]

    @contextmanager
    def release(self, marks: Mapping[str, Any] | None = None) -> Iterator["Release"]:
        """Atomically publish the writes of a ``with`` block together with ``marks``, or nothing if the block fails."""
        release = Release(self, marks or {})
        yield release
        version = self._published["number"] + 1
        undeclared = {
            table: release.schema(table)[len(SCHEMAS[table]) :].jsonValue()
            for table in release.tables
        }
        manifest = {
            "number": version,
            "tables": self._published["tables"] | release.tables,
            "undeclared": self._published["undeclared"] | undeclared,
            "marks": release.marks,
        }
        files.create_text_atomically(
            self.spark,
            f"{self.folder}/releases/{version:010d}.json",
            json.dumps(manifest),
        )
        self._published = manifest


class Release:
    """A transaction of unpublished writes and ``marks``. Different tables may be written from different threads.

    Each write method runs eagerly and returns its rows as read back, including working columns. A row whose
    ``deleted`` is true is a tombstone: it is written and returned, but excluded from the table.
    """

    def __init__(self, store: Store, marks: Mapping[str, Any]):
        self._store = store
        self._spark = store.spark
        self._folder = store.folder
        self._schemas: dict[str, StructType] = {}
        self.tables: dict[str, list[Write]] = {}
        self.marks = {**store.marks, **marks}

    def schema(self, table: str) -> StructType:
        """Return the schema that ``table`` will be published with."""
        return self._schemas.get(table) or self._store.schema(table)

    def keep_columns(self, table: str, schema: StructType) -> None:
        """Add any new columns of ``schema`` to the table when it is written. They are null in existing rows."""
        self._schemas[table] = _extend_schema(self.schema(table), schema)

    def read(self, table: str) -> DataFrame:
        """Read ``table``, including this release's unpublished writes."""
        return _merge_writes(self._spark, self.schema(table), self._writes(table))

    def read_slice(self, table: str, predicate: str) -> DataFrame:
        """Like ``Store.read_slice``, but including this release's unpublished writes."""
        return _read_slice(
            self._spark, self.schema(table), self._writes(table), predicate
        )

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        return self._write(table, df, earlier=[])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        return self._write(table, df, self._writes(table))

    def replace(self, table: str, df: DataFrame, predicate: str) -> DataFrame:
        """Replace the rows matching the SQL ``predicate`` with ``df``, whose rows must also match it."""
        earlier = [
            write for write in self._writes(table) if write.get("replaces") != predicate
        ]
        return self._write(table, df, earlier, replaces=predicate)

    def revise(self, table: str, df: DataFrame, predicate: str) -> DataFrame:
        """Like ``replace``, but ``df`` need not match ``predicate``, e.g. pending rows now marked as coded."""
        return self._write(table, df, self._writes(table), revises=predicate)

    def merge(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df`` by ``key`` using null-safe equality. A row whose ``deleted`` is true deletes its matches."""
        return self._write(table, df, self._writes(table), key=list(key))

    def keep_copy(self, table: str) -> None:
        """Copy an imported table into the store if it is still read from ``data_dir``."""
        if self._store.imported(table) in self._writes(table):
            self.overwrite(table, self.read(table))

    def _writes(self, table: str) -> list[Write]:
        return self.tables.get(table) or self._store.writes(table)

    def _write(
        self, table: str, df: DataFrame, earlier: list[Write], **metadata
    ) -> DataFrame:
        def new_path() -> str:
            return f"{self._folder}/tables/{table}/{uuid.uuid4().hex}"

        check_columns(df.schema, SCHEMAS[table], table)
        has_source_id = "data_source_id" in df.columns
        is_first = not self._writes(table)
        # Estimate the write size from the current table size. A large first write is rewritten with partitioning.
        is_large = (
            has_source_id
            and (0 if is_first else estimate_bytes(self.read(table)))
            >= MIN_BYTES_TO_PARTITION
        )
        if not is_large:
            df.write.parquet(path := new_path())
            df = read_parquet(self._spark, path, df.schema)
        if is_large or (
            has_source_id and is_first and estimate_bytes(df) >= MIN_BYTES_TO_PARTITION
        ):
            sorted_df = _sort_for_data_skipping(table, _repartition_evenly(table, df))
            sorted_df.write.parquet(path := new_path(), partitionBy="data_source_id")
            df = read_parquet(self._spark, path, df.schema)
        self.tables[table] = [*earlier, Write(path=path, **metadata)]
        if len(self.tables[table]) >= WRITES_PER_COMPACTION:
            self._fold(table)
        return df

    def _fold(self, table: str) -> None:
        """Compact the latest writes into one. Much larger older writes are retained so small changes stay cheap."""
        writes = self.tables[table]
        schema = _with_lineage(table, self.schema(table))
        sizes = [estimate_bytes(_read(self._spark, schema, write)) for write in writes]
        n_retained = len(writes) // 2
        while n_retained and sizes[n_retained - 1] <= 2 * sum(sizes[n_retained:]):
            n_retained -= 1
        latest = writes[n_retained:]
        upserts = [write for write in latest if "key" in write]
        if not n_retained or any(
            write["key"] != upserts[0]["key"] for write in upserts
        ):
            self.overwrite(table, _merge_writes(self._spark, schema, writes))
            return
        predicates = dict.fromkeys(
            part
            for write in latest
            for part in _get_superseded_filter(write).split("\nor ")
        )
        metadata = {"revises": "\nor ".join(predicates)} | (
            {"key": upserts[0]["key"]} if upserts else {}
        )
        tombstone_dfs = [
            _read(self._spark, schema, write).withColumn("deleted", F.lit(True))
            for write in upserts
        ]
        deletes = (
            [union_tables(tombstone_dfs).dropDuplicates(metadata["key"])]
            if upserts
            else []
        )
        self._write(
            table,
            union_tables([_merge_writes(self._spark, schema, latest), *deletes]),
            writes[:n_retained],
            **metadata,
        )


def _repartition_evenly(table: str, df: DataFrame) -> DataFrame:
    """Rebalance to the session's advisory partition size, so the data sorted per task does not grow with the table.

    One Parquet input split can decompress to gigabytes. Adaptive query execution cannot split a single shuffle
    block, so hash buckets spread out an input split whose rows all come from one source.
    """
    hash_cols = (
        [F.expr(f"id div {IDS_PER_RUN}")]
        if "id" in SCHEMAS[table].names
        else SCHEMAS[table].names
    )
    bucket_col = unique_column_name(df, "lane")
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(F.xxhash64(*hash_cols), BUCKETS_PER_SOURCE)
    )
    return bucketed_df.hint("rebalance", "data_source_id", bucket_col).drop(bucket_col)


def _sort_for_data_skipping(table: str, df: DataFrame) -> DataFrame:
    """Sort within partitions so that filters on lookup key, source table or pending status can skip Parquet pages."""
    sort_cols = [
        F.col(name)
        for name in ("data_source_id", "source_table", LOOKUP_KEY_BY_TABLE.get(table))
        if name in df.columns
    ]
    return df.sortWithinPartitions(
        *sort_cols, *([F.isnull("coded_on")] if table in CODED_TABLES else [])
    )


def _extend_schema(schema: StructType, incoming: StructType) -> StructType:
    existing = {field.name: field for field in schema}
    new_fields = [field for field in incoming if field.name not in existing]
    if reserved_names := [
        field.name for field in new_fields if field.name.lower() in WORKING_COLUMNS
    ]:
        raise SchemaError(
            f"Coding needs these column names for itself: {', '.join(reserved_names)}"
        )
    check_columns(
        incoming,
        StructType([existing[name] for name in incoming.names if name in existing]),
        "New rows",
    )
    return StructType([*schema, *new_fields])


def _with_lineage(table: str, schema: StructType) -> StructType:
    return (
        StructType([*schema, *LINEAGE_SCHEMA])
        if table == "study_conditions"
        else schema
    )


def _get_superseded_filter(write: Write) -> str:
    return write.get("replaces") or write.get("revises", "false")


def _read(spark: SparkSession, schema: StructType, write: Write) -> DataFrame:
    return read_parquet(spark, write["path"], StructType([*schema, _DELETED_FIELD]))


def _read_slice(
    spark: SparkSession, schema: StructType, writes: list[Write], predicate: str
) -> DataFrame:
    start = max(
        (i for i, write in enumerate(writes) if write.get("replaces") == predicate),
        default=0,
    )
    return _merge_writes(spark, schema, writes[start:]).filter(predicate)


def _merge_writes(
    spark: SparkSession, schema: StructType, writes: list[Write]
) -> DataFrame:
    if not writes:
        return empty_table(spark, schema)
    *earlier, last = writes
    changes_df = _read(spark, schema, last)
    new_df = changes_df.filter("deleted is not true").drop("deleted")
    if not earlier:
        return new_df
    retained_df = _merge_writes(spark, schema, earlier).filter(
        f"({_get_superseded_filter(last)}) is not true"
    )
    if key := last.get("key"):
        join_condition = [
            F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}")) for column in key
        ]
        retained_df = retained_df.alias("old").join(
            changes_df.alias("new"), join_condition, "left_anti"
        )
    return retained_df.unionByName(new_df)
