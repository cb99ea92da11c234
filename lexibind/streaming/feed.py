"""Exactly-once ingestion of incoming files into the store, using the latest published vocabularies."""

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_
from threading import Event, Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexibind.operators.vocabulary import Vocabulary
from lexibind.session import unless_set
from lexibind.sources import files
from lexibind.sources.schemas import REVISED_TABLES
from lexibind.sources.scratch import scratch_space, stage
from lexibind.sources.store import Release, Store, Write
from lexibind.sources.tables import table_path

# State holds one row for every key ever seen, so default to RocksDB to keep it on disk and off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Limits for the pushdown filter built from a batch's keys. Ranges are formed by grouping keys on a common prefix.
MAX_KEYS_IN_FILTER = 1000
MAX_RANGES_IN_FILTER = 100
MAX_PREFIX_LENGTH = 24

# Store metadata keys, per stream name, for the last published batch ID and the vocabulary folders that batch used.
LAST_BATCH_KEY = "last batch of {}"
LAST_VERSION_KEY = "last edition of {}"

type BatchWriter = Callable[[Release, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run until caught up or, if ``every`` is an interval such as "5 minutes", until stopped."""

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


class VocabularyVersion(Vocabulary):
    """The vocabularies as of one release of ``store``. Versions with the same tables have the same ``name``."""

    def __init__(self, store: Store):
        super().__init__(store.read)
        self.store = store
        self.folders = {table: store.writes(table) for table in REVISED_TABLES}
        self.name = hashlib.sha256(
            json.dumps(list(self.folders.values())).encode()
        ).hexdigest()


class _VocabularySnapshot(Store):
    """A store pinned to the ``folders`` of one vocabulary version, which may since have been superseded."""

    def __init__(self, spark: SparkSession, folders: Mapping[str, list[Write]]):
        super().__init__(spark)
        self._folders = folders

    def writes(self, table: str) -> list[Write]:
        return self._folders[table]


class Feed:
    """Runs streaming queries from the table folders in ``data_dir`` into the store in ``store_dir``.

    A stream's output tables start empty. Its checkpoint is kept in the store, so a job restarted with
    the same folders resumes with the unprocessed files.

    Vocabularies are read from the store in ``vocabulary_dir``. The feed never writes there, so curators can publish
    at any time. It defaults to the stream's own store, where publishing is only safe between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        pace: Pace,
        vocabulary_dir: str | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._one_batch_at_a_time = Lock()
        self.pace = pace
        self.static = Store(spark, data_dir, store_dir)
        self.store = Store(spark, store_dir=store_dir)
        self._vocabulary_dir = vocabulary_dir or self.store.folder

    def edition(self) -> VocabularyVersion:
        """Return the latest vocabulary version. Call once per batch, so no row is processed with mixed versions."""
        return VocabularyVersion(
            Store(self._spark, self._data_dir, self._vocabulary_dir)
        )

    def announcements(self) -> DataFrame:
        """Return a zero-column stream that emits a row whenever the vocabulary store publishes a release."""
        if files.to_absolute_path(
            self._spark, self._vocabulary_dir
        ) == files.to_absolute_path(self._spark, self.store.folder):
            raise ValueError(
                "A stream would wake itself with every batch. Keep the vocabularies in another store."
            )
        return self._spark.readStream.text(
            f"{self._vocabulary_dir}/releases/*.json"
        ).select()

    def arrivals(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read ``table`` as a stream. ``schema`` defaults to the declared schema plus any extra columns."""
        path = table_path(self._data_dir, table)
        if not files.is_folder(self._spark, path):
            # The file source rejects a path to a single file, but accepts a glob that matches only that file.
            folder, name = path.rsplit("/", 1)
            path = f"{folder}/{{{name}}}"
        reader = self._spark.readStream.schema(schema or self.static.schema(table))
        return reader.option("maxFilesPerTrigger", self.pace.files_per_batch).parquet(
            path
        )

    def publish(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        fills: Sequence[str] = (),
    ) -> None:
        """Run a stream with the feed's trigger policy and block until it terminates. See ``running``."""
        with self.running(
            name, stream_df, write_batch, self.pace.every, fills
        ) as query:
            query.awaitTermination()

    def publish_coded(
        self,
        name: str,
        build_plan: Callable[[Vocabulary], DataFrame],
        write_batch: BatchWriter,
    ) -> None:
        """``publish`` a stream that joins the vocabularies before aggregating, making them part of its query plan.

        A batch that detects a newer version is aborted before writing. The query is then rebuilt and retries that
        batch from its checkpoint, keeping its state. A batch published just before a shutdown is replayed with
        its original version, so the state stays consistent with the published rows.
        """
        version = self._edition_to_replay(name) or self.edition()
        while not self._publish_under(version, name, build_plan, write_batch):
            version = self.edition()

    def _edition_to_replay(self, name: str) -> VocabularyVersion | None:
        """Return the last published batch's vocabulary version if the stream stopped before Spark committed it."""
        batch_id, folders = (
            self.store.marks.get(key.format(name))
            for key in (LAST_BATCH_KEY, LAST_VERSION_KEY)
        )
        if folders and not files.glob_paths(
            self._spark, f"{self._checkpoint(name)}/commits/{batch_id}"
        ):
            return VocabularyVersion(_VocabularySnapshot(self._spark, folders))
        return None

    def _checkpoint(self, name: str) -> str:
        return f"{self.store.folder}/streams/{name}"

    def _publish_under(
        self,
        version: VocabularyVersion,
        name: str,
        build_plan: Callable[[Vocabulary], DataFrame],
        write_batch: BatchWriter,
    ) -> bool:
        """Run the stream with ``version``. Return True if it finished before that version became stale."""
        version_changed = Event()

        def write_if_current(release: Release, batch_df: DataFrame) -> None:
            if self.edition().name != version.name:
                version_changed.set()
                raise InterruptedError(
                    "The vocabularies have changed, and the stream will carry on with the new ones."
                )
            release.marks[LAST_VERSION_KEY.format(name)] = version.folders
            write_batch(release, batch_df)

        try:
            with scratch_space():
                self.publish(name, build_plan(version), write_if_current)
        except StreamingQueryException:
            if not version_changed.is_set():
                raise
        return not version_changed.is_set()

    @contextmanager
    def sole_writer(self) -> Iterator[Store]:
        """Yield the latest store state while holding the batch lock. Data staged in the block is removed on exit."""
        with self._one_batch_at_a_time, scratch_space():
            self.store = Store(self._spark, store_dir=self.store.folder)
            yield self.store

    @contextmanager
    def running(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        interval: str | None,
        fills: Sequence[str] = (),
    ) -> Iterator[StreamingQuery]:
        """Run ``stream_df`` in a ``with`` block, publishing each batch's new or updated rows via ``write_batch``.

        The batch ID is committed with the rows, so writes are idempotent when Spark replays a batch after a
        restart. Staged data is removed after each batch. Raises ValueError if another job has written one of
        the output tables listed in ``fills``, because that table already contains the imported rows.
        """
        batch_key = LAST_BATCH_KEY.format(name)
        if batch_key not in self.store.marks and (
            populated := [table for table in fills if self.store.writes(table)]
        ):
            raise ValueError(
                f"Another job has written {', '.join(populated)} here. Give the stream a store of its own."
            )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.sole_writer() as store:
                if batch_id <= store.marks.get(batch_key, -1):
                    # An already published batch must still be evaluated, or its state would not be saved.
                    batch_df.write.format("noop").mode("append").save()
                    return
                with store.release(marks={batch_key: batch_id}) as release:
                    write_batch(release, batch_df)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .trigger(**trigger)
        )
        with unless_set(self._spark, STATE_SETTINGS):
            query = writer.option("checkpointLocation", self._checkpoint(name)).start()
        try:
            yield query
        finally:
            query.stop()


def prefilter_by_batch_keys(
    batch_df: DataFrame, table_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``table_df`` to a superset of the rows whose ``key`` occurs in ``batch_df``.

    The keys are pushed down as a predicate, so Parquet can skip pages of a table sorted by that key. For a large
    batch, keys are grouped into the narrowest ranges that fit the filter's size limit. Registries issue keys
    sequentially, so the ranges from one import cover only a small part of the table.
    """
    keys_df = batch_df.select(key).dropna().distinct()
    if len(key_rows := keys_df.take(MAX_KEYS_IN_FILTER + 1)) <= MAX_KEYS_IN_FILTER:
        return table_df.filter(F.col(key).isin([value for (value,) in key_rows]))
    exploded_df = keys_df.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(MAX_PREFIX_LENGTH)))
    )
    ranges_df = stage(
        exploded_df.groupBy("length", F.left(key, "length").alias("prefix")).agg(
            F.min(key), F.max(key)
        )
    )
    valid_lengths_df = (
        ranges_df.groupBy("length")
        .count()
        .filter(F.col("count") <= MAX_RANGES_IN_FILTER)
    )
    key_ranges = ranges_df.filter(
        F.col("length") == valid_lengths_df.agg(F.max("length")).scalar()
    ).collect()
    return table_df.filter(
        reduce(
            or_,
            (
                F.col(key).between(min_key, max_key)
                for *_, min_key, max_key in key_ranges
            ),
        )
    )
