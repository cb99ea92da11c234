"""Code organisations and places in a stream, picking up vocabulary updates as it runs.

Release notifications from the vocabulary store are an additional stream source, so a release triggers a batch even
when no rows arrive. That batch retries pending rows before coding new ones. The retry is committed together with
the vocabulary version name, so it happens exactly once.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexibind.operators.changes import differs_from_stored, with_stored_snapshot
from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding, Scope
from lexibind.operators.organisations import code_mentions
from lexibind.operators.places import as_organisations, code_places
from lexibind.plans.deliveries import Delivery, count_deliveries, rows_for
from lexibind.session import run_concurrently
from lexibind.sources.schemas import MUTABLE_COLUMNS, IMPORTED_SCHEMAS, TEXT
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Release, Store
from lexibind.sources.tables import empty_table, union_tables, stored_schema, table_path
from lexibind.streaming.feed import AVAILABLE_NOW, VocabularyVersion, Feed, Pace

CODERS = {"org_mentions": code_mentions, "study_places": code_places}

# Lineage columns stored with every row: its source table and its original ID in that table.
ARRIVAL_SCHEMA = StructType().add("arrived_in", "string").add("arrival_id", "long")

# Store metadata key for the vocabulary version that has been applied to all pending rows.
APPLIED_VERSION_KEY = "adopted edition"

# How often to poll for new files when a stream only runs until it has caught up.
POLLING_INTERVAL = "250 milliseconds"


@dataclass(frozen=True)
class StreamingCoder:
    """Codes rows from any number of streams into the store of one ``feed``. ``clock`` supplies batch timestamps."""

    feed: Feed
    clock: Callable[[VocabularyVersion], datetime] = lambda version: datetime.now(UTC)

    def watch_imports(self) -> AbstractContextManager[StreamingQuery]:
        """Stream the two imported tables together with vocabulary release notifications."""
        streams = {
            table: _with_arrival_lineage(self.feed.arrivals(table), table)
            for table in CODERS
        }
        stream_df = union_tables(
            [_multiplex_streams(streams), self.feed.announcements()]
        )
        return self.feed.running(
            "follow_imports", stream_df, self._write, self._interval, fills=list(CODERS)
        )

    def watch_deliveries(
        self, schema: StructType
    ) -> AbstractContextManager[StreamingQuery]:
        """Stream ``delivered_rows`` with the declared columns plus any extra columns in ``schema``."""
        declared_fields = [
            field for table in CODERS for field in IMPORTED_SCHEMAS[table]
        ]
        fields = {
            field.name: field
            for field in [
                *schema,
                *StructType(declared_fields).add("target_table", TEXT),
            ]
        }
        delivered_df = self.feed.arrivals(
            "delivered_rows", StructType(list(fields.values()))
        )
        streams = {
            table: _with_arrival_lineage(
                rows_for(delivered_df, table), "delivered_rows"
            )
            for table in CODERS
        }
        return self.feed.running(
            "follow_deliveries",
            _multiplex_streams(streams),
            self._write,
            self._interval,
        )

    def coded_rows(self) -> DataFrame:
        """Return all rows so far with their source table and original ID. Facilities appear as organisations."""
        store = self.feed.store
        lineage_cols = [
            "arrived_in as origin_table",
            "arrival_id as origin_id",
            "data_source_id",
            "source_table",
        ]
        return union_tables(
            as_organisations(
                union_tables(
                    [store.read(table), empty_table(store.spark, ARRIVAL_SCHEMA)]
                ),
                table,
                *lineage_cols,
            )
            for table in CODERS
        )

    @property
    def _interval(self) -> str:
        return self.feed.pace.every or POLLING_INTERVAL

    def _write(self, release: Release, batch_df: DataFrame) -> None:
        version, batch_df = self.feed.edition(), stage(batch_df)
        coding = Coding(version, self.clock(version))
        version_changed = (
            release.marks.get(APPLIED_VERSION_KEY, version.name) != version.name
        )
        release.marks[APPLIED_VERSION_KEY] = version.name

        def write_table(table: str) -> None:
            if version_changed:
                _retry_pending(release, table, coding)
            _append_arrivals(
                release,
                table,
                batch_df.filter(F.isnotnull(table)).select(f"{table}.*"),
                coding,
            )

        run_concurrently(
            batch_df.sparkSession, [partial(write_table, table) for table in CODERS]
        )


@owns_scratch
def stream_follow_vocabulary_releases(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = AVAILABLE_NOW,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Roll out revised vocabularies to a running stream of organisations and places, and return all coded rows.

    Once the imported rows are coded, the release in the data folder is published to ``vocabulary_dir`` (by default
    a subfolder of the store). The stream applies it and retries pending rows; rows with a coding timestamp never
    change. Only then is ``delivered_rows`` ingested. Timestamps are ``run_time`` plus one day per delivered release.
    """
    store_dir = Store(spark, store_dir=store_dir).folder
    feed = Feed(
        spark, data_dir, store_dir, pace, vocabulary_dir or f"{store_dir}/vocabularies"
    )
    coder = StreamingCoder(
        feed,
        clock=lambda version: run_time
        + timedelta(days=count_deliveries(version.store)),
    )
    with coder.watch_imports() as import_query:
        import_query.processAllAvailable()
        Delivery.from_revised(spark, data_dir).add_to(feed.edition().store)
        import_query.processAllAvailable()
        with coder.watch_deliveries(
            stored_schema(spark, table_path(data_dir, "delivered_rows"))
        ) as delivery_query:
            delivery_query.processAllAvailable()
            while pace.every and not any(
                query.awaitTermination(timeout=1)
                for query in (import_query, delivery_query)
            ):
                pass
    return coder.coded_rows()


def _with_arrival_lineage(df: DataFrame, origin_table: str) -> DataFrame:
    return df.withColumns(
        {"arrived_in": F.lit(origin_table), "arrival_id": F.col("id")}
    )


def _multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several streams into one, wrapping each in a struct column named after its table."""
    return union_tables(
        df.select(F.struct("*").alias(table)) for table, df in streams.items()
    )


def _retry_pending(release: Release, table: str, coding: Coding) -> None:
    recoded_df = CODERS[table](
        with_stored_snapshot(release.read(table).filter(str(Scope.PENDING))), coding
    )
    release.merge(
        table,
        recoded_df.filter(differs_from_stored(*MUTABLE_COLUMNS[table])).drop("stored"),
        key=["id"],
    )


def _append_arrivals(
    release: Release, table: str, df: DataFrame, coding: Coding
) -> None:
    """Code and append new rows. IDs are kept if they exceed all stored IDs, otherwise shifted by a common offset."""
    min_id, max_id = df.agg(F.min("id"), F.max("id")).first()
    if min_id is not None:
        last_id_key = f"last id of {table}"
        id_offset = max(release.marks.get(last_id_key, min_id - 1) + 1 - min_id, 0)
        release.marks[last_id_key] = max_id + id_offset
        release.keep_columns(table, df.schema)
        release.append(
            table, CODERS[table](df.withColumn("id", F.col("id") + id_offset), coding)
        )
