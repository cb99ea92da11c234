"""Staging of intermediate results in the cluster's shared directory, so that they survive executor loss.

Each staged table is owned by a scope: the innermost ``scratch_space`` block or ``owns_scratch`` function active when
it was created. When the scope exits, on success or failure, its tables are deleted, except those its result still
depends on, which are transferred to the enclosing scope. No other directory is ever deleted.
"""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from lexibind.sources import files
from lexibind.sources.tables import get_input_paths, read_parquet

log = logging.getLogger(__name__)


class Scratch:
    """Tracks the staged tables owned by one scope."""

    def __init__(self, outer: "Scratch | None"):
        self._outer = outer
        self._sessions_by_path: dict[str, SparkSession] = {}

    def keep_only(self, *dfs: DataFrame) -> None:
        """Immediately delete every table in this scope that none of ``dfs`` depends on."""
        for path in self._sessions_by_path.keys() - self._read_by(*dfs):
            try:
                files.remove(self._sessions_by_path.pop(path), path)
            except Py4JError:
                log.warning(
                    "Could not remove the scratch folder %s", path, exc_info=True
                )

    def hand_on(self, df: DataFrame) -> DataFrame:
        """Transfer the tables ``df`` depends on to the enclosing scope. If there is none, they are never deleted."""
        for path in self._read_by(df):
            spark = self._sessions_by_path.pop(path)
            if self._outer:
                self._outer._sessions_by_path[path] = spark
        return df

    def new_table(self, spark: SparkSession) -> str:
        """Return a unique staging path and register it for cleanup by this scope."""
        path = new_scratch_path(spark, "stage")
        self._sessions_by_path[path] = spark
        return path

    def _read_by(self, *dfs: DataFrame) -> set[str]:
        """Return the owned paths ``dfs`` read, matched by unique directory name since Spark may normalise paths."""
        if not self._sessions_by_path:
            return set()
        segments = {
            segment
            for df in dfs
            for path in get_input_paths(df)
            for segment in path.split("/")
        }
        return {
            path
            for path in self._sessions_by_path
            if path.rpartition("/")[2] in segments
        }


_active_scratch: ContextVar[Scratch | None] = ContextVar("scratch owner", default=None)


@contextmanager
def scratch_space() -> Iterator[Scratch]:
    """Open a scope that deletes its staged tables on exit. Consume job results before the ``with`` block ends."""
    scratch = Scratch(_active_scratch.get())
    token = _active_scratch.set(scratch)
    try:
        yield scratch
    finally:
        _active_scratch.reset(token)
        scratch.keep_only()


def owns_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to delete the staged tables its result does not depend on, or all of them if it fails."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_space() as scratch:
            return scratch.hand_on(job(*args, **kwargs))

    return wrapper


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It gets a temporary folder that goes when the process ends.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="lexibind-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. No scope owns it, so it is not registered for cleanup."""
    return f"{shared_folder(spark)}/lexibind/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise ``rows`` and truncate their lineage. The result is readable until its owning scope exits.

    Parquet is used instead of ``checkpoint()`` because it supports column pruning and gives the
    optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    scratch = _active_scratch.get()
    path = scratch.new_table(spark) if scratch else new_scratch_path(spark, "stage")
    rows.write.parquet(path, partitionBy=partition_by)
    return read_parquet(spark, path, rows.schema)
