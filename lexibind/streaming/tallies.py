"""Running counts that stay correct across vocabulary updates.

The stream only counts raw imported values, so a release never invalidates its state. The report is derived from
these counts: incrementally for the keys changed in each batch, and in full after a release. Imported rows are read
only once, and each value is looked up in the vocabularies once per batch, however many rows contain it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lexibind.operators.lookup import Lookup
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.store import Release
from lexibind.streaming.feed import VocabularyVersion, Feed

# How often to check for a new vocabulary release, so that an idle stream still picks it up.
POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class LiveReport:
    """A report ``table`` with one row per ``key``, computed by ``judge`` from all that key's counts in ``tallies``.

    Counts are grouped by ``key`` and ``finer_key``. A key is removed from the report when its row is marked ``deleted``.
    """

    table: str
    tallies: str
    judge: Callable[[DataFrame, Vocabulary], DataFrame]
    key: tuple[str, ...]
    finer_key: tuple[str, ...] = ()

    @property
    def tally_key(self) -> list[str]:
        """The columns that the streaming aggregation must group by."""
        return [*self.key, *self.finer_key]

    def keep_current(self, feed: Feed, counts_df: DataFrame) -> DataFrame:
        """Run the ``counts_df`` stream with the feed's trigger policy, and return the report once it terminates."""

        def write_batch(release: Release, changed_df: DataFrame) -> None:
            self._take_in(release, changed_df, feed.edition())

        with feed.running(
            self.tallies, counts_df, write_batch, feed.pace.every
        ) as query:
            terminated = False
            while not terminated:
                terminated = query.awaitTermination(POLL_INTERVAL_SECONDS)
                self._adopt_release(feed)
        return feed.store.read(self.table)

    @property
    def _mark(self) -> str:
        """The store metadata key for the vocabulary version used to compute all rows of the report."""
        return f"edition of {self.table}"

    def _take_in(
        self, release: Release, changed_df: DataFrame, version: VocabularyVersion
    ) -> None:
        changed_df = release.merge(self.tallies, changed_df, self.tally_key)
        if release.marks.get(self._mark) != version.name:
            self._judge_all(release, version)
            return
        if self.finer_key:
            changed_df = Lookup.of_keys(changed_df, *self.key).matched(
                release.read(self.tallies), *self.key
            )
        release.merge(self.table, self.judge(changed_df, version), self.key)

    def _adopt_release(self, feed: Feed) -> None:
        with feed.sole_writer() as store:
            version = feed.edition()
            if store.marks.get(self._mark, version.name) != version.name:
                with store.release(marks={}) as release:
                    self._judge_all(release, version)

    def _judge_all(self, release: Release, version: VocabularyVersion) -> None:
        release.overwrite(self.table, self.judge(release.read(self.tallies), version))
        release.marks[self._mark] = version.name
