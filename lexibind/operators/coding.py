"""The core coding operation: join in-scope rows to a lookup and update them with the matched values."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from lexibind.functions.measures import timestamp_literal
from lexibind.operators.lookup import Lookup
from lexibind.operators.vocabulary import Vocabulary

# Jobs never take their timestamp from the clock, so reruns are deterministic. Scheduled runs pass their own.
DEFAULT_RUN_TIME = datetime(2025, 1, 1)


class Scope(StrEnum):
    """SQL predicates that select the rows coding may update.

    The predicate is re-evaluated at every step, so under ``PENDING`` later steps skip a row once ``coded_on`` is set.
    """

    PENDING = "coded_on is null"
    ALL = "true"
    COHORT = "in_cohort"


@dataclass(frozen=True)
class Coding:
    """The context of a coding run: its vocabulary, timestamp and scope."""

    vocabulary: Vocabulary
    run_time: datetime = DEFAULT_RUN_TIME
    scope: Scope = Scope.PENDING

    @property
    def stamp(self) -> str:
        """The ``coded_on`` timestamp for this run, as an SQL literal."""
        return timestamp_literal(self.run_time)

    def update(
        self,
        df: DataFrame,
        lookup: Lookup,
        on: list[str],
        values: Mapping[str, str],
        where: str = "true",
    ) -> DataFrame:
        """Set ``values`` on the in-scope rows that satisfy ``where`` and have a match in ``lookup``.

        Equivalent to SQL's ``UPDATE ... FROM``. The arguments are SQL expressions, with ``hit`` as the matched
        row. Matches also copy nulls; unmatched rows are unchanged. ``lookup`` must have one row per key.
        """
        first_key, *other_keys = on
        joined = lookup.attach(
            df,
            f"if({self.scope} and ({where}), {first_key}, null)",
            *other_keys,
            name="hit",
        )
        update_exprs = {
            name: f"if(hit is null, {name}, {value}) as {name}"
            for name, value in values.items()
        }
        return joined.selectExpr(
            *(update_exprs.get(name, f"`{name}`") for name in df.columns)
        )
