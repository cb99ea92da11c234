"""Integer surrogate keys for non-integer ids such as URLs or UUIDs.

A key is the hash of its id, so it can be computed without a join. Only the few ids with a hash collision need a
lookup, and keys are always unique.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import stage

# Low bits of each key, reserved for resolving hash collisions.
TURN_BITS = 8


class SurrogateKeys:
    """Holds a ``table`` mapping each distinct non-null ``doc_id`` to its surrogate key, ``number``."""

    def __init__(self, docs: DataFrame):
        rank = (
            F.row_number().over(Window.partitionBy(_hash_doc_id()).orderBy("doc_id"))
            - 1
        )
        key = F.when(rank < 2**TURN_BITS, _hash_doc_id() + rank).otherwise(
            F.raise_error("Too many ids hash alike.")
        )
        self.table = stage(
            docs.select("doc_id").dropna().distinct().withColumn("number", key)
        )

    def numbered_texts(self, docs: DataFrame) -> DataFrame:
        """Return each ``text`` with its ``doc_id`` replaced by the surrogate key. Null ids stay null."""
        collisions = Lookup(
            self.table.filter(F.col("number") != _hash_doc_id()), "doc_id"
        )
        joined = collisions.attach(
            docs.select("doc_id", "text"), "doc_id", name="displaced"
        )
        key = F.when(
            F.isnotnull("doc_id"), F.coalesce("displaced.number", _hash_doc_id())
        )
        return joined.select(key.alias("doc_id"), "text")


def _hash_doc_id() -> Column:
    return F.shiftleft(F.xxhash64("doc_id"), TURN_BITS)
