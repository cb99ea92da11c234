"""Working on a batch of texts at a time, inside a task, with Arrow and numpy."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2 * 2**20


def apply_arrow_batches(
    function: Callable[..., pa.Array], returns: str, *columns: Column | str
) -> Column:
    """The column that ``function`` computes from Arrow arrays of ``columns``.

    Arrays with an entry per word take some twenty times the room of their text. Whatever batch size the session
    sets, ``function`` therefore gets at most ``BATCH_BYTES`` at a time, or a single row.
    """

    def in_halves(arrays: Sequence[pa.Array]) -> list[pa.Array]:
        half = len(arrays[0]) // 2
        if not half or sum(array.nbytes for array in arrays) <= BATCH_BYTES:
            return [function(*arrays)]
        return in_halves([array[:half] for array in arrays]) + in_halves(
            [array[half:] for array in arrays]
        )

    def compute(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(in_halves(arrays))

    # Otherwise the optimiser copies the call into every filter on its result, and each text is read twice.
    return F.arrow_udf(compute, returns).asNondeterministic()(*columns)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct per row of the equally long ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given ``lengths``, the place of each element in its run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    return pd.util.hash_array(
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


@dataclass(frozen=True)
class Pieces:
    """The words or lines of a batch of texts, in order. A null text has none."""

    vocabulary: pa.Array  # The different pieces.
    codes: np.ndarray  # Per piece, its place in the vocabulary.
    owners: np.ndarray  # Per piece, the place of its text in the batch.
    counts: np.ndarray  # Per text, the number of its pieces.

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        """The runs of anything but ASCII white space."""
        return cls._without_blanks(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        """The lines that hold a word."""
        return cls._without_blanks(pc.split_pattern(texts, "\n"))

    @classmethod
    def _without_blanks(cls, lists: pa.ListArray) -> "Pieces":
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_filled = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        owners = np.repeat(
            np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
        )[is_filled]
        return cls(
            encoded.dictionary,
            codes[is_filled],
            owners,
            np.bincount(owners, minlength=len(lists)),
        )

    def measured(self, measure: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Per piece, the value of ``measure``, which is worked out only once for equal pieces."""
        return measure(self.vocabulary).to_numpy(zero_copy_only=False)[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of the whole numbers or flags that ``values`` gives for its pieces."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)
