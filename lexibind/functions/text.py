"""Text expressions. Lengths and positions count Unicode code points."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between the parts of a compound disease code or name.
LIST_SEPARATOR = "//"

_WORD = r"[\p{L}\p{Nd}]+"
_WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenise it into sequences of letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def normalise_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and remove everything except letters and decimal digits."""
    return F.regexp_replace(F.lower(text), _WORD_SEPARATOR, "")


def normalise_unaccented(text: Column | str) -> Column:
    """Return lowercase alphanumeric text without accents. Uses a pandas UDF, as Spark lacks Unicode decomposition."""

    @F.pandas_udf("string")
    def decompose_unicode(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return F.regexp_replace(decompose_unicode(F.lower(text)), _WORD_SEPARATOR, "")


def char_ngrams(text: Column | str, size: int) -> Column:
    """Return the distinct character n-grams of length ``size``, or an empty array if the text is shorter."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )


def is_list(text: Column | str) -> Column:
    """Check whether a disease code or name has multiple parts. Returns null for null input."""
    return F.contains(text, F.lit(LIST_SEPARATOR))


def list_items(text: Column | str) -> Column:
    """Split a compound code or name into its parts, preserving whitespace and empty parts."""
    return F.split(text, LIST_SEPARATOR)
