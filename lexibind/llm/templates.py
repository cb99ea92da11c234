"""Convert text to templates with typed slots for numbers, names and units, using only column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.llm.bit_set import with_optimiser_barrier

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
SLOTS = [NUMBER, NAME, UNIT]

# Texts are split into chunks of this many windows before exploding, so that window rows don't carry the full text.
WINDOWS_PER_CHUNK = 128

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion. Spelt-out units also match with a plural "s".
UNIT_ABBREVIATIONS = (
    "mm cm m km ft yd mph kph mg g kg oz lb lbs ml l sec min hr hrs usd eur gbp".split()
)
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro yen rupee percent degree
""".split()

# English words that often start a sentence or question, so they are capitalised but are not names.
SENTENCE_STARTERS = """
    After All An And Answer Are As At Before Both But By Calculate Can Compute Did Do Does During Each Every
    Find For From Given He Her His How If In Is It Its Let Of On Question She Since So Solve Suppose That The
    Their Then There These They This Those To Was We Were What When Where Which While Who Why With You
""".split()

_UNITS = [
    *UNIT_ABBREVIATIONS,
    *UNIT_WORDS,
    *(f"{unit}s" for unit in UNIT_WORDS),
    *"$€£¥%°",
]
_SLOT_WORDS = [*NUMBER_WORDS, *_UNITS]
_NON_NAME_PATTERN = "|".join(
    [*SENTENCE_STARTERS, *(word.capitalize() for word in NUMBER_WORDS)]
)
_NAME_PART_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_NON_NAME_PATTERN})(?![\p{{L}}\p{{M}}]))[\p{{L}}\p{{M}}]++"
_UNSPACED_LETTER = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN_PATTERN = "|".join(
    [
        r"[a-z]++[\p{L}\p{M}]*+",  # Fast path: match the most common kind of word before trying the alternatives.
        rf"{_NAME_PART_PATTERN}(?:\h++{_NAME_PART_PATTERN}){{0,2}}",
        rf"[{_UNSPACED_LETTER}$€£¥%°]",
        r"[\p{L}\p{M}]++",
        r"[0-9]++(?:[.,][0-9]++){0,8}",
    ]
)


def tokens(text: Column | str) -> Column:
    """Tokenise text into words, numbers and unit symbols, dropping punctuation and whitespace.

    A name of up to three capitalised words on one line is one token, as is each Chinese or Japanese character.
    """
    return F.regexp_extract_all(text, F.lit(f" ?+({_TOKEN_PATTERN})"), 1)


def template(tokens: Column | str) -> Column:
    """Replace number, name and unit ``tokens`` with their placeholders, and lowercase the rest."""

    def mask_name(token: Column) -> Column:
        is_capitalised = ~token.between("a", "{") & token.rlike(r"^\p{Lu}\p{Ll}")
        is_name = (
            is_capitalised
            & ~token.isin(SENTENCE_STARTERS)
            & ~F.lower(token).isin(_SLOT_WORDS)
        )
        return F.when(is_name, NAME).otherwise(F.lower(token))

    def mask_quantity(word: Column) -> Column:
        is_quantity = word.between("0", ":") | word.isin(_SLOT_WORDS)
        return F.when(
            is_quantity, F.when(word.isin(_UNITS), UNIT).otherwise(NUMBER)
        ).otherwise(word)

    # Spark does no subexpression elimination inside lambdas, so use two passes to avoid repeated lowercasing.
    return F.transform(F.transform(tokens, mask_name), mask_quantity)


def words(tokens: Column | str) -> Column:
    """Lowercase ``tokens`` and split multi-word names, so that the result is independent of surrounding text."""
    return F.split(F.lower(F.array_join(tokens, " ")), r"\h+")


def extract_windows(texts: DataFrame, scans: Column, hashed_width: int) -> DataFrame:
    """Explode each ``text`` into sliding windows for every ``width`` in ``scans``, which may reference ``tokens``.

    Each window has a ``start`` offset, its template (``kinds``), a hash of up to ``hashed_width`` template tokens
    (``shape``) and its tokens (``values``). Scans with ``is_verbatim`` set use plain words and have no slots.
    """
    width, offset = F.col("width"), F.col("offset")
    source_cols = {"kinds": "template", "values": "tokens"}
    scan_arrays = {
        name: F.expr(f"if(is_verbatim, words, {source})")
        for name, source in source_cols.items()
    }

    def build_chunk(start: Column) -> Column:
        slices = (
            F.slice(array, start + 1, WINDOWS_PER_CHUNK + width - 1).alias(name)
            for name, array in scan_arrays.items()
        )
        return F.struct(start.alias("first"), *slices)

    chunk_starts = F.expr(
        f"if(n_tokens >= width, sequence(0, n_tokens - width, {WINDOWS_PER_CHUNK}), null)"
    )
    hash_inputs = (
        F.when(width > i, F.get("kinds", offset + i)) for i in range(hashed_width)
    )
    plain_words = F.when(
        F.exists(scans, lambda scan: scan.is_verbatim), words("tokens")
    )
    return (
        texts.withColumn("tokens", tokens("text"))
        .withColumns({"template": template("tokens"), "words": plain_words})
        .select("*", F.inline(scans))
        .withColumn("n_tokens", F.size(scan_arrays["kinds"]))
        .select("*", F.inline(F.transform(chunk_starts, build_chunk)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("kinds") - width)))
        .withColumn(
            "shape", with_optimiser_barrier(F.xxhash64("is_verbatim", *hash_inputs))
        )
        .withColumns(
            {
                "start": F.col("first") + offset,
                **{name: F.slice(name, offset + 1, width) for name in source_cols},
            }
        )
        .drop("text", "tokens", "template", "words", "first", "offset")
    )


def with_match_key(windows: DataFrame) -> DataFrame:
    """Lowercase ``values``, then add their hash (``wording``) and the join ``key`` used to match windows.

    A name token at either edge may include adjacent words, so only its innermost word is hashed. Windows that are
    mostly slots, such as numeric tables, have uninformative templates and must also match on ``wording``.
    """
    trimmed_values_sql = """transform(values, (value, at) -> case
        when at = 0 then substring_index(value, ' ', -1)
        when at = width - 1 then substring_index(value, ' ', 1)
        else value
    end)"""
    is_mostly_slots = 3 * F.size(
        F.filter("kinds", lambda kind: kind.isin(SLOTS))
    ) > 2 * F.col("width")
    match_key = F.when(
        F.col("is_verbatim") | is_mostly_slots, F.col("wording")
    ).otherwise(F.col("shape"))
    return (
        windows.withColumn(
            "values",
            F.transform(
                "values", lambda value: F.lower(F.regexp_replace(value, r"\h+", " "))
            ),
        )
        .withColumn(
            "wording", F.xxhash64("is_verbatim", "width", F.expr(trimmed_values_sql))
        )
        .withColumn("key", with_optimiser_barrier(match_key))
    )
