"""Lookups built from the controlled vocabularies.

Vocabularies contain duplicate rows and keys that map to multiple values. Unless stated otherwise, a lookup
keeps the smallest value per key, so coding is deterministic and joins never fan out.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from lexibind.operators.lookup import Lookup
from lexibind.sources.schemas import EXCLUDED_ALIAS

# Selects the org_names rows eligible for matching. The predicate never evaluates to null.
USABLE_ALIAS_FILTER = f"org_id is not null and qualifier_id is not null and qualifier_id <> {EXCLUDED_ALIAS}"


class Vocabulary:
    """Lazily built lookups over the vocabulary tables, which ``read_table`` loads by name."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    def places(self, vocabulary: str) -> DataFrame:
        """Return the ``place_lookup`` rows of one vocabulary, with the lower-cased alias as ``match_name``."""
        df = self._read("place_lookup").filter(f"vocabulary = '{vocabulary}'")
        return df.selectExpr("*", "lower(alt_name) as match_name")

    def terms(self, *vocabularies: str) -> DataFrame:
        """Return the ``term_lookup`` rows of ``vocabularies``, with the lower-cased entry as ``match_name``."""
        df = self._read("term_lookup").filter(
            " or ".join(f"vocabulary = '{name}'" for name in vocabularies)
        )
        return df.selectExpr("*", "lower(entry) as match_name")

    @cached_property
    def aliases(self) -> DataFrame:
        """Usable organisation aliases as ``match_name`` (lower case) and ``org_id``. Not deduplicated."""
        usable_aliases = self._read("org_names").filter(
            f"{USABLE_ALIAS_FILTER} and name is not null"
        )
        return usable_aliases.selectExpr("lower(name) as match_name", "org_id")

    @cached_property
    def organisation_by_alias(self) -> Lookup:
        """Lookup from lower-cased alias to ``org_id``. The id may be missing from the ``organisations`` table."""
        return Lookup.smallest(self.aliases, "match_name", payload=["org_id"])

    @cached_property
    def organisation_by_id(self) -> Lookup:
        """Lookup from id to ``default_name`` and ``ror_id`` in the ``organisations`` reference table."""
        return Lookup(self._read("organisations"), "id")

    @cached_property
    def seat_by_organisation(self) -> Lookup:
        """Lookup from organisation id to the city and country where it is based."""
        location_cols = ["city_id", "city_name", "country_id", "country_name"]
        return Lookup.smallest(
            self.places("org_locations"), "org_id", payload=location_cols
        )

    @cached_property
    def country_by_alias(self) -> Lookup:
        """Lookup from lower-cased alias to ``country_id``."""
        return Lookup.smallest(
            self.places("country_names"), "match_name", payload=["country_id"]
        )

    @cached_property
    def country_by_id(self) -> Lookup:
        """Lookup from country id to the preferred ``country_name``."""
        return Lookup.smallest(
            self.places("country_names"), "country_id", payload=["country_name"]
        )

    @cached_property
    def country_spellings(self) -> Lookup:
        """Key-only lookup of country aliases exactly as stored."""
        return Lookup.of_keys(self.places("country_names"), "alt_name")

    @cached_property
    def city_by_alias(self) -> Lookup:
        """Lookup from lower-cased alias and country id to ``city_id``."""
        return Lookup.smallest(
            self.places("city_names"), "match_name", "country_id", payload=["city_id"]
        )

    @cached_property
    def city_by_id(self) -> Lookup:
        """Lookup from city id to the preferred ``city_name``."""
        return Lookup.smallest(
            self.places("city_names"), "city_id", payload=["city_name"]
        )

    @cached_property
    def heading_by_entry(self) -> Lookup:
        """Lookup from keyword to the ``code`` and ``term`` of its MeSH heading. Entries are not normalised."""
        return Lookup.smallest(self.terms("mesh"), "entry", payload=["code", "term"])

    @cached_property
    def disease_by_code(self) -> Lookup:
        """Lookup from an external code and its coding system id to a disease ``code`` and ``term``."""
        return Lookup.smallest(
            self.terms("icd_codes"), "entry", "entry_type_id", payload=["code", "term"]
        )

    @cached_property
    def disease_by_text(self) -> Lookup:
        """Lookup from lower-cased condition text to a disease ``code`` and ``term``."""
        return Lookup.smallest(
            self.terms("icd_terms"), "match_name", payload=["code", "term"]
        )

    @cached_property
    def disease_texts(self) -> Lookup:
        """Key-only lookup of lower-cased condition texts."""
        return Lookup.of_keys(self.terms("icd_terms"), "match_name")

    @cached_property
    def all_diseases_by_text(self) -> Lookup:
        """Like ``disease_by_text``, but not deduplicated, so one text can match multiple vocabulary rows."""
        return Lookup(
            self.terms("icd_terms").select("match_name", "code", "term"), "match_name"
        )

    @cached_property
    def publisher_by_journal(self) -> Lookup:
        """Lookup from a journal's NLM catalogue id to the ``org_id`` and name (``term``) of its publisher."""
        return Lookup.smallest(
            self.terms("periodicals"), "entry", payload=["org_id", "term"]
        )
