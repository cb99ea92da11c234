"""Code the countries and sites of studies against the gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.operators.coding import Coding
from lexibind.operators.provenance import build_trace_updates
from lexibind.operators.vocabulary import Vocabulary

# The two kinds of study_places rows: countries listed by a study, and sites (facility, city and country).
LISTED_COUNTRY_FILTER = "source_table = 'study_countries'"
SITE_FILTER = "source_table = 'study_locations'"


def code_places(places: DataFrame, coding: Coding) -> DataFrame:
    """Code both kinds of ``study_places`` rows in one pass."""
    return code_sites(code_countries(places, coding), coding)


def code_countries(places: DataFrame, coding: Coding) -> DataFrame:
    """Code listed countries: an alias match overwrites the id, then an id match sets the name and ``coded_on``."""
    resolved = coding.update(
        places,
        coding.vocabulary.country_by_alias,
        on=["lower(country_name)"],
        values={"country_id": "hit.country_id"},
        where=LISTED_COUNTRY_FILTER,
    )
    return coding.update(
        resolved,
        coding.vocabulary.country_by_id,
        on=["country_id"],
        values={"country_name": "hit.country_name", "coded_on": coding.stamp},
        where=LISTED_COUNTRY_FILTER,
    )


def code_sites(places: DataFrame, coding: Coding) -> DataFrame:
    """Code sites, applying the most reliable matches first.

    A site counts as coded once its city is resolved, from the facility's location or by name. City names are
    not unique across countries, so the country is resolved before the city.
    """
    return (
        places.transform(code_facilities, coding)
        .transform(inherit_facility_seats, coding)
        .transform(code_site_countries, coding)
        .transform(code_site_cities, coding)
    )


def code_facilities(places: DataFrame, coding: Coding) -> DataFrame:
    """Set each facility's organisation id, preferred name and ROR id, leaving ``coded_on`` unchanged."""
    resolved = coding.update(
        places,
        coding.vocabulary.organisation_by_alias,
        on=["lower(facility)"],
        values={
            "facility_org_id": "hit.org_id",
            **build_trace_updates(places, "study_places", "lower(facility)"),
        },
        where=SITE_FILTER,
    )
    return coding.update(
        resolved,
        coding.vocabulary.organisation_by_id,
        on=["facility_org_id"],
        values={"facility": "hit.default_name", "facility_ror_id": "hit.ror_id"},
        where=SITE_FILTER,
    )


def inherit_facility_seats(places: DataFrame, coding: Coding) -> DataFrame:
    """Overwrite the site's city and country with the facility's known location, and set ``coded_on``."""
    location_updates = {
        name: f"hit.{name}"
        for name in ("city_id", "city_name", "country_id", "country_name")
    }
    return coding.update(
        places,
        coding.vocabulary.seat_by_organisation,
        on=["facility_org_id"],
        values={**location_updates, "coded_on": coding.stamp},
        where=SITE_FILTER,
    )


def code_site_countries(places: DataFrame, coding: Coding) -> DataFrame:
    """Fill a missing country id by name and set the preferred name, leaving ``coded_on`` unchanged."""
    resolved = coding.update(
        places,
        coding.vocabulary.country_by_alias,
        on=["lower(country_name)"],
        values={"country_id": "hit.country_id"},
        where=f"{SITE_FILTER} and country_id is null",
    )
    return coding.update(
        resolved,
        coding.vocabulary.country_by_id,
        on=["country_id"],
        values={"country_name": "hit.country_name"},
        where=SITE_FILTER,
    )


def code_site_cities(places: DataFrame, coding: Coding) -> DataFrame:
    """Fill a missing city id by name within the site's country, then set the preferred name and ``coded_on``."""
    resolved = coding.update(
        places,
        coding.vocabulary.city_by_alias,
        on=["lower(city_name)", "country_id"],
        values={"city_id": "hit.city_id"},
        where=f"{SITE_FILTER} and city_id is null",
    )
    return coding.update(
        resolved,
        coding.vocabulary.city_by_id,
        on=["city_id"],
        values={"city_name": "hit.city_name", "coded_on": coding.stamp},
        where=SITE_FILTER,
    )


def with_stated_country(places: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fill a missing ``country_id`` from the row's country name, regardless of its facility or ``coded_on``."""
    joined = vocabulary.country_by_alias.attach(
        places, "lower(country_name)", name="hit"
    )
    return joined.withColumn(
        "country_id", F.coalesce("country_id", "hit.country_id")
    ).drop("hit")


def as_organisations(df: DataFrame, table: str, *leading_exprs: str) -> DataFrame:
    """Project mentions or places to a common organisation and location schema, preceded by ``leading_exprs``."""
    location_types = {
        "city_name": "string",
        "city_id": "bigint",
        "country_name": "string",
        "country_id": "bigint",
    }
    if table == "study_places":
        columns = [
            "facility as org_name",
            "facility_org_id as org_id",
            "facility_ror_id as ror_id",
            *location_types,
        ]
    else:
        columns = [
            "org_name",
            "org_id",
            "ror_id",
            *(f"{dtype}(null) as {name}" for name, dtype in location_types.items()),
        ]
    return df.selectExpr(*leading_exprs, *columns, "coded_on")
