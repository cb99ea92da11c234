"""Generate small random tables dominated by edge cases.

All values are synthetic, and the text is intentionally dirty. Each column samples from a small set of values,
including null, so ties, duplicates, dangling foreign keys and key collisions occur in all combinations.
"""

import random
from datetime import datetime

from lexibind.sources.schemas import CODED_TABLES, IMPORTED_SCHEMAS

ORGANISATIONS = [
    "Acme Institute",
    "Beta Clinic",
    "École Verte",
    "Жук Фонд",
    "Twin",
    "Delta 😀 Trust",
    "",
    "N/A",
]
COUNTRIES = ["Norland", "Sudland", "NL", "Östmark", ""]
CITIES = ["Portville", "Eastburg", "São Vento", "Rye", ""]
TERMS = [
    "fever",
    "dry fever",
    "dry fever type 2",
    "cough",
    "aspirin",
    "Norland",
    "maladie sévère",
    "",
    "--",
]
CODES = ["A1", "B2", "C3", "A1//B2", " A1 // C3 //", "//", "A1///B2", "", "é9"]
CODE_NAMES = ["alpha", "beta", "alpha//beta", "a // b // c // d", "", " padded\t"]
TIMESTAMPS = [
    datetime(2023, 1, 1, 23, 59, 59, 999999),
    datetime(2023, 1, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 12, 0, 0, 1),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every imported table. Sources 1 to 6 are registered, 6 has no data, and 9 is unregistered."""
    rng = random.Random(seed)

    def sampler(values, null_rate=0.12):
        return lambda: None if rng.random() < null_rate else rng.choice(values)

    def noisy_sampler(values, clean_rate=0.5):
        def sample_with_noise():
            text = sampler(values)()
            if text is None or rng.random() < clean_rate:
                return text
            pos = rng.randint(0, len(text))
            typos = [
                text[:pos] + rng.choice("xé") + text[pos:],
                text[:pos] + text[pos + 1 :],
            ]
            delimited_text = f"Unit 3, {text} ;{rng.choice(values)},,{text}"
            return rng.choice(
                [
                    text.upper(),
                    text.lower(),
                    f"{text} ",
                    f'"{text}"\n',
                    delimited_text,
                    *typos,
                ]
            )

        return sample_with_noise

    org_ids = [-4, 0, 1, 2, 3, 5, 6, 7, 8, 2**40]
    shared_samplers = {
        "data_source_id": sampler([1, 1, 1, 2, 2, 3, 4, 5, 9], null_rate=0),
        "sd_sid": sampler(["S1", "S1", "S2", "s2", "S5", "S10", ""]),
        "sd_oid": sampler(["O1", "O1", "O2", "O3", "S1", ""]),
        "added_on": sampler(TIMESTAMPS),
        "coded_on": sampler(TIMESTAMPS, null_rate=0.7),
        "org_id": sampler(org_ids),
        "ror_id": sampler(["ror1", "ror2", ""], null_rate=0.4),
        "original_value": noisy_sampler(TERMS),
        "original_ct_type_id": sampler([14, 15]),
        "original_ct_code": sampler(["X1", "x1", "X2", "X3", ""], null_rate=0.3),
    }
    table_samplers = {
        "org_mentions": {
            "contrib_type_id": sampler([54, 54, 58, 58, 112, 70, 51]),
            "identifier_type_id": sampler([34, 34, 16]),
            "org_name": noisy_sampler(ORGANISATIONS),
            "org_id": sampler(org_ids, null_rate=0.65),
            "source_table": sampler(
                [
                    *CODED_TABLES["org_mentions"].source_tables,
                    *["study_organisations"] * 7,
                ],
                0,
            ),
        },
        "journal_details": {
            "journal_nlm_id": sampler(["N1", "n1", "N2", "N3", "N9", ""]),
            "publisher": noisy_sampler(ORGANISATIONS),
            "publisher_id": sampler(org_ids, null_rate=0.6),
        },
        "study_places": {
            "source_table": sampler(
                ["study_countries", *["study_locations"] * 4], null_rate=0
            ),
            "facility": noisy_sampler(ORGANISATIONS, clean_rate=0.2),
            "facility_org_id": sampler(org_ids, null_rate=0.8),
            "facility_ror_id": shared_samplers["ror_id"],
            "city_name": noisy_sampler(CITIES, clean_rate=0.3),
            "city_id": sampler([11, 12, 99], null_rate=0.8),
            "country_name": noisy_sampler(COUNTRIES),
            "country_id": sampler([100, 200, 999], null_rate=0.7),
        },
        "topics": {
            "source_table": sampler(
                ["study_topics", "study_topics", "object_topics"], null_rate=0
            ),
            "topic_type_id": sampler([11, 16]),
            "mesh_code": sampler(CODES, null_rate=0.8),
            "mesh_value": sampler(CODE_NAMES, null_rate=0.5),
        },
        "study_conditions": {
            "icd_code": sampler(CODES, null_rate=0.6),
            "icd_name": sampler(CODE_NAMES, null_rate=0.5),
        },
        "studies": {},
        "source_data": {
            "for_testing": sampler([True, False], null_rate=0.3),
            "last_coding_id": sampler([7, 20040], null_rate=0.5),
            "last_coded": shared_samplers["coded_on"],
        },
        "org_names": {
            "name": noisy_sampler(ORGANISATIONS, clean_rate=0.6),
            "qualifier_id": sampler([1, 1, 2, 10]),
        },
        "place_lookup": {
            "org_id": sampler(org_ids[:5]),
            "city_id": sampler([11, 12, 13]),
            "city_name": sampler(CITIES),
            "country_id": sampler([100, 200, 300]),
            "country_name": sampler(COUNTRIES),
        },
        "term_lookup": {
            "entry_type_id": sampler([14, 15]),
            "code": sampler(CODES),
            "term": sampler(CODE_NAMES),
        },
    }

    def generate_rows(table: str, count: int, **overrides) -> list[dict]:
        samplers = shared_samplers | table_samplers[table] | overrides
        column_names = [name for name in IMPORTED_SCHEMAS[table].names if name != "id"]
        rows = [{name: samplers[name]() for name in column_names} for _ in range(count)]
        rows += rng.sample(rows, count // 8)
        if "id" in IMPORTED_SCHEMAS[table].names:
            ids = rng.sample(range(-20, 3 * len(rows)), len(rows))
            rows = [
                {"id": row_id, **row} for row_id, row in zip(ids, rows, strict=True)
            ]
        return rows

    def generate_vocabulary(
        table: str, name: str, count: int, **overrides
    ) -> list[dict]:
        return generate_rows(table, count, vocabulary=lambda: name, **overrides)

    flags = [
        name
        for name in IMPORTED_SCHEMAS["source_parameters"].names
        if name.startswith("has_")
    ]
    registry = [
        {
            "id": source_id,
            "source_type": source_type,
            "database_name": f"source_{source_id}",
        }
        | {
            flag: source_id <= 2 or sampler([True, True, False], null_rate=0.2)()
            for flag in flags
        }
        | {"has_study_tables": has_studies}
        for source_id, source_type, has_studies in [
            (2, "object", False),
            (1, "study", True),
            (3, "study", None),
            (4, None, True),
            (5, "object", True),
            (6, "Study", True),
        ]
    ]
    row_counts = {
        "org_mentions": 900,
        "journal_details": 30,
        "study_places": 500,
        "topics": 300,
    }
    row_counts |= {
        "study_conditions": 300,
        "studies": 30,
        "source_data": 60,
        "org_names": 20,
    }
    return {
        table: generate_rows(table, count) for table, count in row_counts.items()
    } | {
        "source_parameters": registry,
        "organisations": [
            {
                "id": org_id,
                "default_name": sampler(ORGANISATIONS)(),
                "ror_id": shared_samplers["ror_id"](),
            }
            for org_id in rng.sample(org_ids, 7)
        ],
        "place_lookup": [
            *generate_vocabulary(
                "place_lookup",
                "country_names",
                8,
                alt_name=noisy_sampler(COUNTRIES, clean_rate=0.7),
            ),
            *generate_vocabulary(
                "place_lookup",
                "city_names",
                12,
                alt_name=noisy_sampler(CITIES, clean_rate=0.7),
            ),
            *generate_vocabulary(
                "place_lookup", "org_locations", 8, alt_name=lambda: None
            ),
        ],
        "term_lookup": [
            *generate_vocabulary(
                "term_lookup", "mesh", 12, entry=noisy_sampler(TERMS, clean_rate=0.7)
            ),
            *generate_vocabulary(
                "term_lookup",
                "icd_terms",
                9,
                entry=noisy_sampler(TERMS[:4] + TERMS[6:], clean_rate=0.7),
            ),
            *generate_vocabulary(
                "term_lookup", "icd_codes", 8, entry=shared_samplers["original_ct_code"]
            ),
            *generate_vocabulary(
                "term_lookup",
                "periodicals",
                8,
                entry=sampler(["N1", "N2", "N3"]),
                term=sampler(ORGANISATIONS),
            ),
        ],
    }
