"""Small vocabularies for tests with hand-computed expected results. All names, ids and codes are synthetic."""

from tests.support import make_records

VOCABULARIES = {
    "org_names": make_records(
        "org_id name qualifier_id",
        (1, "Acme", 1),
        (2, "Twin", 1),
        (1, "TWIN", 1),
        (2, "Beta", 1),
        (1, "Hidden", 10),
        (1, "Blank", None),
        (9, "Ghost", 1),
    ),
    "organisations": make_records(
        "id default_name ror_id",
        (1, "Acme Institute", "ror1"),
        (2, "Beta Clinic", None),
    ),
    "place_lookup": [
        *make_records(
            "country_id country_name alt_name",
            (100, "Norland", "Norland"),
            (100, "Norland", "NL"),
            (200, "Sudland", "Sudland"),
            vocabulary="country_names",
        ),
        *make_records(
            "city_id city_name alt_name country_id",
            (11, "Port North", "Port", 100),
            (22, "Port South", "Port", 200),
            vocabulary="city_names",
        ),
        *make_records(
            "org_id city_id city_name country_id country_name",
            (1, 11, "Old Port", 100, "Old Norland"),
            vocabulary="org_locations",
        ),
    ],
    "term_lookup": [
        *make_records(
            "entry entry_type_id code term",
            ("X1", 14, "K1", "By code"),
            vocabulary="icd_codes",
        ),
        *make_records(
            "entry code term",
            ("Fever", "K2", "By term"),
            ("Combo", "A // B", "a // b"),
            ("Dual", "D1", "d1"),
            ("DUAL", "D2", "d2"),
            vocabulary="icd_terms",
        ),
        *make_records(
            "entry code term",
            ("aspirin", "M1", "Aspirin"),
            ("Upper", "M2", "Upper"),
            vocabulary="mesh",
        ),
        *make_records(
            "entry org_id term", ("N1", 1, "Acme Press"), vocabulary="periodicals"
        ),
    ],
}
