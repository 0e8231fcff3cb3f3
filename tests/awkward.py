"""A synthetic export for the tests, randomly sampled from edge-case values."""

import random
from collections.abc import Mapping, Sequence
from datetime import date

from dormer import schemas
from tests.support import HEADER, utc

_CITIES = [
    None,
    "",
    "  ",
    "Paris",
    " Paris ",
    "paris",
    "Paris\t",
    "Liège",
    "Lie\u0300ge",
    "河畔",
]
_NEIGHBORHOODS = [
    None,
    "",
    " ",
    "Center",
    "center ",
    "ÉST",
    "a,b",
    'a "b"',
    "🌳",
    "～",
    "x" * 5000,
]
_PROPERTY_TYPES = [
    None,
    "",
    " ",
    "apartment",
    "APT",
    " apt",
    "Studio",
    "villa ",
    "house",
    "house\t",
    "loft",
]
_SURFACES = [
    None,
    -3.0,
    0.0,
    9.5,
    15.0,
    30.0,
    50.0,
    60.0,
    60.5,
    100.0,
    150.0,
    300.5,
    801.0,
    9999.0,
]
_ROOMS = [None, -1.0, 0.0, 1.5, 2.0, 3.0, 6.0, 6.5, 13.0]
_PRICES = [
    None,
    "",
    " ",
    "1000",
    "999.99",
    "-5",
    " 7000 ",
    "254000 EUR",
    "254000",
    "2.5e5",
    "+3100.",
    ".5e4",
    "1200EUR",
    "1200 eur",
    "12 EUR00 EUR",
    "1,250,000",
    "95000d",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p20",
    "5000\t",
    "1_000_000",
    "٥٠٠٠",
]
_DATE_STRINGS = [
    None,
    "",
    "2022-06-05",
    "05/06/2022",
    "29.02.2024",
    "29.02.2023",
    "05-06-2022",
    "31-12-9999",
    "0001-01-01",
    "1582-10-10",
    "0000-00-00",
    "0000-01-01",
    "5/6/2022",
    "2022/06/05",
    "today",
    " 2022-06-05",
    "2022-06-05 ",
    "05/06.2022",
    "06/25/2022",
    "2022-06-05T00",
]

_RAW_COLUMN_VALUES = {
    "listing_id": [None, -1, 0, 2**63 - 1, *range(1, 200), *[7] * 100],
    "property_type": _PROPERTY_TYPES,
    "country": [None, None, "", " ", "France", " france", "Belgium", "Unknown"],
    "city": _CITIES,
    "neighborhood": _NEIGHBORHOODS,
    "surface_m2": _SURFACES,
    "num_rooms": _ROOMS,
    "num_bathrooms": [None, 0, 1, 2, 2**31 - 1],
    "floor": [None, -(2**31), -1, 0, 3, 99],
    "year_built": [None, -5, 0, 198, 1989, 1990, 1999, 2000, 2019, 2020, 2031],
    "price": _PRICES,
    "listing_date": _DATE_STRINGS,
    "condition": [
        None,
        "",
        " ",
        "new",
        " GOOD",
        "rénové",
        "needs  WORK",
        "semi-new",
        "éTAT",
    ],
    "heating_type": [None, "", " ", "gas", "GAS ", "Électrique", "none"],
    "parking": [None, "", "yes", " YES", "1", "No", "0", "maybe", "yes\xa0"],
    "energy_rating": [
        None,
        "",
        " ",
        "a",
        "B ",
        "c",
        "D",
        "g",
        "A+",
        "A+",
        "H",
        " Unknown",
    ],
    "load_timestamp": [
        utc(1969, 12, 31, 23, 59, 59),
        utc(2025, 3, 30, 1, 30),
        utc(2025, 12, 31, 23, 59, 59, 999999),
        utc(2026, 1, 1),
        utc(2026, 5, 31, 23),
    ],
}

_DATES = [date(2021, 1, 1), date(2021, 12, 31), date(2022, 1, 1), date(2022, 2, 28)]

_MEASURE_COLUMN_VALUES = {
    "listing_id": [*range(100, 500), *[107] * 200],
    "surface_m2": _SURFACES,
    "num_rooms": _ROOMS,
    "num_bathrooms": [None, 1.0, 1.5],
    "floor": [None, 0.0, 2.5],
    "year_built": [None, 198.0, 1984.5, 2004.0],
    "property_age": [None, -7.0, 20.0, 39.5, 1826.0],
    "price": [
        None,
        -1.0,
        0.0,
        49_999.5,
        100_000.0,
        150_000.0,
        750_000.0,
        750_000.5,
        9e12,
    ],
    "price_per_m2": [
        None,
        -2.0,
        0.0,
        20.25,
        1000.0,
        1500.0,
        2000.0,
        3333.25,
        5000.0,
        1e7,
    ],
    "listing_date": [None, date(1, 1, 1), date(9999, 12, 31), *_DATES],
}

_LOCATION_COLUMN_VALUES = {
    "country": [None, "", "France", "france", "Unknown"],
    "city": _CITIES,
    "neighborhood": _NEIGHBORHOODS,
}

_PROPERTY_COLUMN_VALUES = {
    "property_type": [None, "", "apartment", "apartment", "house", "House", "loft"],
    "condition": [None, "New", "Good", "good"],
    "heating_type": [None, "gas"],
    "parking": [None, "YES", "NO", "yes"],
    "energy_rating": [None, "A", "A+"],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every exported table, with nulls, duplicates, hot keys and orphan keys."""
    rng = random.Random(seed)

    def sample_rows(values: Mapping[str, Sequence], count: int) -> list[dict]:
        rows = [
            {name: rng.choice(v) for name, v in values.items()} for _ in range(count)
        ]
        return rows + rows[: count // 10]

    def assign_keys(key: str, rows: list[dict]) -> list[dict]:
        return [
            {**row, key: k}
            for row, k in zip(rows, rng.sample(range(-5, 70), len(rows)))
        ]

    date_parts = (
        (day, day.year, day.month, day.day, (day.month + 2) // 3) for day in _DATES * 15
    )
    date_rows = [dict(zip(schemas.DIM_DATE.names[1:], parts)) for parts in date_parts]
    foreign_keys = dict.fromkeys(
        ("date_key", "location_key", "property_key"), [None, *range(-5, 75)]
    )
    return {
        "listing_files": _generate_delivery_lines(
            sample_rows(_RAW_COLUMN_VALUES, 150), rng
        ),
        "raw_listings": sample_rows(_RAW_COLUMN_VALUES, 600),
        "silver_archive": sample_rows(
            {
                **_MEASURE_COLUMN_VALUES,
                **_LOCATION_COLUMN_VALUES,
                **_PROPERTY_COLUMN_VALUES,
            },
            500,
        ),
        "mart_fact": sample_rows({**_MEASURE_COLUMN_VALUES, **foreign_keys}, 600),
        "mart_location": assign_keys(
            "location_key", sample_rows(_LOCATION_COLUMN_VALUES, 60)
        ),
        "mart_property": assign_keys(
            "property_key", sample_rows(_PROPERTY_COLUMN_VALUES, 60)
        ),
        "mart_date": assign_keys("date_key", date_rows),
    }


def _generate_delivery_lines(rows: list[dict], rng: random.Random) -> list[dict]:
    """Serialize rows as CSV file lines, mixing in dirty numbers and malformed or blank lines."""
    dirty_numbers = [
        "2.0",
        " 12 ",
        "+4",
        "85 m2",
        "NaN",
        "1e999",
        "72,5",
        " ",
        "9" * 20,
        "3\t",
    ]

    def format_field(name: str, value: object) -> str:
        is_numeric = schemas.RAW_LISTINGS[name].dataType.typeName() != "string"
        text = rng.choice(dirty_numbers) if is_numeric and rng.random() < 0.2 else value
        text = "" if text is None else str(text)
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        ",".join(format_field(name, row[name]) for name in schemas.DELIVERED_FIELDS)
        for row in rows
    ]
    lines += ["", "   ", HEADER, f"\ufeff{HEADER}", "1,cut off", "," * 15, "," * 16]
    lines += [
        prefix + "," * 14
        for prefix in ("#1,", "2,back\\slash", '3,"ends in \\"', "null,NULL")
    ]
    rng.shuffle(lines)
    head, tail = lines[:100], lines[100:]
    files = {"a b+c%20.csv": head, "é/[1].csv": tail, "again.csv": tail, "_.csv": []}
    return [
        {
            "file_name": name,
            "line_no": n,
            "line": line,
            "received_at": utc(2026, 6, 9 - n % 3),
        }
        for name, contents in files.items()
        for n, line in enumerate([f"\ufeff{HEADER}", *contents], 1)
    ]
