"""Synthetic edge-case test data.

Keys and dates have low cardinality, so ties, duplicates and reversed date ranges are common. Numbers are
boundary values for business rules and data types, and strings are deliberately malformed.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from afterward.sources.schemas import SCHEMAS, get_primary_key

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_STRINGS = [
    "",
    " ",
    'a"b',
    "a,b",
    "a\\",
    "a\r\nb",
    "\n",
    " é😀 ",
    "Ａ",
    "`a.b`",
    "Unknown",
    "Missing",
    "null",
]

VALUES_BY_TYPE = {
    "bigint": [*range(1, 70), *[1] * 30],
    "int": [
        -(2**31),
        -1,
        0,
        1,
        3,
        4,
        7,
        8,
        18,
        30,
        31,
        50,
        65,
        70,
        75,
        76,
        100,
        120,
        121,
        2**31 - 1,
    ],
    "double": [
        NAN,
        INFINITY,
        -1.0,
        -0.0,
        0.0,
        0.1,
        1.2,
        4.0,
        11.0,
        12.0,
        20.0,
        180.0,
        180.5,
        800.0,
        801.0,
    ],
    "boolean": [True, False],
    "date": [
        date.min,
        date.max,
        *(
            date(2024, 2, 28) + timedelta(days)
            for days in (0, 1, 2, 3, 30, 31, 32, 61, 200)
        ),
    ],
    "timestamp": [
        datetime(2025, 7, 1, tzinfo=UTC) + timedelta(microseconds=offset)
        for offset in (-1, 0, 1, -(10**12))
    ],
    "string": EDGE_CASE_STRINGS,
}

# String values that the rules match on, plus near misses.
VALUES_BY_COLUMN = {
    "gender": ["M", "F", "m", "Male", "Female", " female\t", "MALE", "males"],
    "insurance_type": ["Medicaid", "Uninsured", "Private", "medicaid"],
    "admission_type": ["Emergency", "Urgent"],
    "discharge_disposition": ["Home", "SNF"],
    "icd_code": ["I50.9", "i50", " I50", "E119", "I25.10", "n18", "I5"],
    "diagnosis_description": ["one description"],
    "test_name": [
        "glucose",
        "Glucose",
        "hemoglobin",
        "Creatinine",
        "creatinine",
        "wbc_count",
    ],
    "abnormal_flag": ["L", "H", "N", "h"],
    "medication_name": [
        "Insulin",
        "INSULIN glargine",
        "İnsulin",
        "Warfarin",
        "Furosemide",
        "Prednisone",
        "warfarin",
    ],
    "frequency": ["Daily", "PRN"],
    "age": ["[0-10)", "[70-80)", "?"],
    "readmitted": ["<30", "YES", ">30", "yes"],
    "race": ["Asian", "asian"],
    "insulin": ["Up", "up"],
}

ROW_COUNTS = {"patients": 40, "admissions": 60, "readmissions": 80}
NULL_FRACTION = 0.08


def request_body(age: str = "65", gender: str = '"Female"', rest: str = "") -> str:
    """Build a scoring request body, inserting the arguments as raw JSON fragments."""
    return f'{{"age": {age}, "gender": {gender}, "time_in_hospital": 3, "num_lab_procedures": 40{rest}}}'


VALID_BODIES = [
    *map(
        request_body,
        [
            "65",
            "-1",
            "65.0",
            "650.00",
            "6.5e1",
            '"065"',
            '"-7"',
            "2147483647",
            "-2147483648",
            "-0.0",
        ],
    ),
    *(
        request_body(gender=text)
        for text in ['"FEMALE"', '" female"', '""', '"\\u0066emale"']
    ),
    request_body(rest=', "ward": {"age": "x", "beds": [1, {}]}'),
    f"\n {request_body()}\t",
]
INVALID_BODIES = [
    *map(
        request_body,
        [
            "65.5",
            "2147483648",
            "1e10",
            "null",
            "true",
            "[65]",
            '"65.0"',
            '" 65"',
            '"+65"',
            '"65\\n"',
        ],
    ),
    *map(
        request_body, ['""', '"٦٥"', "065", "99999999999999999999999", '"2147483648"']
    ),
    *(request_body(gender=text) for text in ["1", "null", '["Female"]', "'Female'"]),
    *(
        request_body() + suffix
        for suffix in [" x", "]", ",", ',{"age": 1}]', request_body()]
    ),
    request_body().replace("age", "Age"),
    request_body()[:-1],
    f"[{request_body()}]",
    *["{}", "null", "7", "", None],
]


def generate_edge_case_rows(table_name: str, seed: int = 1) -> list[dict]:
    """Generate edge-case rows for a table, with IDs below those in the sample data."""
    rng = random.Random(f"{table_name}{seed}")
    received_at = VALUES_BY_TYPE["timestamp"][0]
    if table_name == "api_requests":
        bodies = enumerate(VALID_BODIES + INVALID_BODIES)
        return [
            {"request_id": key, "received_at": received_at, "request_body": body}
            for key, body in bodies
        ] * 2
    if table_name == "model_weights":
        weights = {
            "age": "-0.000001",
            "race_": "2",
            "race_`a.b`": "-1.5",
            "readmitted": "9",
            "unknown_feature": "5",
        }
        return [
            {"model_name": "odd", "feature": name, "weight": Decimal(weight)}
            for name, weight in weights.items()
        ]

    def sample_value(name: str, dtype: str):
        if name != "received_at" and rng.random() < NULL_FRACTION:
            return None
        use_column_values = (
            dtype == "string" and name in VALUES_BY_COLUMN and rng.random() < 0.8
        )
        return rng.choice(
            VALUES_BY_COLUMN[name] if use_column_values else VALUES_BY_TYPE[dtype]
        )

    rows = [
        {name: sample_value(name, dtype) for name, dtype in SCHEMAS[table_name].items()}
        | {get_primary_key(table_name): key}
        for key in range(1, ROW_COUNTS.get(table_name, 300) + 1)
    ]
    return rows + rows[:30] if table_name in ("lab_results", "raw_encounters") else rows
