"""Generate small, low-cardinality synthetic tables with frequent ties, nulls and boundary values.

Some of the JSON is deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import StructField, StructType

from tests.support import make_response
from tillhouse import schemas
from tillhouse.feeds import ALL_FEEDS, LOCATION_COLUMNS, Feed, LoadSpec

LOCATIONS = ["north", "south", "unlisted"]
NAMES = [
    "Corner Mart",
    "Corner Mart",
    "CORNER MART 2",
    "The Corner Mart",
    "Grill",
    None,
]
DAYS = [
    date(2024, 8, 31),
    *(date(2024, 9, 2) + timedelta(7 * n) for n in range(5)),
    date(2025, 11, 3),
]
EXTRACT_DAYS = [
    date(2025, 11, 2),
    date(2025, 11, 3),
    date(2025, 11, 4),
    date(2025, 12, 31),
]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = ["", " ", "a", "A", " a ", "～", "\U0001f642"]
AMOUNTS = [0, 0.01, 0.5, 1, 7.25, 7.25, -3, 99_999.99]

# Cardinality of each ID column.
IDS = {
    "order_id": 90,
    "check_id": 120,
    "selection_id": 900,
    "time_entry_id": 150,
    "item_id": 9,
    "employee_id": 3,
    "server_id": 3,
}


def _random_timestamp(rng: random.Random) -> datetime:
    local_hour = rng.choice([0, 9, 11, 12, 13, 14, 15, 16, 17, 20, 22, 24, 33])
    jitter_seconds = rng.choice([0, 0, 0, -1, 1, 0.5, 1800])
    return datetime.fromordinal(rng.choice(DAYS).toordinal()) + timedelta(
        0, jitter_seconds, hours=local_hour + 7
    )


def _random_value(rng: random.Random, field: StructField) -> object:
    if rng.random() < 0.08:
        return None
    if field.name in IDS:
        return "" if rng.random() < 0.03 else str(rng.randrange(IDS[field.name]))
    if field.name == "modified_date":
        return datetime(2025, rng.choice([1, 2]), 1)
    if field.name in ("void_date", "closed_date") and rng.random() < 0.85:
        return None
    choices = {
        schemas.TEXT: TEXTS,
        schemas.FLAG: [True] + [False] * 9,
        schemas.INT: [-1, 0, 1, 4],
        schemas.LONG: [0, 2**40],
        schemas.DATE: DAYS,
        schemas.TIMESTAMP: [_random_timestamp(rng)],
    }
    return rng.choice(choices.get(field.dataType, AMOUNTS))


def _random_stored_rows(
    rng: random.Random, schema: StructType, count: int
) -> list[dict]:
    rows = [
        {field.name: _random_value(rng, field) for field in schema}
        for _ in range(count)
    ]
    if LOCATION_COLUMNS[0] in schema.names:
        for row in rows:
            location_values = (
                rng.choice(LOCATIONS),
                rng.choice(NAMES),
                rng.choice(["1 A St"] * 5 + [None]),
            )
            row.update(zip(LOCATION_COLUMNS, location_values))
    mutable_fields = [field for field in schema if field.name not in LOCATION_COLUMNS]
    updates = zip(rng.sample(rows, count // 4), rng.choices(mutable_fields, k=count))
    updated_rows = [
        {**row, field.name: _random_value(rng, field)} for row, field in updates
    ]
    return rows + updated_rows + rng.sample(rows, count // 4)


def _to_json_value(rng: random.Random, value: object) -> object:
    if rng.random() < 0.004:
        return rng.choice([{}, [], [1], {"guid": 1}, "", "1", 1, 1.5, True, 10**12])
    if isinstance(value, datetime):
        return value.isoformat() + rng.choice(["", "Z", "+0400", "-07:00"])
    if isinstance(value, date):
        return rng.choice(
            [value.isoformat(), f"{value:%Y%m%d}", int(f"{value:%Y%m%d}")]
        )
    return value


def _random_modifiers(rng: random.Random) -> list:
    def make_modifier() -> dict:
        guid = rng.choice(["m", 5, None])
        price = rng.choice([*AMOUNTS, "1", 0.125, 10**12])
        return {
            "guid": guid,
            "displayName": guid,
            "price": price,
            "modifiers": _random_modifiers(rng),
        }

    return [
        make_modifier() if rng.random() < 0.9 else None
        for _ in range(rng.choice([0, 0, 1, 2]))
    ]


def _random_document(rng: random.Random, levels: tuple[LoadSpec, ...]) -> object:
    spec, *child_specs = levels
    fields = {}
    for field in spec.schema:
        first, *rest = field.name.split("_")
        key = spec.renamed.get(field.name, first + "".join(map(str.title, rest)))
        value = _to_json_value(rng, _random_value(rng, field))
        if field.name in spec.references:
            key = spec.references[field.name]
            value = _to_json_value(rng, {"guid": value})
        if rng.random() < 0.9:
            fields["guid" if field.name == spec.key else key] = value
    if child_specs:
        children = [
            _random_document(rng, tuple(child_specs)) for _ in range(rng.randrange(3))
        ]
        fields[child_specs[0].nested_in] = _to_json_value(rng, children)
    if spec.entity == "selection":
        fields["modifiers"] = _random_modifiers(rng)
    if spec.entity == "employee":
        fields["guid"] = str(rng.randrange(40))
        for key in ("email", "phoneNumber", "v2EmployeeGuid"):
            fields[key] = rng.choice(["", "x{}", " X{}"]).format(rng.randrange(60))
    return _to_json_value(rng, fields)


def _random_responses(rng: random.Random, feed: Feed) -> list[dict]:
    rows = []
    for batch_id in range(40):
        batch_fields = {
            "location_id": rng.choice(LOCATIONS),
            "extract_date": rng.choice(EXTRACT_DAYS),
        }
        for attempt in range(1, rng.choice([2, 2, 3])):
            page_sizes = [
                rng.randrange(6),
                *([rng.randrange(3), 0, 1] if feed.paged else []),
            ]
            for page, size in enumerate(page_sizes, 1):
                documents = [_random_document(rng, feed.levels) for _ in range(size)]
                body = rng.choice([documents] * 60 + [None, "[{", "{}"])
                status = rng.choice([200] * 40 + [429, 500])
                row = make_response(
                    batch_id, body, attempt=attempt, status=status, **batch_fields
                )
                row |= {"fetched_at": _random_timestamp(rng)} | (
                    {"page": page} if feed.paged else {}
                )
                if rng.random() < 0.97:
                    rows.append(row)
    return rows


def random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every input table."""
    rng = random.Random(seed)
    return {
        "locations": [
            {
                "external_id": "north",
                "name_simple": "n",
                "name": "Corner Mart",
                "address": "1 A St",
            },
            {
                "external_id": "south",
                "name_simple": "s",
                "name": "Grill",
                "address": None,
            },
        ],
        "us_holidays": [
            {"holiday_date": day} for day in (DAYS[1], DAYS[1], DAYS[3], DAYS[-1], None)
        ],
        "pos_orders": _random_stored_rows(rng, schemas.ORDERS, 160),
        "order_checks": _random_stored_rows(rng, schemas.CHECKS, 160),
        "order_check_selections": _random_stored_rows(rng, schemas.SELECTIONS, 700),
        "time_entries": _random_stored_rows(rng, schemas.TIME_ENTRIES, 300),
        **{feed.response_table: _random_responses(rng, feed) for feed in ALL_FEEDS},
    }
