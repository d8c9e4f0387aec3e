"""A small shop dataset of edge cases: nulls, ties, orphan rows, hot keys and malformed messages.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
import random

from cartlake.functions.instants import DAY_MS, MINUTE_MS
from cartlake.tables import (
    AISLES,
    ALL_TABLES,
    DEPARTMENTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    TableSpec,
)
from tests.builders import START_MS, Message

NAMES = [
    None,
    "",
    " ",
    "cold case",
    "Cold Case",
    'a,"b"\\',
    "two\nlines",
    "crème 🍐",
    "NULL",
]
DEPARTMENT_NAMES = ["cold case", "Cold Case", "cold case", None, "cold case "]
PRODUCT_IDS = [1, 1, 1, 1, *range(2, 15), -5, 2**40]
ORDER_IDS = [*range(1, 140), -3, 3_000_000_000]
CHANGED_ORDER_IDS = [*[9] * 8, *range(5, 22), 200, -3, None]
VALUES = {
    "department_id": [1, 2, 3, 4, 99, None],
    "aisle_id": [1, 2, 3, 4, 5, 77, None],
    "department": NAMES,
    "aisle": NAMES,
    "product_name": NAMES,
    "user_id": [*[1] * 12, *range(2, 26), 2**35, None],
    "eval_set": [*["prior"] * 8, "train", "test", "Train", "", None],
    "order_number": [*range(-1, 9), None],
    "order_dow": [0, 1, 6, 7, None],
    "order_hour_of_day": [-1, 8, 20, 21, None],
    "days_since_prior_order": ["-1", "0", "7", "8", "30", "365", None],
    "add_to_cart_order": [0, 1, 2, 3, 4, None],
    "reordered": [0, 0, 1, 1, 1, -3, 2, None],
}
MALFORMED_JSON_VALUES = [
    None,
    "",
    "no json",
    "[1]",
    '{"after":{"order_id":1',
    "{}",
    '{"op":"c"} and more',
]
MALFORMED_CSV_RECORDS = [
    "",
    "1,2",
    '7,1,"prior,1,1,1,',
    '7,1,pri"or,1,1,1,',
    '7,1,"pri"or,1,1,1,',
    "7,1,prior,1,1,1,2.0,late",
    ",1,prior,1,1,1,",
    "8,1,prior,2147483648,1,1,",
    "8,1,prior,1,2.5,1,",
    '8,"",prior,1,1,1,',
    "8,1,prior,1,1,1,9999999999.5",
    '"8", +1 ,"",08,-0,1,-7.5',
    "8,2,again,1,1,1,7.49",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    order_line_keys = {
        (order_id, rng.choice(PRODUCT_IDS))
        for order_id in ORDER_IDS[8:]
        for _ in range(7)
    }
    keys = {
        DEPARTMENTS: [(n,) for n in range(1, 6)],
        AISLES: [(n,) for n in range(1, 7)],
        PRODUCTS: [(n,) for n in [*range(1, 13), 20, 25, -5]],
        ORDERS: [(n,) for n in ORDER_IDS if n % 17],
        ORDER_LINES: sorted(order_line_keys),
    }
    tables = {"csv_records": []}
    for spec in ALL_TABLES:
        tables[f"source_{spec.entity}s"] = [
            _make_row(rng, spec, key) for key in keys[spec]
        ]
        tables[spec.feed] = _make_change_feed(rng, spec)
        tables["csv_records"] += _make_csv_records(rng, spec, keys[spec][1:20])
    tables["source_departments"] = list(enumerate(DEPARTMENT_NAMES, start=1))
    tables["train_order_lines"] = [
        (rng.choice([*ORDER_IDS, None]), rng.choice([*PRODUCT_IDS, None]), 1, 0)
        for _ in range(700)
    ]
    return tables


def _make_row(rng: random.Random, spec: TableSpec, key: tuple) -> tuple:
    return (*key, *(rng.choice(VALUES[name]) for name in spec.values))


def _make_boundary_timestamp(rng: random.Random, days=(0, 7, 14, 21, 24)) -> int:
    """Return a timestamp within 1 ms of a time boundary used by the jobs."""
    minutes = rng.choice([0, 0, 15, 30, 60, 61, 360])
    boundary_ms = START_MS + rng.choice(days) * DAY_MS + minutes * MINUTE_MS
    return boundary_ms + rng.choice([-1, 0, 0, 1])


def _make_row_image(rng: random.Random, spec: TableSpec, key: tuple) -> dict:
    image = dict(zip(spec.columns, _make_row(rng, spec, key)))
    if rng.random() < 0.1:
        image[rng.choice(list(spec.columns))] = "n/a"
    if rng.random() < 0.3:
        image[rng.choice(["channel", "delivery_note", "Aisle"])] = rng.choice(NAMES)
    return image


def _make_envelope(rng: random.Random, spec: TableSpec) -> str:
    key_choices = {**VALUES, "product_id": PRODUCT_IDS, "order_id": CHANGED_ORDER_IDS}
    key = tuple(rng.choice(key_choices[name]) for name in spec.key)
    op = rng.choice(["r", "c", "c", "c", "c", "u", "u", "d", "d", "D", None])

    def maybe_null(value):
        return value if rng.random() < 0.93 else None

    source = {
        "ts_ms": maybe_null(_make_boundary_timestamp(rng)),
        "lsn": maybe_null(rng.randrange(3)),
        "txId": maybe_null(rng.randrange(12)),
    }
    return json.dumps(
        {
            "before": (
                _make_row_image(rng, spec, key)
                if op == "d" or rng.random() < 0.3
                else None
            ),
            "after": None if op == "d" else maybe_null(_make_row_image(rng, spec, key)),
            "source": maybe_null(source),
            "op": op,
            "ts_ms": maybe_null(_make_boundary_timestamp(rng)),
        }
    )


def _make_change_feed(rng: random.Random, spec: TableSpec) -> list[Message]:
    messages = []
    offsets = [60, 0, 2**33]
    value = None
    for _ in range(400 if spec == ORDER_LINES else 150):
        if rng.random() < 0.9:
            is_malformed = rng.random() < 0.1
            value = (
                rng.choice(MALFORMED_JSON_VALUES)
                if is_malformed
                else _make_envelope(rng, spec)
            )
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([*[1] * 12, 2, 70])
        topic = rng.choice(
            [*[f"shop.source.{spec.name}"] * 20, f"shop.source.{spec.name} "]
        )
        key = rng.choice([None, b'{"order_id":1}'])
        payload = None if value is None else value.encode()
        messages.append(
            Message(
                offsets[partition],
                partition,
                topic,
                _make_boundary_timestamp(rng),
                key,
                payload,
            )
        )
    messages += rng.choices(messages, k=20)
    rng.shuffle(messages)
    return messages


def _make_csv_records(
    rng: random.Random, spec: TableSpec, keys: list[tuple]
) -> list[tuple]:
    """Build CSV records: none for departments, a duplicate key in aisles, bad records in orders."""

    def format_field(value) -> str:
        if value is None:
            return ""
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value)
        )

    if spec == DEPARTMENTS:
        return []
    records = [",".join(map(format_field, _make_row(rng, spec, key))) for key in keys]
    records += {AISLES: records[:1], ORDERS: MALFORMED_CSV_RECORDS}.get(spec, [])
    return [
        (f"{prefix}-{spec.name}.csv", record_number, spec.name, record)
        for prefix, file_records in (("a", records[::2]), ("B", records[1::2]))
        for record_number, record in enumerate(
            [",".join(spec.columns), *file_records], start=1
        )
    ]
