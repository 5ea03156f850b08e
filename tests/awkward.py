"""A small synthetic dataset of edge cases: nulls, ties, boundary values, duplicates and malformed text."""

import math
import random
from datetime import date
from pathlib import Path

from tests.builders import (
    append_input_file,
    make_feed_approach,
    make_feed_object,
    make_payload,
    raw,
    make_response,
    staged,
    update,
)

IDS = ["hot", "hot", "hot", "hot", None, "", " ", "a", "A", "a ", "007", "7"]
NAMES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#☄é",
    "null",
]
TIMES = [None, "", "noon", "Noon", "midnight"]
DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 31),
    date(2024, 7, 1),
]
NUMBERS = [
    "150",
    "150",
    "1.5e2",
    " 150.0 ",
    "+150.",
    "200",
    "200.01",
    ".5",
    "0",
    "-0",
    "-3",
    "7",
    "12.25",
    "99",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "1e999",
    "1,204.5",
    "12 km",
    "0x10",
    "1d",
    "Infinity",
    "1_000",
]
DATE_STRINGS = [
    *map(str, DAYS * 4),
    None,
    "",
    " ",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01 ",
    "2024-03-01T00:00",
]

# Payloads that must not be staged, although a lenient parser would find an object in most of them.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "<html>busy</html>",
    "[{}]",
    "{} {}",
    "{},{}",
    "{}]",
    "{'a': 1}",
]


def _random_typed_fields(rng: random.Random) -> dict:
    choice = rng.choice
    return {
        "neo_id": choice(IDS),
        "name": choice(NAMES),
        "nasa_jpl_url": choice(
            [None, "https://bodies.example/?" + "x" * 5_000, "short"]
        ),
        "at": choice(TIMES),
        "day": choice(DAYS),
        "magnitude": choice([None, 4.99, 5.0, 22.0, 40.0, 40.01]),
        "low": choice([None, 0.0, 20.0]),
        "high": choice([None, -1.0, 900.0]),
        "size": choice(
            [
                -1.0,
                0.0,
                0.25,
                49.5,
                50.0,
                140.0,
                140.0,
                300.0,
                999.5,
                1000.0,
                1000.5,
                4096.0,
            ]
        ),
        "km": choice([-1.0, 0.0, -0.0, 2.5, 150.0, 150.0, 1e7]),
        "lunar": choice([-1.0, -0.1, 0.0, 0.5, 1.0, 12.0, 12.0, 200.0]),
        "kmh": choice(
            [0.0, 20_000.5, 50_000.0, 50_000.0, 120_000.0, 120_000.5, math.inf]
        ),
        "hazard": rng.random() < 0.3,
        "sentry": rng.random() < 0.05,
    }


def _random_numeric_string(rng: random.Random) -> str | None:
    return rng.choice(INVALID_NUMBERS if rng.random() < 0.12 else NUMBERS)


def _random_raw_fields(rng: random.Random) -> dict:
    choice = rng.choice
    return {
        **{
            name: _random_numeric_string(rng)
            for name in ("magnitude", "low", "high", "km", "lunar", "kmh")
        },
        "feed_day": choice(["2024-03-05", "2024-03-05", "someday"]),
        "neo_id": choice(IDS),
        "name": choice(NAMES),
        "at": choice(TIMES),
        "day": choice(DATE_STRINGS),
        "hazard": choice([None, True, False]),
    }


def _random_feed_object(rng: random.Random) -> dict | None:
    choice = rng.choice
    approaches = [
        make_feed_approach(
            choice([150, 7.0, _random_numeric_string(rng)]),
            choice(DATE_STRINGS),
            choice(TIMES),
            _random_numeric_string(rng),
        )
        for _ in range(choice([1, 1, 3]))
    ]
    feed_object = make_feed_object(
        choice(IDS),
        choice(NAMES),
        choice([50, 1000.5, _random_numeric_string(rng)]),
        choice([True, False, None]),
    )
    feed_object["close_approach_data"] = choice(
        [approaches] * 8 + [None, [], [None], [{"miss_distance": None}]]
    )
    return choice(
        [feed_object] * 12 + [None, {}, feed_object | {"estimated_diameter": None}]
    )


def _random_payload(rng: random.Random) -> str | None:
    feed_days = rng.sample(
        ["2024-03-05", "2024-01-02", "2023-01-01", "someday"], rng.randrange(4)
    )
    objects_by_day = {
        day: [_random_feed_object(rng) for _ in range(rng.randrange(5))]
        or rng.choice([None, []])
        for day in feed_days
    }
    payload = make_payload(
        objects_by_day or rng.choice([None, {}]),
        element_count=rng.choice([0, 3, None, "3", 3.5]),
    )
    return rng.choice(
        [payload] * 9
        + [
            f"\n {payload} \n",
            "{}",
            payload[:-1],
            payload + "x",
            rng.choice(MALFORMED_PAYLOADS),
        ]
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write every input table in random row order, split across two files."""
    rng = random.Random(seed)
    choice = rng.choice
    updates = [
        update(i, choice([0, 0, 23, 24, 2_000]), **_random_typed_fields(rng))
        for i in range(120)
    ]
    updates.append(update(500, neo_id="unseen", size=9_000.0, kmh=500_000.0))
    tables = {
        "staged_approaches": [
            staged(i * 10**15 - 7, **_random_typed_fields(rng)) for i in range(300)
        ],
        "approach_updates": updates + updates[:30],
        "raw_approaches": [raw(i, **_random_raw_fields(rng)) for i in range(600)],
        "feed_responses": [
            make_response(
                i * 10**15 - 7,
                _random_payload(rng),
                feed_id=choice([1, 1, 2, 2**40]),
                week=choice([-1, 0, 0, 1, 9, 10, 11, 12, 25, 26]),
                hour=choice([0, 0, 1]),
                status=choice([200] * 6 + [None, 503]),
            )
            for i in range(120)
        ],
        "run_settings": [
            {"profile_id": 1},
            {
                "profile_id": 2,
                "window_start": date(2024, 3, 1),
                "window_end": date(2024, 3, 1),
                "contamination": 0.5,
            },
            {
                "profile_id": 3,
                "window_start": date(2025, 1, 1),
                "w_size": 0.0,
                "w_proximity": 0.0,
                "w_velocity": 0.0,
            },
            {
                "profile_id": 4,
                "chunk_days": 0,
                "max_miss_distance_lunar": 0.0,
                "w_size": -1.0,
                "contamination": 0.0,
            },
            {
                "profile_id": 2**40,
                "chunk_days": 2**31 - 1,
                "window_start": date(2023, 12, 31),
                "contamination": 0.6,
            },
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        append_input_file(data_dir, table_name, rows[: len(rows) // 3])
        append_input_file(data_dir, table_name, rows[len(rows) // 3 :])
    return str(data_dir)
