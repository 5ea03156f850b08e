"""Builders for synthetic test rows and payloads. All objects, names and keys are fictitious."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flyby.schemas import (
    APPROACH_TYPES,
    DAY,
    HAZARD,
    MISS_KM,
    MISS_LUNAR,
    SENTRY,
    SIZE,
    SPEED,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
_TYPED_FIELDS = {name: _ARROW_TYPES[dtype] for name, dtype in APPROACH_TYPES.items()}
_RAW_FIELDS = {
    name: pa.bool_() if name in (HAZARD, SENTRY) else pa.string()
    for name in _TYPED_FIELDS
    if name != SIZE
}
_SETTINGS_COLUMNS = (
    "max_miss_distance_lunar",
    "w_size",
    "w_proximity",
    "w_velocity",
    "w_hazard",
    "contamination",
)
SCHEMAS = {
    "staged_approaches": pa.schema({"record_id": pa.int64(), **_TYPED_FIELDS}),
    "approach_updates": pa.schema(
        {"update_id": pa.int64(), "fetched_at": pa.timestamp("us"), **_TYPED_FIELDS}
    ),
    "raw_approaches": pa.schema(
        {"row_seq": pa.int64(), "feed_day": pa.string(), **_RAW_FIELDS}
    ),
    "feed_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "feed_id": pa.int64(),
            "start_date": pa.date32(),
            "end_date": pa.date32(),
            "fetched_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "payload": pa.string(),
        }
    ),
    "run_settings": pa.schema(
        {
            "profile_id": pa.int64(),
            "window_start": pa.date32(),
            "window_end": pa.date32(),
            "chunk_days": pa.int32(),
            **dict.fromkeys(_SETTINGS_COLUMNS, pa.float64()),
        }
    ),
}

_COLUMN_ALIASES = {
    "size": SIZE,
    "km": MISS_KM,
    "lunar": MISS_LUNAR,
    "kmh": SPEED,
    "hazard": HAZARD,
    "sentry": SENTRY,
    "day": DAY,
    "at": "approach_datetime",
    "low": "est_diameter_min_m",
    "high": "est_diameter_max_m",
    "magnitude": "absolute_magnitude_h",
}
_DEFAULT_VALUES = {
    "neo_id": "A",
    "neo_reference_id": "A",
    "name": "(A)",
    "nasa_jpl_url": "https://bodies.example/A",
    "magnitude": 22.0,
    "low": 80.0,
    "high": 120.0,
    "size": 100.0,
    "hazard": False,
    "sentry": False,
    "day": date(2024, 1, 1),
    "at": "noon",
    "kmh": 50_000.0,
    "relative_velocity_kps": 13.8889,
    "km": 3_844_000.0,
    "lunar": 10.0,
    "miss_distance_au": 0.025696,
    "orbiting_body": "Earth",
}


def _make_approach(values: dict) -> dict:
    return {_COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def staged(record_id: int, **overrides) -> dict:
    return {"record_id": record_id, **_make_approach(_DEFAULT_VALUES | overrides)}


def update(update_id: int, hour: int = 0, **overrides) -> dict:
    fetched_at = datetime(2024, 3, 1) + timedelta(hours=hour)
    return {
        "update_id": update_id,
        "fetched_at": fetched_at,
        **_make_approach(_DEFAULT_VALUES | overrides),
    }


def raw(row_seq: int, **overrides) -> dict:
    raw_defaults = {
        name: value if isinstance(value, bool) else str(value)
        for name, value in _DEFAULT_VALUES.items()
    }
    return {
        "row_seq": row_seq,
        "feed_day": "2024-01-02",
        **_make_approach(raw_defaults | overrides),
    }


def make_feed_approach(
    km="3844000", day="2024-01-01", at="noon", lunar="10", kmh="50000"
) -> dict:
    return {
        "close_approach_date": day,
        "close_approach_date_full": at,
        "relative_velocity": {"kilometers_per_hour": kmh},
        "miss_distance": {"kilometers": km, "lunar": lunar},
    }


def make_feed_object(
    neo_id="A", name="(A)", size=100.0, hazard=False, **approach_fields
) -> dict:
    return {
        "id": neo_id,
        "name": name,
        "estimated_diameter": {
            "meters": {"estimated_diameter_min": size, "estimated_diameter_max": size}
        },
        "is_potentially_hazardous_asteroid": hazard,
        "close_approach_data": [make_feed_approach(**approach_fields)],
    }


def make_payload(objects_by_day: dict | None, **extra_fields) -> str:
    return json.dumps({**extra_fields, "near_earth_objects": objects_by_day})


def make_response(
    response_id: int,
    payload: str | None,
    feed_id=1,
    week=0,
    hour=0,
    status: int | None = 200,
) -> dict:
    start_date = date(2024, 1, 1) + timedelta(weeks=week)
    return {
        "response_id": response_id,
        "feed_id": feed_id,
        "start_date": start_date,
        "end_date": start_date + timedelta(6),
        "fetched_at": datetime(2024, 8, 1) + timedelta(hours=hour),
        "http_status": status,
        "payload": payload,
    }


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def append_input_file(data_dir: Path, table_name: str, rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it once complete, because a running stream may be watching the directory.
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table_name]),
        table_dir / f".{file_name}",
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_dataset(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
