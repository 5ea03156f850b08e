"""Pipeline run settings and their defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import Column
from pyspark.sql.functions import col

from flyby.functions.dates import date_literal


@dataclass(frozen=True)
class DateWindow:
    """Date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date = date(2024, 1, 1)
    end: date = date(2024, 7, 1)

    @classmethod
    def month(cls, year: int, month: int) -> DateWindow:
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    @property
    def days(self) -> int:
        return max((self.end - self.start).days, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(offset) for offset in range(self.days))

    def contains(self, date_col: str) -> Column:
        return (col(date_col) >= date_literal(self.start)) & (
            col(date_col) < date_literal(self.end)
        )


@dataclass(frozen=True)
class RiskWeights:
    """Weight of each factor in the risk score. The weights are used as given, not normalized."""

    size: float = 0.40
    proximity: float = 0.35
    velocity: float = 0.15
    hazard: float = 0.10


@dataclass(frozen=True)
class Settings:
    """All parameters that affect the results of a run."""

    window: DateWindow = DateWindow()
    chunk_days: int = 7
    max_miss_distance_lunar: float = 200.0
    weights: RiskWeights = RiskWeights()
    contamination: float = 0.02
    csv_row_limit: int = 1_000_000

    def to_mapping(self) -> dict[str, Any]:
        """Serialize to a flat mapping with the keys used by settings files and saved profiles."""
        return {
            "window_start": self.window.start,
            "window_end": self.window.end,
            "chunk_days": self.chunk_days,
            "max_miss_distance_lunar": self.max_miss_distance_lunar,
            "w_size": self.weights.size,
            "w_proximity": self.weights.proximity,
            "w_velocity": self.weights.velocity,
            "w_hazard": self.weights.hazard,
            "contamination": self.contamination,
            "csv_row_limit": self.csv_row_limit,
        }

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> Settings:
        """Build settings from a flat mapping. Missing or null values use defaults; unknown keys raise ``ValueError``."""
        values = cls().to_mapping()
        if unknown_keys := sorted(overrides.keys() - values.keys()):
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        values |= {key: value for key, value in overrides.items() if value is not None}
        return cls(
            window=DateWindow(
                *(
                    date.fromisoformat(str(values[key]))
                    for key in ("window_start", "window_end")
                )
            ),
            chunk_days=int(values["chunk_days"]),
            max_miss_distance_lunar=float(values["max_miss_distance_lunar"]),
            weights=RiskWeights(
                *(
                    float(values[key])
                    for key in ("w_size", "w_proximity", "w_velocity", "w_hazard")
                )
            ),
            contamination=float(values["contamination"]),
            csv_row_limit=int(values["csv_row_limit"]),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a flat mapping in a YAML or JSON file."""
        return cls.from_mapping(
            yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        )


DEFAULTS = Settings()
