"""Feature scalers that are fitted in one pass and can then be applied to batch or streaming DataFrames."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, stddev_pop, when


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales features by their minimum and maximum. Both bounds are None for a feature with no non-null values."""

    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, Column]) -> MinMaxScaler:
        bounds_df = df.withColumns(dict(features)).agg(
            *(array(F.min(name), F.max(name)) for name in features)
        )
        return cls(dict(zip(features, map(tuple, bounds_df.collect()[0]))))

    def scale(self, name: str, feature: Column) -> Column:
        """Map the bounds to 0 and 1, without clipping. Equal bounds give 0; null input or missing bounds give null."""
        low, high = self.bounds[name]
        if low is None:
            return lit(None).cast("double")
        return (
            when(feature.isNotNull(), 0.0)
            if low == high
            else (feature - low) / (high - low)
        )

    def outside(self, name: str, feature: Column) -> Column:
        """Return whether the feature is outside its fitted bounds. The result is never null."""
        return coalesce(~feature.between(*map(lit, self.bounds[name])), lit(False))


@dataclass(frozen=True)
class StandardScaler:
    """Standardizes features by their mean and population standard deviation, fitted on ``row_count`` rows."""

    row_count: int
    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, Column]) -> StandardScaler:
        # Detect constant features with min == max, since rounding error can give them a tiny nonzero stddev.
        moment_exprs = (
            array(
                avg(name),
                when(F.min(name) == F.max(name), 0.0).otherwise(stddev_pop(name)),
            )
            for name in features
        )
        row_count, *moments = (
            df.withColumns(dict(features)).agg(count("*"), *moment_exprs).collect()[0]
        )
        return cls(row_count, dict(zip(features, map(tuple, moments))))

    def rounded(self, digits: int = 10) -> StandardScaler:
        """Return a copy with rounded moments, dropping the trailing digits that depend on summation order."""
        moments = dict(self.moments)
        for name, (mean, stddev) in self.moments.items():
            if stddev and math.isfinite(stddev):
                decimals = digits - math.ceil(math.log10(stddev))
                moments[name] = round(mean, decimals), round(stddev, decimals)
        return StandardScaler(self.row_count, moments)

    def scale(self, features: Mapping[str, Column]) -> dict[str, Column]:
        """Return the z-score of each feature. Constant features map to 0 and nulls are preserved."""
        scaled = {}
        for name, feature in features.items():
            mean, stddev = self.moments[name]
            scaled[name] = (
                (feature - mean) / stddev if stddev else when(feature.isNotNull(), 0.0)
            )
        return scaled
