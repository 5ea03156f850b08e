"""Deterministic sampling based on row IDs, reproducible across retries, reruns and storage changes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)


def uniform(seed: int, *id_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic for a given seed and ID."""
    return shiftrightunsigned(xxhash64(lit(seed), *id_cols), 11) / float(2**53)


def oversampled_size(size: int) -> float:
    """Return the expected size a Bernoulli sample needs for P(fewer than ``size`` rows) to be below 1e-20."""
    return size + 10 * math.sqrt(size) + 50


def stratified_sample(
    df: DataFrame, label: str, size: int, row_id: Sequence[str], seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, per value of a boolean column, without replacement.

    Adds ``weight``, the number of rows that each sampled row represents. Bernoulli sampling first reduces each class to
    slightly more than ``size`` rows, so only those are shuffled.
    """
    class_size = lit(None).cast("bigint")
    for value, count in df.groupBy(col(label).cast("boolean")).count().collect():
        class_size = when(col(label).eqNullSafe(value), count).otherwise(class_size)
    random_value = uniform(seed, *row_id)
    return (
        df.filter(random_value * class_size < oversampled_size(size))
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(label).orderBy(random_value, *row_id)),
        )
        .filter(col("_place") <= size)
        .select(
            *df.columns, (class_size / least(class_size, lit(size))).alias("weight")
        )
    )
