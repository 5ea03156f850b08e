"""Native column expressions that run in near-linear time on the large arrays produced by very long texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)

_INPUT_COL = "_input"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling. ``combine`` must be associative and commutative."""

    def scan_step(acc: Column, step: Column) -> Column:
        return transform(
            acc,
            lambda value, idx: when(
                idx >= step, combine(value, get(acc, idx - step))
            ).otherwise(value),
        )

    return let(
        values,
        lambda initial: aggregate(_binary_search_steps(initial), initial, scan_step),
    )


def sorted_contains(sorted_values: Column, value: Column) -> Column:
    """Check whether an ascending array contains ``value`` using binary search. Returns false if either is null."""

    def binary_search(target: Column) -> Column:
        floor_idx = aggregate(
            _binary_search_steps(sorted_values),
            lit(0),
            lambda idx, step: when(
                get(sorted_values, idx + step) <= target, idx + step
            ).otherwise(idx),
        )
        return coalesce(get(sorted_values, floor_idx) == target, lit(False))

    return when(sorted_values.isNotNull(), let(value, binary_search)).otherwise(False)


def _binary_search_steps(values: Column) -> Column:
    max_exponent = log2(greatest(size(values), lit(1))).cast("int")
    exponents = sequence(max_exponent, lit(0), lit(-1))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def stash_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Pack all columns into a struct to avoid name collisions with working columns, and add the named ``inputs``."""
    return df.select(
        struct("*").alias(_INPUT_COL),
        *(value.alias(name) for name, value in inputs.items())
    )


def restore_columns(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Unpack the stashed columns and append ``outputs``. An output replaces any column with the same name."""
    stashed = col(_INPUT_COL)
    columns = {
        name.lower(): stashed[name].alias(name)
        for name in df.schema[_INPUT_COL].dataType.names
    }
    columns.update({name.lower(): value.alias(name) for name, value in outputs.items()})
    return df.select(*columns.values())


def utf8_bytes(text: Column | str) -> Column:
    """Encode a string as UTF-8 bytes. Nulls are treated as empty."""
    return coalesce(text, lit("")).cast("binary")
