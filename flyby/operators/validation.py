"""Declarative column validation in a single pass. Failures are counted or listed, never raised."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline_outer,
    isnan,
    lit,
    when,
)

from flyby.functions.parsing import parse_iso_date, parse_number
from flyby.operators.frames import struct_of

NOT_NULLABLE = "not_nullable"

_TEXT_PARSERS = {"double": parse_number, "date": parse_iso_date}


@dataclass(frozen=True)
class Check:
    """A named condition on a column's non-null values."""

    name: str
    holds: Callable[[Column], Column]


def greater_than(limit: float) -> Check:
    return Check(f"greater_than({limit})", lambda value: value > limit)


def at_least(limit: float) -> Check:
    return Check(f"greater_than_or_equal_to({limit})", lambda value: value >= limit)


def in_range(low: float, high: float) -> Check:
    return Check(f"in_range({low}, {high})", lambda value: value.between(low, high))


@dataclass(frozen=True)
class Field:
    """A required column that must be castable to ``dtype``."""

    name: str
    dtype: str
    check: Check | None = None
    nullable: bool = False


def with_validation_flags(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast each field to its declared type, add missing columns as null, and flag the values that fail validation.

    The flags are the columns ``_null_<name>``, ``_type_<name>`` and ``_range_<name>``. Other columns are ignored.
    """
    input_types = dict(df.dtypes)
    always_false = lit(False)
    projections, range_flags = {}, {}
    for field in fields:
        column = col(field.name)
        input_type = input_types.get(field.name)
        if input_type is None:
            projections[field.name], has_type_error = (
                lit(None).cast(field.dtype),
                always_false,
            )
        elif input_type == field.dtype:
            has_type_error = isnan(column) if input_type == "double" else always_false
        else:
            projections[field.name] = _cast_column(df, column, input_type, field.dtype)
            has_type_error = column.isNotNull() & projections[field.name].isNull()
        projections[f"_null_{field.name}"] = (
            always_false if field.nullable or input_type is None else column.isNull()
        )
        projections[f"_type_{field.name}"] = has_type_error
        range_flags[f"_range_{field.name}"] = (
            ~field.check.holds(column) if field.check else always_false
        )
    return df.withColumns(projections).withColumns(range_flags)


def aggregate_failures_by_column(
    fields: Sequence[Field], input_cols: Collection[str]
) -> Column:
    """Aggregate the output of :func:`with_validation_flags` into an array with one struct per field.

    Each has ``column_name``, ``present``, ``null_failures``, ``type_failures``, ``range_failures`` and ``passed``.
    The counts are null for columns missing from ``input_cols``.
    """
    results = []
    for field in fields:
        is_present = field.name in input_cols
        null_failures, type_failures, range_failures = (
            (
                count_if(f"_{kind}_{field.name}")
                if is_present
                else lit(None).cast("bigint")
            )
            for kind in ("null", "type", "range")
        )
        results.append(
            struct_of(
                column_name=lit(field.name),
                present=lit(is_present),
                null_failures=null_failures,
                type_failures=type_failures,
                range_failures=range_failures,
                passed=(null_failures + type_failures + range_failures).eqNullSafe(0),
            )
        )
    return array(*results)


def aggregate_failures_by_check(fields: Sequence[Field]) -> Column:
    """Aggregate the output of :func:`with_validation_flags` into an array with one struct per check.

    Each has ``check_name`` and ``failures``, summed across columns.
    """
    counts_by_check = defaultdict(list)
    for _, check_name, flag_col in _iter_cell_checks(fields):
        counts_by_check[check_name].append(count_if(flag_col))
    return array(
        *(
            struct_of(check_name=lit(name), failures=sum(counts))
            for name, counts in counts_by_check.items()
        )
    )


def find_violations(
    df: DataFrame, fields: Sequence[Field], keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per null or range violation.

    The result has ``keep_cols``, ``column_name``, ``check_name`` and ``failure_value``.
    """
    any_failure, violations = lit(False), []
    for name, check_name, flag_col in _iter_cell_checks(fields):
        value = lit(None) if check_name == NOT_NULLABLE else col(name)
        violation = struct_of(
            column_name=lit(name),
            check_name=lit(check_name),
            failure_value=value.cast("double"),
        )
        any_failure |= col(flag_col)
        violations.append(when(col(flag_col), violation))
    # Build the array in its own column so the flags are inlined. If they stayed named columns above the filter, the
    # optimizer would infer one constraint for every subset of them.
    invalid_df = (
        with_validation_flags(df, fields)
        .filter(any_failure)
        .withColumn("_cases", array_compact(array(*violations)))
    )
    return invalid_df.select(*keep_cols, inline_outer("_cases"))


def _iter_cell_checks(fields: Sequence[Field]) -> Iterator[tuple[str, str, str]]:
    """Yield the column name, check name and failure flag column for every null and range check."""
    for field in fields:
        if not field.nullable:
            yield field.name, NOT_NULLABLE, f"_null_{field.name}"
        if field.check:
            yield field.name, field.check.name, f"_range_{field.name}"


def _cast_column(
    df: DataFrame, column: Column, input_type: str, target_type: str
) -> Column:
    if input_type == "string" and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](column)
    try:
        df.select(column.try_cast(target_type))
    except AnalysisException:
        return lit(None).cast(target_type)
    return column.try_cast(target_type)
