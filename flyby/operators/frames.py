"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, inline, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation from Python values. Arrow embeds it in the plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def merge_aggregates(dfs: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Full outer join aggregates in one shuffle. Each non-key column must have at most one non-null value per key."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in key)
    )


def struct_of(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator that explodes each input row into one row per record. All records must have the same fields."""
    return inline(array(*(struct_of(**record) for record in records)))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes an ordinary filter below the projection and then reparses the same text for every column reference.
    A generator that yields zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def collect_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect ``df`` into a local relation, safe to broadcast and free to reuse. Return None if it exceeds ``max_rows``."""
    head = df.take(max_rows + 1)
    return (
        create_local_table(df.sparkSession, head, df.schema)
        if len(head) <= max_rows
        else None
    )


def collect_top_rows(
    df: DataFrame, order: Iterable[Column | str], limit: int
) -> DataFrame:
    """Collect the first ``limit`` rows by ``order`` into a local relation. Each task emits only its own top rows."""
    return df.sparkSession.createDataFrame(
        df.orderBy(*order).limit(limit).toArrow(), df.schema
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that returns its row count once it has been written."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def estimate_scan_bytes(scan: DataFrame) -> int:
    """Return the optimizer's size estimate for a file scan, based on the file listing Spark has already done."""
    return int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
