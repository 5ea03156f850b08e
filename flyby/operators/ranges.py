"""Balanced range partitioning, used to compute global ranks without a global sort.

``repartitionByRange`` samples new split points on every run. Here they are sampled once and embedded in the plan as
literals, so every pass over the data, and every task retry, assigns a row to the same range.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, get, lit, struct, to_json, when
from pyspark.sql.types import DoubleType

from flyby.functions.literals import json_array_literal

RANGE, TASK = "_range", "_task"

ROWS_PER_RANGE = 50_000
ROWS_PER_TASK = 400_000
RANGES_PER_CORE = 4
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class KeyRanges:
    """Ascending split points of ``key``, as JSON. Range ``i`` holds the keys greater than exactly ``i`` of them."""

    key: Sequence[str]
    splits: Sequence[str]
    row_count: int = 0

    @classmethod
    def sample(
        cls, rows: DataFrame, key: Sequence[str], row_count: int | None = None
    ) -> KeyRanges:
        """Build ranges of roughly equal size from a sample. Sampling affects only load balancing, never results."""
        row_count = rows.count() if row_count is None else row_count
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        sample_size = SAMPLES_PER_RANGE * min(
            max(RANGES_PER_CORE * num_cores, row_count // ROWS_PER_RANGE), MAX_RANGES
        )
        sample_df = rows.select(*key).sample(
            min(1.0, sample_size / max(row_count, 1)), seed=0
        )
        return cls(
            key,
            cls.at(sample_df, key, 2 * sample_size).splits[
                SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE
            ],
            row_count,
        )

    @classmethod
    def at(cls, rows: DataFrame, key: Sequence[str], max_splits: int) -> KeyRanges:
        """Build ranges using the keys of the given rows as inclusive upper bounds."""
        sorted_df = rows.select(*key).orderBy(*key).limit(max_splits)
        # With Arrow, one task sorts the small key set. collect() would merge each task's keys into the list one by one.
        return cls(
            key, sorted_df.select(to_json(struct(*key))).toArrow().column(0).to_pylist()
        )

    def zoomed(self, rows: DataFrame, range_ids: Collection[int]) -> KeyRanges:
        """Subdivide the given ranges and merge each run of other ranges into one. The key must be numeric."""
        subranges = KeyRanges.sample(
            self.assign(rows).filter(col(RANGE).isin(*range_ids)), self.key
        )
        boundaries = {
            split
            for range_id in range_ids
            for split in self.splits[max(range_id - 1, 0) : range_id + 1]
        }
        values = {
            split: float(*json.loads(split).values())
            for split in boundaries.union(subranges.splits)
        }
        sorted_splits = sorted(
            values, key=lambda split: (math.isnan(values[split]), values[split])
        )
        return KeyRanges(self.key, sorted_splits, self.row_count)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range ID, using a binary search with one generated projection per step."""
        search_df = rows.withColumns({"_key": struct(*self.key), RANGE: lit(0)})
        key_type = search_df.schema["_key"].dataType.simpleString()
        key, range_id = col("_key"), col(RANGE)
        for level in reversed(range(len(self.splits).bit_length())):
            pivots = json_array_literal(
                self.splits[2**level - 1 :: 2 ** (level + 1)], key_type
            )
            search_df = search_df.withColumn(
                RANGE, range_id * 2 + when(key > get(pivots, range_id), 1).otherwise(0)
            )
        return search_df.drop("_key")

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Add ``TASK`` and ``RANGE``, and repartition for a window that is partitioned by both and ordered by key.

        Each task gets an equal number of adjacent ranges, so its output covers one narrow key interval. Rows are
        pre-sorted by the first double column in the key, if any, because Spark sorts by one numeric column much faster
        than by several columns, and sorts nearly ordered rows faster still.
        """
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(num_cores, self.row_count // ROWS_PER_TASK), len(self.splits) + 1
        )
        partition_id = floor(
            col(RANGE).cast("bigint") * num_partitions / (len(self.splits) + 1)
        ).cast("int")
        partitioned_df = (
            self.assign(rows)
            .withColumn(TASK, partition_id)
            .repartitionById(num_partitions, TASK)
        )
        double_cols = [
            name
            for name in self.key
            if isinstance(rows.schema[name].dataType, DoubleType)
        ]
        return (
            partitioned_df.sortWithinPartitions(double_cols[0])
            if double_cols
            else partitioned_df
        )
