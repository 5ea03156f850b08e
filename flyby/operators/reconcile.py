"""Checksum-based reconciliation of two tables, without a row-level join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64

from flyby.operators.frames import union_all


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the groups whose rows differ in the common columns, with ``left_rows`` and ``right_rows`` counts.

    The comparison ignores row order, counts duplicates and treats nulls as equal. Each task shuffles only counts and a
    sum of 64-bit row hashes per group, so groups can be of any size.
    """
    common_cols = [name for name in left.columns if name in right.columns]
    # xxhash64 skips nulls, so hash the null flags too to detect a value that has moved into an adjacent null column.
    row_hash = xxhash64(*common_cols, *map(isnull, common_cols)).cast("decimal(20, 0)")
    signed_df = union_all(
        df.select(
            *group_cols, lit(sign).alias("_sign"), (row_hash * sign).alias("_digest")
        )
        for df, sign in ((left, 1), (right, -1))
    )
    totals_df = signed_df.groupBy(*group_cols).agg(
        count_if(col("_sign") > 0).alias("left_rows"),
        count_if(col("_sign") < 0).alias("right_rows"),
        F.sum("_digest").alias("_balance"),
    )
    return totals_df.filter(
        (col("left_rows") != col("right_rows")) | (col("_balance") != 0)
    ).drop("_balance")
