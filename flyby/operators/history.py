"""Build slowly changing dimension (SCD Type 2) history from timestamped observations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from flyby.operators.ranges import RANGE, TASK, KeyRanges
from flyby.sources.scratch import temporarily_materialize


@contextmanager
def build_scd2_versions(
    observations: DataFrame, key_col: str, time_col: str, state_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per run of consecutive equal states for each key.

    Columns: the key, ``version_no``, the state columns, ``valid_from`` and ``valid_to``. ``observations`` must be
    materialized and have one row per non-null key and time. State comparison is null-safe. The result is only valid
    inside the ``with`` block.

    To avoid sorting all of a key's rows in one task, changes are detected within balanced range partitions of key and
    time. A key's versions are then merged across ranges using one summary row per range and key.
    """
    range_window = Window.partitionBy(TASK, RANGE, key_col).orderBy(time_col)
    partitioned = KeyRanges.sample(observations, [key_col, time_col]).distribute(
        observations.withColumn("_state", struct(*state_cols))
    )
    changes = (
        partitioned.withColumn(
            "_repeats", col("_state").eqNullSafe(lag("_state").over(range_window))
        )
        .filter(~col("_repeats"))
        .withColumns(
            {
                "_step": row_number().over(range_window) - 1,
                "_next": lead(time_col).over(range_window),
            }
        )
    )
    with temporarily_materialize(
        changes.select(RANGE, key_col, time_col, "_state", "_step", "_next"), "changes"
    ) as materialized:
        joined = materialized.join(
            _summarise_range_versions(materialized, key_col, time_col), [RANGE, key_col]
        )
        yield joined.filter((col("_step") > 0) | col("_opens")).select(
            key_col,
            (col("_first_version") + col("_step")).alias("version_no"),
            "_state.*",
            col(time_col).alias("valid_from"),
            coalesce("_next", "_later_start").alias("valid_to"),
        )


def _summarise_range_versions(
    changes: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Return one summary row per range and key.

    Each row holds whether the range starts a new version, its first version number, and the start time of the next
    version after the range.
    """
    summaries = changes.groupBy(RANGE, key_col).agg(
        min_by("_state", time_col).alias("_first"),
        max_by("_state", time_col).alias("_last"),
        F.max("_step").alias("_changes"),
        F.min(time_col).alias("_begin"),
        F.min("_next").alias("_first_change"),
    )
    key_window = Window.partitionBy(key_col).orderBy(RANGE)
    later_ranges_window = (
        Window.partitionBy(key_col)
        .orderBy(desc(RANGE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = summaries.withColumn(
        "_opens", ~col("_first").eqNullSafe(lag("_last").over(key_window))
    )
    cumulative_versions = F.sum(col("_changes") + col("_opens").cast("int")).over(
        key_window
    )
    first_start = when(col("_opens"), col("_begin")).otherwise(col("_first_change"))
    return flagged.select(
        RANGE,
        key_col,
        "_opens",
        (cumulative_versions - col("_changes")).alias("_first_version"),
        F.min(first_start).over(later_ranges_window).alias("_later_start"),
    )
