"""Streaming jobs that maintain the staged table, the daily aggregates and the object dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flyby.plans import cleaning, incremental, marts, staging, star
from flyby.schemas import DAY
from flyby.session import clone_session
from flyby.settings import DEFAULTS, DateWindow, Settings
from flyby.sources.scratch import temporarily_materialize
from flyby.sources.table import VersionedTable
from flyby.streaming.batches import start

DAILY_STATE_PARTITIONS = 4


def stage_responses(
    responses_df: DataFrame,
    staged_table: VersionedTable,
    settings: Settings = DEFAULTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stage incoming responses, keeping each approach's first record in feed order, regardless of arrival order.

    Feed records never overwrite corrections or backfilled rows.
    """
    precedence = [col("source") == staging.FEED_SOURCE, *staging.FEED_ORDER]
    approaches_df = cleaning.filter_valid(
        staging.parse_responses(responses_df), settings
    )
    staged_table.create(approaches_df.schema)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The merge reads its input several times, so materialize the batch to parse the payloads only once.
        with temporarily_materialize(batch_df, "listed") as incoming_df:
            incremental.merge_approaches(
                staged_table, incoming_df, precedence, last_wins=False
            )

    return start(approaches_df, staged_table, merge_batch, trigger_interval)


def upsert_updates(
    updates_df: DataFrame,
    staged_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each approach, ignoring older versions that arrive out of order."""
    staged_table.create(staging.with_source(updates_df, "update", "update_id").schema)
    return start(
        updates_df,
        staged_table,
        lambda batch_df, _batch_id: incremental.upsert(staged_table, batch_df),
        trigger_interval,
    )


def create_daily_activity_session(spark: SparkSession) -> SparkSession:
    """Create a session for reading the input of :func:`aggregate_daily_activity`.

    It uses few shuffle partitions because every micro-batch checkpoints each state partition.
    """
    return clone_session(
        spark, {"spark.sql.shuffle.partitions": str(DAILY_STATE_PARTITIONS)}
    )


def aggregate_daily_activity(
    approaches_df: DataFrame,
    daily_table: VersionedTable,
    window: DateWindow = DEFAULTS.window,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts and min/max aggregates. Streaming state is one small row per day in the window."""
    daily_df = (
        approaches_df.filter(window.contains(DAY))
        .groupBy(col(DAY).alias("date"))
        .agg(*marts.streaming_daily_aggregates())
    )
    daily_table.create(daily_df.schema)
    return start(
        daily_df,
        daily_table,
        lambda batch_df, _batch_id: daily_table.replace(batch_df),
        trigger_interval,
        output_mode="complete",
    )


def upsert_dim_object(
    approaches_df: DataFrame,
    dim_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of approaches into the object dimension."""
    dim_table.create(star.object_dimension(approaches_df).schema)
    return start(
        approaches_df,
        dim_table,
        partial(incremental.merge_object_dimension, dim_table, "stream"),
        trigger_interval,
    )
