"""Shared streaming helpers for ``foreachBatch`` sinks and idempotent appends.

No job sets a watermark, because rows must be processed however late they arrive. Deduplication therefore uses the
target tables rather than executor state, which would grow without bound. Spark replays the last micro-batch after an
interruption, so every sink is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flyby.operators.joins import find_new_rows
from flyby.sources.scratch import temporarily_materialize
from flyby.sources.table import VersionedTable


def start(
    stream_df: DataFrame,
    target_table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` or, by default, processes the available data and stops.

    The checkpoint is stored in the target table's directory, so the two are moved and deleted together.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{target_table.path}/_stream").start()


def fetch_date() -> Column:
    return col("fetched_at").cast("date").alias("fetch_date")


def open_update_log(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table of per-update rows, partitioned by ``fetch_date``. Redelivered updates keep their original date."""
    return VersionedTable(spark, path, "fetch_date")


def append_new_keys(
    target_table: VersionedTable, batch_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Deduplicate the batch and append the rows whose keys are not yet in the target table.

    Rows with the same key must be exact duplicates. They then share a partition, so only the batch's partitions are read.
    """
    deduplicated_df = batch_df.dropDuplicates(list(key_columns))
    if not target_table.version().folders:
        target_table.append(target_table.arranged(deduplicated_df))
        return
    with temporarily_materialize(deduplicated_df, "batch") as incoming_df:
        if partitions := target_table.partitions_of(incoming_df):
            target_table.append(
                target_table.arranged(
                    find_new_rows(
                        incoming_df, target_table.read(partitions), key_columns
                    )
                )
            )
