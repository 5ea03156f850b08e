"""Streaming jobs that monitor incoming updates for data contract violations and extreme physical measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, count, explode
from pyspark.sql.streaming import StreamingQuery

from flyby.operators.validation import find_violations
from flyby.plans.features import fired_rules, fires_any_rule
from flyby.plans.quality import APPROACH_CONTRACT
from flyby.schemas import APPROACH_KEY
from flyby.sources.table import VersionedTable
from flyby.streaming.batches import append_new_keys, fetch_date, start

ALERT_BUCKETS = 16


def monitor_contract_violations(
    updates_df: DataFrame,
    violations_table: VersionedTable,
    counts_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Log each data contract violation once and maintain counts by fetch date, column and check.

    Both tables come from :func:`~flyby.streaming.batches.open_update_log`. Counts for the dates in each batch are
    recomputed from the violation log, so replaying a batch is idempotent.
    """
    if violations_table.partition_by != counts_table.partition_by:
        raise ValueError(
            "the log of failures and their counts must be partitioned alike"
        )
    violations_df = find_violations(
        updates_df, APPROACH_CONTRACT, ["update_id", fetch_date()]
    )

    def count_violations(df: DataFrame) -> DataFrame:
        return df.groupBy("fetch_date", "column_name", "check_name").agg(
            count("*").alias("failures")
        )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if partitions := violations_table.partitions_of(batch_df):
            append_new_keys(
                violations_table, batch_df, ["update_id", "column_name", "check_name"]
            )
            counts_table.swap(
                partitions, count_violations(violations_table.read(partitions))
            )

    violations_table.create(violations_df.schema)
    counts_table.create(count_violations(violations_df).schema)
    return start(violations_df, counts_table, write_batch, trigger_interval)


def open_alert_log(
    spark: SparkSession, path: str, num_buckets: int = ALERT_BUCKETS
) -> VersionedTable:
    """Open the alerts table, hash-partitioned by approach key so each batch scans only its own buckets."""
    return VersionedTable(
        spark, path, f"pmod(xxhash64({', '.join(APPROACH_KEY)}), {num_buckets})"
    )


def emit_alerts(
    updates_df: DataFrame,
    alerts_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per approach and rule, in the first batch that triggers it. Corrections never retract alerts."""
    rule_name = explode(array_compact(array(*fired_rules()))).alias("rule_name")
    alerts_df = updates_df.filter(fires_any_rule()).select(*APPROACH_KEY, rule_name)
    alerts_table.create(alerts_df.schema)
    return start(
        alerts_df,
        alerts_table,
        lambda batch_df, _batch_id: append_new_keys(
            alerts_table, batch_df, alerts_df.columns
        ),
        trigger_interval,
    )
