"""Data quality: validation rules for staged approaches, table profiling, and a report combining both."""

import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from flyby.functions.numeric import ratio
from flyby.operators.frames import struct_of
from flyby.operators.validation import (
    Field,
    at_least,
    aggregate_failures_by_check,
    aggregate_failures_by_column,
    greater_than,
    in_range,
    with_validation_flags,
)
from flyby.schemas import (
    DAY,
    HAZARD,
    KEY_MEASURES,
    MAGNITUDE,
    MISS_KM,
    MISS_LUNAR,
    SENTRY,
    SIZE,
    SPEED,
)
from flyby.sources.editions import overwrite_on_success

log = logging.getLogger(__name__)

# The data contract: required columns with their types and ranges.
APPROACH_CONTRACT = (
    Field("neo_id", "string"),
    Field("name", "string"),
    Field(MAGNITUDE, "double", in_range(5, 40), nullable=True),
    Field("est_diameter_min_m", "double", greater_than(0)),
    Field("est_diameter_max_m", "double", greater_than(0)),
    Field(SIZE, "double", greater_than(0)),
    Field(HAZARD, "boolean"),
    Field(SENTRY, "boolean"),
    Field(DAY, "date"),
    Field(SPEED, "double", greater_than(0)),
    Field(MISS_KM, "double", greater_than(0)),
    Field(MISS_LUNAR, "double", at_least(0)),
)

REPORT_NAME = "quality_report"
REPORT_SCHEMA = """
    status string, distinct_neos bigint, row_count bigint, hazardous_share double, date_min date, date_max date,
    checks array<struct<check_name: string, failures: bigint>>,
    columns array<struct<column_name: string, present: boolean, null_failures: bigint, type_failures: bigint,
        range_failures: bigint, passed: boolean>>,
    measures array<struct<column_name: string, null_count: bigint, null_rate: double, min_value: double,
        max_value: double>>"""


def measure_profiles() -> Column:
    """Return an aggregate expression for an array of each key measure's null count, null rate, min and max."""
    row_count = count("*")
    return array(
        *(
            struct_of(
                column_name=lit(name),
                null_count=row_count - count(name),
                null_rate=zeroifnull(ratio(row_count - count(name), row_count, 4)),
                min_value=F.min(name),
                max_value=F.max(name),
            )
            for name in KEY_MEASURES
        )
    )


def build_report(approaches: DataFrame) -> DataFrame:
    """Build one row of :data:`REPORT_SCHEMA`. A missing column or invalid cast fails the report but not the job."""
    validated = with_validation_flags(approaches, APPROACH_CONTRACT)
    # Compute the distinct count separately so it shuffles only IDs, not the other aggregates' buffers as well.
    distinct_neos = validated.agg(count_distinct("neo_id")).scalar()
    totals = validated.agg(
        count("*").alias("row_count"),
        ratio(count_if(HAZARD), count("*"), 4).alias("hazardous_share"),
        F.min(DAY).alias("date_min"),
        F.max(DAY).alias("date_max"),
        aggregate_failures_by_check(APPROACH_CONTRACT).alias("checks"),
        aggregate_failures_by_column(APPROACH_CONTRACT, approaches.columns).alias(
            "columns"
        ),
        measure_profiles().alias("measures"),
    )
    status = when(array_contains("columns.passed", False), "fail").otherwise("pass")
    return totals.select(
        status.alias("status"), distinct_neos.alias("distinct_neos"), "*"
    )


def write_report(approaches: DataFrame, folder: str) -> dict[str, Any]:
    """Overwrite the JSON report in ``folder`` and return a summary. Contract violations are reported, not raised."""
    with overwrite_on_success(approaches.sparkSession, folder) as temp_dir:
        build_report(approaches).write.json(
            f"{temp_dir}/{REPORT_NAME}", ignoreNullFields=False
        )
    path = f"{folder}/{REPORT_NAME}"
    [report] = (
        read_report(approaches.sparkSession, folder)
        .select("status", "row_count", "checks")
        .collect()
    )
    summary = {
        "status": report.status,
        "row_count": report.row_count,
        "failures": dict(report.checks),
        "path": path,
    }
    log.info(
        "data quality: %(status)s over %(row_count)d rows, failures by check: %(failures)s",
        summary,
    )
    return summary


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(f"{folder}/{REPORT_NAME}")
