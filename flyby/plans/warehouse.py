"""The warehouse: a directory of named tables, and the jobs that build its star schema and aggregate marts."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from flyby.operators.frames import observe_row_count, union_all
from flyby.plans import marts, star
from flyby.schemas import DAY, HAZARD, SIZE
from flyby.session import run_concurrently
from flyby.settings import DEFAULTS, DateWindow
from flyby.sources.files import list_names
from flyby.sources.scratch import temporarily_materialize
from flyby.sources.table import VersionedTable

log = logging.getLogger(__name__)

# Public table names, used by reports and SQL queries.
DIM_DATE = "dim_date"
DIM_OBJECT = "dim_neo"
FACT = "fact_close_approach"
MART_DAILY = "mart_daily_neo"
MART_MONTHLY = "mart_monthly_neo"
MART_SIZE_BANDS = "mart_hazard_summary"
MART_SIZE_BINS = "mart_size_distribution"
MART_RISK = "mart_close_approach_risk"
MART_RANKING = "mart_risk_ranking"
MART_STATS = "mart_hazard_stats"
MART_ANOMALIES = "mart_neo_anomalies"

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    DIM_DATE: "weekday",
    DIM_OBJECT: SIZE,
    FACT: SIZE,
    MART_DAILY: "median_diameter_m",
    MART_MONTHLY: "avg_diameter_m",
    MART_SIZE_BANDS: "avg_miss_lunar",
    MART_SIZE_BINS: "approaches",
    MART_RISK: "risk_score",
    MART_RANKING: "risk_score",
    MART_STATS: "statistic",
    MART_ANOMALIES: SIZE,
}


class Warehouse:
    """A directory of versioned tables, each kept in sync with a temporary view of the same name.

    The fact table is partitioned by day. The object dimension stores partial aggregates, which are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, VersionedTable] = {}

    def table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            partition_by = [DAY] if name == FACT else []
            combine = star.combine_object_dimensions if name == DIM_OBJECT else None
            self._tables[name] = VersionedTable(
                self.spark,
                f"{self.folder}/{name}",
                *partition_by,
                view=name,
                hidden=["record_id"],
                combine=combine,
            )
        return self._tables[name]

    def names(self) -> list[str]:
        """Return the sorted names of all committed tables."""
        return [
            name
            for name in list_names(self.spark, self.folder)
            if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table without the internal ``record_id`` lineage column that references the staged row."""
        return self.table(name).read().drop("record_id")

    def replace(self, name: str, rows: DataFrame, **metadata: Any) -> int:
        """Overwrite a table and refresh its view. Return the number of rows written."""
        rows, get_row_count = observe_row_count(rows)
        self.table(name).replace(rows, **metadata)
        return get_row_count()

    def register(self) -> None:
        """Register every table as a temporary view for ``spark.sql``. Call once in each new session."""
        for name in self.names():
            self.table(name).register()

    def contents(self) -> DataFrame:
        """Return each stored table's row count and, where applicable, its approach count."""
        return union_all(
            count_table_rows(name, self.read(name)) for name in self.names()
        )

    def control_totals(self) -> DataFrame:
        """Return each standard table's row count, hazardous count and control total, for reconciling two builds."""
        return union_all(
            _compute_control_totals(name, self.read(name))
            for name in self.names()
            if name in CONTROL_COLUMNS
        )


def count_table_rows(name: str, rows: DataFrame) -> DataFrame:
    """Return one row with ``table_name``, ``row_count`` and ``approaches`` for a stored or exported table."""
    approach_count = count("*") if name == FACT else lit(None).cast("bigint")
    for count_column in {"approaches", "approach_count"}.intersection(rows.columns):
        approach_count = zeroifnull(F.sum(count_column))
    return rows.agg(lit(name), count("*"), approach_count).toDF(
        "table_name", "row_count", "approaches"
    )


def _compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
    if name == MART_ANOMALIES:
        # Isolation forest outliers depend on random sampling, so only rule-flagged rows can be reconciled.
        rows = rows.filter(col("rules") != "")
    hazardous = lit(None).cast("bigint")
    if "hazardous_count" in rows.columns:
        hazardous = zeroifnull(F.sum("hazardous_count"))
    elif HAZARD in rows.columns and name != MART_RANKING:
        hazardous = count_if(HAZARD)
    totals = rows.agg(
        lit(name),
        count("*"),
        hazardous,
        zeroifnull(F.sum(CONTROL_COLUMNS[name])).cast("double"),
    )
    return totals.toDF("table_name", "row_count", "hazardous", "control_total")


def build_star_schema(
    staged: DataFrame,
    warehouse: Warehouse,
    window: DateWindow = DEFAULTS.window,
    bookmark: dict[str, Any] | None = None,
) -> dict[str, int]:
    """Rebuild both dimensions and the fact table. Return the row count of each.

    Pass the source staging table's ``bookmark`` to let an incremental refresh resume from this build.
    """
    builders = {
        FACT: lambda: star.fact(staged),
        DIM_OBJECT: lambda: star.object_dimension(staged),
        DIM_DATE: lambda: star.build_calendar(warehouse.spark, window),
    }
    return _build_tables(warehouse, builders, seen=bookmark, window=str(window))


def build_marts(warehouse: Warehouse, skip: Collection[str] = ()) -> dict[str, int]:
    """Rebuild the four aggregate marts from the stored fact table and date dimension. Return the row count of each.

    All additive measures share one scan of the fact table. Only daily medians and distinct counts need extra scans.
    """
    fact = warehouse.read(FACT)
    calendar = warehouse.read(DIM_DATE)
    metrics = Observation()
    with temporarily_materialize(
        marts.compute_partial_aggregates(fact).observe(
            metrics, F.sum("approaches").alias("rows")
        ),
        "cells",
    ) as partial_aggs:
        builders = {
            MART_DAILY: lambda: marts.build_daily_mart(
                fact, calendar, partial_aggs, metrics.get["rows"]
            ).orderBy("date"),
            MART_MONTHLY: lambda: marts.build_monthly_mart(
                partial_aggs, calendar
            ).orderBy("year", "month"),
            MART_SIZE_BANDS: lambda: marts.build_size_band_mart(partial_aggs).orderBy(
                "size_band"
            ),
            MART_SIZE_BINS: lambda: marts.build_size_histogram(partial_aggs).orderBy(
                "size_bin_m"
            ),
        }
        return _build_tables(
            warehouse,
            {name: builder for name, builder in builders.items() if name not in skip},
        )


def _build_tables(
    warehouse: Warehouse,
    builders: Mapping[str, Callable[[], DataFrame]],
    **metadata: Any,
) -> dict[str, int]:
    def build_table(name: str) -> int:
        return warehouse.replace(name, builders[name](), **metadata)

    row_counts = dict(
        zip(
            builders,
            run_concurrently(
                warehouse.spark, (partial(build_table, name) for name in builders)
            ),
        )
    )
    log.info("built tables, with their rows: %s", row_counts)
    return row_counts
