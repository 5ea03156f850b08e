"""Publish the table export, chart data and quality report to stable paths for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from flyby.operators.frames import create_local_table
from flyby.plans import charts, export, quality
from flyby.plans.warehouse import Warehouse, count_table_rows
from flyby.session import run_concurrently
from flyby.settings import DEFAULTS
from flyby.sources.csv_extract import read_csv
from flyby.sources.files import exists, list_names
from flyby.sources.table import VersionedTable

EXPORT = "export"
FIGURES = "figures"
REPORTS = "reports"

_INVENTORY_SCHEMA = "output_name string, row_count bigint, csv_rows bigint, manifest_rows bigint, approaches bigint"


def publish(
    staged: VersionedTable,
    warehouse: Warehouse,
    folder: str,
    csv_row_limit: int = DEFAULTS.csv_row_limit,
) -> None:
    """Overwrite all three outputs in ``folder`` with data from the current tables."""
    jobs = [
        partial(export.export_tables, warehouse, f"{folder}/{EXPORT}", csv_row_limit),
        partial(charts.write_figures, warehouse, f"{folder}/{FIGURES}"),
        partial(quality.write_report, staged.read(), f"{folder}/{REPORTS}"),
    ]
    run_concurrently(warehouse.spark, jobs)


def count_published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count each output's rows directly from its published path. For the quality report, use its recorded row count.

    Exported tables also include their CSV row count (null without a CSV), manifest row count and approach count.
    """

    def count_table(entry: Row) -> tuple:
        df = spark.read.parquet(f"{folder}/{EXPORT}/parquet/{entry.table_name}")
        name, row_count, approaches = count_table_rows(entry.table_name, df).first()
        csv_path = f"{folder}/{EXPORT}/csv/{name}"
        csv_row_count = (
            read_csv(spark, csv_path, df.schema).count()
            if exists(spark, csv_path)
            else None
        )
        return name, row_count, csv_row_count, entry.row_count, approaches

    def count_figure(name: str) -> tuple:
        return (
            name,
            charts.read_figure(spark, f"{folder}/{FIGURES}", name).count(),
            None,
            None,
            None,
        )

    def count_report() -> tuple:
        return (
            quality.REPORT_NAME,
            quality.read_report(spark, f"{folder}/{REPORTS}").first().row_count,
            None,
            None,
            None,
        )

    table_jobs = [
        partial(count_table, entry)
        for entry in export.read_manifest(spark, f"{folder}/{EXPORT}").collect()
    ]
    figure_jobs = [
        partial(count_figure, name)
        for name in list_names(spark, f"{folder}/{FIGURES}")
        if name[0] != "_"
    ]
    return create_local_table(
        spark,
        run_concurrently(spark, [*table_jobs, *figure_jobs, count_report]),
        _INVENTORY_SCHEMA,
    )
