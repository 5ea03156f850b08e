"""Export tables for reporting tools to the fixed folders ``parquet/<table>``, ``csv/<table>`` and ``manifest``."""

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flyby.operators.frames import observe_row_count, create_local_table
from flyby.plans.warehouse import Warehouse
from flyby.session import run_concurrently
from flyby.settings import DEFAULTS
from flyby.sources.csv_extract import write_csv
from flyby.sources.editions import overwrite_on_success
from flyby.sources.parquet import write_parquet

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "table_name string, row_count bigint, column_names array<string>, formats array<string>"


def export_tables(
    warehouse: Warehouse, folder: str, csv_row_limit: int = DEFAULTS.csv_row_limit
) -> dict[str, Any]:
    """Overwrite the export in ``folder`` with all committed tables. Skip CSV for tables above ``csv_row_limit``."""
    spark = warehouse.spark
    with overwrite_on_success(spark, folder, seal="manifest") as path:
        export_tasks = (
            partial(_export_table, warehouse, name, path, csv_row_limit)
            for name in warehouse.names()
        )
        manifest_rows = run_concurrently(spark, export_tasks)
        create_local_table(spark, manifest_rows, MANIFEST_SCHEMA).coalesce(
            1
        ).write.json(f"{path}/manifest")
    log.info("exported %d tables to %s", len(manifest_rows), folder)
    return {"tables": len(manifest_rows), "path": folder}


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export's manifest, which lists its tables in name order."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def _export_table(
    warehouse: Warehouse, name: str, path: str, csv_row_limit: int
) -> tuple:
    """Export one table and return its manifest row."""
    df = warehouse.read(name)
    observed, get_row_count = observe_row_count(df)
    write_parquet(observed, f"{path}/parquet/{name}")
    formats = ["parquet"]
    if get_row_count() <= csv_row_limit:
        write_csv(df, f"{path}/csv/{name}")
        formats.append("csv")
    return name, get_row_count(), df.columns, formats
