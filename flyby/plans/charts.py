"""Build the datasets for the standard charts. Rendering is left to a plotting or reporting tool."""

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log10, when

from flyby.operators.frames import explode_records, union_all
from flyby.operators.sampling import stratified_sample
from flyby.plans import marts, risk, star
from flyby.plans.warehouse import (
    MART_DAILY,
    MART_RANKING,
    MART_RISK,
    MART_SIZE_BANDS,
    MART_SIZE_BINS,
    Warehouse,
)
from flyby.schemas import HAZARD, MISS_KM, SIZE, SPEED
from flyby.session import run_concurrently
from flyby.sources.editions import overwrite_on_success
from flyby.sources.parquet import write_parquet

log = logging.getLogger(__name__)

# Chart name -> (source mart, x-axis column, {series name: y-axis column}).
CHARTS = {
    "size_distribution": (
        MART_SIZE_BINS,
        "size_bin_m",
        {"all": "approaches", "hazardous": "hazardous_count"},
    ),
    "hazard_by_size": (
        MART_SIZE_BANDS,
        "size_band",
        {"hazardous_share_pct": "hazardous_share_pct"},
    ),
    "daily_approaches": (
        MART_DAILY,
        "date",
        {"approaches": "approaches", "hazardous": "hazardous_count"},
    ),
}

# Legend labels for the scatter plot.
HAZARDOUS_LABEL = "Potentially hazardous"
SAFE_LABEL = "Not hazardous"

SERIES_TABLE = "chart_series"
CELLS_PER_DECADE = 10
POINTS_PER_CLASS = 2_000


def build_chart_series(warehouse: Warehouse) -> DataFrame:
    """Return the bar and line chart data in long format, with columns ``chart``, ``series``, ``x`` and ``y``."""
    return union_all(
        warehouse.read(mart).select(
            lit(chart).alias("chart"),
            explode_records(
                {
                    "series": lit(name),
                    "x": col(x_col).cast("string"),
                    "y": col(y_col).cast("double"),
                }
                for name, y_col in series.items()
            ),
        )
        for chart, (mart, x_col, series) in CHARTS.items()
    )


def scatter_points(named_scores: DataFrame) -> DataFrame:
    """Return one point per scored approach for the size vs. distance scatter plot."""
    label = (
        when(col(HAZARD), HAZARDOUS_LABEL).otherwise(SAFE_LABEL).alias("hazard_label")
    )
    return named_scores.select(
        "record_id", "name", SIZE, MISS_KM, SPEED, "risk_score", label
    )


def _filter_plottable(approaches: DataFrame) -> DataFrame:
    """Return approaches of known objects with a positive size and distance, as log-scale axes require."""
    return star.filter_known_objects(approaches).filter(
        (col(SIZE) > 0) & (col(MISS_KM) > 0)
    )


def build_scatter_density(
    approaches: DataFrame, cells_per_decade: int = CELLS_PER_DECADE
) -> DataFrame:
    """Bin the scatter plot into counts on a log-scale grid, for datasets with too many points to render."""
    cells = {
        name: floor(log10(measure) * cells_per_decade).cast("int")
        for name, measure in (("size_cell", SIZE), ("distance_cell", MISS_KM))
    }
    return (
        _filter_plottable(approaches)
        .filter(greatest(SIZE, MISS_KM) < float("inf"))
        .withColumns(cells)
        .groupBy(*cells)
        .agg(*marts.approach_counts(), F.max(SPEED).alias("max_velocity_kmh"))
    )


def build_scatter_sample(
    approaches: DataFrame, points_per_class: int = POINTS_PER_CLASS, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample balanced by hazard class, weighted so that totals can still be estimated."""
    points = _filter_plottable(approaches).select("record_id", HAZARD, SIZE, MISS_KM)
    return stratified_sample(points, HAZARD, points_per_class, ["record_id"], seed)


def write_figures(warehouse: Warehouse, folder: str) -> dict[str, Any]:
    """Overwrite ``folder`` with one Parquet table per chart dataset, built from the aggregate and risk marts."""
    leaderboard = risk.rank_top_n(
        warehouse.table(MART_RANKING).read(), risk.LEADERBOARD_LENGTH, ["approach_id"]
    )
    figures = {
        SERIES_TABLE: build_chart_series(warehouse),
        "scatter_points": scatter_points(warehouse.table(MART_RISK).read()),
        "risk_leaderboard": leaderboard.select(*risk.LEADERBOARD_COLUMNS),
    }
    with overwrite_on_success(warehouse.spark, folder) as path:
        write_tasks = (
            partial(write_parquet, df, f"{path}/{name}") for name, df in figures.items()
        )
        run_concurrently(warehouse.spark, write_tasks)
    log.info("wrote the figures' data to %s", folder)
    return {"figures": list(figures), "path": folder}


def read_figure(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")
