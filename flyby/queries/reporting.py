"""Report measures, chart data and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flyby.plans import anomalies, charts, export, measures, report, risk, star, stats
from flyby.plans.warehouse import FACT, build_marts
from flyby.queries.warehouse import hazard_by_size_band, create_temp_warehouse
from flyby.session import run_concurrently
from flyby.settings import DEFAULTS
from flyby.sources import inputs
from flyby.sources.csv_extract import read_csv, write_csv
from flyby.sources.scratch import materialize, create_temp_dir


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary KPIs: approaches, objects, hazard share, closest miss, high-risk count and anomalies."""
    staged = inputs.staged_approaches(spark, data_dir)
    return report.build_kpi_overview(
        staged, risk.score(staged), anomalies.examine(staged)
    )


def kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every combination of the month, size band and hazard filters."""
    return report.build_kpi_slices(inputs.staged_approaches(spark, data_dir))


def report_measure_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 23 report measures on the warehouse, unfiltered and for each month, hazard class and size band."""
    warehouse = create_temp_warehouse(inputs.staged_approaches(spark, data_dir))
    run_concurrently(
        spark, [partial(risk.publish, warehouse), partial(anomalies.publish, warehouse)]
    )
    return measures.evaluate_measures(warehouse, measures.build_standard_filters())


def moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approach count for each calendar day with its trailing seven-day moving average."""
    return report.compute_moving_average(
        report.count_daily_approaches(inputs.staged_approaches(spark, data_dir))
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approach count for each calendar month with its month-over-month change."""
    return report.compute_month_over_month(
        report.count_daily_approaches(inputs.staged_approaches(spark, data_dir))
    )


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose volume spikes or drops versus the prior two weeks, e.g. after a duplicate or missing load."""
    return report.find_volume_alerts(
        report.count_daily_approaches(inputs.staged_approaches(spark, data_dir))
    )


def hazard_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size band's share of all hazardous approaches, with the per-band and overall hazard rates."""
    return report.compute_hazard_shares(hazard_by_size_band(spark, data_dir))


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for all standard charts from the marts and return the bar and line chart series."""
    warehouse = create_temp_warehouse(inputs.staged_approaches(spark, data_dir))
    run_concurrently(
        spark, [partial(build_marts, warehouse), partial(risk.publish, warehouse)]
    )
    figures_dir = create_temp_dir(spark, "figures")
    charts.write_figures(warehouse, figures_dir)
    return charts.read_figure(spark, figures_dir, charts.SERIES_TABLE)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled point per scored approach for the size vs. distance scatter plot."""
    staged = inputs.staged_approaches(spark, data_dir)
    objects = materialize(
        star.object_dimension(staged).select("neo_id", "name", "approach_count"),
        "names",
    )
    return charts.scatter_points(
        star.with_names(risk.score(staged), objects, row_id=["record_id"])
    )


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approach counts binned on a logarithmic size vs. distance grid."""
    return charts.build_scatter_density(inputs.staged_approaches(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of 2,000 size vs. distance points per hazard class."""
    return charts.build_scatter_sample(inputs.staged_approaches(spark, data_dir))


def export_tables(
    spark: SparkSession, data_dir: str, csv_row_limit: int = DEFAULTS.csv_row_limit
) -> DataFrame:
    """Build the warehouse with its risk and statistics marts, export every table, and return the manifest."""
    warehouse = create_temp_warehouse(inputs.staged_approaches(spark, data_dir))
    jobs = [build_marts, risk.publish, partial(stats.publish, warehouse.read(FACT))]
    run_concurrently(spark, (partial(job, warehouse) for job in jobs))
    export_dir = create_temp_dir(spark, "export")
    export.export_tables(warehouse, export_dir, csv_row_limit)
    return export.read_manifest(spark, export_dir)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged table as a CSV extract and read it back."""
    staged = inputs.staged_approaches(spark, data_dir)
    path = f"{create_temp_dir(spark, 'extract')}/staged_approaches"
    write_csv(staged, path)
    return read_csv(spark, path, staged.schema)
