"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

MAX_CONCURRENT_JOBS = 8

# Performance tuning only; these settings never affect results.
TUNING_CONF = {
    # Keep hash aggregation for years of daily sketches instead of falling back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A full run compiles several hundred distinct stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Payloads compress well and are slow to parse, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "128k",
    # Tables are partitioned by day, and listing one partition is too cheap to justify a separate task.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Opening a file per daily partition is slow regardless of row count, so avoid coalescing small writes into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Recording the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flyby").config(
        map={**TUNING_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone a session's config with ``conf`` overrides. Temp views and later config changes are isolated."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **(conf or {}),
    }.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Submit independent Spark jobs concurrently to make use of idle executors.

    Returns results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
