"""Temporary storage in the cluster's shared checkpoint directory, so results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flyby.sources.files import resolve_hadoop_path

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_CONF_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flyby-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/flyby-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so reusing it does not recompute it."""
    return _write_and_read_back(rows, create_temp_dir(rows.sparkSession, label))


@contextmanager
def temporarily_materialize(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so they do not accumulate in long-running jobs."""
    temp_dir = create_temp_dir(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, temp_dir)
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, temp_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def _write_and_read_back(rows: DataFrame, temp_dir: str) -> DataFrame:
    path = f"{temp_dir}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
