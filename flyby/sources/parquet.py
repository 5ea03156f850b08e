"""Parquet writer for persistent tables and published outputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CODEC = "zstd"
CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


def write_parquet(rows: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write a new directory with the session's codec if set, else zstd, which compresses better than Spark's default."""
    codec = rows.sparkSession.conf.get(CODEC_CONF_KEY, None) or CODEC
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
