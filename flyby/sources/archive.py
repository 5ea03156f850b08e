"""Raw archives: directories of JSON files, each containing one array of feed payloads."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from flyby.functions.arrow import (
    build_string_array,
    limit_arrow_batch_size,
    iter_utf8_views,
)
from flyby.operators.frames import create_local_table
from flyby.sources.payloads import FEED_SCHEMA, STRICT_JSON_OPTIONS

_ROW_BITS = 33


def write_archive(responses: DataFrame, path: str) -> None:
    """Write the ``payload`` column, which must contain JSON objects, to a new archive.

    Each Arrow batch is written as one file, which avoids a shuffle. The batch size limit (2 MB plus one payload, unless
    the session overrides it) bounds both task memory and file size, which matters because readers must parse whole files.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_as_json_array, batches)

    limit_arrow_batch_size(responses.sparkSession)
    responses.select("payload").mapInArrow(to_json_arrays, "value string").write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def _as_json_array(batch: pa.RecordBatch) -> pa.RecordBatch:
    buffer = bytearray(b"[")
    for index, payload in enumerate(iter_utf8_views(batch["payload"])):
        buffer += b",\n" if index else b"\n"
        buffer += payload
    buffer += b"\n]"
    return pa.record_batch({"value": build_string_array(buffer, [0, len(buffer)])})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived payload, parsed into the ``feed`` column. A corrupt file fails the job."""
    # Without an explicit encoding, Spark re-reads the file for every unquoted number that it parses as a string.
    reader = spark.read.schema(FEED_SCHEMA).options(
        **STRICT_JSON_OPTIONS, multiLine=True, encoding="UTF-8", mode="FAILFAST"
    )
    return reader.json(path).select(struct("*").alias("feed"))


def read_archived_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as staging input, with ``response_id`` increasing by file name, then by position in the file."""
    feeds = read_archive(spark, path)
    file_lookup = create_local_table(
        spark, enumerate(sorted(feeds.inputFiles())), "file_no bigint, file string"
    )
    # Each file is read in order by a single task, and the lower bits of this ID are the row index within that task.
    row_in_task = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    indexed_feeds = feeds.withColumns(
        {"file": input_file_name(), "row_in_task": row_in_task}
    ).join(file_lookup, "file")
    return indexed_feeds.select(
        (shiftleft("file_no", _ROW_BITS) + col("row_in_task")).alias("response_id"),
        "feed",
    )
