"""Arrow helpers for passing large strings to and from Python workers without redundant copies."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 2 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default batch is about 30 times larger and is copied several times off-heap. The limit does not affect
    results. It must remain set because plans only read it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_utf8_views(texts: pa.Array) -> Iterator[memoryview]:
    """Yield a zero-copy view of each string's UTF-8 bytes. Nulls are treated as empty."""
    return (memoryview(text.as_buffer() if text.is_valid else b"") for text in texts)


def build_string_array(
    data: bytearray, offsets: Sequence[int], validity: pa.BooleanArray | None = None
) -> pa.Array:
    """Build a string array from UTF-8 ``data`` and offsets without copying the data. ``validity`` masks nulls."""
    buffers = [
        None if validity is None else validity.buffers()[1],
        pa.array(offsets, pa.int32()).buffers()[1],
    ]
    return pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [*buffers, pa.py_buffer(data)]
    )
