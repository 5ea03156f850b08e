"""Write web pages to WARC archives, and read archives back with segmented records reassembled.

A large record may be split into segments located anywhere in any file. Only segments are shuffled: they are grouped by
origin record, ordered by segment number, and validated against the total length declared in the last segment.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    count_if,
    current_timestamp,
    current_timezone,
    date_format,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    lpad,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    to_utc_timestamp,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.llm import warc_format
from flyby.llm.batches import PORTION_BYTES, iter_batch_slices
from flyby.llm.columns import utf8_bytes
from flyby.llm.groups import lookup_join
from flyby.sources.files import list_names, move
from flyby.sources.scratch import materialize, temporarily_materialize

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
FILE_BYTES = 128 * 2**20
MAX_RECORD_BYTES = 2**30

PAGE_ID_HEADER = "Page-ID"
MISSING_SEGMENT = "missing_segment"
CONFLICTING_SEGMENTS = "conflicting_segments"
WRONG_LENGTH = "wrong_length"
OVERSIZED = "oversized"

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the encoding used in WARC headers."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def get_header(name: str) -> Column:
    """Return the value of a record header, or null if it is missing."""
    return try_element_at("headers", lit(name.lower()))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per page to ``.warc.gz`` files in a new folder. The ``Page-ID`` header holds the page's id.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records. Responses use chunked transfer encoding and are segmented if they exceed
    ``segment_bytes``. ``captured_at`` is each page's timestamp and defaults to the current time. Tasks roll over to a
    new file after at most about ``file_bytes`` of payload, so that each file fits in a reader's memory regardless of
    the partition sizes of ``pages``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank`` and null ids sort last. Duplicate rows are
    all written. Other columns are ignored. Empty input produces an empty archive.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("segment_bytes and chunk_bytes must be positive")
    limit_arrow_batch_size(pages.sparkSession)
    capture_time = coalesce(lit(captured_at).cast("timestamp"), current_timestamp())
    captures = pages.select(
        col(id_col).alias("id"),
        regexp_replace(
            coalesce(url_col, lit("about:blank")), r"[\x00-\x20]", "%20"
        ).alias("url"),
        date_format(
            to_utc_timestamp(capture_time, current_timezone()),
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
        ).alias("date"),
        utf8_bytes(html_col).alias("payload"),
    ).withColumn("digest", payload_digest("payload"))
    digest_groups = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["payload"]):
                records = (
                    _serialize_page_records(page, segment_bytes, chunk_bytes)
                    for page in batch[row_slice].to_pylist()
                )
                line = _strip_trailing_zero_byte(b"".join(chain.from_iterable(records)))
                yield pa.record_batch({"value": pa.array([line], pa.binary())})

    with temporarily_materialize(
        digest_groups.where(col("copies") > 1).drop("copies"), "payloads"
    ) as duplicates:
        is_revisit = isnotnull("first_id") & ~col("id").eqNullSafe(col("first_id"))
        with_record_ids = lookup_join(
            captures, duplicates, ["digest"], "id"
        ).withColumns(
            {
                "record_id": _record_id(folder, "id"),
                "refers_to": when(is_revisit, _record_id(folder, "first_id")),
            }
        )
        lines = with_record_ids.mapInArrow(serialize_pages, "value binary").select(
            col("value").cast("string")
        )
        writer = lines.write.option(
            "maxRecordsPerFile", max(file_bytes // PORTION_BYTES, 1)
        )
        writer.text(folder, compression="none", lineSep="\0")
    _rename_to_warc_gz(pages.sparkSession, folder)


def _record_id(folder: str, id_col: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response and task retries write identical records."""
    hex_digest = md5(concat_ws(" ", lit(folder), "digest", col(id_col).cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _serialize_page_records(
    page: dict[str, Any], segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    origin_id = page["record_id"]
    common_headers = {"WARC-Date": page["date"], "WARC-Target-URI": page["url"]}
    origin_headers = {
        "WARC-Record-ID": f"<{origin_id}>",
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
    }
    if page["id"] is not None:
        origin_headers[PAGE_ID_HEADER] = page["id"]
    if page["refers_to"]:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{page['refers_to']}>",
        }
        yield warc_format.build_gzip_record(
            {"WARC-Type": "revisit", **origin_headers, **revisit_headers}, b""
        )
        return

    block = warc_format.build_chunked_response(page["payload"], chunk_bytes)
    offsets = range(0, len(block), segment_bytes)
    for number, offset in enumerate(offsets, start=1):
        if number == 1:
            headers = {
                "WARC-Type": "response",
                **origin_headers,
                "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
            }
        else:
            id_headers = {
                "WARC-Record-ID": f"<{origin_id}#{number}>",
                "WARC-Segment-Origin-ID": f"<{origin_id}>",
            }
            headers = {"WARC-Type": "continuation", **id_headers, **common_headers}
        if len(offsets) > 1:
            headers["WARC-Segment-Number"] = number
        if 1 < number == len(offsets):
            headers["WARC-Segment-Total-Length"] = len(block)
        yield warc_format.build_gzip_record(
            headers, block[offset : offset + segment_bytes]
        )


def _strip_trailing_zero_byte(members: bytes) -> bytes:
    """Strip the final zero byte from gzip members; Spark's text writer adds it back as the line separator.

    The text writer is used because it supports every file system and commits a task's file atomically. Only members
    of 16 MB or more end in a nonzero byte, in which case an empty member is appended first.
    """
    return (members + warc_format.gzip_compress(b"") if members[-1] else members)[:-1]


def _rename_to_warc_gz(spark: SparkSession, folder: str) -> None:
    for name in list_names(spark, folder):
        if name.endswith(".txt"):
            move(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read logical records from the plain or gzipped WARC files under ``path``. Each file must fit in task memory.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``url``, ``headers`` (keyed by lowercase name), ``payload``
    and ``fault``. The payload is the dechunked body for an HTTP message, null for a revisit, and the raw block for any
    other record. Duplicate records are preserved.

    Corrupt data never fails the job or drops a record; the payload is null and ``fault`` is ``unreadable``,
    ``bad_digest``, ``missing_segment``, ``conflicting_segments``, ``wrong_length`` or ``bad_framing``. Records whose
    segments total more than ``max_record_bytes`` cannot fit in one row and are flagged ``oversized``; use
    :func:`read_segments` to get their bytes.
    """
    segments = materialize(read_segments(spark, path), "segments")
    records = _scan(spark, path, segmented=False).unionByName(
        reassemble_segments(segments, max_record_bytes)
    )

    @arrow_udf("binary")
    def extract_payloads(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), http_flags.to_pylist(), strict=True)
        payloads = [
            warc_format.extract_http_payload(block) if is_http else block
            for block, is_http in pairs
        ]
        return pa.array(payloads, pa.binary())

    has_payload = isnotnull("block") & ~get_header("WARC-Type").eqNullSafe("revisit")
    is_http = has_payload & lower(get_header("Content-Type")).startswith(
        "application/http"
    )
    payload = extract_payloads(when(has_payload, col("block")), is_http)
    return records.withColumns({"payload": payload, "due": has_payload}).select(
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Target-URI").alias("url"),
        "headers",
        "payload",
        coalesce(
            "fault", when(col("due") & isnull("payload"), warc_format.BAD_FRAMING)
        ).alias("fault"),
    )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read all segments with their ``origin`` record id, segment ``number`` and declared ``total`` length, if any."""
    return _scan(spark, path, segmented=True).withColumns(
        {
            "origin": coalesce(
                get_header("WARC-Segment-Origin-ID"), get_header("WARC-Record-ID")
            ),
            "number": get_header("WARC-Segment-Number").try_cast("bigint"),
            "total": get_header("WARC-Segment-Total-Length").try_cast("bigint"),
            "bytes": length("block"),
            "checksum": xxhash64("block"),
        }
    )


def reassemble_segments(
    segments: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Reassemble materialized segments into records with ``headers``, the complete ``block`` and ``fault``.

    Records are validated from segment metadata alone, so bytes are aggregated only for valid records of bounded size.
    """
    unique_segments = segments.groupBy("origin", "number").agg(
        *(F.max(name).alias(name) for name in ("bytes", "total", "fault")),
        (F.min("checksum") != F.max("checksum")).alias("conflict"),
    )
    is_contiguous = (
        (F.min("number") == 1)
        & (F.max("number") == count("*"))
        & (count("number") == count("*"))
    )
    declared_length = max_by("total", "number")
    actual_length = F.sum("bytes")
    fault = (
        when(F.max("conflict"), CONFLICTING_SEGMENTS)
        .when(~is_contiguous | declared_length.isNull(), MISSING_SEGMENT)
        .when(actual_length != declared_length, WRONG_LENGTH)
        .when(actual_length > max_record_bytes, OVERSIZED)
    )
    faults = (
        unique_segments.groupBy("origin")
        .agg(coalesce(F.max("fault"), fault).alias("fault"))
        .dropna(subset="fault")
    )
    validated = lookup_join(
        segments.drop("fault"), materialize(faults, "faults"), ["origin"], "number"
    )

    # Array elements can only be concatenated as strings. The casts do not alter the bytes.
    segment = struct("number", col("block").cast("string").alias("bytes"))
    sorted_segments = sort_array(collect_set(when(isnull("fault"), segment)))
    records = validated.groupBy("origin", "fault").agg(
        min_by("headers", "number").alias("headers"),
        concat_ws("", sorted_segments["bytes"]).cast("binary").alias("block"),
        greatest(count_if(col("number") == 1), lit(1)).cast("int").alias("copies"),
    )
    block = when(isnull("fault"), col("block")).alias("block")
    return records.select(
        "headers", block, explode(array_repeat("fault", "copies")).alias("fault")
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct to materialized records, with the given columns of the record each revisit refers to.

    The struct is null for non-revisit records and for revisits whose original is not in ``records``.
    """
    referenced_ids = (
        records.where(col("record_type") == "revisit")
        .select(col("refers_to").alias("record_id"))
        .distinct()
    )
    originals = (
        records.where(isnull("fault"))
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(first(struct(*columns)).alias("original"))
        .withColumn("record_type", lit("revisit"))
    )
    materialized = materialize(originals, "originals")
    return lookup_join(
        records.drop("original"),
        materialized,
        ["refers_to", "record_type"],
        "record_id",
    )


def _scan(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Read either segments or unsegmented records. Decompressing files twice is cheaper than materializing them."""

    def to_record_batch(records: list[warc_format.Record]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in warc_format.read_records(memoryview(content.as_buffer())):
                if ("warc-segment-number" in record.headers) == segmented:
                    buffer.append(record)
                    buffered_bytes += len(record.block or b"") + 1024
                if buffered_bytes >= PORTION_BYTES:
                    yield to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    limit_arrow_batch_size(spark)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("content").mapInArrow(
        parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )
