import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, to_timestamp

from flyby.llm import queries, warc, warc_format
from flyby.operators.frames import create_local_table
from tests.compare import assert_same_rows, read_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append((page_id, len(payload), digest, *type_and_reference, None))
    return records


def make_warc_record(block: bytes, **headers: object) -> bytes:
    """Build a WARC record without using the library under test."""
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    header = f"WARC/1.0\r\n{header_lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_warc_segments(
    origin_id: str, blocks: list[bytes], total_length: int
) -> list[bytes]:
    segments = [
        make_warc_record(
            blocks[0], Type="response", Record_ID=origin_id, Segment_Number=1
        )
    ]
    for number, block in enumerate(blocks[1:], start=2):
        length_header = (
            {"Segment_Total_Length": total_length} if number == len(blocks) else {}
        )
        id_headers = {
            "Record_ID": f"{origin_id}-{number}",
            "Segment_Origin_ID": origin_id,
        }
        segments.append(
            make_warc_record(
                block,
                Type="continuation",
                **id_headers,
                Segment_Number=number,
                **length_header,
            )
        )
    return segments


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [(row["page_id"], row["html"]) for row in read_rows(sample_dir, "pages")]
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir), expected_records(pages)
    )


def test_revisit_records_refer_to_min_page_id_with_edge_case_and_duplicate_rows(
    spark, large_plan, tmp_path
):
    long_text = generate_random_text(random.Random(1), 300_000)
    pages = list(
        enumerate([*EDGE_CASE_TEXTS, long_text, *["<p>common</p>"] * 40, long_text])
    )
    pages += [(13, "<p>common</p>"), (None, "x"), (None, "y")]
    rows = [
        (page_id, None if html == "x" else "http://example.org/\r\nWARC-Type: x", html)
        for page_id, html in pages
    ]
    with_conflicting_columns(create_local_table(spark, rows, SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same_rows(
        queries.warc_round_trip(spark, str(tmp_path)), expected_records(pages)
    )


def test_archives_are_valid_gzip_and_preserve_payloads(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"]
    pages_df = create_local_table(
        spark,
        [(i, f"http://example.org/{i}", text) for i, text in enumerate(texts)],
        SCHEMA,
    )
    capture_time = to_timestamp(lit("2024-05-06T07:08:09+02:00"))
    warc.write_archives(
        pages_df.coalesce(1),
        f"{tmp_path}/out",
        capture_time,
        segment_bytes=11,
        chunk_bytes=3,
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    decompressed = gzip.decompress(file.read_bytes())
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2024-05-06T05:08:09Z" in decompressed
    )
    assert decompressed.count(b"WARC-Segment-Total-Length") == len(texts)
    result_df = warc.read_archives(spark, f"{tmp_path}/out").select(
        "url", "payload", "fault"
    )
    assert_same_rows(
        result_df,
        [
            (f"http://example.org/{i}", text.encode(), None)
            for i, text in enumerate(texts)
        ],
    )


def test_large_partition_is_split_into_size_limited_files(spark, tmp_path):
    texts = [random.Random(seed).randbytes(50_000).hex() for seed in range(70)]
    pages_df = create_local_table(
        spark, [(i, None, text) for i, text in enumerate(texts)], SCHEMA
    )
    warc.write_archives(pages_df.coalesce(1), f"{tmp_path}/out", file_bytes=2 * 2**20)
    sizes = [
        len(gzip.decompress(file.read_bytes()))
        for file in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert len(sizes) >= 3 and max(sizes) < 2.5 * 2**20
    assert_same_rows(
        warc.read_archives(spark, f"{tmp_path}/out").select("payload"),
        [(t.encode(),) for t in texts],
    )


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    message = (
        CHUNKED_HTTP_HEADERS
        + b"4;name=value\r\n\x00\xff\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    )
    blocks = [message[offset : offset + 8] for offset in range(0, len(message), 8)]
    total_length = len(message)
    # All but the first two records are intentionally corrupted.
    segments = [
        *make_warc_segments("sound", blocks, total_length),
        *make_warc_segments("resent", blocks, total_length),
        make_warc_segments("resent", blocks, total_length)[3],
        *(
            segment
            for i, segment in enumerate(make_warc_segments("gap", blocks, total_length))
            if i != 2
        ),
        *make_warc_segments("headless", blocks, total_length)[1:],
        *make_warc_segments("endless", blocks, total_length)[:-1],
        *make_warc_segments("short", blocks, total_length + 1),
        *make_warc_segments("forked", blocks, total_length),
        make_warc_segments("forked", blocks[::-1], total_length)[3],
        *make_warc_segments(
            "unframed",
            [CHUNKED_HTTP_HEADERS, b"9\r\nab"],
            len(CHUNKED_HTTP_HEADERS) + 5,
        ),
        *make_warc_segments("huge", [message, bytes(1000)], total_length + 1000),
    ]
    random.Random(2).shuffle(segments)
    (tmp_path / "a.warc").write_bytes(b"".join(segments[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(segments[1::2])))
    result_df = warc.read_archives(spark, str(tmp_path), max_record_bytes=1000)
    assert collect_sorted_rows(result_df, "record_id", "payload", "fault") == [
        ("endless", None, "missing_segment"),
        ("forked", None, "conflicting_segments"),
        ("gap", None, "missing_segment"),
        ("headless-2", None, "missing_segment"),
        ("huge", None, "oversized"),
        ("resent", b"\x00\xff\r\n0123456789", None),
        ("short", None, "wrong_length"),
        ("sound", b"\x00\xff\r\n0123456789", None),
        ("unframed", None, "bad_framing"),
    ]


VALID_RECORD = make_warc_record(b"block", Record_ID="good")


# Intentionally corrupted files.
@pytest.mark.parametrize(
    ("content", "faults"),
    [
        (b"", []),
        (b"junk" + VALID_RECORD + b"junk", ["unreadable", None, "unreadable"]),
        (
            VALID_RECORD.replace(b"Length: 5", b"Length: x") + VALID_RECORD,
            ["unreadable", None],
        ),
        (VALID_RECORD + VALID_RECORD[:-6], [None, "unreadable"]),
        (VALID_RECORD + VALID_RECORD[:20], [None, "unreadable"]),
        (
            make_warc_record(
                b"changed", Block_Digest=warc_format.sha1_label(b"written")
            )
            + VALID_RECORD,
            ["bad_digest", None],
        ),
        (
            warc_format.gzip_compress(VALID_RECORD)
            + warc_format.gzip_compress(VALID_RECORD)[:30],
            [None, "unreadable"],
        ),
        (warc_format.gzip_compress(VALID_RECORD) + b"not gzip", [None, "unreadable"]),
    ],
    ids=[
        "empty",
        "junk",
        "length",
        "cut block",
        "cut head",
        "digest",
        "cut member",
        "broken member",
    ],
)
def test_file_corruption_is_reported(content, faults):
    assert [
        record.fault for record in warc_format.read_records(memoryview(content))
    ] == faults


@pytest.mark.parametrize("pack", [bytes, warc_format.gzip_compress])
@pytest.mark.parametrize("stated", [2, 30, len(VALID_RECORD) + 20, 10**12])
def test_incorrect_content_length_is_reported_without_losing_later_records(
    pack, stated
):
    # The Content-Length header is intentionally incorrect.
    corrupt_record = make_warc_record(b"block", Record_ID="wrong").replace(
        b"Length: 5", b"Length: %d" % stated
    )
    records = warc_format.read_records(
        memoryview(b"".join(map(pack, [corrupt_record, VALID_RECORD, VALID_RECORD])))
    )
    expected = [("wrong", None, "unreadable"), *[("good", b"block", None)] * 2]
    assert [
        (record.headers.get("warc-record-id"), record.block, record.fault)
        for record in records
    ] == expected


@pytest.mark.parametrize("ending", [b"", b"\n\n", b"\r\n", b"\r\n" * 3])
def test_accepts_nonstandard_record_terminators(ending):
    records = warc_format.read_records(memoryview((VALID_RECORD[:-4] + ending) * 2))
    assert [(record.block, record.fault) for record in records] == [
        (b"block", None)
    ] * 2


@pytest.mark.parametrize("size", [50, 40_000])
@pytest.mark.parametrize("spoilt", [0, 2, 4])
@pytest.mark.parametrize("cut", [False, True])
def test_corrupt_gzip_member_does_not_affect_other_records(size, spoilt, cut):
    blocks = [
        random.Random(seed).randbytes(size) + b"\x1f\x8b\x08" for seed in range(5)
    ]
    members = [
        warc_format.build_gzip_record({"WARC-Type": "resource"}, block)
        for block in blocks
    ]
    # Intentionally truncate or partially overwrite one member.
    midpoint = len(members[spoilt]) // 2
    members[spoilt] = members[spoilt][:midpoint] + (
        b"" if cut else bytes(9) + members[spoilt][midpoint + 9 :]
    )
    records = list(
        warc_format.read_records(memoryview(pa.py_buffer(b"".join(members))))
    )
    assert [record.block for record in records if not record.fault] == blocks[
        :spoilt
    ] + blocks[spoilt + 1 :]
    assert records[spoilt].fault


@given(st.binary(max_size=200), st.integers(1, 40), st.data())
def test_chunked_encoding_round_trips_and_truncation_is_detected(
    payload, chunk_bytes, data
):
    message = warc_format.build_chunked_response(payload, chunk_bytes)
    assert warc_format.extract_http_payload(message) == payload
    assert (
        warc_format.extract_http_payload(
            message[: data.draw(st.integers(0, len(message) - 3))]
        )
        is None
    )
    assert (
        warc_format.extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + payload)
        == payload
    )


def test_handles_empty_input(spark, tmp_path):
    create_local_table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []
