"""Remove ``links`` fields and redact API keys in payloads with any schema.

JSON is edited as text rather than parsed and re-serialized, which preserves all other keys, their order and number
formatting. A Python UDF is required because no built-in expression can traverse arbitrarily nested values.

A single payload can reach 100 MB, so the UDF operates on UTF-8 bytes, discards parsed objects during validation and
writes directly to the output buffer returned to Spark.
"""

import json
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from flyby.functions.arrow import build_string_array, iter_utf8_views

# The JSON key to remove and the URL parameter to redact.
LINKS_KEY = "links"
API_KEY_PATTERN = re.compile(r'api_key=[^&"\s]+')
REDACTED = "api_key=REDACTED"

# Skips strings that cannot need scrubbing and captures the next candidate, plus its colon if it is an object key.
_NEXT_CANDIDATE_PATTERN = re.compile(
    rf'(?:[^"]++|"(?!{LINKS_KEY}")[^"\\=]*+")*+("(?:[^"\\]++|\\.)*+")(\s*+:\s*+)?'
)
_COMMA_PATTERN = re.compile(r"\s*,")
# A bytes pattern only recognises ASCII whitespace, so a match may extend past the API key.
_API_KEY_BYTES_PATTERN = re.compile(API_KEY_PATTERN.pattern.encode())


class ScrubResult(NamedTuple):
    is_json: bool
    clean_payload: str | None
    links_removed: int
    keys_redacted: int


_SCRUB_RESULT_TYPE = pa.struct(
    zip(ScrubResult._fields, (pa.bool_(), pa.string(), pa.int64(), pa.int64()))
)


def scrub(payload: Column) -> Column:
    """Scrub each payload and return a struct column with the fields of :class:`ScrubResult`.

    Each task holds one batch and its result in memory; :func:`~flyby.functions.arrow.limit_arrow_batch_size` keeps
    both small.
    """

    @arrow_udf(from_arrow_type(_SCRUB_RESULT_TYPE))
    def scrub_payloads(payloads: pa.Array) -> pa.Array:
        return scrub_batch(payloads)

    return scrub_payloads(payload)


def scrub_text(text: str | None) -> ScrubResult:
    """Scrub one payload: as JSON if it is well-formed, otherwise as plain text."""
    return ScrubResult(**scrub_batch(pa.array([text], pa.string()))[0].as_py())


def scrub_batch(payloads: pa.Array) -> pa.StructArray:
    """Scrub a batch of payloads and return a struct array with the fields of :class:`ScrubResult`."""
    # Numbers stay as strings, and int() rejects NaN and Infinity, which Python accepts but are not valid JSON.
    # The object hook replaces each parsed object with a bool to save memory.
    decoder = json.JSONDecoder(
        parse_float=str, parse_int=str, parse_constant=int, object_hook=bool
    )
    output = bytearray()
    offsets = [0]
    is_json = []
    link_counts = []
    key_counts = []
    for data in iter_utf8_views(payloads):
        for column, value in zip(
            (is_json, link_counts, key_counts),
            _scrub_into(output, data, decoder),
            strict=True,
        ):
            column.append(value)
        offsets.append(len(output))
    texts = build_string_array(output, offsets, payloads.is_valid())
    columns = [
        pa.array(is_json, pa.bool_()),
        texts,
        pa.array(link_counts, pa.int64()),
        pa.array(key_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ScrubResult._fields)


def _scrub_into(
    output: bytearray, data: memoryview, decoder: json.JSONDecoder
) -> tuple[bool, int, int]:
    """Append the scrubbed payload to ``output`` and return ``(is_json, links_removed, keys_redacted)``."""
    # Decode one character per byte: JSON syntax is ASCII, and with UTF-8 a single wide character would increase the
    # storage width of the entire string.
    text = str(data, "latin-1")
    try:
        decoder.decode(text)
    except (ValueError, RecursionError):
        return False, 0, _scrub_plain(output, data)
    return True, *_scrub_json(output, data, text, decoder)


def _scrub_plain(output: bytearray, data: memoryview) -> int:
    position = keys_redacted = 0
    for match in _API_KEY_BYTES_PATTERN.finditer(data):
        redacted, num_matches = API_KEY_PATTERN.subn(REDACTED, match[0].decode())
        output += data[position : match.start()]
        output += redacted.encode()
        position = match.end()
        keys_redacted = keys_redacted + num_matches
    output += data[position:]
    return keys_redacted


def _scrub_json(
    output: bytearray, data: memoryview, text: str, decoder: json.JSONDecoder
) -> tuple[int, int]:
    copy_start = position = links_removed = keys_redacted = 0
    while match := _NEXT_CANDIDATE_PATTERN.match(text, position):
        (start, end), is_key, position = match.span(1), bool(match[2]), match.end()
        content = decoder.raw_decode(str(data[start:end], "utf-8"))[0]
        if is_key and content == LINKS_KEY:
            links_removed += 1
            position = decoder.raw_decode(text, position)[1]
            output += data[copy_start:start]
            while output[-1:].isspace():
                output.pop()
            # Also remove the member's trailing comma, or the preceding comma if it is the last member.
            if comma := _COMMA_PATTERN.match(text, position):
                position = comma.end()
            elif output.endswith(b","):
                output.pop()
            copy_start = position
        elif not is_key:
            redacted, num_matches = API_KEY_PATTERN.subn(REDACTED, content)
            if num_matches:
                output += data[copy_start:start]
                output += json.dumps(redacted).encode()
                copy_start = end
                keys_redacted = keys_redacted + num_matches
    output += data[copy_start:]
    return links_removed, keys_redacted
