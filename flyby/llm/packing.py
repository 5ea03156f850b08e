"""Packing of tokenized documents into training sequences with little padding and no unnecessary splits.

The bin-packing plan only needs a histogram of piece lengths, which Spark computes. Pieces are then numbered in length
order, and each row number maps to a slot in the plan. Packing is therefore global rather than per partition.
"""

import codecs
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.llm.batches import CachedWordTokenizer, flatten_bytes, iter_batch_slices
from flyby.llm.columns import restore_columns, stash_columns, utf8_bytes
from flyby.llm.packing_plan import GROUPS, Bins, plan_bins
from flyby.operators.numbering import number_rows

CAPACITY = 1024
WORDS_PER_CALL = 10_000

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"

# Matches words of ASCII letters and UTF-8 encoded letters from U+00C0 to U+01FF.
_LATIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc7][\x80-\xbf])++"
)
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into ``capacity``-token pieces. Only the first may be shorter.

    Returns one row per piece: the document ID, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (checksum of the token IDs as little-endian 32-bit integers) and, if ``with_ids`` is true,
    ``ids``. ``tokenizer_path`` is a local ``tokenizers`` file. Special token strings are encoded as ordinary text.

    A null or empty text produces one piece containing only ``end_id``. Every row is treated as a document, even if its
    ID is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_split_words = _is_plain_byte_level(json.loads(tokenizer_json))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_str(tokenizer_json)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_tokenizer = CachedWordTokenizer(
            partial(
                _encode_words if can_split_words else _encode, broadcast_tokenizer.value
            )
        )
        for batch_slice in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            data, offsets = flatten_bytes(batch_slice["text"])
            token_ids = cached_tokenizer.encode(
                data,
                offsets,
                (
                    _word_starts(data, offsets)
                    if can_split_words
                    else np.zeros(len(data), bool)
                ),
            )
            pieces = _split_into_pieces(batch_slice["id"], token_ids, end_id, capacity)
            yield pieces if with_ids else pieces.drop_columns("ids")

    texts = docs.select(col(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
    schema = f"{texts.select('id').schema.toDDL()}, {_PIECE_SCHEMA}{', ids array<int>' if with_ids else ''}"
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    groups: int = GROUPS,
) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and its ``offset`` within that sequence.

    Sequences have no gaps and at most ``capacity`` tokens. Using more ``groups`` of rounded lengths packs more tightly
    but increases planning time. Pieces of equal length are assigned slots in ID and piece order; duplicate rows get
    separate slots. The input is read several times, so materialize it first. Empty input produces an empty result.
    """
    stashed = stash_columns(
        pieces, length=col("length"), id=col(id_col), piece=col("piece")
    )
    length_counts = dict(stashed.groupBy("length").count().take(capacity + 1))
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_table(plan_bins(length_counts, capacity, groups))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        table = broadcast_slots.value
        row_index = row_numbers.to_numpy() - 1
        length, first_sequence_id, offset, pieces_per_sequence, first_row_index = table[
            table[:, -1].searchsorted(row_index, side="right") - 1
        ].T
        sequence_index, slot_index = np.divmod(
            row_index - first_row_index, pieces_per_sequence
        )
        return pa.StructArray.from_arrays(
            [first_sequence_id + sequence_index, offset + slot_index * length],
            ["sequence_id", "offset"],
        )

    packed = number_rows(stashed, ["length", "id", "piece"], "number").withColumn(
        "slot", assign_slots("number")
    )
    return restore_columns(
        packed, {"sequence_id": col("slot.sequence_id"), "offset": col("slot.offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``offsets`` where attention should reset."""
    parts = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return parts.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_slot_table(plan: list[Bins]) -> np.ndarray:
    """Build a lookup table with one row per run of equal-length pieces in identical bins, sorted by length.

    Columns: piece length, first sequence ID, run offset, pieces per sequence, and the row index of the first piece.
    """
    runs, sequence_id = [], 0
    for bins in plan:
        offset = 0
        for length, run in groupby(bins.lengths):
            pieces_per_sequence = len(list(run))
            runs.append(
                (
                    length,
                    sequence_id,
                    offset,
                    pieces_per_sequence,
                    pieces_per_sequence * bins.copies,
                )
            )
            offset += length * pieces_per_sequence
        sequence_id += bins.copies
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    table[:, -1] = table[:, -1].cumsum() - table[:, -1]
    return table


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy()
    token_ids = np.insert(tokens.values.to_numpy(), offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (piece_counts.cumsum() - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    piece_offsets = np.append(0, length.cumsum())
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids_crc32": [
                zlib.crc32(token_ids[start:stop])
                for start, stop in pairwise(piece_offsets.tolist())
            ],
            "ids": pa.ListArray.from_arrays(piece_offsets, token_ids),
        }
    )


def _encode(tokenizer: Tokenizer, texts: list[bytes]) -> list[list[int]]:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    batches = batched((text.decode(errors="replace") for text in texts), WORDS_PER_CALL)
    return [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[list[int]]:
    """Encode words, skipping pre-tokenization for Latin-letter words because each is already a single pre-token."""
    latin_mask = [bool(_LATIN_WORD_PATTERN.fullmatch(word)) for word in words]
    fallback_ids = iter(
        _encode(
            tokenizer,
            [word for word, is_latin in zip(words, latin_mask) if not is_latin],
        )
    )
    tokenize = tokenizer.model.tokenize
    return [
        (
            [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(word, "strict", _BYTE_SYMBOLS)[0]
                )
            ]
            if is_latin
            else next(fallback_ids)
        )
        for word, is_latin in zip(words, latin_mask)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer uses only standard byte-level pre-tokenization, as :func:`_word_starts` assumes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_standard
        and not config.get("normalizer")
        and all(token["special"] for token in config["added_tokens"])
    )


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    return np.array(
        [any(low <= byte <= high for low, high in ranges) for byte in range(256)]
    )


_SPACE = _byte_class((0x09, 0x0D), (0x20, 0x20))
_ALPHANUMERIC = _byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
_PUNCTUATION = _byte_class((0x21, 0x7E)) & ~_ALPHANUMERIC
# UTF-8 leading bytes that never start a Unicode whitespace character.
_NON_SPACE = _byte_class((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed byte-level pre-token boundaries where each side can be tokenized independently.

    Boundaries fall before the last whitespace character of a run, also after it unless it is a space, and where
    punctuation follows a letter or digit.
    """
    is_interior_non_space = np.append(_NON_SPACE[data], False)
    is_interior_non_space[offsets] = False
    starts = _SPACE[data] & is_interior_non_space[1:]
    starts[1:] |= (
        starts[:-1] & (data[:-1] != ord(" "))
        | _ALPHANUMERIC[data[:-1]] & _PUNCTUATION[data[1:]]
    )
    return starts
