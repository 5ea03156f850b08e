"""Encode text columns to SentencePiece ids with a compiled transducer, and decode ids back to text."""

import re
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.llm.batches import (
    START_MARKER,
    CachedWordTokenizer,
    flatten_bytes,
    iter_batch_slices,
)
from flyby.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from flyby.llm.piece_transducer import Transducer

DECODE_BATCH_ROWS = 1024
# The word cache rehashes its entries on every call, so pass several chunks at a time to amortise the cost.
CHUNKS_PER_CALL = 4

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Column expressions for encoding and decoding with a local SentencePiece model file.

    The model is compiled once and broadcast, so executors do not need the file. All expressions operate row by row,
    so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        limit_arrow_batch_size(spark)
        model = PieceModel.load(model_path)
        broadcast = spark.sparkContext.broadcast
        self._transducer = broadcast(Transducer(model))
        self._character_map = broadcast(model if model.maps_characters else None)
        self._surfaces = broadcast(_PieceDecoder(model))

    def encode(self, text: Column) -> Column:
        """Encode the full text to ids, without control ids. Empty text returns an empty array and null returns null.

        Out-of-vocabulary characters use byte fallback. If the model has no byte pieces, each run of such characters
        becomes a single unknown id.
        """
        transducer = self._transducer
        character_map = self._character_map

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                ids
                for _, ids in _encode_batches(
                    batches, transducer.value, character_map.value
                )
            )

        return encode_pieces(text.cast("binary"))

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of ``ids`` from :meth:`encode` and ``lossless``, true if :meth:`decode` restores the text.

        Unlike chaining the two methods, this uses one Python worker per task and avoids sending the ids back to it.
        """
        transducer = self._transducer
        character_map = self._character_map
        decoder = self._surfaces

        @arrow_udf("ids array<int>, lossless boolean")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, ids in _encode_batches(
                batches, transducer.value, character_map.value
            ):
                is_lossless = pc.equal(
                    decoder.value.decode(ids).cast(texts.type), texts
                )
                yield pa.StructArray.from_arrays(
                    [ids, is_lossless.fill_null(texts.is_null())], ["ids", "lossless"]
                )

        return encode_and_decode(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode ids to text. Return null if the array is null or contains a null or out-of-range id.

        Control ids produce no output, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        decoder = self._surfaces

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), DECODE_BATCH_ROWS):
                    yield decoder.value.decode(batch.slice(start, DECODE_BATCH_ROWS))

        return decode_pieces(ids)


def _encode_batches(
    batches: Iterator[pa.Array],
    transducer: Transducer,
    character_map: PieceModel | None,
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Encode binary texts in chunks, yielding ``(texts, ids)`` pairs."""
    tokenizer = CachedWordTokenizer(
        lambda words: [transducer.encode(word) for word in words]
    )
    map_characters = _build_character_mapper(character_map)
    chunks = (
        batch[row_slice] for batch in batches for row_slice in iter_batch_slices(batch)
    )
    for texts in map(pa.concat_arrays, batched(chunks, CHUNKS_PER_CALL)):
        data, offsets = flatten_bytes(map_characters(texts), START_MARKER)
        ids = tokenizer.encode(data, offsets, transducer.word_starts(data))
        yield texts, _collapse_repeated_unknowns(
            ids, transducer.unknown_id, texts.is_null()
        )


def _build_character_mapper(model: PieceModel | None) -> Callable[[pa.Array], pa.Array]:
    """Build a function that applies the model's character map (e.g. NFKC), leaving user-defined pieces unchanged.

    The model file stores the map as a precompiled transducer for the ``sentencepiece`` library.
    """
    if model is None:
        return lambda texts: texts
    normaliser = sentencepiece.SentencePieceNormalizer(
        model_proto=model.serialized,
        add_dummy_prefix=False,
        escape_whitespaces=False,
        remove_extra_whitespaces=False,
    )
    user_defined_regex = (
        re.compile(pattern.encode())
        if (pattern := model.user_defined_pattern())
        else None
    )

    def normalise_text(text: bytes) -> bytes:
        parts = user_defined_regex.split(text) if user_defined_regex else [text]
        parts[::2] = [part and normaliser.normalize(part) or b"" for part in parts[::2]]
        return b"".join(parts)

    return lambda texts: pa.array(
        [text and normalise_text(text) for text in texts.to_pylist()], pa.binary()
    )


def _collapse_repeated_unknowns(
    id_lists: pa.ListArray, unknown_id: int, is_null: pa.Array
) -> pa.ListArray:
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    unknown_indices = np.flatnonzero(ids == unknown_id)
    repeats = np.setdiff1d(unknown_indices[1:][np.diff(unknown_indices) == 1], offsets)
    return pa.ListArray.from_arrays(
        offsets - repeats.searchsorted(offsets), np.delete(ids, repeats), mask=is_null
    )


class _PieceDecoder:
    """Decodes piece ids with an id-to-bytes lookup table, the inverse of the lexicon."""

    def __init__(self, model: PieceModel):
        decoders_by_kind = {
            **dict.fromkeys(
                (NORMAL, USER_DEFINED),
                lambda text: text.replace(SPACE_SYMBOL, " ").encode(),
            ),
            BYTE: lambda text: bytes([int(text[1:-1], 16)]),
            UNKNOWN: lambda _: model.unknown_surface.encode(),
            CONTROL: lambda _: b"",
        }
        self._bytes = pa.array(
            [decoders_by_kind[piece.kind](piece.text) for piece in model.pieces],
            pa.binary(),
        )
        self._sizes = pc.binary_length(self._bytes).to_pylist()
        self._squeezes = model.squeezes_spaces
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        vocab = model.ids_of(NORMAL, USER_DEFINED)
        self._word_starts = {
            piece_id
            for text, piece_id in vocab.items()
            if strip_prefix and text[0] == SPACE_SYMBOL
        }

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        piece_bytes = self._bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._bytes)))
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=id_lists.is_null()), b""
        )
        texts = [
            (
                None
                if data is None
                else _decode_utf8(data[self._added_spaces(ids[start:end]) :])
            )
            for data, start, end in zip(joined.to_pylist(), offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the normaliser's leading spaces: its dummy prefix, plus standalone spaces if it collapses them."""
        num_spaces = 0
        for piece_id in ids:
            starts_word = piece_id in self._word_starts
            num_spaces += starts_word
            if self._sizes[piece_id] > (starts_word and self._squeezes):
                break
        return num_spaces


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
