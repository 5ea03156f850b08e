"""Text processing in Python workers: Arrow batches as flat byte buffers, chunked to bound memory usage."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 2 * 2**20
MEMO_BYTES = 8 * 2**20

# This byte never occurs in valid UTF-8, so it can mark the start of a text.
START_MARKER = b"\xff"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WHITESPACE_PATTERN = re.compile(rb"\s")


def flatten_bytes(
    texts: pa.Array, prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each preceded by ``prefix``, and return the bytes and offsets. Nulls are treated as empty."""
    prefixed = pc.binary_join_element_wise(
        prefix, texts.cast(pa.binary()).fill_null(b""), b""
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(prefixed).to_numpy(), dtype=np.int64)]
    )
    return np.frombuffer(prefixed.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of roughly ``PORTION_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // PORTION_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split the text on ASCII whitespace, yielding the words one chunk at a time."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(text, start + PORTION_BYTES):
        yield text[start : separator.start()].split()
        start = separator.end()
    yield text[start:].split()


class CachedWordTokenizer:
    """Tokenizes texts word by word, encoding each distinct word once, since most words in a corpus are repeats.

    ``encode_words`` returns the token ids for each word in a list. The first words a task sees, which include the most
    frequent ones, are cached up to ``MEMO_BYTES``.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Sequence[Sequence[int]]]):
        self._encode = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for each text from :func:`flatten_bytes`. No token crosses an ``is_word_start`` boundary."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

        # The arrays below vary in size between calls, and Arrow's memory pool would otherwise retain each allocation.
        pa.default_memory_pool().release_unused()
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    self._encode(encoded.dictionary[num_cached:].to_pylist()),
                    TOKEN_IDS_TYPE,
                ),
            ]
        )
        if encoded.dictionary.nbytes <= MEMO_BYTES:
            self._words, self._ids = encoded.dictionary, ids

        ids_by_word = ids.take(encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )
