"""Near-duplicate detection with SimHash, using the pigeonring principle for similarity search (Qin and Xiao, 2018).

Arrange the segments of a fingerprint in a ring. If two fingerprints differ in at most d bits over m segments, there is
a starting segment from which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + 1
that means no difference in the first segment, at most one in the first two, and so on.

The chain prefix is the shuffle key: the entire first segment, plus the following segments with the quarters that may
hold the allowed differences masked out. Tasks filter on the longer chains, and only candidates that pass every filter
get the full Hamming distance check. A longer key needs more hash tables but yields fewer false positives. At distance
four, two segments give 20 tables with keys of about 22 bits, three give 110 with 32, and four give 700 with 42. All key
lengths find the same edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    to_json,
    transform,
    xxhash64,
)

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.functions.literals import array_literal
from flyby.llm.batches import iter_word_chunks
from flyby.llm.columns import restore_columns, stash_columns, utf8_bytes
from flyby.llm.components import LINK_SCHEMA, Links, iter_star_batches, with_components
from flyby.llm.groups import lookup_join
from flyby.operators.frames import struct_of
from flyby.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64

# Buckets with more than twice this many fingerprints are split into parts of this size, which tasks process in pairs.
PART_SIZE = 4096
# Estimated number of candidates that can be checked in the time it takes to shuffle and sort one row.
CANDIDATES_PER_ROW = 64

_QUARTERS = 4
_TILE_KEY = ("table", "bucket", "tile")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: its id, ``fingerprint``, ``component_id`` (the component's smallest id) and
    ``component_size``. Texts that are null or have no words get fingerprint 0 and are matched like any other. Duplicate
    rows are counted separately. A null id is the smallest only if its component has no other id. Other columns are
    ignored, and empty input produces an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = docs.select(
        id_col, fingerprint(text_col, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, id_col, max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    id_col: str = "doc_id",
    max_distance: int = MAX_DISTANCE,
    key_segments: int | None = None,
) -> DataFrame:
    """Compute :func:`near_duplicates` from a precomputed ``fingerprint`` column. Nulls are treated as 0.

    ``key_segments`` is the length of the chains used as shuffle keys. It never affects the result, and defaults to
    the length with the lowest estimated cost for the row count.
    """
    rings = [
        SegmentRing(max_distance, length)
        for length in ([key_segments] if key_segments else _key_lengths(max_distance))
    ]
    nodes = fingerprints.select(
        col(id_col).alias("id"), coalesce("fingerprint", lit(0)).alias("node")
    )
    materialized = materialize(nodes, "fingerprints")
    ring = min(rings, key=partial(SegmentRing.work, fingerprints=materialized.count()))
    return with_components(
        materialized, _link_close_fingerprints(materialized, ring), "id"
    ).select(
        col("id").alias(id_col),
        col("node").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, the one with the smallest id, even if ids repeat."""
    rank = struct_of(nameless=isnull(id_col), id=col(id_col), text=xxhash64(text_col))
    ranked = stash_columns(docs, rank=rank, text=col(text_col))
    components = near_duplicates(ranked, "rank", "text", shingle_words, max_distance)
    # A string key lets the join and the deduplication share a single shuffle of the texts.
    join_key = to_json("rank").alias("key")
    canonical_keys = components.filter(col("rank") == col("component_id")).select(
        join_key
    )
    return restore_columns(
        ranked.select("*", join_key)
        .join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"]),
        {},
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a bigint: the bits set in more than half of the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(_iter_shingles(value.as_py(), shingle_words))
                for value in texts
            ],
            pa.int64(),
        )

    return simhash(utf8_bytes(text))


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterable[bytes]]:
    """Yield word shingles in batches, one chunk of text at a time."""
    carryover, has_full_shingle = [], False
    for chunk in iter_word_chunks(text.lower()):
        words = carryover + chunk
        num_shingles = max(len(words) - length + 1, 0)
        if num_shingles:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
        carryover = words[num_shingles:]
        has_full_shingle = has_full_shingle or num_shingles > 0
    if carryover and not has_full_shingle:
        yield [b" ".join(carryover)]


def _compute_simhash(shingle_batches: Iterable[Iterable[bytes]]) -> int:
    bit_votes = np.zeros(BITS, np.int64)
    for shingles in shingle_batches:
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_votes += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(
            axis=0, dtype=np.int32
        ) - len(hashes)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


@dataclass(frozen=True)
class SegmentRing:
    """The pigeonring layout of a fingerprint, split into ``max_distance + 1`` segments."""

    max_distance: int
    key_segments: int = 2

    def __post_init__(self):
        if not 0 <= self.max_distance < BITS // _QUARTERS:
            raise ValueError(f"max_distance must be from 0 to {BITS // _QUARTERS - 1}")
        if self.key_segments not in (lengths := _key_lengths(self.max_distance)):
            raise ValueError(
                f"key_segments must be from {lengths[0]} to {lengths[-1]} at this distance"
            )

    def key_masks(self) -> np.ndarray:
        """Return, for each hash table, the mask of the bits on which candidates must match."""
        masks = []
        for start in range(self.max_distance + 1):
            first, *rest = (
                self._segment(start + offset) for offset in range(self.key_segments)
            )
            quarters = [
                _bit_mask(quarter)
                for segment in rest
                for quarter in _split_bit_range(segment, _QUARTERS)
            ]
            masks += [
                _bit_mask(first) | sum(quarters) - sum(quarters[i] for i in gaps)
                for gaps in self._gaps()
            ]
        return np.array(masks, np.uint64).view(np.int64)

    def table_starts(self) -> np.ndarray:
        """Return the index of the starting segment for each hash table's chains."""
        return np.repeat(np.arange(self.max_distance + 1), len(self._gaps()))

    def work(self, fingerprints: int) -> float:
        """Estimate the shuffle and false-positive cost per fingerprint, given this many uniformly distributed ones."""
        collision_prob = 0.5 ** np.bitwise_count(self.key_masks().view(np.uint64))
        return float(np.sum(CANDIDATES_PER_ROW + fingerprints * collision_prob / 2))

    def viable(
        self, differences: np.ndarray, starts: np.ndarray, chains: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidates for which every chain prefix is within its distance threshold."""
        indices = np.arange(len(differences))
        for length, masks in enumerate(chains[1:-1], start=2):
            threshold = length * self.max_distance // len(chains)
            indices = indices[
                np.bitwise_count(differences[indices] & masks[starts[indices]])
                <= threshold
            ]
        return indices

    def chain_masks(self) -> np.ndarray:
        """Return the bit mask of each chain, indexed by ``[length - 1, start]``."""
        indices = range(self.max_distance + 1)
        by_start = [
            list(
                accumulate(
                    _bit_mask(self._segment(start + offset)) for offset in indices
                )
            )
            for start in indices
        ]
        return np.array(by_start, np.uint64).T

    def _gaps(self) -> list[tuple[int, ...]]:
        """List the combinations of quarters to mask out of a key: at most n from the n segments after the first."""
        num_gaps = self.key_segments - 1
        choices = combinations(range(num_gaps * _QUARTERS), num_gaps)
        return [
            gaps
            for gaps in choices
            if all(gap // _QUARTERS >= i for i, gap in enumerate(gaps))
        ]

    def _segment(self, index: int) -> range:
        segments = _split_bit_range(range(BITS), self.max_distance + 1)
        return segments[index % len(segments)]


def _key_lengths(max_distance: int) -> range:
    return range(2, min(max(max_distance + 1, 2), _QUARTERS) + 1)


def _split_bit_range(bits: range, num_parts: int) -> list[range]:
    return [
        bits[start:end]
        for start, end in pairwise(
            len(bits) * part // num_parts for part in range(num_parts + 1)
        )
    ]


def _bit_mask(bits: range) -> int:
    return (1 << bits.stop) - (1 << bits.start)


def _link_close_fingerprints(fingerprints: DataFrame, ring: SegmentRing) -> DataFrame:
    """Materialize edges connecting all similar fingerprints. Deduplicates first; tasks emit star graphs, not all pairs."""
    keys = transform(
        array_literal(ring.key_masks().tolist(), "bigint"),
        lambda mask: mask.bitwiseAND(col("node")),
    )
    keyed = (
        fingerprints.select("node")
        .distinct()
        .select("node", posexplode(keys).alias("table", "bucket"))
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_star_batches(
            pair
            for batch in _rebatch_by_tile(batches)
            for pair in _find_close_pairs(*batch, ring)
        )

    tiles = (
        _assign_tiles(keyed)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions("bucket", "table", "tile")
    )
    return materialize(tiles.mapInArrow(find_edges, LINK_SCHEMA), "links")


def _assign_tiles(keyed: DataFrame) -> DataFrame:
    """Add a ``tile`` column. A normal bucket is a single tile; a skewed bucket gets one tile per pair of its parts."""
    sizes = keyed.groupBy("table", "bucket").agg(
        ceil(count("*") / PART_SIZE).alias("parts")
    )
    skewed_buckets = materialize(sizes.filter(col("parts") > 2), "buckets")
    num_parts = coalesce("parts", lit(2))
    part = pmod(xxhash64("node"), num_parts)
    other_part = col("partner")
    return (
        lookup_join(keyed, skewed_buckets, ["table", "bucket"], "node")
        .withColumn(
            "partner", explode(array_remove(sequence(lit(0), num_parts - 1), part))
        )
        .select(
            "table",
            "bucket",
            (least(part, other_part) * num_parts + greatest(part, other_part)).alias(
                "tile"
            ),
            "node",
        )
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans batches. Yields the four columns and the tile boundaries."""
    remainder = np.empty((len(_TILE_KEY) + 1, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [remainder, np.stack([column.to_numpy() for column in batch.columns])]
        )
        keys = rows[: len(_TILE_KEY)]
        bounds = np.append(
            0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        )
        yield rows[:, : bounds[-1]], bounds
        remainder = rows[:, bounds[-1] :]
    yield remainder, np.array([0, remainder.shape[1]])


def _find_close_pairs(
    rows: np.ndarray, bounds: np.ndarray, ring: SegmentRing
) -> Iterator[Links]:
    """Yield pairs within the maximum distance, vectorized across tiles: rows at offset 1, then offset 2, and so on."""
    starts = ring.table_starts()[rows[0]]
    nodes = rows[-1]
    chains = ring.chain_masks()
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    left, offset = np.arange(len(nodes)), 1
    while len(left := left[left + offset < tile_end[left]]):
        differences = (nodes[left] ^ nodes[left + offset]).view(np.uint64)
        candidates = ring.viable(differences, starts[left], chains)
        matches = left[
            candidates[np.bitwise_count(differences[candidates]) <= ring.max_distance]
        ]
        if len(matches):
            yield nodes[matches], nodes[matches + offset]
        offset += 1
