"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using only built-in functions.

Each text is split into fixed-size blocks, which are sorted to assign one integer ID per distinct block. Adjacent IDs
are then paired and assigned new IDs, halving the text at each level until a single ID remains: the text's identity.
Equality is always based on content. Hashes are only used for partitioning, so collisions cannot cause false duplicates.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    dense_rank,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    replace,
    sequence,
    sha2,
    shiftright,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from flyby.llm.groups import with_group_totals
from flyby.operators.frames import struct_of, union_all
from flyby.sources.scratch import materialize, temporarily_materialize

WHITESPACE = " \t\n\v\f\r"
BLOCK_BYTES = 1024

# Units (blocks or ID pairs) are hashed into this many buckets, each sorted independently.
HASH_BUCKETS = 2**20
# A frequent unit accounts for more than 1 / MAX_FREQUENT_UNITS of its level, which bounds the number of frequent units.
MAX_FREQUENT_UNITS = 32_768
MIN_FREQUENT_COPIES = 100

_MAX_LEVELS = 64
_PADDING_ID = 0


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: its ID, ``keep_id`` (the ID in its group with the longest original text, with ties
    broken by smallest ID), ``group_size``, ``kept``, ``text_sha256`` and ``identity``. Identities are only valid within
    one call; use ``text_sha256``, the digest of the normalised text, to compare across calls.

    Null texts are treated as empty. Duplicate rows are counted separately and get the same result. Null IDs rank last
    in ties. Other columns are ignored, and empty input produces an empty result.
    """
    doc_identities = identities(docs, id_col, text_col, block_bytes)
    sort_key = struct_of(
        shortness=-col("code_points"), nameless=isnull("id"), id=col("id")
    )
    grouped = with_group_totals(
        doc_identities,
        ["identity"],
        "row",
        best=(F.min, sort_key),
        group_size=(F.sum, lit(1)),
    )
    return grouped.select(
        col("id").alias(id_col),
        col("best.id").alias("keep_id"),
        "group_size",
        (sort_key == col("best")).alias("kept"),
        "text_sha256",
        "identity",
    )


def identities(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Materialize each document's ``row`` number, ``id``, ``code_points``, ``text_sha256`` and ``identity``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    with ExitStack() as stack:
        units = blocks = stack.enter_context(
            temporarily_materialize(
                _split_into_blocks(docs, id_col, text_col, block_bytes), "blocks"
            )
        )
        level_results = []
        while (count := units.count()) or not level_results:
            pairs = stack.enter_context(
                temporarily_materialize(
                    _pair_adjacent_units(_assign_unit_ids(units, count)), "names"
                )
            )
            identity = col("unit.left") * _MAX_LEVELS + len(level_results)
            level_results.append(
                pairs.filter("whole").select("row", identity.alias("identity"))
            )
            units = pairs.filter(~col("whole"))
        doc_metadata = blocks.filter(col("place") == 0).select(
            "row", "id", "code_points", "text_sha256"
        )
        return materialize(
            doc_metadata.join(union_all(level_results), "row"), "identities"
        )


def _split_into_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Return one row per block, with its content (``unit``), index (``place``) and the text's block count (``units``).

    An empty text produces one empty block.
    """
    text = normalised = coalesce(text_col, lit(""))
    for character in WHITESPACE:
        normalised = replace(normalised, lit(character), lit(""))
    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("id"),
        length(text).alias("code_points"),
        normalised.cast("binary").alias("content"),
    )
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(block_bytes))
    blocks = transform(starts, lambda start: substring("content", start, block_bytes))
    return (
        texts.withColumns({"text_sha256": sha2("content", 256), "units": size(starts)})
        .select(
            "row",
            "id",
            "code_points",
            "text_sha256",
            "units",
            posexplode_outer(blocks).alias("place", "unit"),
        )
        .withColumns(
            {
                "text_sha256": when(col("place") == 0, col("text_sha256")),
                "hash": _hash_of("unit"),
            }
        )
    )


def _assign_unit_ids(units: DataFrame, count: int) -> DataFrame:
    """Replace each unit with its integer ID, in the ``name`` column.

    To avoid skew, frequent units get negative IDs from a small broadcast lookup table. Their rows are salted and
    their content is nulled before the sort, so they are distributed evenly instead of landing in one task.
    """
    is_frequent = col("count") > max(count // MAX_FREQUENT_UNITS, MIN_FREQUENT_COPIES)
    frequent_hashes = units.groupBy("hash").count().filter(is_frequent).select("hash")
    frequent_units = (
        units.join(broadcast(frequent_hashes), "hash", "left_semi")
        .select("hash", "unit")
        .distinct()
    )
    frequent_ids = frequent_units.select("unit", (-_rank_based_id()).alias("listed"))
    is_rare = isnull("listed")
    return (
        units.join(broadcast(frequent_ids), "unit", "left")
        .withColumn(
            "hash", when(is_rare, col("hash")).otherwise(xxhash64("row", "place"))
        )
        .withColumn("unit", when(is_rare, col("unit")))
        .select(
            "row", "place", "units", coalesce("listed", _rank_based_id()).alias("name")
        )
    )


def _rank_based_id() -> Column:
    """Build a positive ID from the unit's hash bucket and its dense rank by content within that bucket."""
    bucket = pmod("hash", lit(HASH_BUCKETS))
    rank = dense_rank().over(Window.partitionBy(bucket).orderBy(asc_nulls_last("unit")))
    return rank.cast("bigint") * HASH_BUCKETS + bucket


def _pair_adjacent_units(unit_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs into the next level's units. ``whole`` flags texts already reduced to a single ID."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pairs = unit_ids.groupBy("row", "units", shiftright("place", 1).alias("pair")).agg(
        struct_of(left=left, right=coalesce(right, lit(_PADDING_ID))).alias("unit")
    )
    return pairs.select(
        "row",
        col("pair").alias("place"),
        shiftright(col("units") + 1, 1).alias("units"),
        (col("units") == 1).alias("whole"),
        "unit",
        _hash_of("unit").alias("hash"),
    )


def _hash_of(unit_col: str) -> Column:
    return xxhash64(unit_col)
