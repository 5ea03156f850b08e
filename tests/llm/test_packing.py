import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flyby.llm import packing, queries
from flyby.llm.packing_plan import best_fit_decreasing, plan_bins
from flyby.operators.frames import create_local_table
from flyby.sources.scratch import materialize
from tests.compare import sort_rows, read_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(tokenizer_path: str, texts: dict, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    pieces = []
    for doc_id, encoding in zip(texts, encodings):
        ids = [*encoding.ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return sort_rows(pieces)


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def test_sample_documents_are_split_correctly_and_packed_near_optimally(
    spark, sample_dir, tokenizer_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = reference_pieces(
        f"{tokenizer_dir}/{queries.PACKING_TOKENIZER_FILE}", texts, 1024
    )
    assert (
        sort_rows(tuple(row[name] for name in PIECE_COLUMNS) for row in rows)
        == expected
    )
    assert validate_and_count_sequences(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_tokens_match_full_text_tokenization(spark, large_plan, tokenizer_dir, name):
    fragments = [
        *" \n\t\r\v'.,-aZs7é漢🙂 \u0085 　\x1c\0",
        "  ",
        "\n\n",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "long text. " * 30_000,
        *(f" in{chr(code_point)}ing" for code_point in range(0x250)),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(3000)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    pieces_df = packing.tokenize_into_pieces(
        docs, f"{tokenizer_dir}/{name}", end_id=2, capacity=8
    )
    assert collect_sorted_rows(pieces_df, *PIECE_COLUMNS) == reference_pieces(
        f"{tokenizer_dir}/{name}", dict(enumerate(texts)), 8
    )


def test_sequences_preserve_all_tokens_with_duplicate_and_null_doc_ids(
    spark, tokenizer_dir
):
    texts = ["one two three"] * 50 + [*EDGE_CASE_TEXTS, "word " * 100]
    docs = make_documents_df(spark, texts, [7] * 30 + [None] * (len(texts) - 30))
    pieces_df = materialize(
        packing.tokenize_into_pieces(
            docs, f"{tokenizer_dir}/{queries.PACKING_TOKENIZER_FILE}", 2, 16
        ),
        "test",
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), 16)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(rows) == pieces_df.count() and validate_and_count_sequences(
        rows, 16
    ) == len(sequences)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[row.offset : row.offset + row.length] == row.ids
            and row.offset in sequence.offsets
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_assigns_every_item_exactly_once(counts, num_groups):
    assigned_counts = Counter()
    for bins in plan_bins(counts, 64, num_groups):
        assert 0 < sum(bins.lengths) == 64 - bins.free <= 64 and bins.copies > 0
        for length in bins.lengths:
            assigned_counts[length] += bins.copies
    assert assigned_counts == counts


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    counts = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(bins.copies for bins in best_fit_decreasing([], counts, 100)) == 11_000
    assert sum(bins.copies for bins in plan_bins(counts, 100, groups=10)) == 9_000


def test_plan_uses_best_fit_for_lengths_inflated_by_rounding():
    rng = random.Random(4)
    counts = Counter(rng.randint(1, 255) for _ in range(20_000))
    single_threshold_bin_count = sum(
        bins.copies for bins in plan_bins(counts, 256, groups=16, small_shares=[1 / 5])
    )
    assert (
        sum(bins.copies for bins in plan_bins(counts, 256, groups=16))
        < single_threshold_bin_count
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = {length: int(1e9 * math.exp(-length / 700)) for length in range(1, 1025)}
    plan = plan_bins(counts, 1024)
    assert len(plan) < 5000
    assert (
        sum(bins.copies for bins in plan)
        <= 1.01 * sum(length * count for length, count in counts.items()) / 1024
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert queries.packing_layout(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 1 to 16"):
        packing.pack_pieces(
            create_local_table(
                spark, [(1, 0, 17)], "doc_id bigint, piece int, length bigint"
            ),
            16,
        )
