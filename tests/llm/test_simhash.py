import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from flyby.llm import batches, queries, simhash
from flyby.operators.frames import create_local_table
from tests.compare import assert_same_rows, read_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_simhash_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_sample_documents_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = reference_simhash_components(fingerprints, 4)
    result_df = queries.simhash_near_duplicates(spark, sample_dir).drop(
        "component_size"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
            for doc_id in fingerprints
        ],
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )


@pytest.mark.parametrize("portion_bytes", [3, 50_000])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(
    spark, monkeypatch, portion_bytes
):
    monkeypatch.setattr(batches, "PORTION_BYTES", portion_bytes)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_random_text(rng, num_words, "abAB")
            for num_words in (2, 3, 4, 5, 3 * portion_bytes)
        ),
    ]
    result_df = make_documents_df(spark, texts).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert [value % 2**64 for _, value in collect_sorted_rows(result_df)] == list(
        map(reference_simhash, texts)
    )


@given(st.integers(0, 15), st.data())
def test_pairs_within_hamming_distance_share_a_key_and_have_a_viable_chain(
    distance, data
):
    ring = simhash.SegmentRing(distance)
    difference = np.uint64(
        sum(
            1 << bit
            for bit in data.draw(st.sets(st.integers(0, 63), max_size=distance))
        )
    )
    starts = np.flatnonzero(ring.key_masks().view(np.uint64) & difference == 0) // 4
    assert len(
        ring.viable(np.full(len(starts), difference), starts, ring.chain_masks())
    )


@pytest.mark.parametrize(
    ("distance", "key_segments"),
    [(1, 2), (2, 3), (3, 3), (3, 4), (4, 2), (4, 3), (4, 4)],
)
def test_no_false_negatives_for_any_key_length(distance, key_segments):
    ring = simhash.SegmentRing(distance, key_segments)
    bits = [1 << bit for bit in range(64)]
    chain_masks = ring.chain_masks()
    unmatched = np.array(
        [
            sum(flipped_bits)
            for count in range(distance + 1)
            for flipped_bits in combinations(bits, count)
        ],
        np.uint64,
    )
    for mask, start in zip(
        ring.key_masks().view(np.uint64), ring.table_starts(), strict=True
    ):
        candidates = np.flatnonzero(unmatched & mask == 0)
        unmatched = np.delete(
            unmatched,
            candidates[
                ring.viable(
                    unmatched[candidates], np.full(len(candidates), start), chain_masks
                )
            ],
        )
    assert not len(unmatched)


def test_optimal_key_length_increases_with_corpus_size():
    rings = [simhash.SegmentRing(4, key_segments) for key_segments in (2, 3, 4)]
    assert [len(ring.key_masks()) for ring in rings] == [20, 110, 700]
    assert [
        np.argmin([ring.work(size) for ring in rings])
        for size in (10**8, 10**11, 10**14)
    ] == [0, 1, 2]


def test_chain_filter_prunes_nearly_all_false_positives():
    ring = simhash.SegmentRing(4)
    differences = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    )
    differences &= ~ring.key_masks().view(np.uint64)[0]
    assert (
        len(
            ring.viable(
                differences, np.zeros(len(differences), int), ring.chain_masks()
            )
        )
        < 5
    )


@pytest.mark.parametrize("key_segments", [None, 3])
def test_skewed_buckets_preserve_connected_components(
    spark, large_plan, monkeypatch, key_segments
):
    monkeypatch.setattr(simhash, "PART_SIZE", 40)
    rng = random.Random(4)
    fingerprints = [rng.getrandbits(30) - 2**62 for _ in range(700)] + [
        rng.getrandbits(64) - 2**63 for _ in range(100)
    ]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([0, 4, 4, 5])))
        )
    fingerprints_df = create_local_table(
        spark, enumerate(fingerprints), "doc_id bigint, fingerprint bigint"
    )
    result_df = simhash.group_fingerprints(fingerprints_df, key_segments=key_segments)
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == reference_simhash_components(dict(enumerate(fingerprints)), 4)


def test_deduplication_keeps_exactly_one_row_per_component(spark, large_plan):
    rng = random.Random(5)
    text_a, text_b, text_c = (generate_random_text(rng, 3000) for _ in range(3))
    texts = [text_a, text_a, f"{text_a} more", text_a.upper(), text_b, text_c, None, ""]
    ids = [4, 4, 5, None, 4, None, 8, 9]
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, text_a), (4, text_b), (None, text_c), (8, None)],
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicates(make_documents_df(spark, [])).collect() == []
