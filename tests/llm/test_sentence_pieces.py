import random
import struct
from itertools import product

import pytest
import sentencepiece
from pyspark.sql.functions import col

from flyby.llm import piece_model, queries
from flyby.llm.sentence_pieces import PieceCodec
from flyby.operators.frames import create_local_table
from tests.compare import assert_same_rows, read_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{queries.PIECE_MODEL_FILE}"


@pytest.fixture(scope="module")
def codec(spark, model_path) -> PieceCodec:
    return PieceCodec(spark, model_path)


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def make_random_model(
    kind: int,
    byte_fallback: bool,
    normaliser: bytes,
    user_defined: tuple[str, ...] = (),
) -> bytes:
    """Build a serialized model with random pieces over a three-letter alphabet and distinct random scores."""
    rng = random.Random(kind)
    words = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("▁abc", *["abc"] * (length - 1))
    ]
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        *((text, 0.0, piece_model.CONTROL) for text in ("<s>", "</s>")),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -rng.uniform(1, 9), piece_model.NORMAL)
        for text in [*"▁abc", "c▁a", *rng.sample(words, 70)]
    ]
    pieces += [(text, 0.0, piece_model.USER_DEFINED) for text in user_defined]
    messages = (
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    )
    serialized_pieces = b"".join(field(1, message) for message in messages)
    return (
        serialized_pieces
        + field(2, field(3, kind) + field(35, byte_fallback))
        + field(3, normaliser)
    )


def encode_and_decode(spark, codec: PieceCodec, texts: list[str | None]) -> list[tuple]:
    encoded_df = with_conflicting_columns(make_documents_df(spark, texts)).withColumn(
        "ids", codec.encode(col("text"))
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            encoded_df.select("doc_id", "ids", codec.decode(col("ids")))
        )
    ]


def test_sample_document_token_ids_match_sentencepiece(spark, sample_dir, model_path):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids_by_doc = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in ids_by_doc.items()]
    assert_same_rows(queries.sentencepiece_round_trip(spark, sample_dir), expected)


def test_edge_case_random_and_long_texts_match_sentencepiece(
    spark, large_plan, codec, model_path
):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    fragments = [
        reference.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(reference))
    ]
    fragments += [" ", "  ", "▁", "\n", "\t", "a", "=", "-", "\U0010ffff"] * 1500
    texts = [*EDGE_CASE_TEXTS[1:], "ab" * 50_000, "many words " * 500_000]
    texts += [" " * count + "a" + " " * count for count in range(40)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(4000)
    ]
    expected = [(ids, reference.decode(ids)) for ids in reference.encode(texts)]
    assert encode_and_decode(spark, codec, [None, *texts]) == [(None, None), *expected]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, codec, model_path):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(2)
    candidate_ids = [
        *range(300),
        *[reference.piece_to_id("▁")] * 60,
        *reference.encode("🫨"),
    ]
    valid_sequences = [
        [],
        [1, 2],
        *(rng.choices(candidate_ids[3:], k=rng.randint(1, 6)) for _ in range(2000)),
        [1, 261, 0, 261, 2],
    ]
    ids_df = create_local_table(
        spark,
        enumerate([*valid_sequences, None, [5, None], [-1], [len(reference)]]),
        "at int, ids array<int>",
    )
    actual = collect_sorted_rows(ids_df.select("at", codec.decode(col("ids"))))
    assert [text for _, text in actual] == [
        *(reference.decode(ids) or "" for ids in valid_sequences),
        *[None] * 4,
    ]


NFKC = sentencepiece.SentencePieceNormalizer(
    rule_name="nmt_nfkc",
    add_dummy_prefix=True,
    escape_whitespaces=True,
    remove_extra_whitespaces=True,
).serialized_normalizer_spec()


@pytest.mark.parametrize(
    ("kind", "byte_fallback", "normaliser"),
    [
        (piece_model.UNIGRAM, True, field(3, False) + field(4, False)),
        (piece_model.UNIGRAM, False, NFKC),
        (piece_model.BPE, False, field(3, False) + field(4, True)),
        (piece_model.BPE, True, NFKC),
    ],
    ids=["unigram", "unigram with NFKC", "BPE without bytes", "BPE with NFKC"],
)
def test_model_types_and_normalisers_match_sentencepiece(
    spark, tmp_path, kind, byte_fallback, normaliser
):
    (path := tmp_path / "made-up.model").write_bytes(
        make_random_model(kind, byte_fallback, normaliser)
    )
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaabbbccc   é漢ａ\t", k=rng.randint(0, 25)))
        for _ in range(1500)
    ]
    actual = encode_and_decode(spark, PieceCodec(spark, str(path)), texts)
    for text, (ids, decoded) in zip(texts, actual, strict=True):
        # Ignore order for unigram models: permutations of the same pieces tie for the shortest path.
        to_comparable = sorted if kind == piece_model.UNIGRAM else list
        assert to_comparable(ids) == to_comparable(reference.encode(text)), text
        assert decoded == (reference.decode(ids) or "")


@pytest.mark.parametrize(
    "kind", [piece_model.UNIGRAM, piece_model.BPE], ids=["unigram", "BPE"]
)
@pytest.mark.parametrize("normaliser", [field(4, False), NFKC], ids=["plain", "NFKC"])
def test_user_defined_symbols_are_not_split(spark, tmp_path, kind, normaliser):
    # Synthetic symbols that are nested, overlap, start a word, or change under NFKC.
    symbols = ("<t>", "<t>a", "<t><t>", "t>bca", "▁<u>", "\t", "ａｂ", "abcab")
    (path := tmp_path / "made-up.model").write_bytes(
        make_random_model(kind, True, normaliser, symbols)
    )
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rng = random.Random(4)
    fragments = [
        *"aaabbbccc   éａ<>",
        "<u>",
        "＜t＞",
        *(symbol.replace("▁", " ") for symbol in symbols),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]
    actual = encode_and_decode(spark, PieceCodec(spark, str(path)), texts)
    for text, (ids, decoded) in zip(texts, actual, strict=True):
        to_comparable = sorted if kind == piece_model.UNIGRAM else list
        assert to_comparable(ids) == to_comparable(reference.encode(text)), text
        assert decoded == (reference.decode(ids) or "")


def test_handles_empty_input_and_rejects_unsupported_model(spark, codec, tmp_path):
    assert encode_and_decode(spark, codec, []) == []
    (path := tmp_path / "words.model").write_bytes(make_random_model(3, False, b""))
    with pytest.raises(ValueError, match="not a unigram or BPE model"):
        PieceCodec(spark, str(path))
