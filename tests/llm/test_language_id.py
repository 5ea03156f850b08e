import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flyby.llm import language_id, queries
from flyby.llm.language_id import LanguageModel
from flyby.operators.frames import create_local_table
from tests.compare import read_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"
ALPHABETS = {"first": "abcdé", "second": "cdxyzß"}
TRAINING = [
    (generate_random_text(random.Random(seed), 60, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(8)
]


def iter_ngram_contexts(text: str, order: int):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [
            padded[pos - length : pos] for length in range(order, -1, -1)
        ]


def reference_code_length_bits(
    training_texts: list[str], text: str, order: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for byte, contexts in (
        item for sample in training_texts for item in iter_ngram_contexts(sample, order)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_ngram_contexts(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total_count = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total_count / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [(None, "first"), ("", "silent"), ("qqq", None)]
    return LanguageModel.fit(
        with_conflicting_columns(
            create_local_table(spark, TRAINING + invalid_rows, SCHEMA)
        )
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = queries.held_out_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and 0.28 < len(is_correct) / len(true_labels) < 0.38
    )
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.mark.parametrize("window_bytes", [7, 2**21])
def test_code_lengths_match_reference_ppm(model, monkeypatch, window_bytes):
    monkeypatch.setattr(language_id, "WINDOW_BYTES", window_bytes)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        TRAINING[0][0],
        generate_random_text(random.Random(9), 50, "abcxyzq"),
    ]
    expected = [
        [
            reference_code_length_bits(
                [sample for sample, label in TRAINING if label == lang],
                text,
                model.order,
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts, pa.binary())) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_pruned_model_respects_max_nodes_and_probabilities_sum_to_one(
    spark, large_plan
):
    pruned_model = LanguageModel.fit(
        create_local_table(spark, TRAINING, SCHEMA), order=6, max_nodes=4000
    )
    assert sum(len(tree.strings) for tree in pruned_model.trees.values()) <= 4000
    for context in b"abcd a", b"qqqqqq", b"xyzcdc":
        ngram_keys = np.array(
            [int.from_bytes(b"\x01" + context + bytes([byte])) for byte in range(256)]
        )
        for tree in pruned_model.trees.values():
            assert np.exp2(
                -tree.costs(ngram_keys, 6) * language_id.COST_UNIT_BITS
            ).sum() == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize("training", [TRAINING, []], ids=["trained", "blank"])
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, training):
    fitted_model = LanguageModel.fit(
        create_local_table(spark, training, SCHEMA), order=2
    )
    fitted_model.save(spark, f"{tmp_path}/model")
    texts = pa.array([*EDGE_CASE_TEXTS, "abba", "xyz"], pa.binary())
    assert LanguageModel.load(spark, f"{tmp_path}/model").choose(
        texts
    ) == fitted_model.choose(texts)


def test_handles_edge_case_duplicate_and_long_texts(spark, model):
    texts = [None, "", "12 !? 🙂", "abba", "abba", "xyz " * 1_000_000]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    predictions = collect_sorted_rows(
        language_id.identify_language(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == ["und"] * 3 + [
        "first",
        "first",
        "second",
    ]
    assert [round(score, 3) for _, _, score in predictions] == [0, 0, 0, 1, 1, 1]
    filtered_df = language_id.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(3,), (4,), (5,)]


def test_tie_predicts_first_language_and_is_filtered_as_low_confidence(spark, model):
    tied_model = LanguageModel(
        model.order, dict.fromkeys(["a", "b"], model.trees["first"])
    )
    assert collect_sorted_rows(
        language_id.identify_language(make_documents_df(spark, ["abc"]), tied_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]
    assert (
        language_id.filter_by_language_score(
            make_documents_df(spark, ["abc"]), tied_model
        ).collect()
        == []
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(create_local_table(spark, [], SCHEMA))
    docs_df = make_documents_df(spark, ["abc", "123"])
    assert (
        collect_sorted_rows(
            language_id.identify_language(docs_df, empty_model),
            "lang_pred",
            "score",
            "bits",
        )
        == [("und", 0, None)] * 2
    )
    assert collect_sorted_rows(
        language_id.filter_by_language_score(docs_df, empty_model), "text"
    ) == [("abc",)]
