"""Tests for the corpus pipeline. All texts and PII are synthetic."""

import random
from itertools import pairwise

from tokenizers import Tokenizer

import corpus_pipeline
from flyby.llm.queries import PACKING_TOKENIZER_FILE
from flyby.operators.frames import create_local_table
from flyby.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_random_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"


def test_stages_produce_expected_rows_and_preserve_schema(spark, large_plan):
    rng = random.Random(1)
    clean_texts = [
        generate_random_text(rng, 40, "abcde" if i % 2 else "vwxyz") for i in range(20)
    ]
    long_text = generate_random_text(rng, 100_000, "abcde")
    rows = [
        (doc_id, f"{text}\nShare this", f"lang{doc_id % 2}", "site", None, "own")
        for doc_id, text in enumerate(clean_texts)
    ]
    edge_cases = {
        20: long_text,
        21: f"{long_text} ab",
        22: f"{clean_texts[1][:60]} ada@example.org",
        23: "12345 !!",
        24: None,
        25: "",
    }
    rows += [
        (doc_id, text, None, None, None, "own") for doc_id, text in edge_cases.items()
    ] + rows[:1]
    docs_df = with_conflicting_columns(create_local_table(spark, rows, SCHEMA))

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, collect_sorted_rows(
            result_df, "doc_id", "text"
        )
    assert [doc_id for doc_id, _ in rows_by_stage["language_id"]] == [0, *range(23)]
    assert rows_by_stage["line_dedup"][1:21] == list(enumerate(clean_texts))
    assert [doc_id for doc_id, _ in rows_by_stage["simhash_near_dedup"]] == [
        *range(21),
        22,
    ]
    assert rows_by_stage["pii"] == [
        *enumerate(clean_texts),
        (20, long_text),
        (22, f"{clean_texts[1][:60]} [EMAIL]"),
    ]
    assert docs_df.filter("n_chars <=> length(text) AND spans = 'own'").count() == 22

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_packed_sequences_decode_to_retained_texts(spark, tmp_path, tokenizer_dir):
    clean_texts = [generate_random_text(random.Random(seed), 90) for seed in range(12)]
    rows = [
        (doc_id, text, "one", "site", None)
        for doc_id, text in enumerate([*clean_texts, clean_texts[0], "123", None])
    ]
    create_local_table(spark, [(*row, None) for row in rows], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = corpus_pipeline.prepare_corpus(
        spark, str(tmp_path), f"{tmp_path}/prepared"
    ).collect()
    assert [stage.rows for stage in report[:-1]] == [13, 13, 12, 12]

    sequences = spark.read.parquet(report[-1].path).collect()
    token_chunks = [
        row.ids[start : end - 1]
        for row in sequences
        for start, end in pairwise([*row.offsets, len(row.ids)])
    ]
    assert sorted(
        Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER_FILE}").decode_batch(
            token_chunks
        )
    ) == sorted(clean_texts)
    assert len(sequences) < len(clean_texts) and all(
        len(row.ids) <= 1024 for row in sequences
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_local_table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
