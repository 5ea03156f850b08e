"""Five-stage pipeline that builds packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR FOLDER``.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All stages except the last
preserve the input columns. Every stage accepts nulls in any column, duplicate rows, extra columns and empty input; see
the underlying operators for how each case is handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flyby.llm import language_id, line_dedup, packing, pii, simhash
from flyby.llm.columns import restore_columns, stash_columns
from flyby.llm.queries import packing_layout
from flyby.llm.stages import run_stages, stage_report
from flyby.session import start_session
from flyby.sources.scratch import create_temp_dir


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts with no letters or no clear language."""
    return language_id.filter_by_language_score(
        docs, language_id.LanguageModel.fit(docs)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are boilerplate within their source. No documents are dropped."""
    stashed_df = stash_columns(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    return _restore_with_updated_text(line_dedup.remove_boilerplate(stashed_df))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs)


def sanitise_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and generalise or remove terms that disclose it. No documents are dropped."""
    return _restore_with_updated_text(
        pii.sanitise(stash_columns(docs, text=col("text")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", sanitise_pii),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    return run_stages(spark, sf_dir, STAGES, create_temp_dir(spark, "corpus"))


def prepare_corpus(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Like :func:`run`, but persist results in ``output_dir`` and output token ids instead of the packing layout.

    Calling it again resumes an interrupted run. Returns a report of each stage's output and its location.
    """
    stages = [*STAGES[:-1], ("sequences", _build_token_sequences)]
    run_stages(spark, data_dir, stages, output_dir)
    return stage_report(spark, [name for name, _ in stages], output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "folder",
        help="where each stage's result is kept; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    prepare_corpus(start_session(), args.data_dir, args.folder).show(truncate=False)


def _build_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return packing.assemble_sequences(packing_layout(docs, with_ids=True))


def _restore_with_updated_text(stashed_df: DataFrame) -> DataFrame:
    return restore_columns(
        stashed_df, {"text": col("text"), "n_chars": length("text").cast("bigint")}
    )


if __name__ == "__main__":
    main()
