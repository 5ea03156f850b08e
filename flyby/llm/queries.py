"""Queries that apply each corpus operator to a full table with default parameters.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html). Tokenizer files are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from flyby.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    licenses,
    line_dedup,
    packing,
    pii,
    simhash,
    warc,
)
from flyby.llm.license_templates import FAMILY_NAME_TEMPLATES
from flyby.llm.sentence_pieces import PieceCodec
from flyby.sources.inputs import read_with_inferred_schema
from flyby.sources.scratch import materialize, create_temp_dir

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report the payload each record contains or revisits."""
    archive_dir = f"{create_temp_dir(spark, 'warc')}/archives"
    warc.write_archives(
        read_with_inferred_schema(spark, data_dir, "pages"), archive_dir
    )
    summary_cols = {
        "page_id": warc.get_header(warc.PAGE_ID_HEADER).cast("bigint"),
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": warc.payload_digest("payload"),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(summary_cols)
        .drop("url", "headers", "payload")
    )
    return warc.with_originals(
        materialize(records, "records"), list(summary_cols)
    ).select(
        "page_id",
        *(
            coalesce(name, f"original.{name}").alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "fault",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and check whether they decode to the original text."""
    codec = PieceCodec(spark, _get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode_checked(col("text")).alias("pieces")
    )
    return encoded.select(
        "doc_id", array_size("pieces.ids").cast("bigint").alias("n_pieces"), "pieces.*"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbours at cosine similarity >= 0.95, and its connected component."""
    return embedding_dedup.find_near_duplicates(
        read_with_inferred_schema(spark, data_dir, "embeddings")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "identity"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token training sequences."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence, offset, checksum and, optionally, token ids."""
    tokenizer_path = _get_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, with_ids=with_ids
    )
    return packing.pack_pieces(materialize(pieces, "pieces"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking fingerprints within Hamming distance 4."""
    groups = simhash.near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus; the rest is held out."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    model = language_id.LanguageModel.fit(docs.filter(~col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII and disclosing terms in each document, with the sanitised text if any were found."""
    sanitised = pii.sanitise(_read_documents(spark, data_dir).select("doc_id", "text"))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return sanitised.select(
        "doc_id",
        *(count_spans(kind.name) for kind in pii.ENTITY_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != pii.TERM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(pii.TERM_KIND),
        when(size("spans") > 0, col("text")).alias("sanitised_text"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of licence family mentions, all detected licences and the best match score per document."""
    template_names = [template.name for template in FAMILY_NAME_TEMPLATES]
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(template_names)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of a source's documents and in at least five of them."""
    return line_dedup.remove_boilerplate(
        _read_documents(spark, data_dir).select("doc_id", "source", "text")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)
