"""The text operators applied to whole tables with production parameters.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecost.llm import (
    contamination,
    language,
    licences,
    line_chunks,
    merkle,
    pieces,
    private_data,
    sharding,
    simhash,
    vector_codes,
    whitening,
    wrappers,
)
from sitecost.llm.shared import read_table

SHARDS = 24
# Merge-dropout rate and seed of the encoded corpus.
DROPOUT = 0.1
SEED = 1


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every page, by wrappers of its host."""
    return wrappers.main_texts(read_table(spark, path, "pages"))


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that is there."""
    return contamination.contained_items(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))


def document_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Tree fingerprints of every document and of its edited text."""
    return merkle.edited_fingerprints(read_table(spark, path, "documents"))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read_table(spark, path, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Even shards of all documents, equal texts together."""
    return sharding.text_shards(read_table(spark, path, "documents"), SHARDS)


def document_licences(spark: SparkSession, path: str) -> DataFrame:
    """Licences stated in each document and where."""
    return licences.scan_licences(read_table(spark, path, "documents"))


def unrepeated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the passages that earlier documents already have."""
    kept = line_chunks.without_repeated_chunks(read_table(spark, path, "documents"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, path, "documents"), shingle_words=4, distance=4)


def vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Piece ids of every document under one seed of merge-dropout."""
    vocabulary = pieces.load_pieces(vocabulary_file())
    return pieces.encode_documents(read_table(spark, path, "documents"), vocabulary, DROPOUT, SEED)


def private_data_spans(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document.

    Counts and ``base_sha256`` are of the plain finds; ``spans`` lists the
    disguised ones too.
    """
    found = private_data.find_personal_data(read_table(spark, path, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    counts = [
        F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
        for kind in private_data.KINDS
    ]
    digest = F.sha2(private_data.written(plain), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, private_data.written(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """All embeddings along their eight strongest components.

    ``deviation`` is null where it outgrows a long; ``exact_deviation`` never is.
    """
    rows = whitening.whiten(read_table(spark, path, "embeddings"), components=8)
    return rows.withColumn("exact_deviation", F.col("deviation")).withColumn(
        "deviation", F.col("exact_deviation").try_cast("bigint")
    )


def embedding_codes(spark: SparkSession, path: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return vector_codes.compress(read_table(spark, path, "embeddings"))
