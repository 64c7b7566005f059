"""Clean a document table for language-model training, stage by stage.

Every stage takes (spark, docs, path), where path holds the other tables, and
returns documents again; the last returns them encoded. ``run`` writes each
stage's result to the shared checkpoint folder and reads it back, so a lost
executor costs no more than one stage, and removes a stage's files once the
next stage has written its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecost.llm import contamination, language, line_chunks, pieces, queries, simhash
from sitecost.llm.shared import read_table, text_hash
from sitecost.plans.storage import shared_dir


def by_text(docs: DataFrame) -> DataFrame:
    """Texts under their hash, for stages that judge a document by its text alone."""
    return docs.select(text_hash(docs).alias("doc_id"), "text")


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for those with a text in ``found``, whose doc_id is that of ``by_text``."""
    gone = found.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, text_hash(docs) == gone["_gone"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents whose text is in none of the learned languages."""
    model = language.train(docs.where(~queries.held_out()))
    return without(docs, language.identify(by_text(docs), model).where("rejected"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut passages out of all documents but the first that has them."""
    kept = line_chunks.without_repeated_chunks(docs).drop("removed_chunks")
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, contamination.contained_items(by_text(docs), read_table(spark, path, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Turn texts into piece ids under merge-dropout."""
    vocabulary = pieces.load_pieces(queries.vocabulary_file())
    return pieces.encode_documents(docs, vocabulary, queries.DROPOUT, queries.SEED)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", remove_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("encoding", encode),
]


def remove_written(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run wrote, in whatever store it is."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages applied to the documents table under ``path``."""
    docs = read_table(spark, path, "documents")
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_written(spark, f"{folder}/{number - 1}")
    return docs
