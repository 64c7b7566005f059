"""Catalog inputs for items with unknown codes, by likeness of description."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sitecost.operators.quality import normalized_code
from sitecost.sources.schemas import IK


@pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Lower case without combining marks, which Spark has no function for."""

    def plain(text: str | None) -> str | None:
        if text is None or text.isascii():
            return text and text.lower()
        parts = unicodedata.normalize("NFD", text)
        lower = "".join(c for c in parts if unicodedata.category(c)[0] != "M").lower()
        return "".join(c for c in lower if unicodedata.category(c)[0] != "M")

    return texts.map(plain, na_action="ignore")


def words(description: Column) -> Column:
    """The distinct words of a description in order; null if there is none."""
    found = F.array_sort(F.array_distinct(F.regexp_extract_all(without_accents(description), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))
    return F.when(F.size(found) > 0, found)


def _rarest(sets: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """``sets`` with ``ranked``, their words from the rarest on, and one row per ``word`` of its start.

    Two sets that share ``least`` of their words share a word among the first
    n - least * n + 1 of each, n being the set's own size.
    """
    each = sets.select("words", F.explode("words").alias("word")).join(counts, "word", "left")
    place = F.struct(F.coalesce("n_sets", F.lit(0)).alias("n_sets"), "word")
    ranked = each.groupBy("words").agg(F.array_sort(F.collect_list(place))["word"].alias("ranked"))
    size = F.size("ranked")
    # The small allowance keeps a rounded product from ending the start too early.
    length = size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 1
    start = ranked.withColumn("start", F.slice("ranked", F.lit(1), length))
    return start.withColumn("word", F.explode("start"))


def match_item_descriptions(items: DataFrame, catalog: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """The most similar catalog input for every item whose code is in no catalog row.

    Similarity is the share of words in both descriptions among those in
    either; accents, case, order and punctuation play no part. Equal
    descriptions are compared once, and only with those that share one of
    their rarest words, which every pair of at least ``min_similarity`` does.
    Ties take the lowest code. Items without a match keep a NULL code.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be over 0 and at most 1")
    known = catalog.select(normalized_code(F.col("input_code")).alias("_code"))
    unknown = items.join(known, normalized_code(items["input_code"]) == known["_code"], "left_anti")
    unknown = unknown.select(*IK, "input_code", words(F.col("description")).alias("words"))

    inputs = catalog.select("input_code", words(F.col("description")).alias("words")).where("words IS NOT NULL")
    inputs = inputs.groupBy("words").agg(F.min("input_code").alias("code"), F.count("*").alias("n"))
    counts = inputs.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_sets"))

    wanted = unknown.where("words IS NOT NULL").select("words").distinct()
    left = _rarest(wanted, counts, min_similarity).select("word", "words", F.col("start").alias("left_start"))
    right = _rarest(inputs, counts, min_similarity).select("word", F.col("words").alias("input_words"), F.col("start").alias("right_start"))
    # A pair meets at every word that both starts share; the first of them counts.
    pairs = left.join(right, "word").where(F.get(F.array_intersect("left_start", "right_start"), F.lit(0)) == F.col("word"))
    both = F.size(F.array_intersect("words", "input_words"))
    similar = pairs.withColumn("similarity", both / (F.size("words") + F.size("input_words") - both))
    similar = similar.where(F.col("similarity") >= min_similarity)

    codes = similar.join(inputs.withColumnRenamed("words", "input_words"), "input_words")
    equal = codes.groupBy("words", "similarity").agg(F.min("code").alias("code"), F.sum("n").alias("n"))
    best = equal.groupBy("words").agg(F.max(F.struct("similarity", "code", "n")).alias("best"))
    return unknown.join(best, "words", "left").select(
        *IK,
        "input_code",
        F.col("best.code").alias("catalog_code"),
        F.col("best.similarity").alias("similarity"),
        F.coalesce("best.n", F.lit(0)).alias("n_equal"),
    )
