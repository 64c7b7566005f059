"""Held-out accuracy and rejection on languages made up for the test."""

import os
import random

import pytest

from sitecost.llm import language

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ver ein keit".split(), "cc": "ção nh lh es ou".split()}


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        name = rng.choice(["aa", "aa", "aa", "bb", "cc"])
        word = lambda: "".join(rng.choice(SYLLABLES[name]) for _ in range(rng.randint(1, 3)))
        yield i, " ".join(word() for _ in range(rng.randint(3, 60))), name


def test_held_out_accuracy_and_rejection(spark):
    labelled = spark.createDataFrame([(*row, "x") for row in texts(400, 1)], "doc_id bigint, text string, lang string, score string")
    model = language.train(labelled)
    rows = list(texts(300, 2))
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), model).collect()}
    assert sum(got[i].lang_pred == name for i, _, name in rows) >= 0.97 * len(rows)
    assert sum(got[i].rejected for i, _, _ in rows) <= 0.02 * len(rows)
    assert all(0 <= r.score <= 1 for r in got.values())
    odd = [(1, None), (2, "123 !"), (3, ""), (4, "これは日本語の文章です"), (4, "これは日本語の文章です"), (None, "ka lo mi")]
    found = language.identify(spark.createDataFrame(odd, "doc_id bigint, text string"), model).collect()
    assert [r.lang_pred for r in found if r.doc_id in (1, 2, 3)] == ["und"] * 3
    assert [r.rejected for r in found if r.doc_id in (1, 2, 3, 4)] == [True] * 5
    assert [r.lang_pred for r in found if r.doc_id is None] == ["aa"]


def test_sample_is_bounded_and_empty_tables_work(spark):
    docs = spark.createDataFrame(list(texts(500, 3)), "doc_id bigint, text string, lang string")
    assert language.train(docs, sample_rows=60).languages == ["aa", "bb", "cc"]
    empty = language.train(docs.limit(0))
    assert empty.predict("ka lo") == ("und", 0.0, False)
    assert language.identify(docs.limit(0), empty).collect() == []


def test_rare_languages_are_sampled(spark):
    rows = [(i, "ka lo mi tu", "aa") for i in range(5000)] + [(i, "sch ung ver ein", "bb") for i in range(5000, 5010)]
    model = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample_rows=40)
    assert model.languages == ["aa", "bb"]


@pytest.mark.parametrize("unknown", ["en", "de", "es"])
def test_texts_in_a_language_not_learned_are_rejected(spark, unknown):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.where("lang is not null and text is not null")
    model = language.train(docs.where("doc_id % 3 > 0").where(docs["lang"] != unknown))
    found = language.identify(docs.where("doc_id % 3 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    foreign = [r.rejected for r in found if r.lang == unknown]
    known = [r.rejected for r in found if r.lang != unknown]
    assert sum(foreign) >= 0.9 * len(foreign) > 0
    assert sum(known) <= 0.01 * len(known) + 1


def test_parts_in_several_learned_languages_are_no_unknown_language():
    rows = list(texts(400, 5))
    model = language.fit([text for _, text, _ in rows], [name for _, _, name in rows])
    mixed = [" ".join(rows[i + k][1] for k in range(5)) for i in range(0, 300, 5)]
    assert not any(model.predict(text)[2] for text in mixed)
