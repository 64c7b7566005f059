"""The chained stages on a small corpus with odd rows among its documents."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of the small tables, and made-up rows that repeat ids, texts and a benchmark item."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    clean = docs.where("lang = 'en' and n_chars between 300 and 3000").orderBy("doc_id").first()["text"]
    item = benchmark.orderBy("item_id").first()["text"]
    words = clean.split()
    fresh = " ".join(words[::-1])
    rows = [
        (-1, fresh, "en", None, None),
        (-1, fresh, "en", None, None),
        (-1, "12345 67890", None, None, None),
        (None, "?! 123", None, None, None),
        (None, None, None, None, None),
        (-2, f"{' '.join(words[::-2])}\n{item}", "en", None, None),
        (-2, " ".join(words[1::2] + words[::3]), "en", None, None),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.unionByName(spark.createDataFrame(rows, SCHEMA)).write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_judge_rows_that_share_an_id_one_by_one(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    made = docs.where("doc_id < 0 or doc_id is null")

    known = corpus_pipeline.keep_known_languages(spark, docs, corpus)
    assert known.columns == docs.columns
    assert sorted(r.doc_id for r in known.where("doc_id < 0 or doc_id is null").collect()) == [-2, -2, -1, -1]

    single = corpus_pipeline.keep_one_of_near_duplicates(spark, made.where("doc_id = -1"), corpus)
    assert single.count() == 2

    clean = corpus_pipeline.drop_contaminated(spark, made.where("doc_id = -2"), corpus)
    assert [r.text.count("\n") for r in clean.collect()] == [0]


def test_run_encodes_what_all_stages_keep(spark, corpus):
    encoded = corpus_pipeline.run(spark, corpus)
    assert encoded.where("not lossless or ids is null").count() == 0
    assert encoded.where("doc_id = -1").count() == encoded.where("doc_id = -2").count() == 1
    assert encoded.count() > 100


def test_documents_stay_where_no_language_was_learned(spark, corpus):
    docs = spark.createDataFrame([(1, "some text", None, "a", 9), (2, None, None, None, None)], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, corpus).count() == 2
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), corpus).count() == 0
