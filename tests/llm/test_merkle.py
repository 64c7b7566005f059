"""Tree fingerprints against hashes and edits worked out in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from sitecost.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root(text):
    sections = [[sha(p) for p in s.split("\n")] for s in text.split("\n\n")]
    return sha("".join(sha("".join(s)) for s in sections))


def rows(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


def test_edits_follow_the_next_lower_id(spark):
    rng = random.Random(3)
    ids = [-(2**40), -5, 0, 1, 255, 256, 257, 700, 2**20, 2**33, 2**33 + 1, 2**62]
    texts = {i: " ".join(rng.choice(["né", "b\n", "c", "😀", "e\n\n"]) for _ in range(rng.randint(0, 90))) for i in ids}
    texts[1] = None
    got = {r.doc_id: r for r in merkle.edited_fingerprints(rows(spark, texts)).collect()}
    assert len(got) == len(ids)
    for k, i in enumerate(ids):
        text, after = texts[i] or "", texts[ids[k - 1]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == sha(edited)
        assert got[i].fingerprint[:64] == root(text)
        assert got[i].edited_fingerprint[:64] == root(edited)
        assert (got[i].near_edited == 1.0) == (text == edited)
        assert (got[i].near_next == 1.0) == (text == after)
        assert 0 <= got[i].near_next <= 1


def test_branches_locate_an_edit(spark):
    paragraphs = [" ".join(f"{k}w{j}" for j in range(30)) for k in range(9)]
    changed = list(paragraphs)
    changed[4] = changed[4].replace("4w20", "other")
    df = spark.createDataFrame([("\n".join(paragraphs), "\n".join(changed))], "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    near, where = df.select(merkle.likeness(a, b), merkle.changed_paragraphs(a, b)).first()
    assert where == [4]
    assert 0.9 < near < 1


def test_edits_of_a_text_with_very_many_lines_are_located(spark):
    # Several pieces a line, as the 32 bits kept of a single piece may equal another line's.
    lines = [" ".join(f"{i % 90_000}w{j}" for j in range(24)) for i in range(100_000)]
    changed = [line.replace("w", "x") if i % 2 else line for i, line in enumerate(lines)]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(changed))], "a string, b string")
    where = df.select(merkle.changed_paragraphs(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))).first()[0]
    assert where == list(range(1, 100_000, 2))


def test_single_repeated_and_missing_rows(spark):
    one = merkle.edited_fingerprints(rows(spark, {9: "abcd"})).first()
    assert one.edited_sha256 == sha("abab") and one.near_next == 1.0
    twice = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "y"), (None, "cd", None)], "doc_id bigint, text string, mark string")
    assert merkle.edited_fingerprints(twice).count() == 3
    assert merkle.edited_fingerprints(rows(spark, {})).collect() == []


def test_very_long_line_and_word(spark):
    texts = {1: "x" * 300_000, 2: "word " * 60_000}
    got = {r.doc_id: r for r in merkle.edited_fingerprints(rows(spark, texts)).collect()}
    assert all(got[i].fingerprint[:64] == root(t) for i, t in texts.items())
