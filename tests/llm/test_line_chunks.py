"""Removed passages against a plain scan in document order."""

import random

from sitecost.llm.line_chunks import without_repeated_chunks

SCHEMA = "doc_id bigint, text string, _gone string, removed_chunks string"


def corpus():
    rng = random.Random(11)
    line = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice([0, 1, 6, 12, 12, 70])))
    shared = [[line() for _ in range(rng.choice([1, 6, 12]))] for _ in range(12)]
    texts = {}
    for i in range(80):
        lines = [line() for _ in range(rng.randint(0, 8))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(lines))
            lines[at:at] = rng.choice(shared)
        texts[i * 3] = "\n".join(lines)
    texts[1000], texts[1001] = texts[9], None
    return texts


def places(text):
    """(first line, last line, bytes) of every two neighbouring filled lines and every long line."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    spans = list(zip(filled, filled[1:])) + [(i, i) for i in filled if len(lines[i].split(" ")) >= 50]
    return [(a, b, "\n".join(lines[a : b + 1])) for a, b in sorted(spans)]


def passages(text, spans):
    """``spans`` joined where they share a line, less those under 30 words."""
    runs = []
    for a, b in sorted(spans):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    lines = text.split("\n")
    return [(a, b) for a, b in runs if len(" ".join(lines[a : b + 1]).split()) >= 30]


def test_passages_stay_only_where_they_come_first(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA)
    first, expected, removed = {}, {}, 0
    for i in sorted(texts):
        if texts[i] is None:
            expected[i] = None
            continue
        spans = []
        for a, b, passage in places(texts[i]):
            owner, end = first.setdefault(passage, (i, b))
            if owner != i or a > end:
                spans.append((a, b))
        runs = passages(texts[i], spans)
        removed += len(runs)
        lost = {at for a, b in runs for at in range(a, b + 1)}
        expected[i] = "\n".join(line for at, line in enumerate(texts[i].split("\n")) if at not in lost)
    got = without_repeated_chunks(docs).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert sum(r.removed_chunks for r in got) == removed > 20
    assert {r._gone for r in got} == {"x"}


def test_short_lines_shared_by_different_documents_are_removed_whole(spark):
    rng = random.Random(5)
    line = lambda words: " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))
    rows, expected = [], {}
    for i in range(0, 100, 2):
        passage = [line(20), line(20), "", line(20)]
        for n in (i, i + 1):
            before, after = [line(5), line(5)], [line(5), line(5)]
            rows.append((n, "\n".join(before + passage + after), None, None))
            expected[n] = rows[-1][1] if n == i else "\n".join(before + after)
    got = without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == expected


def test_short_lines_that_many_documents_share_stay(spark):
    ends = ["                        }", "                    }", "                }", "            }", "}"]
    code = [f"void run{i}() {{\n    call({i});\n" + "\n".join(ends) for i in range(3)]
    form = "Do you smoke?\nYes\nNo\nDo you drive?\nYes\nNo"
    rows = [(i, text, None, None) for i, text in enumerate([*code, form, form + "\nThanks"])]
    got = without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.text, r.removed_chunks) for r in got} == {(r[0], r[1], 0) for r in rows}


def test_long_line_repeated_among_others_is_removed(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    docs = spark.createDataFrame([(1, f"a\n{passage}\nb", None, None), (2, f"c\n{passage}\nd", None, None)], SCHEMA)
    got = {r.doc_id: r.text for r in without_repeated_chunks(docs).collect()}
    assert got == {1: f"a\n{passage}\nb", 2: "c\nd"}


def test_short_lines_repeated_rows_nulls_and_no_rows(spark):
    rows = [(1, "x", None, None), (2, "x", None, None), (3, "a b\nc d\ne f", None, None), (3, "a b\nc d\ne f", None, None), (None, "a b\nc d\ne f", None, None), (5, "", None, None)]
    got = without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text for r in got) == sorted(r[1] for r in rows)
    assert without_repeated_chunks(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_under_one_id_lose_only_their_own_repeats(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    other = " ".join(f"q{i}" for i in range(55))
    rows = [(1, passage, None, None), (2, f"a\n{passage}\nb", None, None), (2, f"a\n{other}\nb", None, None)]
    got = without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text for r in got) == sorted([passage, "a\nb", f"a\n{other}\nb"])
