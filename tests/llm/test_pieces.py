"""Segmentations against the sentencepiece library, round trips and seeds."""

import os
import random

import numpy as np
import pytest

from sitecost.llm import pieces

TEXTS = ["", " ", "Hello world", " a  b\n\tc ", "ção ß 😀\x00", "x\r\n", "a" * 500, "   \n  x", "it's 1234.5%", "word" * 40 + " end"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return pieces.load_pieces(model_file)


def test_without_dropout_equals_the_library(vocabulary, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = pieces.Segmenter(vocabulary, 0.0, 0)
    for text in TEXTS:
        assert plain.encode(text).tolist() == library.encode(text)


def test_dropout_varies_by_seed_and_decodes_exactly(vocabulary):
    rng = random.Random(1)
    texts = TEXTS + ["▁ a▁b", "".join(chr(rng.choice([32, 10, 97, 233, 0x2581, 0x1F600])) for _ in range(2000))]
    seen = set()
    for seed in range(6):
        segmenter, again = (pieces.Segmenter(vocabulary, 0.3, seed) for _ in range(2))
        for text in texts:
            ids = segmenter.encode(text, 5)
            assert segmenter.decode(ids) == text
            assert ids.tolist() == again.encode(text, 5).tolist()
        seen.add(tuple(segmenter.encode("A considerable international organisation").tolist()))
    assert len(seen) > 3


def plain_merge(segmenter, word, skip):
    """One word merged pair by pair; ``skip`` decides on every candidate that comes up."""
    part, skipped = list(word), set()
    while True:
        pairs = [(segmenter.rank[a + b], i) for i, (a, b) in enumerate(zip(part, part[1:])) if a + b in segmenter.rank]
        starts = [sum(map(len, part[:i])) for i in range(len(part))]
        waiting = [(rank, i) for rank, i in pairs if (starts[i], rank) not in skipped]
        if not waiting:
            return tuple(part)
        rank, i = min(waiting)
        if skip():
            skipped.add((starts[i], rank))
        else:
            part[i : i + 2] = [part[i] + part[i + 1]]


def test_words_merge_alike_in_columns_and_singly(vocabulary):
    rng = random.Random(8)
    segmenter = pieces.Segmenter(vocabulary, 0.2, 3)
    for _ in range(300):
        word = "".join(rng.choice("aeinrstq") for _ in range(rng.randint(2, pieces.COLUMN_ROWS[-1])))
        key = rng.getrandbits(64)
        part = np.full((len(word) + 1, 1), segmenter.other, np.int32)
        part[:-1, 0] = [segmenter.node[c] for c in word]
        segmenter._merge_columns(part, np.array([key], np.uint64))
        assert part[:-1, 0].tolist() == segmenter._merge_long(word, key)


def test_every_occurrence_draws_its_own_skips(vocabulary):
    segmenter = pieces.Segmenter(vocabulary, 0.1, 1)
    word = " international"
    alone = {tuple(segmenter.encode(word[1:], document).tolist()) for document in range(3000)}
    assert len(alone) > 10
    ids = segmenter.encode((word * 20000)[1:], 7).tolist()
    texts = [segmenter.raw[at].decode() for at in ids]
    ends = [i for i, text in enumerate(texts) if text.startswith(" ")] + [len(ids)]
    drawn = [tuple(texts[a:b]) for a, b in zip(ends, ends[1:])]
    assert len(drawn) == 20000 and len(set(drawn)) > 10
    # As frequent as when each candidate is skipped by a draw of its own.
    rng = random.Random(4)
    single = [plain_merge(segmenter, word, lambda: rng.random() < 0.1) for _ in range(20000)]
    for found in {*single[:50], plain_merge(segmenter, word, lambda: False)}:
        assert abs(drawn.count(found) - single.count(found)) < 400


def test_texts_encode_alike_together_and_alone(vocabulary):
    segmenter = pieces.Segmenter(vocabulary, 0.1, 1)
    ids, at = segmenter.encode_all(TEXTS, list(range(len(TEXTS))))
    for i, text in enumerate(TEXTS):
        assert ids[at[i] : at[i + 1]].tolist() == segmenter.encode(text, i).tolist()


def test_long_words_draw_skips_in_one_go(vocabulary):
    segmenter = pieces.Segmenter(vocabulary, 0.1, 1)
    text = "international" * 20000 + " end"
    found = [segmenter.encode(text, document) for document in (1, 2)]
    assert all(segmenter.decode(ids) == text for ids in found)
    assert found[0].tolist() != found[1].tolist()
    assert len(found[0]) > 1.1 * len(pieces.Segmenter(vocabulary, 0.0, 1).encode(text))


def test_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b", 1), (1, "a b", 2), (None, None, None), (2, "", 3)], "doc_id bigint, text string, ids int")
    got = pieces.encode_documents(docs, vocabulary, 0.1, 1).collect()
    assert all(r.lossless for r in got)
    assert sorted(r.n_pieces for r in got)[:2] == [0, 0]
    assert [r.ids for r in got if r.doc_id is None] == [None]
    assert pieces.encode_documents(docs.limit(0), vocabulary).collect() == []
