"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its subwords (three and four characters,
word ends included, hashed into a fixed table), and a linear softmax over that
mean gives the language. Both are trained by stochastic gradient descent in
numpy on a bounded sample of labelled texts. Part of the sample sets a
temperature, so that scores are probabilities.

The softmax always favours some learned language, so it cannot tell that a text
is in none of them. That is judged by how common the text's subwords are in the
learned languages. Texts of the sample calibrate the limit: each language in
turn is taken for unknown, and the limit lies between how common its subwords
then look and how common those of known languages do.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 17
DIMENSIONS = 16
EPOCHS = 8
# A training sample holds about so many texts, an equal share from each language, each up to so many characters.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 50_000
# Share of texts in known languages that rejection may cost, and of texts in unknown ones that it may miss.
REJECTED_SHARE = 0.001
MISSED_SHARE = 0.05
UNKNOWN = "und"
SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Each code point if it is a letter, or else a space."""
    return np.array([i if chr(i).isalpha() else SPACE for i in range(sys.maxunicode + 1)], np.uint32)


def subwords(text: str | None) -> np.ndarray:
    """Table positions of the text's subwords; empty when it has no letter."""
    codes = _letters()[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)]
    space = codes == SPACE
    codes = codes[~(space & np.concatenate(([False], space[:-1])))].astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - BUCKET_BITS)
    three = (codes[:-2] * np.uint64(1 << 42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
    four = (three[:-1] * mix) ^ codes[3:]
    return np.concatenate([(part * mix >> shift).astype(np.int64) for part in (three, four)])


@dataclass(frozen=True)
class Model:
    """``table`` holds each subword's share of every language's score, and last how common it is (log)."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_common: float = -np.inf

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability, and whether the text is in none of the learned languages.

        ``und`` and 0 when there is nothing to tell the language from. Such a
        text is rejected, unless no language was learned at all.
        """
        at = subwords(text)
        if not len(at) or not self.languages:
            return UNKNOWN, 0.0, bool(self.languages)
        # Blocks bound the memory that a very long text takes.
        total = sum(self.table[at[i : i + 65536]].sum(axis=0, dtype=np.float64) for i in range(0, len(at), 65536))
        mean = total / len(at)
        p = _softmax((mean[:-1] + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(mean[-1] < self.least_common)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _common(shares: np.ndarray) -> np.ndarray:
    """Log of how common each subword is in the language that has it most; a row of ``shares`` is a language."""
    return np.log(shares.max(axis=0, initial=0) + 0.05 / shares.shape[1]).astype(np.float32)


def _limit(shares: np.ndarray, texts: list[tuple[np.ndarray, int]]) -> float:
    """How common a text's subwords must be on average for it to be in a known language."""
    common = _common(shares)
    known = float(np.quantile([common[at].mean() for at, _ in texts], REJECTED_SHARE))
    unknown = []
    for language in range(len(shares)) if len(shares) > 1 else ():
        others = _common(np.delete(shares, language, axis=0))
        if left_out := [others[at].mean() for at, label in texts if label == language]:
            unknown.append(float(np.quantile(left_out, 1 - MISSED_SHARE)))
    # Where the two overlap, texts in known languages are kept.
    return min(known, (known + max(unknown)) / 2) if unknown else known


def fit(texts: list[str], labels: list[str], seed: int = 7) -> Model:
    """Train on labelled texts; every fifth one calibrates instead."""
    languages = sorted(set(labels))
    known = [(at, languages.index(label)) for text, label in zip(texts, labels) if len(at := subwords(text))]
    if not known:
        return Model([], np.zeros((0, 1)), np.zeros(0))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(known))
    held, used = order[::5] if len(known) >= 50 else order, order[np.arange(len(order)) % 5 > 0] if len(known) >= 50 else order
    rows = []
    for i in used:
        at, count = np.unique(known[i][0], return_counts=True)
        rows.append((at, (count / count.sum()).astype(np.float32), known[i][1]))
    shares = np.bincount([r[2] for r in rows], minlength=len(languages)) / len(rows)
    # Unseen subwords keep an embedding of zero, so they speak for no language.
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = 0.2 * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(rows)):
            at, mean, label = rows[i]
            hidden = mean @ embeddings[at]
            error = _softmax(hidden @ weights + bias)
            error[label] -= 1
            error *= min(4.0, 1 / (len(languages) * shares[label]))
            back = weights @ error
            weights -= rate * 0.1 * np.outer(hidden, error)
            bias -= rate * 0.01 * error
            # The step is divided by the length of the mean, so long texts teach as much as short ones.
            embeddings[at] -= np.outer(mean * (rate / float(mean @ mean)), back)
    table = embeddings @ weights
    scores = np.array([table[known[i][0]].mean(axis=0) + bias for i in held])
    truth = np.array([known[i][1] for i in held])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    common = np.zeros((len(languages), 1 << BUCKET_BITS))
    for at, mean, label in rows:
        common[label, at] += mean
    common /= np.maximum(common.sum(axis=1, keepdims=True), 1e-9)
    least = _limit(common, [known[i] for i in held])
    return Model(languages, np.column_stack((table, _common(common))), bias, temperature, least)


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Fit on about ``sample_rows`` rows with text and lang, chosen by a hash of doc_id.

    Every language gives the same number of rows, or all it has, so rare ones
    are learned too. Longer texts than ``sample_chars`` do not train. Only this
    sample reaches the Spark driver, so its size is bounded whatever the table's.
    """
    labelled = labelled.where("lang is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("_rows"))
    each = sample_rows / max(counts.count(), 1)
    usable = labelled.where("text is not null").where(F.length("text") <= sample_chars).select("doc_id", "text", "lang")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(2**30)) < F.lit(2**30 * each) / F.col("_rows")
    usable = usable.join(counts, "lang").where(draw)
    rows = sorted(usable.select("doc_id", "text", "lang").collect(), key=lambda r: (r["doc_id"] or 0, r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row, from its whole text alone.

    ``lang_pred`` is a learned language, or ``und`` with score 0 when the text
    is null or has no letter (or nothing was learned). ``rejected`` marks those
    and texts whose subwords are too rare in all learned languages; a model
    that learned nothing rejects nothing. Repeated rows stay; other columns are
    not read; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in batch.column("text").to_pylist()]
            columns = [
                batch.column("doc_id"),
                pa.array([name for name, _, _ in found], pa.string()),
                pa.array([score for _, score, _ in found], pa.float64()),
                pa.array([rejected for _, _, rejected in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double, rejected boolean")
