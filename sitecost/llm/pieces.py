"""Varied but lossless SentencePiece segmentations by seeded merge-dropout.

A word starts as single characters. Candidate merges wait in an agenda, best
score first and leftmost among equals, and each one that comes up is skipped if
a hash of the seed, the document, its place and its piece is small enough. Every
occurrence of a word therefore draws its own skips, which give the same
segmentation on any machine, and another seed gives another one. Characters
without a piece become byte pieces, so decoding returns the text exactly.

Words are merged many at a time: a column of an array is a word, and each step
takes the best candidate of every column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from sys import maxunicode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Words up to the last of these lengths are merged as columns of arrays with so many rows; longer ones singly.
COLUMN_ROWS = (2, 4, 6, 8, 12, 16, 24, 40, 64)
ROW_BITS = 6
# Columns merged at once, few enough for the processor's cache.
COLUMNS = 8192
# Characters of short texts that are encoded together.
BLOCK_CHARS = 2_000_000
NEVER = 2**31 - 1
M64 = 2**64 - 1
SLOT_BITS = 20
# Odd constants that spread bits over 64.
PLACE, PIECE, MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93


def load_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """(piece, score) by id from a merge-type model with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()))
    if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece, _ in pieces):
        raise ValueError("this model has pieces that cross word ends")
    if "<0x00>" not in {piece for piece, _ in pieces}:
        raise ValueError("this model has no byte pieces, so it cannot keep every text")
    return pieces


class PairTable:
    """Finds the merge that joins two nodes, for whole arrays of pairs."""

    def __init__(self, pairs: dict[tuple[int, int], int], nodes: int) -> None:
        self.nodes = nodes
        bits = max(SLOT_BITS, (8 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NEVER, np.int32)
        left = np.array([a * nodes + b for a, b in pairs], np.int64)
        value = np.array(list(pairs.values()), np.int32)
        slot = self._slot(left)
        while len(left):
            # Of the pairs that want a free slot the first gets it; the others try the next one.
            _, first = np.unique(slot, return_index=True)
            first = first[self.keys[slot[first]] < 0]
            self.keys[slot[first]], self.values[slot[first]] = left[first], value[first]
            rest = np.ones(len(left), bool)
            rest[first] = False
            left, value, slot = left[rest], value[rest], (slot[rest] + 1) & self.last

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(PLACE)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge's value for each pair, or NEVER."""
        key = left.astype(np.int64) * self.nodes + right
        slot = self._slot(key)
        there = self.keys[slot]
        found = np.where(there == key, self.values[slot], np.int32(NEVER))
        lost = np.flatnonzero((there != key) & (there >= 0))
        key, slot = key[lost], slot[lost]
        while len(lost):
            slot = (slot + 1) & self.last
            there = self.keys[slot]
            same = there == key
            found[lost[same]] = self.values[slot[same]]
            on = ~same & (there >= 0)
            lost, key, slot = lost[on], key[on], slot[on]
        return found


class Segmenter:
    """Encodes and decodes with one vocabulary, dropout rate and seed."""

    def __init__(self, pieces: tuple[tuple[str, float], ...], dropout: float, seed: int) -> None:
        byte = re.compile(r"<0x([0-9A-F]{2})>")
        found = [byte.fullmatch(piece) for piece, _ in pieces]
        self.raw = [bytes([int(m[1], 16)]) if m else piece.replace(MARK, " ").encode() for m, (piece, _) in zip(found, pieces)]
        self.byte_ids = np.zeros(256, np.int32)
        for i, m in enumerate(found):
            if m:
                self.byte_ids[int(m[1], 16)] = i
        # The first three ids are the unknown, start and end marks.
        ids = {piece.replace(MARK, " "): i for i, (piece, _) in enumerate(pieces) if i > 2 and not found[i]}
        merges = sorted((text for text in ids if len(text) > 1), key=lambda text: (-pieces[ids[text]][1], ids[text]))
        self.rank = {text: place for place, text in enumerate(merges)}
        # Nodes are the pieces, then characters that only occur within pieces, then one for all other characters.
        self.node = dict(ids)
        for c in sorted({c for text in merges for c in text} - ids.keys()):
            self.node[c] = len(pieces) + len(self.node) - len(ids)
        self.known, self.other = len(pieces), len(pieces) + len(self.node) - len(ids)
        self.merged = np.array([ids[text] for text in merges], np.int32)
        self.of_char = np.full(maxunicode + 1, self.other, np.int32)
        for text, i in self.node.items():
            if len(text) == 1:
                self.of_char[ord(text)] = i
        splits = ((text[:i], text[i:], place) for text, place in self.rank.items() for i in range(1, len(text)))
        self.pairs = PairTable(
            {(self.node[a], self.node[b]): place << ROW_BITS for a, b, place in splits if a in self.node and b in self.node},
            self.other + 1,
        )
        # Neighbouring characters that no piece holds side by side are never merged, so words end between them.
        # Others may share a place here, which only makes words longer.
        self.beside = np.zeros(1 << SLOT_BITS, bool)
        inner = {text[i : i + 2] for text in merges for i in range(len(text) - 1)}
        if inner:
            at = np.array([[self.node[pair[0]], self.node[pair[1]]] for pair in inner], np.int32)
            self.beside[self._beside(at[:, 0], at[:, 1])] = True
        self.seed = seed
        self.limit = min(M64, int(dropout * 2**64))

    @staticmethod
    def _beside(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint32) * np.uint32(0x9E3779B1) + right.astype(np.uint32) * np.uint32(0x85EBCA77)) >> np.uint32(32 - SLOT_BITS)

    def _key(self, document: int) -> int:
        return xxhash.xxh64_intdigest(str(document), seed=self.seed & M64)

    def _merge_columns(self, part: np.ndarray, key: np.ndarray) -> None:
        """Merge the words in the columns of ``part``, in place; characters merged into the one before become -1.

        The last row must hold the node of other characters. ``key`` has the
        hash key of each word's first place.
        """
        rows, n = part.shape
        after = np.repeat(np.arange(1, rows + 1, dtype=np.int32), n)
        before = np.repeat(np.arange(-1, rows - 1, dtype=np.int32) % rows, n)
        agenda = np.full((rows, n), NEVER, np.int32)
        agenda[:-1] = self.pairs.find(part[:-1].ravel(), part[1:].ravel()).reshape(rows - 1, n)
        agenda[:-1] |= np.arange(rows - 1, dtype=np.int32)[:, None]
        waiting, node = agenda.reshape(-1), part.reshape(-1)
        limit = np.uint64(self.limit)
        while True:
            best = agenda.min(axis=0)
            word = np.flatnonzero(best != NEVER)
            if not len(word):
                return
            best = best[word]
            row, rank = best & ((1 << ROW_BITS) - 1), best >> ROW_BITS
            here = row * n + word
            waiting[here] = NEVER
            if self.limit:
                z = (key[word] + row.astype(np.uint64) * np.uint64(PLACE)) ^ (rank.astype(np.uint64) * np.uint64(PIECE))
                z = (z ^ (z >> np.uint64(32))) * np.uint64(MIX)
                z = (z ^ (z >> np.uint64(32))) * np.uint64(MIX)
                taken = np.flatnonzero(z >= limit)
                word, row, rank, here = word[taken], row[taken], rank[taken], here[taken]
            right = after[here] * n + word
            beyond = after[right]
            then = beyond * n + word
            merged = self.merged[rank]
            node[here], node[right] = merged, -1
            after[here], before[then] = beyond, row
            waiting[right] = NEVER
            ahead = before[here]
            prior = ahead * n + word
            count = len(word)
            new = self.pairs.find(np.concatenate((merged, node[prior])), np.concatenate((node[then], merged)))
            waiting[here], waiting[prior] = new[:count] | row, new[count:] | ahead

    def _merge_long(self, word: str, key: int) -> list[int]:
        """The nodes of one word as in a column of ``_merge_columns``, by a heap, whose time grows little faster than the word."""
        rank = self.rank
        part: list[str | None] = list(word)
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        agenda = [(rank[pair], i, pair) for i in range(len(part) - 1) if (pair := word[i : i + 2]) in rank]
        heapify(agenda)
        while agenda:
            place, i, merged = heappop(agenda)
            j = after[i]
            # A candidate is stale once either side has merged with another.
            if part[i] is None or j >= len(part) or part[j] is None or part[i] + part[j] != merged:
                continue
            z = ((key + i * PLACE) & M64) ^ (place * PIECE & M64)
            z = (z ^ z >> 32) * MIX & M64
            if (z ^ z >> 32) * MIX & M64 < self.limit:
                continue
            part[i], part[j] = merged, None
            after[i] = k = after[j]
            if k < len(part):
                before[k] = i
                if (pair := merged + part[k]) in rank:
                    heappush(agenda, (rank[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := part[h] + merged) in rank:
                heappush(agenda, (rank[pair], h, pair))
        return [-1 if p is None else self.node.get(p, self.other) for p in part]

    def encode_all(self, texts: list[str], documents: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids begin, with the end of the last."""
        whole = "".join(f" {text}" if text else "" for text in texts)
        starts = np.concatenate(([0], np.cumsum([len(text) + 1 if text else 0 for text in texts], dtype=np.int64)))
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.empty(0, np.int32), starts
        node = self.of_char[codes]
        opens = np.ones(len(node), bool)
        opens[1:] = ~self.beside[self._beside(node[:-1], node[1:])]
        opens[starts[:-1][starts[:-1] < len(node)]] = True
        begin = np.flatnonzero(opens)
        size = np.diff(begin, append=len(node))
        # Words of one character are done.
        begin, size = begin[size > 1], size[size > 1]
        text = np.searchsorted(starts, begin, "right") - 1
        keys = np.array([self._key(document) for document in documents], np.uint64)
        key = keys[text] + (begin - starts[text]).astype(np.uint64) * np.uint64(PLACE)
        shortest = 2
        for rows in COLUMN_ROWS:
            words = np.flatnonzero((size >= shortest) & (size <= rows))
            shortest = rows + 1
            for at in range(0, len(words), COLUMNS):
                some = words[at : at + COLUMNS]
                inside = np.arange(rows)[:, None] < size[some]
                places = (begin[some] + np.arange(rows)[:, None])[inside]
                part = np.full((rows + 1, len(some)), self.other, np.int32)
                part[:-1][inside] = node[places]
                self._merge_columns(part, key[some])
                node[places] = part[:-1][inside]
        for i in np.flatnonzero(size >= shortest).tolist():
            a, b = int(begin[i]), int(begin[i] + size[i])
            node[a:b] = self._merge_long(whole[a:b], int(key[i]))
        # Each place gives one id, none if merged into the one before, or those of its bytes.
        count = (node >= 0).astype(np.int64)
        bare = np.flatnonzero(node >= self.known)
        if len(bare):
            code = codes[bare]
            count[bare] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ends = np.concatenate(([0], np.cumsum(count)))
        ids = np.repeat(node, count)
        if len(bare):
            ids[np.repeat(node >= self.known, count)] = self.byte_ids[np.frombuffer(codes[bare].tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, ends[starts]

    def encode(self, text: str, document: int = 0) -> np.ndarray:
        """Piece ids of one text; ``document`` is part of what decides its skips."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were encoded from."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def segmenter(pieces: tuple[tuple[str, float], ...], dropout: float, seed: int) -> Segmenter:
    """A segmenter kept between a Python worker's tasks."""
    return Segmenter(pieces, dropout, seed)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about BLOCK_CHARS bytes of text, so that long texts do not pile up."""
    ends = np.cumsum([n or 0 for n in pc.binary_length(batch.column("text")).to_pylist()])
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_CHARS, "right")))
        yield batch.slice(at, to - at)
        at = to


def encode_documents(docs: DataFrame, pieces: tuple[tuple[str, float], ...], dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """doc_id, ids, n_pieces and lossless for every row, over whole texts.

    ``lossless`` tells that decoding the ids gave the text again. A null text
    gives null ids and an empty one no ids; both count as lossless. Repeated
    rows get the same ids. Other columns are not read; an empty table gives an
    empty result. The vocabulary travels with the tasks, so executors need no file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = segmenter(shared.value, dropout, seed)
        for part in (block for batch in batches for block in _blocks(batch)):
            texts = part.column("text").to_pylist()
            ids, at = ready.encode_all([text or "" for text in texts], [d or 0 for d in part.column("doc_id").to_pylist()])
            same = [ready.decode(ids[a:b]) == (text or "") for text, a, b in zip(texts, at.tolist(), at[1:].tolist())]
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids), mask=part.column("text").is_null())
            columns = [part.column("doc_id"), lists, pa.array(np.diff(at)), pa.array(same, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_pieces", "lossless"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, n_pieces bigint, lossless boolean")
