"""Numbers of word pieces by greedy longest match, in linear time.

The vocabulary is a trie. Each node has a failure link: where to go on when no
longer piece is possible, and how many pieces are complete by then. So a word
is read once, character by character, and its pieces are counted without being
built. Only the distinct words of a block of texts are read.
"""

from __future__ import annotations

import json
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickguard.llm import text_blocks as tb

CACHED_WORDS = 1 << 17
END = 256  # stands after a word's last byte


def read_pieces(path: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """The vocabulary of a byte-level ``tokenizers`` JSON file as byte sequences, with END for ``word_end``."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Such files write printable Latin-1 characters as they are and the other bytes from U+0100 on, in order.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    pieces = []
    for text in vocabulary:
        body = text.removesuffix(word_end)
        if body and all(c in byte for c in body):
            pieces.append(tuple(byte[c] for c in body) + (END,) * (body != text))
    return pieces


class PieceCounter:
    """Count the pieces of words; a piece with END is one that only ends words."""

    def __init__(self, pieces):
        self._next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in [*pieces, (END,)]:  # a word's end needs no piece of its own
            node = 0
            for symbol in piece:
                if symbol not in self._next[node]:
                    self._next[node][symbol] = len(self._next)
                    self._next.append({})
                node = self._next[node][symbol]
            whole[node] = True
        self._link = [-1] * len(self._next)
        self._popped = [0] * len(self._next)
        level = [(0, symbol, node) for symbol, node in self._next[0].items()]
        while level:
            below = []
            for parent, symbol, node in level:
                if whole.get(node):
                    self._link[node] = 0
                    self._popped[node] = int(not (parent == 0 and symbol == END))
                else:
                    at, popped = self._link[parent], self._popped[parent]
                    while at >= 0 and symbol not in self._next[at]:
                        popped += self._popped[at]
                        at = self._link[at]
                    if at >= 0:
                        self._link[node], self._popped[node] = self._next[at][symbol], popped
                below += [(node, s, n) for s, n in self._next[node].items()]
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of the word; 1, for an unknown word, if pieces do not cover it."""
        step, link, popped = self._next, self._link, self._popped
        node = total = 0
        for symbol in (*word, END):
            while symbol not in step[node]:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = step[node][symbol]
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total


@tb.stage_cache
def _counter(path: str) -> tuple[PieceCounter, dict[int, int]]:
    return PieceCounter(read_pieces(path)), {}


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the word pieces of each text of ``docs`` (``doc_id``, ``text``).

    Words are runs of letters, single digits, and runs of other signs, in lower
    case; white space only separates. Returns ``doc_id``, ``n_words`` and
    ``n_tokens``, both 0 for a null or blank text. ``vocabulary`` is a file for
    ``read_pieces`` that every worker can read. Repeated rows are counted alike.
    """

    @tb.stage_task
    def count(batches):
        counter, known = _counter(vocabulary)
        for batch in tb.slices(batches):
            texts = batch.column(1).to_pylist()
            words, tokens = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for rows, held in tb.blocks(texts):
                cp = tb.lower_table()[tb.code_points(" ".join(held) + " ")]
                kind = tb.character_classes()[cp]
                change = np.flatnonzero((np.diff(kind, prepend=tb.SPACE) != 0) | (kind == tb.NUMBER))
                real = kind[change] != tb.SPACE
                starts, ends = change[real], np.append(change[1:], len(cp))[real]
                keys, example, word = np.unique(tb.SpanHashes(cp).of(starts, ends), return_index=True, return_inverse=True)
                keys = keys.tolist()
                for key, i in zip(keys, example.tolist()):
                    if key not in known:
                        known[key] = counter.count(cp[starts[i]:ends[i]].tobytes().decode("utf-32-le").encode())
                row = rows[np.searchsorted(np.cumsum([0, *(len(p) + 1 for p in held[:-1])]), starts, "right") - 1]
                words += np.bincount(row, minlength=len(texts))
                sizes = np.array([known[key] for key in keys], np.int64)[word] if keys else np.zeros(0, np.int64)
                np.add.at(tokens, row, sizes)
                if len(known) > 4 * CACHED_WORDS:  # the frequent words came first
                    kept = dict(islice(known.items(), CACHED_WORDS))
                    known.clear()
                    known.update(kept)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(tokens)],
                                             ["doc_id", "n_words", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text") \
        .mapInArrow(count, "doc_id long, n_words long, n_tokens long")
