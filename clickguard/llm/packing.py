"""Packing of training examples into sequences of a fixed length.

A sequence has limits on its tokens, on its segments (pieces of examples) and
on its tokens that bear loss. It is filled by the dot-product heuristic for
vector bin packing: of the examples that fit, take the one whose demands,
weighted by the room left in each dimension, are largest. An example longer
than the room is cut when the sequence would otherwise need padding.

Each task packs its own rows, so nothing is shuffled. A sequence that cannot be
filled ends at a power of two instead; only the last ones of a task do so.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm import text_blocks as tb
from clickguard.llm.token_ids import encoder


@dataclass
class Limits:
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    padding: int = 8  # tokens of padding that are not worth a cut


class Packer:
    """Examples are (key, tokens, tokens before the first that bears loss); pieces come out with their place."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self._keys: list = []
        self._todo = np.zeros((0, 3), np.int64)  # next token, end, first that bears loss
        self._sequence = 0

    def add(self, examples: list[tuple]) -> None:
        rows = np.array([(0, n, loss_from) for _, n, loss_from in examples], np.int64).reshape(-1, 3)
        self._keys += [key for key, _, _ in examples]
        self._todo = np.concatenate([self._todo, rows])

    def pack(self, last: bool = False) -> list[tuple]:
        """Pieces (key, start, length, sequence, offset). Unless ``last``, a few examples wait for more."""
        lim, out = self.limits, []
        todo, live = self._todo, np.ones(len(self._todo), bool)
        left = int((todo[:, 1] - todo[:, 0]).sum())
        live &= todo[:, 1] > todo[:, 0]
        while left >= (1 if last else 4 * lim.tokens):
            held, room, loss_room = [], lim.tokens, lim.loss_tokens
            rows = np.flatnonzero(live)
            need = todo[rows, 1] - todo[rows, 0]
            loss = todo[rows, 1] - np.maximum(todo[rows, 0], todo[rows, 2])
            loss = np.maximum(loss, 0)
            free = np.ones(len(rows), bool)
            while room and len(held) < lim.segments and free.any():
                fits = free & (need <= room) & (loss <= loss_room)
                score = need * (room / lim.tokens ** 2) + loss * (loss_room / lim.loss_tokens ** 2) \
                    + (lim.segments - len(held)) / lim.segments ** 2
                if fits.any():
                    k = int(np.where(fits, score, -1.0).argmax())
                    take = int(need[k])
                elif room > lim.padding:
                    k = int(np.where(free, need, -1).argmax())
                    start, _, loss_from = todo[rows[k]]
                    take = int(min(need[k], room, max(0, loss_from - start) + loss_room))
                    if not take:
                        break
                else:
                    break
                start, _, loss_from = todo[rows[k]].tolist()
                held.append((rows[k], start, take))
                room -= take
                loss_room -= max(0, start + take - max(start, loss_from))
                free[k] = False
            length = lim.tokens - room
            if room > lim.padding:  # end at a power of two; what is behind it stays for other sequences
                length = 1 << (length.bit_length() - 1)
            offset = 0
            for row, start, take in held:
                take = min(take, length - offset)
                if not take:
                    break
                out.append((self._keys[row], start, take, self._sequence, offset))
                todo[row, 0] += take
                live[row] = todo[row, 0] < todo[row, 1]
                offset += take
            left -= length
            self._sequence += 1
        self._keys = [key for key, stays in zip(self._keys, live) if stays]
        self._todo = todo[live]
        return out


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1,
                   prompt: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into training sequences.

    A document's tokens are the ids of its text and ``end_id``; a null text
    counts as empty. With ``prompt``, the ids of that column stand before them
    and bear no loss. Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` in the document's ids, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` and, unless
    ``with_ids`` is false, ``ids``. ``tokenizer`` is a ``tokenizers`` JSON file
    that every worker can read. Rows that repeat an id are packed as often.
    """
    rows = docs.select("doc_id", "text", F.col(prompt) if prompt else F.lit(None).cast("string").alias("prompt"))
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    fields += ", ids array<int>" if with_ids else ""

    @tb.stage_task
    def pack(batches):
        ids_of, packer = encoder(tokenizer), Packer(limits)
        base = TaskContext.get().partitionId() << 33
        waiting: dict[int, tuple] = {}
        count = 0

        def pieces(last):
            packed = packer.pack(last)
            columns = [[] for _ in range(8)]
            for key, start, length, sequence, offset in packed:
                doc_id, ids = waiting[key]
                piece = ids[start:start + length]
                values = (doc_id, start, length, zlib.crc32(piece.astype("<u4").tobytes()), len(ids), base + sequence, offset)
                for column, value in zip(columns, (*values, piece)):
                    column.append(value)
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            if with_ids:
                arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                       "sequence_id", "offset", "ids"][:len(arrays)])

        for batch in tb.slices(batches):
            for part in (batch.slice(a, 1000) for a in range(0, len(batch), 1000)):
                ids, texts, prompts = (part.column(i).to_pylist() for i in range(3))
                examples = []
                for doc_id, head, body in zip(ids, ids_of.encode(prompts), ids_of.encode(texts)):
                    tokens = np.concatenate([head, body, np.array([end_id], np.uint32)])
                    waiting[count] = (doc_id, tokens)
                    examples.append((count, len(tokens), len(head)))
                    count += 1
                packer.add(examples)
                yield pieces(last=False)
                waiting = {key: waiting[key] for key in packer._keys}
        yield pieces(last=True)

    return rows.mapInArrow(pack, fields)
