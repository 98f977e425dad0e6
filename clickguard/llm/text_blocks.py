"""Whole texts as blocks of code points, for vectorised work inside Spark tasks.

Texts are laid end to end in blocks of a bounded number of characters, so a
task's memory depends on the block size and not on the number of texts. A text
longer than a block is cut at a single space between two other characters,
where neither words nor tokens continue.
"""

from __future__ import annotations

import ctypes
import gc
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

BLOCK_CHARS = 1 << 19
OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1

_stage: int | None = None
_stage_caches: list = []


def stage_cache(build: Callable) -> Callable:
    """Keep the last result of ``build`` for the tasks of one stage."""
    cached = lru_cache(maxsize=1)(build)
    _stage_caches.append(cached)
    return cached


def _release() -> None:
    """Give freed memory back to the system; allocators keep much of it otherwise."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def stage_task(work: Callable) -> Callable:
    """A function over a task's batches that leaves little memory behind.

    Python workers outlive the stage they were started for. So the first task of
    another stage drops what the one before kept, and each task ends by giving
    its freed memory back. Otherwise every stage of a long job would add to its executors' memory.
    """
    @wraps(work)
    def run(batches):
        enter_stage()
        yield from work(batches)
        _release()
    return run


def enter_stage() -> None:
    """Drop the caches of an earlier stage."""
    global _stage
    stage = TaskContext.get().stageId()
    if stage != _stage:
        for cache in _stage_caches:
            cache.cache_clear()
        _release()
        _stage = stage


def parts(text: str | None, limit: int) -> Iterator[str]:
    """Cut a text into parts of about ``limit`` characters; nothing for a null or empty text."""
    start = 0
    while text and len(text) - start > limit:
        cut = _SINGLE_SPACE.search(text, start + limit)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    if text and start < len(text):
        yield text[start:]


def blocks(texts, limit: int = BLOCK_CHARS) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield (row of each part, parts), rows ascending, about ``limit`` characters at a time."""
    rows: list[int] = []
    held: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        for part in parts(text, limit):
            if held and size + len(part) > limit:
                yield np.array(rows), held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(part)
            size += len(part)
    if held:
        yield np.array(rows), held


def slices(batches, column: int = 1, limit: int = 2 * BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of each batch with about ``limit`` bytes of text in ``column``."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(size // limit, prepend=0)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(size)]):
            if end > start:
                yield batch.slice(start, end - start)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point."""
    table = np.zeros(0x110000, np.uint8)
    for cp in range(0x110000):
        kind = unicodedata.category(chr(cp))[0]
        if kind == "L":
            table[cp] = LETTER
        elif kind == "N":
            table[cp] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def lower_table() -> np.ndarray:
    """The lower-case form of each code point that has a single one, else itself."""
    table = np.arange(0x110000, dtype=np.uint32)
    for cp in range(0x110000):
        low = chr(cp).lower()
        if len(low) == 1:
            table[cp] = ord(low)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: near inputs get unrelated outputs."""
    h = h.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@stage_cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    up, down = np.full(n, _MULTIPLIER, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SpanHashes:
    """64-bit hashes of any spans of one sequence, each in constant time.

    A span's hash depends on its symbols and their order, not on its place.
    """

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(20, int(len(symbols) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(mix(symbols.astype(np.uint64) + np.uint64(1)) * up[:len(symbols)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, n: int) -> np.ndarray:
        """Hashes of all windows of ``n`` symbols."""
        count = max(0, len(self._sums) - n)
        return mix((self._sums[n:] - self._sums[:count]) * self._down[:count])


def word_hashes(texts, limit: int = BLOCK_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text.

    Words are runs of characters other than ASCII white space; A-Z count as a-z.
    """
    counts = np.zeros(len(texts), np.int64)
    found = [np.zeros(0, np.uint64)]
    for rows, held in blocks(texts, limit):
        cp = code_points(" ".join(held) + " ")
        inside = ~((cp == 32) | ((cp >= 9) & (cp <= 13)))
        edges = np.diff(inside.astype(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        cp = np.where((cp >= 65) & (cp <= 90), cp + 32, cp)
        found.append(SpanHashes(cp).of(starts, ends))
        offsets = np.cumsum([0, *(len(p) + 1 for p in held[:-1])])
        np.add.at(counts, rows[np.searchsorted(offsets, starts, "right") - 1], 1)
    return np.concatenate(found), counts
