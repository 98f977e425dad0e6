"""Benchmark passages and parts of them inside documents, with a budget of edits.

Texts are compared by their letters and digits in lower case, with one space
for anything between. By the q-gram lemma, a passage of n characters with at
most k edits still shares n + 1 - q - k*q of its q-grams with the document, and
all of them lie within k diagonals of the comparison matrix. So shared q-grams
are counted in overlapping bands of diagonals, and only bands that reach this
bound are aligned.

A document may hold only a part of a passage. So each window of ``WINDOW``
characters of a passage is looked for in the same way, with a budget of its own,
and windows that overlap in the document are reported as one stretch.

The benchmark is handled in blocks of bounded size; each block's q-gram index
is sent to all tasks, and the documents are read once per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm import text_blocks as tb

Q = 8
EDIT_PERCENT = 8
#: Characters of a passage that a document must hold at a stretch; shorter ones are often common phrases.
WINDOW = 40
#: Characters that a passage needs to be looked for at all. One shorter than a window must also begin and end with a word.
LEAST_CHARS = 20
BENCHMARK_BLOCK_CHARS = 2_000_000
_FILTER_BITS = 22
_ALIGNED_AT_ONCE = 1 << 14


def normalise(cp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces between, and the place of each. 0 stays as it is."""
    kind = tb.character_classes()[cp]
    symbols = np.where((kind == tb.LETTER) | (kind == tb.NUMBER), tb.lower_table()[cp], 32).astype(np.uint32)
    symbols[cp == 0] = 0
    place = np.flatnonzero((symbols != 32) | (np.concatenate([[0], symbols[:-1]]) != 32))
    return symbols[place], place


@dataclass
class Passages:
    """Index of benchmark passages: their symbols, and each q-gram with its passage and place."""

    ids: list
    symbols: list[np.ndarray]
    gram: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    seen: np.ndarray
    budget: np.ndarray
    least: np.ndarray
    joined: np.ndarray
    first: np.ndarray
    window_budget: int

    @classmethod
    def of(cls, items: list[tuple], edit_percent: int) -> Passages:
        symbols = [_trimmed(normalise(tb.code_points(text))[0]) for _, text in items]
        items = [item for item, s in zip(items, symbols) if len(s) >= LEAST_CHARS]
        symbols = [s for s in symbols if len(s) >= LEAST_CHARS]
        grams = [tb.SpanHashes(s).windows(Q) for s in symbols]
        sizes = np.array([len(s) for s in symbols], np.int64)
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(gram, kind="stable")
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[gram >> np.uint64(64 - _FILTER_BITS)] = True
        budget = _budget(sizes, edit_percent)
        return cls([i for i, _ in items], symbols, gram[order], owner[order], place[order], seen, budget,
                   sizes + 1 - Q - budget * Q, np.concatenate([np.zeros(0, np.uint32), *symbols]),
                   np.cumsum(sizes) - sizes, int(_budget(WINDOW, edit_percent)))


def _budget(size, edit_percent: int):
    """Edits allowed in ``size`` characters, lowered where they would leave no shared q-gram to find."""
    return np.maximum(0, np.minimum(size * edit_percent // 100, (size - Q) // Q))


def _trimmed(symbols: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(symbols != 32)
    return symbols[at[0]:at[-1] + 1] if len(at) else symbols[:0]


def align(passage: np.ndarray, regions: np.ndarray, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits of ``passage`` in each region, and the end of that stretch (ties: the first).

    For a passage per region, ``passage`` has the shape (characters, regions, 1).
    The stretch starts at any of the first diagonals, or at ``starts``. Only the
    band of diagonals between both ends of the region is filled.
    """
    width = regions.shape[1] - len(passage) + 1
    slope = np.arange(width)
    cost = np.zeros((len(regions), width), np.int32)
    if starts is not None:
        cost = np.abs(slope - starts[:, None]).astype(np.int32)
        cost[slope < starts[:, None]] = len(passage)
    for i, symbol in enumerate(passage):
        down = cost[:, 1:] + 1
        cost = cost + (regions[:, i:i + width] != symbol)
        np.minimum(cost[:, :-1], down, out=cost[:, :-1])
        cost = np.minimum.accumulate(cost - slope, 1) + slope
    end = cost.argmin(1)
    return cost[np.arange(len(cost)), end], end + len(passage)


def _matches(symbols: np.ndarray, p: Passages) -> Iterator[tuple[int, int, int, int, bool]]:
    """(passage, start, end, edits, whole) of each match in a sequence of texts with zeros between."""
    grams = tb.SpanHashes(symbols).windows(Q)
    at = np.flatnonzero(p.seen[grams >> np.uint64(64 - _FILTER_BITS)])
    low, high = np.searchsorted(p.gram, grams[at], "left"), np.searchsorted(p.gram, grams[at], "right")
    n = high - low
    entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    owner = p.owner[entry]
    diagonal = np.repeat(at, n) - p.place[entry]
    yield from _parts(symbols, p, owner, p.place[entry], diagonal)
    step = p.budget[owner] + 1
    band = diagonal // step
    # A band spans two steps, so any run of diagonals up to one step long lies within one band.
    lowest = -len(p.joined) - 1
    bands = len(symbols) - lowest
    pairs = owner * bands + band - lowest
    pairs, count = np.unique(np.concatenate([pairs, pairs - 1]), return_counts=True)
    pairs = pairs[count >= p.least[pairs // bands]]
    found = np.stack([pairs // bands, pairs % bands + lowest], 1)
    for k in np.unique(found[:, 0]).tolist():
        passage, budget = p.symbols[k], int(p.budget[k])
        step = budget + 1
        first = found[found[:, 0] == k, 1] * step
        length = len(passage) + 2 * step + budget
        reach = np.pad(symbols, (2 * step, length), constant_values=0)
        regions = reach[(first + 2 * step)[:, None] + np.arange(length)]
        edits, end = align(passage, regions)
        good = edits <= budget
        if good.any():
            regions, first, end, edits = regions[good], first[good], end[good], edits[good]
            # Backwards from the end, the same alignment finds the start.
            _, back = align(passage[::-1], regions[:, ::-1], length - end)
            start, end = first + length - back, first + end
            if len(passage) < WINDOW:
                edge = np.isin(np.pad(symbols, (1, length)), (0, 32))  # of each place, whether the one before it is no letter or digit
                words = edge[np.maximum(start, 0)] & edge[end + 1]
                start, end, edits = start[words], end[words], edits[words]
            yield from sorted({(k, int(s), int(e), int(c), True) for s, e, c in zip(start, end, edits)})


def _parts(symbols: np.ndarray, p: Passages, owner: np.ndarray, place: np.ndarray,
           diagonal: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """Stretches covered by windows of a passage, from the shared q-grams; ``edits`` are those of the closest window."""
    budget = p.window_budget
    step, least, span = budget + 1, WINDOW + 1 - Q - budget * Q, WINDOW - Q
    # One number for band and place, so that one sort brings the q-grams of a window together.
    size, lowest = len(p.joined) + WINDOW, -len(p.joined) - 1
    key = (diagonal // step - lowest) * size + p.first[owner] + place
    key = np.sort(np.concatenate([key, key - size]))
    enough = np.flatnonzero(key[least - 1:] - key[:max(0, len(key) - least + 1)] <= span)
    if not len(enough):
        return
    # The windows that hold these q-grams start from low to high; each is taken once.
    head, last = key[enough], key[enough + least - 1]
    band = head // size * size
    k = np.searchsorted(p.first, head - band, "right") - 1
    low = np.maximum(last - span, band + p.first[k])
    high = np.minimum(head, band + p.first[k] + np.array([len(s) for s in p.symbols])[k] - WINDOW)
    low[1:] = np.maximum(low[1:], np.maximum.accumulate(high)[:-1] + 1)
    n = np.maximum(0, high - low + 1)
    window = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    k = np.repeat(k, n)
    start = (window // size + lowest) * step + window % size - p.first[k]
    margin, length = WINDOW + 2 * step, WINDOW + 2 * step - 1
    reach = np.pad(symbols, margin, constant_values=0)
    found = [np.zeros((0, 4), np.int64)]
    for i in range(0, len(window), _ALIGNED_AT_ONCE):
        own, begin = k[i:i + _ALIGNED_AT_ONCE], start[i:i + _ALIGNED_AT_ONCE]
        passage = p.joined[np.arange(WINDOW)[:, None] + window[i:i + _ALIGNED_AT_ONCE] % size][:, :, None]
        regions = reach[(begin + margin)[:, None] + np.arange(length)]
        edits, end = align(passage, regions)
        good = edits <= budget
        _, back = align(passage[::-1, good], regions[good, ::-1], length - end[good])
        found.append(np.stack([own[good], begin[good] + length - back, begin[good] + end[good], edits[good]], 1))
    found = np.concatenate(found)
    if len(found):
        k, start, end, edits = found[np.lexsort((found[:, 1], found[:, 0]))].T
        shift = k * (len(symbols) + 1)
        furthest = np.maximum.accumulate(end + shift)
        heads = np.flatnonzero(np.append(True, (start + shift)[1:] >= furthest[:-1]))
        ends = np.maximum.reduceat(end, heads)
        yield from zip(k[heads].tolist(), start[heads].tolist(), ends.tolist(), np.minimum.reduceat(edits, heads).tolist(),
                       [False] * len(heads))


def _settled(matches: Iterable[tuple[int, int, int, int, int, bool]]) -> list[tuple[int, int, int, int, int, bool]]:
    """Each whole match once (of overlapping ones the closest), and parts joined where they overlap, without those that whole matches cover."""
    whole, parts = defaultdict(list), []
    for match in sorted(set(matches)):
        row, k, start, end, edits, is_whole = match
        if is_whole:
            held = whole[row, k]
            if not held or start >= held[-1][3]:
                held.append(match)
            elif edits < held[-1][4]:
                held[-1] = match
        elif parts and parts[-1][:2] == (row, k) and start < parts[-1][3]:
            parts[-1] = (row, k, parts[-1][2], max(end, parts[-1][3]), min(edits, parts[-1][4]), False)
        else:
            parts.append(match)
    kept = [match for matches in whole.values() for match in matches]
    for part in parts:
        row, k, reached, end, *_ = part
        outside = end - reached
        for _, _, first, last, *_ in whole.get((row, k), ()):
            covered = min(last, end) - max(first, reached)
            if covered > 0:
                outside, reached = outside - covered, min(last, end)
        if outside >= WINDOW // 2:
            kept.append(part)
    return sorted(kept)


def _passages_in(texts: list, p: Passages) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """(row, passage, start, end, edits, whole); start and end in code points of the text."""
    reach = 2 * max((len(s) for s in p.symbols), default=0)
    tail = (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    row_before, consumed = -1, 0
    between = "\0" * (p.window_budget + 1)  # no window reaches from one text into the next
    for rows, held in tb.blocks(texts):
        symbols, place = normalise(tb.code_points(between.join(held)))
        offsets = np.cumsum([0, *(len(x) + len(between) for x in held[:-1])])
        shift = np.zeros(len(rows), np.int64)
        if rows[0] == row_before:  # a long text goes on: matches may reach back over the cut
            shift[0] = consumed
            symbols, place = np.concatenate([tail[0], symbols]), np.concatenate([tail[1] - consumed, place])
        for k, start, end, edits, whole in _matches(symbols, p):
            first, last = int(place[max(start, 0)]), int(place[min(end, len(place)) - 1])
            part = max(0, int(np.searchsorted(offsets, last, "right")) - 1)
            move = int(shift[part] - offsets[part])
            yield int(rows[part]), k, first + move, last + 1 + move, edits, whole
        move = shift[-1] - offsets[-1]
        tail = (symbols[-reach:], place[-reach:] + move) if reach else tail
        row_before, consumed = rows[-1], int(shift[-1]) + len(held[-1])


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """Occurrences of benchmark texts (``item_id``, ``text``) and of parts of them in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points of the
    document's text, end exclusive), ``edits`` and ``whole``. Where the whole
    passage is found, ``edits`` are at most ``edit_percent`` % of its characters.
    Else the stretch is covered by windows of ``WINDOW`` characters of the passage
    with at most that share of edits each, and ``edits`` are those of the closest
    window. A passage needs at least ``LEAST_CHARS`` letters, digits and
    spaces between to be looked for, as shorter ones are common phrases; null texts match nothing. Repeated rows
    give repeated matches.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = total // BENCHMARK_BLOCK_CHARS + 1
    found = None
    for part in range(parts):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = Passages.of([(r["item_id"], r["text"]) for r in block], edit_percent)
        matches = _find(docs, index)
        found = matches if found is None else found.unionByName(matches)
    return found


def _find(docs: DataFrame, index: Passages) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @tb.stage_task
    def search(batches):
        p = shared.value
        for batch in tb.slices(batches):
            hits = _settled(_passages_in(batch.column(1).to_pylist(), p))
            rows, owners, starts, ends, edits, whole = zip(*hits) if hits else ([],) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([p.ids[k] for k in owners], pa.int64()),
                 *[pa.array(x, pa.int64()) for x in (starts, ends, edits)], pa.array(whole, pa.bool_())],
                ["doc_id", "item_id", "start", "end", "edits", "whole"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(search, "doc_id long, item_id long, start long, end long, edits long, whole boolean")
