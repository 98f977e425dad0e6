"""Token ids of many texts by a byte-level BPE tokenizer.

Such tokenizers first split a text by one fixed pattern (contractions, letters,
digits, other signs, white space) and never merge across the splits. So each
block of texts is split at once on its code points, and only its distinct
words go through the tokenizer; most words of a corpus repeat.
"""

from __future__ import annotations

import json
import re
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

from clickguard.llm import text_blocks as tb

CACHED_WORDS = 1 << 17
_WORDS_AT_ONCE = 10_000  # the tokenizer's own result takes much memory a word


def split_starts(cp: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the words of texts laid end to end begin.

    A word is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters,
    numbers or other signs with one space before it. Further white space stands
    alone, the last character of a run before a word apart from the rest.
    """
    kind = tb.character_classes()[cp]
    first = np.zeros(len(cp) + 1, bool)
    first[text_starts] = first[-1] = True
    before = np.concatenate([[tb.OTHER], kind[:-1]])
    blank, after_blank = kind == tb.SPACE, (before == tb.SPACE) & ~first[:-1]
    after_space = after_blank & (np.concatenate([[0], cp[:-1]]) == 32)
    last_blank = blank & ~first[1:] & (np.append(kind[1:], tb.SPACE) != tb.SPACE)
    start = np.where(blank, ~after_blank | last_blank, np.where(after_blank, ~after_space, kind != before)) | first[:-1]
    quotes = np.flatnonzero(start & (cp == ord("'")))
    if len(quotes):
        start = np.append(start, True)
        ends = np.append(text_starts[1:], len(cp))[np.searchsorted(text_starts, quotes, "right") - 1]
        padded = np.append(cp, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (quotes + 2 <= ends)
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b)) & (quotes + 3 <= ends)
        start[quotes[short | long] + 1] = False
        start[quotes[short] + 2] = True
        start[quotes[long] + 3] = True
        start = start[:-1]
    return np.flatnonzero(start)


class TokenIds:
    """Encode texts with the tokenizer of a ``tokenizers`` JSON file, which reads special tokens in a text as such."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self._tokenizer.to_str())
        splitter = spec["pre_tokenizer"] or {}
        self._by_word = spec["normalizer"] is None and splitter.get("type") == "ByteLevel" \
            and splitter["use_regex"] and not splitter["add_prefix_space"] \
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._find_special = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self._line_feed = self._tokenizer.encode("\n", add_special_tokens=False).ids[-1:]
        self._known: dict[int, int] = {}
        self._offsets, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _learn(self, keys: list[int], words: list[str]) -> None:
        """Add words to the table of ids. They are encoded as lines of one text, which split like single words."""
        blank = [i for i, w in enumerate(words) if w.isspace()]
        lines = [i for i, w in enumerate(words) if not w.isspace()]
        # The fast form returns ids alone. No word holds a line feed, so its id ends a line.
        text, = self._tokenizer.encode_batch_fast(["\n".join(words[i] for i in lines)], add_special_tokens=False)
        ids = np.array(text.ids, np.uint32)
        of_word = ids != self._line_feed
        counts = np.bincount(np.cumsum(~of_word)[of_word], minlength=len(lines))
        alone = [self._tokenizer.encode(words[i], add_special_tokens=False).ids for i in blank]
        lengths = np.concatenate([counts, [len(x) for x in alone]]).astype(np.int64)
        at = range(len(self._known), len(self._known) + len(keys))
        self._known.update(zip([keys[i] for i in lines + blank], at))
        self._offsets = np.concatenate([self._offsets, len(self._pool) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._pool = np.concatenate([self._pool, ids[of_word], np.array([i for x in alone for i in x], np.uint32)])

    def _shrink(self) -> None:
        """Keep the words that came first, which are the frequent ones."""
        self._known = dict(islice(self._known.items(), CACHED_WORDS))
        self._offsets, self._lengths = self._offsets[:CACHED_WORDS], self._lengths[:CACHED_WORDS]
        self._pool = self._pool[:self._offsets[-1] + self._lengths[-1]]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        if not self._by_word:
            return [np.array(e.ids, np.uint32) for e in
                    self._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        cut = {i: self._find_special.split(t) for i, t in enumerate(texts) if t and self._find_special.search(t)}
        found = self._encode_plain([None if i in cut else t for i, t in enumerate(texts)])
        for i, parts in cut.items():  # text and special tokens in turn
            ids = self._encode_plain(parts[::2])
            special = [np.array([self._special[s]], np.uint32) for s in parts[1::2]]
            found[i] = np.concatenate([x for pair in zip(ids, [*special, special[0][:0]]) for x in pair])
        return found

    def _encode_plain(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of texts without special tokens."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for rows, held in tb.blocks(texts):
            block = "".join(held)
            cp = tb.code_points(block)
            text_starts = np.cumsum([0, *map(len, held[:-1])])
            starts = split_starts(cp, text_starts)
            ends = np.append(starts[1:], len(cp))
            keys, example, word = np.unique(tb.SpanHashes(cp).of(starts, ends), return_index=True, return_inverse=True)
            keys = keys.tolist()
            new = [i for i, key in enumerate(keys) if key not in self._known]
            for some in (new[i:i + _WORDS_AT_ONCE] for i in range(0, len(new), _WORDS_AT_ONCE)):
                self._learn([keys[i] for i in some], [block[starts[example[i]]:ends[example[i]]] for i in some])
            entry = np.array([self._known[key] for key in keys])[word]
            lengths = self._lengths[entry]
            before = np.cumsum(lengths) - lengths
            ids = self._pool[np.repeat(self._offsets[entry] - before, lengths) + np.arange(lengths.sum())]
            cuts = before[np.searchsorted(starts, text_starts)]
            for row, part in zip(rows.tolist(), np.split(ids, cuts[1:])):
                found[row].append(part)
            if len(self._known) > 2 * CACHED_WORDS:
                self._shrink()
        return [np.concatenate(x) if x else np.zeros(0, np.uint32) for x in found]


@tb.stage_cache
def encoder(path: str) -> TokenIds:
    """The encoder of this process; the tasks that a worker runs share its known words."""
    return TokenIds(path)
