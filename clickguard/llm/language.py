"""Language identification of whole texts, with spans for mixed-language text.

A word's letters name its script, and only languages that write this script
are candidates for it. Each word gets a log-likelihood per language from its
letter trigrams. A Viterbi path over the words, with a penalty for each change
of language, then labels spans.

Languages and their trigrams are learned from labelled documents. The fit reads
about ``docs_per_language`` documents of each language, chosen by a hash of
their text, so its cost does not grow with the corpus. Trigrams are hashed into
``BUCKETS`` classes, so the model holds at most that many numbers per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.llm import text_blocks as tb

BUCKETS = 1 << 16
BLOCK_CHARS = 1 << 18  # characters whose trigrams are scored at once
UNDETERMINED = "und"

#: First code points of script ranges, ascending, with the script that each begins ("" for none).
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "Latin"),
    (0x20000, "Han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_SCRIPT_STARTS = np.array([first for first, _ in SCRIPT_RANGES])
_SCRIPT_IDS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
PREDICTION = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


@dataclass
class LanguageModel:
    """``weights``: log-probability of each trigram class per language; ``writes``: script by language."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray


@dataclass
class Words:
    """Words of a list of texts: text and code point range of each, script, trigram classes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    first_gram: np.ndarray
    grams: np.ndarray


def _words(texts, limit: int) -> Iterator[Words]:
    letters, low = tb.character_classes(), tb.lower_table()
    consumed = np.zeros(len(texts), np.int64)
    for rows, held in tb.blocks(texts, limit):
        cp = tb.code_points(" " + " ".join(held) + " ")
        inside = letters[cp] == tb.LETTER
        edges = np.diff(inside.astype(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if not len(starts):
            continue
        script = _SCRIPT_IDS[np.searchsorted(_SCRIPT_STARTS, cp[starts], "right") - 1]
        windows = tb.SpanHashes(np.where(inside, low[cp], 32)).windows(3)
        # Each letter is the middle of one trigram, so a word has as many trigrams as letters.
        grams = (windows[np.flatnonzero(inside) - 1] >> np.uint64(48)).astype(np.int64)
        lengths = np.array([len(p) for p in held])
        offsets = np.concatenate([[1], 1 + np.cumsum(lengths + 1)[:-1]])
        part = np.searchsorted(offsets, starts, "right") - 1
        before = np.zeros(len(held), np.int64)
        for i, row in enumerate(rows):
            before[i] = consumed[row]
            consumed[row] += lengths[i]
        shift = before[part] - offsets[part]
        yield Words(rows[part], starts + shift, ends + shift, script, np.cumsum(ends - starts) - (ends - starts), grams)


def fit(docs: DataFrame, docs_per_language: int = 2000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn a model from the rows of ``docs`` that have a text and a language.

    Without any, the model knows no language and every text is ``und``.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    @tb.stage_task
    def count(frames):
        total = np.zeros((len(languages), BUCKETS + len(SCRIPTS)), np.int64)
        for frame in frames:
            label = frame["lang"].map(languages.index).to_numpy()
            for w in _words(frame["text"].tolist(), BLOCK_CHARS):
                of_word = label[w.row]
                length = w.end - w.start
                np.add.at(total, (np.repeat(of_word, length), w.grams), 1)
                np.add.at(total, (of_word, BUCKETS + w.script), length)
        at = np.nonzero(total)
        yield pd.DataFrame({"language": at[0], "feature": at[1], "n": total[at]})

    counted = rows.filter(drawn).mapInPandas(count, "language long, feature long, n long") \
        .groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    total[counted["language"], counted["feature"]] = counted["n"]
    grams, scripts = total[:, :BUCKETS] + 0.1, total[:, BUCKETS:]
    weights = np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32)
    writes = (scripts >= 0.01 * scripts.sum(1, keepdims=True)) & (scripts > 0)
    return LanguageModel(languages, np.ascontiguousarray(weights), writes.T.copy())


def _scores(w: Words, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language; languages of other scripts are far behind."""
    scores = np.add.reduceat(model.weights[w.grams], w.first_gram, axis=0)
    candidates = model.writes[w.script]
    ruled_out = ~candidates & candidates.any(1, keepdims=True)
    return scores - np.float32(1000.0) * ruled_out


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best state of each step of several sequences laid end to end; each change of state costs ``penalty``.

    All sequences advance together. Ties go to the lower state, and to no change.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    ascending = lengths[order][::-1]
    steps = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(ascending, np.arange(steps), "right")
    best = np.zeros((len(lengths), scores.shape[1]))
    source = np.zeros(len(scores), np.int32)
    changed = np.zeros(scores.shape, bool)
    for t, a in enumerate(active):
        now, at = best[:a], first[:a] + t
        source[at] = now.argmax(1)
        floor = now.max(1, keepdims=True) - penalty
        changed[at] = now < floor
        best[:a] = np.maximum(now, floor) + scores[at]
    state = best.argmax(1)
    path = np.zeros(len(scores), np.int32)
    for t in range(steps - 1, -1, -1):
        a = active[t]
        at = first[:a] + t
        path[at] = state[:a]
        state[:a] = np.where(changed[at, state[:a]], source[at], state[:a])
    return path


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, text: str = "text",
             keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """Label each text: the columns ``keep``, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` are the stretches of one language, in code points with an exclusive
    end. ``lang_pred`` is the language with the most letters (ties: the first in
    alphabetical order) and ``score`` its share of all letters. A text that is
    null or has no letter is ``und`` with score 0 and no spans. Repeated rows are
    labelled alike.
    """
    kept = docs.select(*keep, F.col(text).alias("__text"))
    schema = T.StructType([*kept.schema.fields[:-1], *T._parse_datatype_string(PREDICTION).fields])
    shared, place = docs.sparkSession.sparkContext.broadcast(model), len(keep)

    @tb.stage_task
    def label(batches):
        m = shared.value
        limit = max(1 << 16, BLOCK_CHARS // max(1, len(m.languages) // 8))
        for batch in tb.slices(batches, place):
            texts = batch.columns[-1].to_pylist()
            found = [(w.row, w.start, w.end, _scores(w, m)) for w in _words(texts, limit)] if m.languages else []
            lang, score, spans = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
            if found:
                row, start, end, scores = (np.concatenate(x) for x in zip(*found))
                path = viterbi(scores, np.bincount(row, minlength=len(texts)), penalty)
                letters = np.zeros((len(texts), len(m.languages)), np.int64)
                np.add.at(letters, (row, path), end - start)
                total, top = letters.sum(1), letters.argmax(1)
                score = letters.max(1) / np.maximum(total, 1)
                lang = [m.languages[k] if n else UNDETERMINED for k, n in zip(top, total)]
                heads = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
                tails = np.append(heads[1:], len(row)) - 1
                for h, t in zip(heads.tolist(), tails.tolist()):
                    spans[row[h]].append({"start": int(start[h]), "end": int(end[t]), "lang": m.languages[path[h]]})
            added = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], schema.fieldNames())

    return kept.mapInArrow(label, schema)
