"""Language identification by cross-parsing.

A suffix automaton of sample text per language finds the longest piece of a new
text that occurs in the sample, then the next, and so on. A text falls into the fewest such
phrases, relative to its length, under the language it is written in.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.samples import fold, labelled_sample
from feedloom.tables import table

#: The sample: texts per language, and characters of them per automaton, an excerpt from anywhere in each.
PER_LANGUAGE, SAMPLE_CHARS = 200, 40_000
#: Symbols of an automaton: the commonest letters of its language, one for its other letters, one for letters it never saw.
ALPHABET = 64
RARE, UNSEEN = ALPHABET - 2, ALPHABET - 1
#: Texts are parsed in segments of so many letters, side by side.
SEGMENT = 1_024
UNKNOWN = "und"
PREDICTED = "doc_id long, lang_pred string, score double"


def letters(text: str) -> np.ndarray:
    """Lower-case code points, with 32 for everything but letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(IS_LETTER[points], points, 32)


IS_LETTER = np.array([chr(k).isalpha() for k in range(sys.maxunicode + 1)])


def excerpt(text: np.ndarray, size: int) -> np.ndarray:
    """``size`` letters from a pseudorandom place of the text, so that common openings don't stand for all of it."""
    start = zlib.crc32(text.tobytes()) % max(len(text) - size + 1, 1)
    return text[start : start + size]


def automaton(symbols: list[int]) -> np.ndarray:
    """Transitions (state, symbol) of the suffix automaton of ``symbols``; -1 where none, 0 is the start."""
    step = np.full((2 * len(symbols) + 2, ALPHABET), -1, "i4")
    link, length, last, size = [-1], [0], 0, 1
    for c in symbols:
        new, size = size, size + 1
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and step[p, c] == -1:
            step[p, c] = new
            p = link[p]
        if p != -1:
            q = int(step[p, c])
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy, size = size, size + 1
                step[copy] = step[q]
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p != -1 and step[p, c] == q:
                    step[p, c] = copy
                    p = link[p]
        last = new
    return step[:size].copy()


def train(sample: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language the symbol of every code point, and its automaton."""
    model = {}
    for lang, texts in sample.groupby("label")["text"]:
        share = SAMPLE_CHARS // len(texts) + 1
        stream = np.concatenate([excerpt(letters(t), share) for t in texts])
        symbol = np.full(len(IS_LETTER), UNSEEN, "u1")
        for k, (point, _) in enumerate(Counter(stream.tolist()).most_common()):
            symbol[point] = min(k, RARE)
        model[lang] = symbol, automaton(symbol[stream].tolist())
    return model


def phrases(symbols: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Phrases of each segment, all parsed side by side; ``symbols`` has them joined."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    state, count = np.zeros(len(sizes), "i4"), np.ones(len(sizes), "i8")
    flat, root = step.ravel(), np.maximum(step[0], 0)
    for t, n in enumerate(active):
        symbol = symbols[starts[:n] + t]
        to = flat[state[:n] * ALPHABET + symbol]
        ended = np.flatnonzero(to < 0)
        # The phrase ends before this letter, which begins the next one.
        count[ended] += 1
        to[ended] = root[symbol[ended]]
        state[:n] = to
    out = np.empty_like(count)
    out[order] = count
    return out


def predict(docs: DataFrame, model: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; ``und`` with score 0 for texts without letters.

    The score is the share of phrases that the best language saves over the second; ties go to the first name.
    """
    names = sorted(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at : at + 2_000]
                texts = [letters(t or "") for t in part.pop("text")]
                lettered = np.array([bool((t != 32).any()) for t in texts])
                sizes = np.array([len(t) for t in texts])
                pieces = -(-sizes // SEGMENT)
                lengths = np.full(pieces.sum(), SEGMENT)
                ends = np.cumsum(pieces)[pieces > 0] - 1
                lengths[ends] = sizes[pieces > 0] - (pieces[pieces > 0] - 1) * SEGMENT
                points = np.concatenate(texts)
                owner = np.repeat(np.arange(len(texts)), pieces)
                parsed = (phrases(symbol[points], lengths, step) for symbol, step in map(model.get, names))
                needed = [np.bincount(owner, p, len(texts)) for p in parsed]
                counts = np.stack([*needed, np.full(len(texts), np.inf)])
                best = counts.argmin(0)
                least, second = np.sort(counts, 0)[:2]
                known = lettered & (best < len(names))
                score = np.where(known, 1 - least / np.maximum(second, 1), 0.0)
                found = np.where(known, np.array([*names, UNKNOWN], object)[best], UNKNOWN)
                yield part.assign(lang_pred=found, score=score)

    return docs.select("doc_id", "text").mapInPandas(run, PREDICTED)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the languages named in two folds of three."""
    docs = table(spark, folder, "documents")
    known = docs.where((fold(3) != 1) & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    found = predict(docs, train(labelled_sample(docs, known, PER_LANGUAGE)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
