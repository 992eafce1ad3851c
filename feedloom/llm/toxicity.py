"""Toxic spans and documents by a linear-chain conditional random field.

Labels say which documents are toxic, not where. Every word whose rate in the toxic documents
of the sample is far above its rate in the others, beyond chance, labels its tokens; so do word beginnings.
The field has two states per word, features of the word's form, and weights for the step between
states. Forward-backward marginals of all words give the toxic spans, and the largest is the document's score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.samples import fold, labelled_sample
from feedloom.llm.words import MIX, WordMemo
from feedloom.plans._io import persist
from feedloom.tables import table

BUCKETS = 2**18
#: Labelled texts of each label that the model is fitted on at most.
PER_LABEL = 1_500
#: A toxic word is in so many toxic texts for each other one at least, as counted and as if both labels were
#: equally frequent. The words that chance alone adds are so many at most.
LIFT, BY_CHANCE = 4, 0.05
SEGMENT, STEPS = 40, 80
WORD = re.compile(r"\S+")
EDGES = b".,;:!?\"'()[]"
SCORES = "doc_id long, score double, predicted int, spans array<struct<start:long,end:long>>"


def forms(word: bytes) -> list[bytes]:
    """The word without case and stops, and its beginnings of four to six letters."""
    text = word.decode().strip(EDGES.decode()).lower()
    return [b"w" + text.encode(), *(b"p" + text[:k].encode() for k in (4, 5, 6) if len(text) >= k)]


def rows_of(word: bytes) -> list[int]:
    """Weights of a word: its forms and its last three letters."""
    text = word.decode().strip(EDGES.decode()).lower()
    return [zlib.crc32(f) % BUCKETS for f in [*forms(word), b"s" + text[-3:].encode()]]


def typical(toxic: np.ndarray, others: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """Which forms are typical of toxic texts, from the numbers of toxic and other texts with each form.

    Chernoff's bound on the binomial tail limits the chance of a find, over all forms together.
    """
    both, base = np.maximum(toxic + others, 1), n_toxic / (n_toxic + n_others)
    share = toxic / both
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = np.nan_to_num(share * np.log(share / base)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - base)))
    beyond = (share > base) & (both * apart > np.log(max(1, np.count_nonzero(toxic)) / BY_CHANCE))
    return beyond & (toxic >= LIFT * others * max(1, n_toxic / n_others))


def repeated(words: np.ndarray, owner: np.ndarray, label: np.ndarray, side: int) -> np.ndarray:
    """Which words stood beside the same two words before, in texts of the same label; never where the text ends there."""
    context, whole = label.astype("u8") + np.uint64(1), np.ones(len(words), bool)
    for step in range(3):
        context = (context ^ np.roll(words, -side * step).astype("u8")) * MIX
        context ^= context >> np.uint64(29)
        whole &= np.roll(owner, -side * step) == owner
    again = np.ones(len(words), bool)
    again[np.unique(context, return_index=True)[1]] = False
    return again & whole


def toxic_words(vocabulary: list[bytes], texts: list[np.ndarray], is_toxic: np.ndarray) -> np.ndarray:
    """Which words of the vocabulary are toxic by themselves or by a beginning; ``texts`` hold numbers of words.

    A word after or before the same two words counts once among the toxic texts and once among the others,
    so the words of a copied passage aren't taken for typical ones. Beginnings are judged by the words
    that aren't toxic by themselves: "loser" says nothing about "lose".
    """
    marked = np.zeros(len(vocabulary), bool)
    n_toxic = int(is_toxic.sum())
    if not 0 < n_toxic < len(texts):
        return marked
    words, owner = np.concatenate(texts).astype("i8"), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    fresh = np.ones(len(words), bool)
    for side in (-1, 1):
        fresh &= ~repeated(words, owner, is_toxic[owner], side)
    words, owner = words[fresh], owner[fresh]
    names = [forms(w) for w in vocabulary]
    for level in range(4):
        number: dict[bytes, int] = {}
        form = np.array([number.setdefault(f[level], len(number)) if level < len(f) and not m else -1 for f, m in zip(names, marked)])
        if not number:
            continue
        known = form[words] >= 0
        pairs = np.unique(owner[known] * len(number) + form[words[known]])
        toxic = is_toxic[pairs // len(number)]
        counts = [np.bincount(pairs[side] % len(number), minlength=len(number)) for side in (toxic, ~toxic)]
        marked |= (form >= 0) & typical(*counts, n_toxic, len(texts) - n_toxic)[form]
    return marked


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Chance of the toxic state of every word of several texts, joined in ``scores``.

    ``scores`` are the words' log weights for the toxic state against the other, ``steps`` the
    log weights from state to state. All texts advance together, the longest first in each step.
    """
    rank = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[rank], -np.arange(1, lengths.max(initial=0) + 1), "right")
    firsts = np.concatenate([[0], np.cumsum(active)])
    place = np.empty(len(lengths), "i8")
    place[rank] = np.arange(len(lengths))
    at = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    to = firsts[at] + np.repeat(place, lengths)
    weight = np.empty(len(scores))
    weight[to] = np.exp(np.clip(scores, -60, 60))
    (stay, enter), (leave, remain) = np.exp(steps)
    forward, backward = np.empty(len(scores)), np.ones(len(scores))
    before = np.full(len(lengths), 1e-3)
    for t, n in enumerate(active):
        here = slice(firsts[t], firsts[t] + n)
        before = weight[here] * (enter + before[:n] * remain) / (stay + before[:n] * leave)
        forward[here] = before
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        after = weight[firsts[t + 1] : firsts[t + 1] + n] * backward[firsts[t + 1] : firsts[t + 1] + n]
        backward[firsts[t] : firsts[t] + n] = (leave + after * remain) / (stay + after * enter)
    odds = forward * backward
    return (odds / (1 + odds))[to]


def train(sample: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the word features and of the steps between states, by gradient ascent on the likelihood.

    The segments without toxic words that take part are three times as many as those with.
    A sample without toxic words gives a model that finds nothing.
    """
    steps = np.array([[0.0, -4.0], [0.0, -1.0]])
    # Words are numbered, and their features kept once per different word.
    number: dict[bytes, int] = {}
    texts = [np.array([number.setdefault(w, len(number)) for w in t.encode().split()], "i4") for t in sample["text"]]
    marked = toxic_words(list(number), texts, sample["label"].to_numpy() == 1)
    parts = [words[k : k + SEGMENT] for words in texts for k in range(0, len(words), SEGMENT)]
    hit = np.array([marked[p].any() for p in parts], bool)
    weights = np.zeros(BUCKETS)
    if not hit.any():
        return np.append(weights, -9.0).astype("f4"), steps
    clean = np.random.default_rng(3).permutation(np.flatnonzero(~hit))[: 3 * hit.sum()]
    parts = [parts[k] for k in [*np.flatnonzero(hit), *clean]]
    words, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
    truth = marked[words].astype("f8")
    used = set(words.tolist())
    units = [rows_of(w) if k in used else [] for w, k in number.items()]
    owner, unit = np.repeat(np.arange(len(units)), [len(u) for u in units]), np.array([r for u in units for r in u])
    squares, bias, bias_square = np.full(BUCKETS, 1e-6), -3.0, 1e-6
    for _ in range(STEPS):
        scores = np.bincount(owner, weights[unit], len(units))[words] + bias
        missing = truth - marginals(scores, lengths, steps)
        slope = np.bincount(unit, np.bincount(words, missing, len(units))[owner], BUCKETS) - 0.02 * weights
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        bias_square += missing.sum() ** 2
        bias += 0.5 * missing.sum() / np.sqrt(bias_square)
    inner = np.ones(len(words), bool)
    inner[np.cumsum(lengths) - 1] = False
    now, then = truth[:-1][inner[:-1]], truth[1:][inner[:-1]]
    repeat = (now @ then + 0.5) / (now.sum() + 1)
    base = (truth.sum() + 0.5) / (len(truth) + 1)
    steps = steps + [[0, 0], [0, np.clip(np.log(repeat / base), -2, 2)]]
    # The last weight is the constant of every word.
    return np.append(weights, bias).astype("f4"), steps


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, score, predicted, spans`` of every row; spans are code point ranges of toxic words.

    Texts without words score 0.
    """
    weights, steps = model

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = weights[:BUCKETS].tolist()
        bias = float(weights[BUCKETS])
        worths = WordMemo(lambda w: bias + sum(map(plain.__getitem__, rows_of(w))))
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at : at + 2_000]
                texts = list(part.pop("text"))
                scores = []
                for text in texts:
                    words = WORD.findall(text) if text else []
                    scores.append(np.fromiter((worths[w.encode()] for w in words), "f8", len(words)))
                lengths = np.array([len(s) for s in scores])
                chances = marginals(np.concatenate(scores), lengths, steps)
                split = np.split(chances, np.cumsum(lengths)[:-1])
                best = np.array([c.max(initial=0.0) for c in split])
                spans = [_spans(t, c) if b >= 0.5 else [] for t, c, b in zip(texts, split, best)]
                yield part.assign(score=best, predicted=(best >= 0.5).astype("i4"), spans=spans)

    return docs.select("doc_id", "text").mapInPandas(run, SCORES)


def _spans(text: str, chances: np.ndarray) -> list[dict[str, int]]:
    """Runs of toxic words."""
    out: list[dict[str, int]] = []
    toxic_before = False
    for word, toxic in zip(WORD.finditer(text), chances >= 0.5):
        if toxic and toxic_before:
            out[-1]["end"] = word.end()
        elif toxic:
            out.append({"start": word.start(), "end": word.end()})
        toxic_before = toxic
    return out


def fitted(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A model learned from the labels ``toxic`` of four folds in five."""
    known = labels.where(fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return train(labelled_sample(docs, known, PER_LABEL))


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` without the toxic ones, with all their columns."""
    name = F.xxhash64("doc_id", "text")
    toxic = score(docs.select(name.alias("doc_id"), "text"), model).where("predicted = 1").select(F.col("doc_id").alias("_name"))
    toxic = persist(docs.sparkSession, toxic, "toxic_documents")
    return docs.withColumn("_name", name).join(toxic, "_name", "left_anti").drop("_name")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with the offending spans."""
    docs = table(spark, folder, "documents")
    scored = score(docs, fitted(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "spans")
