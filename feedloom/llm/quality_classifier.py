"""Supervised subword embeddings for document quality.

A word has the mean of the learned vectors of itself and its character n-grams, a
pair of neighbouring words has a vector of its own, all in one hashed table. A
document is the mean of its words and pairs, and a softmax layer scores it. As both steps after the
table are linear, a trained model is applied with one number per table row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.samples import fold, labelled_sample
from feedloom.llm.words import WordMemo
from feedloom.tables import table

BUCKETS, DIM = 2**17, 12
NGRAMS = (3, 4)
#: Labelled texts of each label that the model is fitted on at most.
PER_LABEL = 1_200
STEPS, BATCH, RATE = 1_000, 64, 0.02


def word_rows(word: bytes) -> Iterator[int]:
    """Table rows of a word: the word's and those of its character n-grams, with its ends marked.

    Where white space doesn't part words, a word is a whole sentence or paragraph; all of it counts.
    """
    marked = b"<" + word + b">"
    yield zlib.crc32(marked) % BUCKETS
    if word.isascii():
        for n in NGRAMS:
            for k in range(len(marked) - n + 1):
                yield zlib.crc32(marked[k : k + n]) % BUCKETS
    else:
        text = marked.decode()
        for n in NGRAMS:
            for k in range(len(text) - n + 1):
                yield zlib.crc32(text[k : k + n].encode()) % BUCKETS


def pair_rows(words: Sequence[bytes], numbers: np.ndarray) -> np.ndarray:
    """Table rows of neighbouring words; a word that repeats the one before it has a common row."""
    rows = (numbers[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ numbers[1:]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return np.where(numbers[:-1] == numbers[1:], 0, rows).astype("i8")


def word_number(word: bytes) -> int:
    return zlib.crc32(word)


def features(text: str, rows: WordMemo, numbers: WordMemo) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of a document and the weight of each in its mean."""
    words = text.encode().split()
    if not words:
        return np.empty(0, "i8"), np.empty(0)
    units = [rows[w] for w in words]
    pairs = pair_rows(words, np.fromiter(map(numbers.__getitem__, words), "u8", len(words)))
    sizes = np.fromiter(map(len, units), "i8", len(units))
    ids = np.concatenate([*units, pairs])
    weights = np.concatenate([np.repeat(1 / sizes, sizes), np.ones(len(pairs))]) / (len(words) + len(pairs))
    kept, place = np.unique(ids, return_inverse=True)
    return kept.astype("i4"), np.bincount(place, weights).astype("f4")


def train(sample: pd.DataFrame) -> tuple[np.ndarray, float]:
    """Fit table and softmax layer by stochastic gradient descent; returns a number per table row and a bias.

    Their sum over a document is its log odds of label 1. A sample without both labels gives
    a constant score.
    """
    labels = sample["label"].to_numpy("f8")
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS, "f4"), 4.0 * (2 * float(labels.mean()) - 1) if len(labels) else 0.0
    rng = np.random.default_rng(5)
    rows = WordMemo(lambda w: np.fromiter(word_rows(w), "i4"))
    docs = [features(t, rows, WordMemo(word_number)) for t in sample["text"]]
    vectors = rng.normal(0, 0.1, (BUCKETS, DIM))
    layer, bias = rng.normal(0, 0.1, (DIM, 2)), np.zeros(2)
    squares = np.full(BUCKETS, 1e-8)
    for _ in range(-(-STEPS * BATCH // len(docs))):
        order = rng.permutation(len(docs))
        for at in range(0, len(docs), BATCH):
            batch = order[at : at + BATCH]
            means = np.stack([docs[k][1] @ vectors[docs[k][0]] for k in batch])
            logits = means @ layer + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            wrong = chances - np.stack([1 - labels[batch], labels[batch]], 1)
            back = wrong @ layer.T
            layer -= 10 * RATE * means.T @ wrong / len(batch)
            bias -= 10 * RATE * wrong.mean(0)
            # Rare rows take longer steps (Adagrad), else function words would learn everything.
            for k, slope in zip(batch, back):
                ids, weights = docs[k]
                squares[ids] += weights**2 * (slope @ slope)
                vectors[ids] -= RATE * (weights / np.sqrt(squares[ids]))[:, None] * slope
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype("f4"), float(bias[1] - bias[0])


def score(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float) -> DataFrame:
    """``doc_id, score, predicted`` of every row; texts without words get the model's constant."""
    values, bias = model

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = values.tolist()

        def worth(word: bytes) -> float:
            total = count = 0
            for row in word_rows(word):
                total += plain[row]
                count += 1
            return total / count

        worths, numbers = WordMemo(worth), WordMemo(word_number)
        for batch in batches:
            odds = []
            for text in batch.pop("text"):
                words = text.encode().split() if text else []
                total = sum(map(worths.__getitem__, words))
                if len(words) > 1:
                    hashed = np.fromiter(map(numbers.__getitem__, words), "u8", len(words))
                    total += values[pair_rows(words, hashed)].sum(dtype="f8")
                odds.append(bias + total / max(1, 2 * len(words) - 1))
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield batch.assign(score=scores, predicted=(scores >= threshold).astype("i4"))

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four folds in five."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    known = labels.where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score(docs, train(labelled_sample(docs, known, PER_LABEL)), threshold=0.3)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")
