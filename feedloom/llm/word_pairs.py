"""A modified Kneser-Ney model of word pairs over a whole corpus, in sorted hash arrays that grow with it.

Texts are kept in blocks: a vocabulary of word hashes and the texts as numbers in it. A block sends its
different pairs, sorted by hash and cut into hash ranges, to the tasks that add them up over
all blocks, and gets back the sums in the same order, without keys. Its words take the same way. No task holds the
whole model, and a frequent word or pair is one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.shared_files import open_store
from feedloom.llm.words import MIX
from feedloom.session import work_path

#: Words and pairs are told apart by so many bits: among a billion pairs one new pair in a thousand is taken for a known one.
HASH_BITS = 40
SHIFT = np.uint64(64 - HASH_BITS)
ASKED = "part int, block long, keys binary, amounts binary"
SUMS = "block long, part int, sums binary, tally array<long>"


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers, compressed byte place by byte place."""
    return zstandard.compress(np.ascontiguousarray(values, "<u8").view("u1").reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1)
    return np.ascontiguousarray(places.T).view("<u8").ravel()


def steps(keys: np.ndarray) -> np.ndarray:
    """Differences between neighbours; their running sums give the keys back."""
    return np.diff(keys, prepend=np.uint64(0))


def changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.append(np.ones(min(1, len(values)), bool), values[1:] != values[:-1])


def encode_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary of word hashes and each word's number in it; frequent words have small numbers."""
    found, number, count = np.unique(hashes >> SHIFT, return_inverse=True, return_counts=True)
    # Words of similar frequency stay sorted by hash, so that the vocabulary is small when compressed.
    order = np.argsort(-np.log2(count).astype("i1"), kind="stable")
    rank = np.empty(len(order), "u4")
    rank[order] = np.arange(len(order), dtype="u4")
    return found[order], rank[number]


class Pairs:
    """The different word pairs of a block's texts, sorted by hash.

    ``tokens`` hold each text's words after a sign for its beginning; ``lengths`` count the words.
    """

    def __init__(self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> None:
        inner = np.ones(len(tokens), bool)
        inner[np.cumsum(lengths + 1) - lengths - 1] = False
        at = np.flatnonzero(inner)
        before, after = tokens[at - 1], tokens[at]
        keys = (words[before] * MIX + words[after]) * MIX
        keys = (keys ^ keys >> np.uint64(29)) * MIX >> SHIFT
        order = np.argsort(keys, kind="stable")
        keys, text = keys[order], np.repeat(np.arange(len(lengths)), lengths)[order]
        new = changes(keys)
        firsts = np.flatnonzero(new)
        #: The pair that ends in each word of the texts.
        self.number = np.empty(len(order), "i8")
        self.number[order] = np.cumsum(new) - 1
        self.keys, self.before, self.after = keys[firsts], before[order[firsts]], after[order[firsts]]
        #: How many texts have the pair.
        self.texts = np.add.reduceat((new | changes(text)).astype("u8"), firsts) if len(firsts) else np.empty(0, "u8")


def asked(block: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> pd.DataFrame:
    """Sorted keys and their amounts (a row of each kind), cut into ``parts`` hash ranges."""
    ends = np.searchsorted(keys, np.array([-(-(p << HASH_BITS) // parts) for p in range(parts + 1)], "u8"))
    rows = [
        (part, block, pack(steps(keys[a:b])), pack(amounts[:, a:b].ravel()))
        for part, (a, b) in enumerate(zip(ends, ends[1:]))
        if b > a
    ]
    return pd.DataFrame(rows, columns=["part", "block", "keys", "amounts"])


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums over all blocks for every key of a hash range, as each block asked for them.

    Before the sums stands 1 in the first block that has the key, else 0. ``tally`` counts the
    keys whose last sum is 0, 1, 2, 3, 4 and more.
    """
    rows = rows.sort_values("block")
    each = [np.cumsum(unpack(k), dtype="u8") for k in rows["keys"]]
    keys = np.concatenate(each)
    amounts = np.concatenate([unpack(a).reshape(-1, len(k)) for a, k in zip(rows["amounts"], each)], axis=1)
    order = np.argsort(keys, kind="stable")
    new = changes(keys[order])
    sums = np.add.reduceat(amounts[:, order], np.flatnonzero(new), axis=1)
    found = np.empty((len(amounts) + 1, len(keys)), "u8")
    found[0, order] = new
    found[1:, order] = sums[:, np.cumsum(new) - 1]
    cuts = np.cumsum([len(k) for k in each])[:-1]
    tally = np.bincount(np.minimum(sums[-1], 5).astype("i8"), minlength=6)
    return pd.DataFrame(
        {
            "block": rows["block"].to_numpy(),
            "part": rows["part"].to_numpy(),
            "sums": [pack(part.ravel()) for part in np.split(found, cuts, axis=1)],
            "tally": [tally.tolist(), *[None] * (len(rows) - 1)],
        }
    )


def write_sums(questions: DataFrame, parts: int, name: str) -> tuple[str, np.ndarray]:
    """The shared folder with the sums for ``questions``, a folder for each block, and the tally of all keys."""
    spark = questions.sparkSession
    path = work_path(spark, name)
    sums = questions.repartition(parts, "part").groupBy("part").applyInPandas(add_up, SUMS)
    sums.repartition(parts, "block").write.partitionBy("block").parquet(path)
    tallies = spark.read.schema(SUMS).parquet(path).select(F.posexplode("tally").alias("sum", "n"))
    tally = np.zeros(6, "i8")
    for row in tallies.groupBy("sum").agg(F.sum("n").alias("n")).collect():
        tally[row["sum"]] = row["n"]
    return path, tally


def read_sums(path: str, block: int, n_keys: int, kinds: int) -> np.ndarray:
    """What a block gets back: ``kinds`` rows for its sorted keys."""
    if not n_keys:
        return np.zeros((kinds, 0), "u8")
    store, folder = open_store(f"{path}/block={block}")
    rows = pq.read_table(folder, filesystem=store, columns=["part", "sums"], partitioning=None).sort_by("part")
    return np.concatenate([unpack(s).reshape(kinds, -1) for s in rows["sums"].to_pylist()], axis=1)


def discounts(tally: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up to unseen ones, from how many counts are 1, 2, 3 and 4."""
    n = tally[1:5]
    y = n[0] / max(1, n[0] + 2 * n[1])
    return np.array([0.0, *(min(k, max(0.1, k - (k + 1) * y * n[k] / max(1, n[k - 1]))) for k in (1, 2, 3))])


def kneser_ney(counts: np.ndarray, before: np.ndarray, after: np.ndarray, pair_tally: np.ndarray, word_tally: np.ndarray) -> np.ndarray:
    """The chance of the second word of each pair after the first.

    ``counts`` are those of the pairs. ``before`` has four rows about the first word: how many different words
    follow it once, twice and more often, and how often any does. ``after`` is how many different words the second one follows.
    """
    cut, word_cut = discounts(pair_tally), discounts(word_tally)
    kinds = max(1, pair_tally[1:].sum())
    spare = (word_cut[1:] @ [*word_tally[1:3], word_tally[3:].sum()]) / kinds if pair_tally[1:].any() else 1.0
    lower = (after - word_cut[np.minimum(after, 3).astype("i8")]) / kinds + spare / max(1, word_tally.sum())
    total = np.maximum(before[3], 1)
    rest = np.where(before[3] > 0, cut[1:] @ before[:3] / total, 1.0)
    return (counts - cut[np.minimum(counts, 3).astype("i8")]) / total + rest * lower


def _read(row: dict) -> tuple[np.ndarray, Pairs, np.ndarray]:
    words, lengths = np.cumsum(unpack(row["words"]), dtype="u8"), np.array(row["n_tokens"], "i8")
    return words, Pairs(words, unpack(row["tokens"]), lengths), lengths


def log_perplexities(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """``log_perplexity`` of every text of ``blocks``, with the columns ``keep``; null for texts without words.

    ``blocks(block, words, tokens, n_tokens, ...)`` must be a written table: it is read three times. A pair counts once for
    each text that has it, less one, so that no text is predicted from itself.
    """
    columns = ["block", "words", "tokens", "n_tokens"]
    parts = max(blocks.count(), blocks.sparkSession.sparkContext.defaultParallelism)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs = _read(row)[1]
            yield _batch(asked(row["block"], pairs.keys, pairs.texts[None], parts))

    pair_sums, texts_tally = write_sums(blocks.select(columns).mapInArrow(ask_pairs, ASKED), parts, "pair_sums")
    pair_tally = np.append(texts_tally[1:], 0)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, pairs, _ = _read(row)
            first, texts = read_sums(pair_sums, row["block"], len(pairs.keys), 2)
            mine = (first == 1) & (texts > 1)
            count, before, after = texts[mine] - 1, pairs.before[mine], pairs.after[mine]
            of_before = [np.bincount(before, w, len(words)) for w in (count == 1, count == 2, count > 2, count)]
            amounts = np.array([*of_before, np.bincount(after, minlength=len(words))]).astype("u8")
            order = np.argsort(words)
            yield _batch(asked(row["block"], words[order], amounts[:, order], parts))

    word_sums, word_tally = write_sums(blocks.select(columns).mapInArrow(ask_words, ASKED), parts, "word_sums")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.select(columns).slice(at, 1).to_pylist()[0]
                words, pairs, lengths = _read(row)
                texts = read_sums(pair_sums, row["block"], len(pairs.keys), 2)[1]
                sums = np.empty((6, len(words)))
                sums[:, np.argsort(words)] = read_sums(word_sums, row["block"], len(words), 6)
                chances = kneser_ney(texts - 1.0, sums[1:5, pairs.before], sums[5, pairs.after], pair_tally, word_tally)
                owner = np.repeat(np.arange(len(lengths)), lengths)
                total = np.bincount(owner, -np.log(chances)[pairs.number], len(lengths))
                mean = pa.array(total / np.maximum(lengths, 1), mask=lengths == 0)
                yield pa.RecordBatch.from_arrays([*(batch[c][at].values for c in keep), mean], [*keep, "log_perplexity"])

    kinds = {f.name: f.dataType.elementType.simpleString() for f in blocks.schema if f.name in keep}
    schema = ", ".join(f"{c} {kinds[c]}" for c in keep) + ", log_perplexity double"
    return blocks.select(*columns, *[c for c in keep if c not in columns]).mapInArrow(score, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _batch(rows: pd.DataFrame) -> pa.RecordBatch:
    kinds = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary())])
    return pa.RecordBatch.from_pandas(rows, kinds, preserve_index=False)
