"""Quality rules for whole texts: counts of words, symbols and repeats, and bands of word perplexity.

The language model is a modified Kneser-Ney model of word pairs, counted over all documents. A word belongs to the
language of its text, so every language has its own pairs. Too predictable texts (templates)
lie below a language's band; noise and words in random order lie above it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.word_pairs import encode_words, log_perplexities, pack, steps
from feedloom.llm.words import MIX, WordMemo, word_hashes
from feedloom.plans._io import persist
from feedloom.tables import broadcast_if_small, table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
EDGES = ".,;:!?\"'()[]"
#: Letters of scripts without spaces between words; each is a word of the language model.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Texts are counted in blocks of about so many characters, which bounds a task's memory.
BLOCK_CHARS = 24_000_000
#: A band begins this many interquartile ranges of log perplexity below the lower quartile, but at most at a perplexity
#: of ``SURE``, which copies of ordinary texts exceed. It ends at so many times the upper quartile of the perplexity.
REACH, SURE, MOST_TIMES = 4.0, 2.0, 2.5
COUNTS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BLOCK = (
    "block long, words binary, tokens binary, n_tokens array<long>, lang array<string>, "
    + ", ".join(f"{c} array<long>" for c in COUNTS)
)


def repeated_words(found: list[bytes], hashes: WordMemo) -> int:
    """Words that lie in a window of three words which occurs more than once in the text."""
    n = len(found) - 2
    if n < 2:
        return 0
    h = np.fromiter(map(hashes.__getitem__, found), "u8", len(found))
    windows = (h[:n] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(found), bool)
    for k in range(3):
        covered[k : k + n] |= twice
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def plain_hash(word: bytes) -> int:
    """The hash of a word without case and stops."""
    text = word.decode().lower()
    return xxhash.xxh3_64_intdigest((text.strip(EDGES) or text).encode())


def read_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts with the counts of each text and its words, numbered for the language model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, plain, languages = word_hashes(), WordMemo(plain_hash), word_hashes()
        number, chars, rows, words = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for doc_id, text, lang in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "lang"))):
                text = text or ""
                found = spaced = text.encode().split()
                if not text.isascii() and UNSPACED.search(text):
                    spaced = UNSPACED.sub(r" \g<0> ", text).encode().split()
                language = np.uint64(languages[b"" if lang is None else b"=" + lang.encode()])
                # The hash 0 stands for the beginning of the text.
                of_text = np.zeros(len(spaced) + 1, "u8")
                of_text[1:] = np.fromiter(map(plain.__getitem__, spaced), "u8", len(spaced))
                words.append((of_text ^ language) * MIX)
                counts = (
                    len(found),
                    len(text) - sum(map(text.count, BLANKS)),
                    sum(map(text.count, SYMBOLS)),
                    duplicate_lines(text),
                    repeated_words(found, hashes),
                )
                rows.append((len(spaced), lang, doc_id, *counts))
                chars += len(text) + 100
                if chars > BLOCK_CHARS:
                    yield block(number, rows, words)
                    number, chars, rows, words = number + 1, 0, [], []
        if rows:
            yield block(number, rows, words)

    def block(number: int, rows: list[tuple], words: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, tokens = encode_words(np.concatenate(words))
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * len(COUNTS)]
        lists = [pa.array([column], pa.list_(kind)) for column, kind in zip(zip(*rows), kinds)]
        values = [pa.array([number]), pa.array([pack(steps(vocabulary))]), pa.array([pack(tokens)]), *lists]
        return pa.RecordBatch.from_arrays(values, names)

    names = [field.split()[0] for field in BLOCK.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(run, BLOCK)


def apply_quality_rules(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Counts, ``perplexity``, ``base_failed`` and ``kept`` for every row of ``docs(doc_id, text, lang)``.

    A text fails the base rules with fewer than ``least_words`` words or more than ``most_repeated``
    in 100 of them in repeated windows; null and empty texts do. Other texts are kept if their perplexity lies in the
    band of their language, drawn from the quartiles of its different texts that pass the base rules. Rows
    without a language have word pairs and a band of their own.
    """
    blocks = persist(docs.sparkSession, read_blocks(docs), "quality_blocks")
    scored = persist(docs.sparkSession, log_perplexities(blocks, [*COUNTS, "lang"]), "quality_scores")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed).withColumn("band", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    # Copies of a text have the same perplexity and count once, or a large group of them would be the measure of all others.
    different = scored.where("not base_failed").select("band", F.round("log_perplexity", 9).alias("log_perplexity")).distinct()
    bands = different.groupBy("band").agg(quartiles.alias("q"))
    low = F.least(F.col("q")[0] - (F.col("q")[1] - F.col("q")[0]) * REACH, F.lit(float(np.log(SURE))))
    bands = bands.select("band", low.alias("low"), (F.col("q")[1] + float(np.log(MOST_TIMES))).alias("high"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return scored.join(broadcast_if_small(persist(docs.sparkSession, bands, "quality_bands")), "band", "left").select(
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & inside).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules applied to all documents."""
    return apply_quality_rules(table(spark, folder, "documents"))
