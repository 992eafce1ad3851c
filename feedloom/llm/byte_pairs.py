"""Byte-pair encoding and decoding with the merge rules of a vocabulary file.

A text is cut at the names of special tokens, then into words, whose bytes are the first symbols. The
symbols of a word form a doubly linked list. A priority queue holds the neighbours that a rule can
merge, the earliest rule first, then the leftmost place. Merging makes other entries stale; they stay
in the queue and are skipped when they come up. A word of n bytes thus takes n log n steps, so long
runs without white space do no harm. Decoding concatenates the vocabulary's strings.

Rules never reach from one word into the next, so the ids of words are remembered for the texts to come.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tokens import SPACE, SPACED_WORDS, byte_letters
from feedloom.tables import table

#: Words as byte-level vocabularies merge them: English endings, letters, numbers and other characters with the space before them, and white space.
MERGED_APART = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

MEMO_PIECES = 700_000
MEMO_CHARS = 48


class BytePairs:
    """The rules and strings of one byte-level vocabulary file, as the tokenizers library writes them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = not (spec["normalizer"] or model.get("end_of_word_suffix") or model.get("ignore_merges"))
        if not plain or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        vocabulary, letters = model["vocab"], byte_letters()
        self.of_byte = [vocabulary[letters[b]] for b in range(256)]
        self.size = 1 + max(vocabulary.values())
        self.ranks: dict[int, int] = {}  # by left id * size + right id
        self.merged: list[int] = []
        for rule in model["merges"]:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            self.ranks[vocabulary[left] * self.size + vocabulary[right]] = len(self.merged)
            self.merged.append(vocabulary[left + right])
        byte_of = {letter: b for b, letter in letters.items()}
        self.strings = {i: bytes(map(byte_of.__getitem__, s)) for s, i in vocabulary.items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings |= {i: name.encode() for name, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(map(re.escape, names))})" if names else r"(?!)()")
        self.memo: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.of_byte[b] for b in word]
        end, size, rank_of, merged = len(symbols), self.size, self.ranks.get, self.merged
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # The rank of each symbol with the one after it, if there is a rule; entries with another rank are stale.
        ranks = [rank_of(a * size + b) for a, b in zip(symbols, symbols[1:])]
        ranks.append(None)
        queue = [rank * end + at for at, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, at = divmod(heapq.heappop(queue), end)
            if ranks[at] != rank:
                continue
            gone, left = after[at], before[at]
            right = after[at] = after[gone]
            symbols[at], symbols[gone] = merged[rank], -1
            ranks[at] = ranks[gone] = None
            if right < end:
                before[right] = at
                new = ranks[at] = rank_of(symbols[at] * size + symbols[right])
                if new is not None:
                    heapq.heappush(queue, new * end + at)
            if left >= 0:
                new = ranks[left] = rank_of(symbols[left] * size + symbols[at])
                if new is not None:
                    heapq.heappush(queue, new * end + left)
        return [s for s in symbols if s >= 0]

    def piece(self, piece: str) -> bytes:
        """The ids of a run of characters that ends where a word ends."""
        memo, words = self.memo, MERGED_APART.findall(piece)
        found = [memo.get(word) or array("i", self.merge(word.encode())).tobytes() for word in words]
        for word, ids in zip((*words, piece), (*found, b"".join(found))):
            if len(word) <= MEMO_CHARS:
                memo[word] = ids
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        memo, out = self.memo, []
        for k, part in enumerate(self.cuts.split(text)):
            if k % 2:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            # Rules never reach over these coarser cuts, and most of the pieces have been seen before.
            pieces = SPACED_WORDS.findall(part)
            found = list(map(memo.get, pieces))
            if None in found:
                if len(memo) > MEMO_PIECES:
                    memo.clear()
                for at, ids in enumerate(found):
                    if ids is None:
                        found[at] = memo.get(pieces[at]) or self.piece(pieces[at])
            out += found
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; unknown ids give nothing, broken characters the replacement character."""
        string = self.strings.get
        return b"".join([string(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The rules of a vocabulary file, kept for the next tasks of this Python worker."""
    return BytePairs(path)


def id_lists(texts: pa.Array, rules: BytePairs) -> pa.ListArray:
    ids = [rules.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "i4")))


def texts_of(lists: pa.ListArray, rules: BytePairs) -> pa.Array:
    ends, ids = lists.offsets.to_pylist(), lists.values.to_numpy()
    return pa.array((rules.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])), pa.string(), size=len(lists))


def encoder(tokenizer_file: str) -> Callable[[Column | str], Column]:
    """A function of a text column giving its token ids, ``array<int>``; null texts count as empty.

    Names of special tokens inside a text become these tokens. The file must lie on every executor.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(texts, byte_pairs(tokenizer_file))

    return encode


def decoder(tokenizer_file: str) -> Callable[[Column | str], Column]:
    """A function of a column of token ids giving their text; null lists count as empty."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return texts_of(lists, byte_pairs(tokenizer_file))

    return decode


DIGESTS = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: how many tokens its text has, and digests of its ids and of the text decoded from them.

    Every row counts, repeated ones and null ids too; an empty table gives no rows.
    """

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        rules, rows = byte_pairs(tokenizer_file), []
        for text in texts:
            ids = np.frombuffer(rules.encode(text.as_py() or ""), "i4").tolist()
            listed, decoded = ",".join(map(str, ids)), rules.decode(ids)
            rows.append((len(ids), sha256(listed.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
        return pa.array([dict(zip(DIGESTS.names, row)) for row in rows], DIGESTS)

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids again; digests show whether both ways are right."""
    return token_digests(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
