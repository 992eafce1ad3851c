"""Token-id files of independently compressed documents with a trailing seek table.

A shard is a sequence of zstandard frames: one frame per document (its ids as
little-endian unsigned 32-bit integers), then one directory frame with the
document ids (64-bit integers, then one byte each that is 1 for a null id).
The seek table closes the file in zstandard's seekable layout, a skippable
frame holding each frame's compressed size, plain size and checksum (the low
32 bits of its XXH64). Any zstandard tool can unpack a whole shard, and a
reader that wants a few documents decompresses only their frames.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared_files import open_store
from feedloom.llm.tokens import piece_encoder
from feedloom.operators.numbering import keyed_running
from feedloom.session import work_path
from feedloom.tables import table

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

SHARDS = "shard int, file string, n_docs long, n_tokens long"
DIGEST = "doc_id long, start long, n_tokens long, ids_crc32 long"


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to a binary stream and closes it with directory and seek table."""

    def __init__(self, out) -> None:
        self.out, self.entries, self.ids = out, [], []
        self.zstd = zstandard.ZstdCompressor(level=3, write_content_size=True)

    def frame(self, plain: bytes) -> None:
        packed = self.zstd.compress(plain)
        self.out.write(packed)
        self.entries.append((len(packed), len(plain), checksum(plain)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.frame(ids)
        self.ids.append(doc_id)

    def close(self) -> None:
        missing = np.array([i is None for i in self.ids], "u1")
        self.frame(np.array([i or 0 for i in self.ids], "<i8").tobytes() + missing.tobytes())
        entries = np.array(self.entries, ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + FOOTER.size))
        self.out.write(entries + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC))


class FrameReader:
    """Reads single documents of a shard from a seekable binary stream."""

    def __init__(self, file) -> None:
        self.file, self.zstd = file, zstandard.ZstdDecompressor()
        size = file.seek(0, os.SEEK_END)
        file.seek(size - FOOTER.size)
        n, _, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        file.seek(size - FOOTER.size - n * ENTRY.itemsize)
        self.entries = np.frombuffer(file.read(n * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype="i8")])
        directory = self.frame(n - 1)
        missing = np.frombuffer(directory, "u1", offset=8 * (n - 1))
        self.doc_ids = [None if m else int(i) for i, m in zip(np.frombuffer(directory, "<i8", n - 1), missing)]

    def frame(self, k: int) -> bytes:
        """The plain bytes of frame ``k``; raises ValueError if they don't match their checksum."""
        self.file.seek(int(self.starts[k]))
        plain = self.zstd.decompress(self.file.read(int(self.entries["packed"][k])))
        if checksum(plain) != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return plain

    def n_tokens(self) -> np.ndarray:
        """Tokens of each document, known without decompressing any."""
        return self.entries["plain"][:-1].astype("i8") // 4


def write_token_frames(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token ids of ``docs`` in ascending ``doc_id`` order; one row per shard.

    Null texts count as empty, null ids come first, and rows with equal ids
    stand in the order of their texts. Every task writes a file under a new name and
    only files named in the returned table count, so a repeated task leaves
    an unused file but never a damaged or doubled shard. An empty table gives no shards.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_key = F.xxhash64("text")
    ranged = docs.select("doc_id", "text").repartitionByRange(n_partitions, "doc_id", text_key)
    ordered = ranged.sortWithinPartitions("doc_id", text_key, "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.zst"
        encoder, n_docs, n_bytes = piece_encoder(tokenizer_file), 0, 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            writer = FrameWriter(out)
            for batch in _with_first(first, batches):
                for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"], end_id), strict=True):
                    writer.add(None if pd.isna(doc_id) else int(doc_id), ids)
                    n_docs, n_bytes = n_docs + 1, n_bytes + len(ids)
            writer.close()
        yield pd.DataFrame({"shard": [shard], "file": [name], "n_docs": [n_docs], "n_tokens": [n_bytes // 4]})

    ordered.mapInPandas(write, SHARDS).write.parquet(f"{path}/shards")
    return docs.sparkSession.read.schema(SHARDS).parquet(f"{path}/shards")


def _with_first(first: pd.DataFrame, rest: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield first
    yield from rest


def read_digests(shards: DataFrame, path: str) -> DataFrame:
    """Per document of the shards: where its ids start among all, how many they are, and their CRC-32."""
    ends = keyed_running(shards.withColumn("all", F.lit(0)), ["all"], ["shard"], {"end": F.col("n_tokens")})
    placed = ends.select("shard", "file", (F.col("end") - F.col("n_tokens")).alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = open_store(path)
        for batch in batches:
            for file, first in zip(batch["file"], batch["first"]):
                with store.open_input_file(f"{folder}/{file}") as opened:
                    reader = FrameReader(opened)
                    lengths = reader.n_tokens()
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(reader.doc_ids, "Int64"),
                            "start": first + np.cumsum(lengths) - lengths,
                            "n_tokens": lengths,
                            "ids_crc32": [zlib.crc32(reader.frame(k)) for k in range(len(lengths))],
                        }
                    )

    return placed.repartition(max(1, shards.count()), "shard").mapInPandas(read, DIGEST)


def read_documents(shard_file: str, doc_ids: Sequence[int]) -> dict[int, np.ndarray]:
    """The token ids of the named documents of one shard; decompresses no others."""
    store, file = open_store(shard_file)
    wanted = set(doc_ids)
    with store.open_input_file(file) as opened:
        reader = FrameReader(opened)
        return {i: np.frombuffer(reader.frame(k), "<u4") for k, i in enumerate(reader.doc_ids) if i in wanted}


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return what the files hold per document."""
    path = work_path(spark, "token_frames")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_token_frames(table(spark, folder, "documents"), path, vocabulary, end_id=1)
    return read_digests(shards, path)
