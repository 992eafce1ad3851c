"""Packing documents into fixed-length sequences whose sources follow target proportions.

Deficit round robin over one queue per source: in every round (one window of
``length`` tokens) a source earns its share of the window, and sends its next
documents while what it has earned covers them; the rest is carried on. A
document therefore leaves in the first round by whose end the source has
earned all its tokens up to and including that document. Running sums give
that round for all documents at once, so deficits carry over windows and
partitions without any task walking through a queue.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared_files import open_store
from feedloom.llm.tokens import piece_encoder
from feedloom.operators.numbering import keyed_running
from feedloom.session import work_path
from feedloom.tables import literal_table, table

#: Row numbers hold the task that gave them above so many bits.
TASK_BITS = 33
ENCODED = "row long, doc_id long, source string, n_tokens long, ids binary"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


def encode_documents(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids (compressed, unsigned little-endian, of 16 bits if they fit) per row of ``docs``, written once and read back."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, zstd = piece_encoder(tokenizer_file), zstandard.ZstdCompressor()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [np.frombuffer(x, "<u4") for x in encoder.encode(part.pop("text"), end_id)]
                packed = [zstd.compress(x.astype("<u2" if x.max() < 2**16 else "<u4").tobytes()) for x in ids]
                yield part.assign(n_tokens=[len(x) for x in ids], ids=packed)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text")
    rows.mapInPandas(encode, ENCODED).write.parquet(path)
    return docs.sparkSession.read.schema(ENCODED).parquet(path)


def order_by_deficit(docs: DataFrame, length: int, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``row`` and ``position`` (tokens before it) of every row of ``docs(row, source, n_tokens)``.

    ``weights`` gives the sources' shares of each window; without it each
    source gets its share of all tokens, so that all queues end together. A source
    without a weight counts as 1. When a queue ends early the others go on at their own
    rates. Documents leave a queue in a fixed pseudorandom order.
    """
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    queued = docs.select("row", queue.alias("queue"), "n_tokens", F.xxhash64("row").alias("turn"))
    totals = queued.groupBy("queue").agg(F.sum("n_tokens").cast("double").alias("weight"))
    if weights is not None:
        given = [("" if s is None else f"={s}", float(w)) for s, w in weights.items()]
        fixed = literal_table(docs.sparkSession, given, "queue string, given double")
        totals = totals.join(fixed, "queue", "left").select("queue", F.coalesce("given", F.lit(1.0)).alias("weight"))
    shares = totals.crossJoin(totals.agg(F.sum("weight").alias("all"))).select(
        "queue", (F.col("weight") / F.col("all") * length).alias("quantum")
    )
    sent = keyed_running(queued, ["queue"], ["turn", "row"], {"sent": F.col("n_tokens")}, position=None)
    rounds = sent.join(shares, "queue").withColumn("round", F.ceil(F.col("sent") / F.col("quantum")))
    line = rounds.select("row", "round", "queue", "sent", "n_tokens", F.lit(0).alias("line"))
    placed = keyed_running(line, ["line"], ["round", "queue", "sent"], {"end": F.col("n_tokens")}, position=None)
    return placed.select("row", (F.col("end") - F.col("n_tokens")).alias("position"))


def write_positions(positions: DataFrame, path: str) -> None:
    """Write ``positions(row, position)``, a folder for each task that numbered rows."""
    positions.withColumn("task", F.shiftright("row", TASK_BITS)).repartition("task").write.partitionBy("task").parquet(path)


def read_positions(path: str, rows: np.ndarray) -> np.ndarray:
    """The positions of ``rows``."""
    tasks, found = rows >> TASK_BITS, np.empty(len(rows), "i8")
    for task in np.unique(tasks):
        store, folder = open_store(f"{path}/task={task}")
        known = pq.read_table(folder, filesystem=store, partitioning=None).sort_by("row")
        here = tasks == task
        found[here] = known["position"].to_numpy()[np.searchsorted(known["row"].to_numpy(), rows[here])]
    return found


def pack_documents(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Every token of ``docs(doc_id, text, source)`` in one piece of one sequence.

    Null texts count as empty and keep their end token; null and repeated ids and
    sources are kept as they are. Only the last sequence needs padding. ``with_ids``
    adds each piece's token ids. An empty table gives no pieces. ``path`` is a
    new shared folder for the encoded documents.
    """
    encoded = encode_documents(docs, f"{path}/encoded", tokenizer_file, end_id)
    # The tasks that cut documents look up their positions, so that no token ids are shuffled.
    write_positions(order_by_deficit(encoded, length, weights), f"{path}/positions")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        zstd = zstandard.ZstdDecompressor()
        for batch in batches:
            batch["position"] = read_positions(f"{path}/positions", batch.pop("row").to_numpy())
            for first in range(0, len(batch), 500):
                pieces = []
                for doc_id, source, n, packed, position in batch.iloc[first : first + 500].itertuples(index=False, name=None):
                    ids, doc_id = zstd.decompress(packed), None if pd.isna(doc_id) else int(doc_id)
                    ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                    edges = [0, *range(length - position % length, n, length), n]
                    for a, b in zip(edges, edges[1:]):
                        at, piece = position + a, ids[a:b]
                        row = (doc_id, a, b - a, zlib.crc32(piece), n, at // length, at % length, source)
                        pieces.append((*row, piece.astype("i4")) if with_ids else row)
                out = pd.DataFrame(pieces, columns=names)
                yield out.astype({"doc_id": "Int64"})

    schema = PIECES + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return encoded.select("row", "doc_id", "source", "n_tokens", "ids").mapInPandas(cut, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each source at its share of the corpus."""
    return pack(spark, table(spark, folder, "documents"))


def pack(spark: SparkSession, docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """``pack_documents`` with the parameters for training data."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, work_path(spark, "packing"), vocabulary, end_id=1, with_ids=with_ids)
