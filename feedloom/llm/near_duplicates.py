"""Near-duplicate documents by min-max hashing.

Every permutation of the shingles gives two signature values, the smallest and
the largest, so a signature takes half the hash evaluations of min-hashing.
Bands of values put similar documents into common buckets. Candidates that a sketch
of their sets does not rule out are confirmed on their full shingle sets. A bucket is closed when all its members
are in one component or have been compared: in each round a few pivots of every open
bucket, from outside its largest component, are compared with the members of other
components, then leave it, so that large groups of copies need a number of
comparisons in proportion to their size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.components import joined
from feedloom.llm.words import shingles, word_hashes
from feedloom.plans._io import persist
from feedloom.tables import table

#: 36 bands of 5 values find a pair of similarity 0.8 with all but 1 in 1.6 million.
BANDS, BAND_VALUES = 36, 5
FIRST_BANDS = 6
#: Bits of a set's parity sketch; enough to tell texts of up to about 2,000 words apart.
PARITY_BITS = 1024
#: Steps in which the share of members that are pivots is set.
PARTS = 1_000_003
PERMUTATIONS = BANDS * BAND_VALUES // 2
SIGNED = "doc_id long, uid long, n long, print binary, bands array<long>"


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of each non-empty set: the smallest and largest value under each permutation, hashed by band."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, PERMUTATIONS).astype("u4") * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, PERMUTATIONS).astype("u4")
    values = (np.concatenate(sets) >> np.uint64(32)).astype("u4")
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), 2 * PERMUTATIONS), "u8")
    for k, (factor, shift) in enumerate(zip(factors, shifts)):
        permuted = values * factor + shift
        out[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    # The two values of a permutation go to different bands.
    out = out.reshape(len(sets), BAND_VALUES, BANDS).transpose(0, 2, 1)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype="u8"), (len(sets), BANDS)).copy()
    for k in range(BAND_VALUES):
        keys = (keys ^ out[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view("i8")


def sign(docs: DataFrame, width: int) -> DataFrame:
    """Per row: set size, a fingerprint of the shingle set and the band keys (null without words)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                sets = [shingles(t, width, hashes) for t in part.pop("text")]
                full = [k for k, s in enumerate(sets) if len(s)]
                prints, bands = [None] * len(sets), [None] * len(sets)
                for k, keys in zip(full, _signatures([sets[k] for k in full]) if full else []):
                    prints[k], bands[k] = xxhash.xxh3_128_digest(sets[k].tobytes()), keys
                yield part.assign(n=[len(s) for s in sets], print=prints, bands=bands)

    return docs.select("doc_id", uid(), "text").mapInPandas(run, SIGNED)


def uid():
    """A name for a row by its id and text; repeated rows share it."""
    return F.xxhash64("doc_id", "text").alias("uid")


def parities(found: np.ndarray) -> np.ndarray:
    """For each part of the hash range, whether the set has an odd number of shingles there, 64 parts to an integer."""
    counts = np.bincount((found % np.uint64(PARITY_BITS)).astype("i8"), minlength=PARITY_BITS)
    return np.packbits(counts.astype("u1") & 1).view("i8")


def shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the rows named in ``wanted(uid)``, with their parity sketches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingles(t, width, hashes) for t in part.pop("text")]
                yield part.assign(shingles=[s.tobytes() for s in sets], parity=[parities(s) for s in sets])

    rows = docs.select(uid(), "text").join(wanted, "uid", "left_semi")
    return rows.mapInPandas(run, "uid long, shingles binary, parity array<long>").dropDuplicates(["uid"])


def may_be_linked(percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` can share ``percent`` in 100 of their union.

    A part of the hash range where one set has an odd number of shingles and the other an
    even one holds at least one that only one of them has. So the parts in which the
    sketches differ are a lower bound of the difference, and no link is lost.
    """
    sizes_fit = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    differing = F.zip_with("parity", "other_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    least = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    return sizes_fit & ((100 + percent) * least <= (100 - percent) * (F.col("n") + F.col("m")))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets share at least ``percent`` in 100 of their union."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [np.frombuffer(s, "u8") for s in batch.pop("x")]
            y = [np.frombuffer(s, "u8") for s in batch.pop("y")]
            both = np.array([len(np.intersect1d(p, q, assume_unique=True)) for p, q in zip(x, y)], "i8")
            union = np.array([len(p) + len(q) for p, q in zip(x, y)], "i8") - both
            yield batch[100 * both >= percent * union]

    x, y = (sets.select(F.col("uid").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInPandas(run, "a long, b long")


def link_classes(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``uid, label`` of the classes ``(uid, n, bands)`` that are linked with others; equal labels are connected."""
    spark = docs.sparkSession
    keys = classes.select(F.posexplode("bands").alias("band", "key"), "uid", "n")
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    members = persist(spark, keys.join(persist(spark, shared, "dedup_keys"), "key"), "dedup_members")
    sets = persist(spark, shingle_sets(docs, members.select("uid").distinct(), width), "dedup_sets")
    members = members.withColumn("label", F.col("uid"))
    labels = spark.createDataFrame([], "node long, component long")
    for turn in itertools.count():
        # A few bands join most copies, so that the other bands have little left to compare.
        scope = members if turn else members.where(f"band < {FIRST_BANDS}")
        parts = scope.groupBy("key", "label").agg(F.min("uid").alias("uid"), F.count("*").alias("size"))
        heads = parts.groupBy("key").agg(F.max(F.struct("size", "label", "uid")).alias("main"), F.sum("size").alias("size"))
        heads = persist(spark, heads.where("size > main.size"), "dedup_heads")
        if heads.isEmpty():
            if turn:
                break
            continue
        # A pair from two components has an end outside the bucket's main one, so only such ends need to be pivots.
        # Buckets with the same members pick the same ones.
        chosen = F.col("uid") == F.col("main.uid")
        if turn:
            part = F.pmod(F.xxhash64("uid"), F.lit(PARTS)) * (F.col("size") - F.col("main.size")) < PARTS * 16**turn
            chosen = chosen | ((F.col("label") != F.col("main.label")) & part)
        still = scope.join(heads, "key").select("band", "key", "uid", "n", "label", chosen.alias("pivot"))
        still = persist(spark, still.join(sets.select("uid", "parity"), "uid"), "dedup_open")
        pivots = still.where("pivot").select(
            "key", F.col("uid").alias("b"), F.col("n").alias("m"), F.col("label").alias("other"), F.col("parity").alias("other_parity")
        )
        pairs = still.join(pivots, "key").where((F.col("label") != F.col("other")) & may_be_linked(percent))
        pairs = pairs.select(F.greatest("uid", "b").alias("a"), F.least("uid", "b").alias("b")).distinct()
        found = persist(spark, confirm(pairs, sets, percent), "dedup_links")
        members = still.where("not pivot").drop("parity") if turn else members
        if found.isEmpty():
            continue
        labels = joined(labels, found)
        members = members.drop("label").join(labels.withColumnRenamed("node", "uid"), "uid", "left").select(
            "band", "key", "uid", "n", F.coalesce("component", "uid").alias("label")
        )
    return labels.select(F.col("node").alias("uid"), F.col("component").alias("label"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, uid, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two texts are linked if their sets of ``width``-word shingles share at least ``percent``
    in 100 of their union; a component is named by its smallest id, and kept is the
    document of that name. A text with fewer words is one shingle. Null and empty texts
    and those of white space have none and stand alone. Rows without an id never name a component that has
    one with an id. Repeated rows are all in one component and keep their common id.
    """
    spark = docs.sparkSession
    signed = persist(spark, sign(docs, width), "dedup_signed")
    worded = signed.where("print is not null")
    classes = worded.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.min(F.struct("uid", "n", "bands")).alias("one"))
    classes = persist(spark, classes.select("print", "first_id", "one.*"), "dedup_classes")
    labels = persist(spark, link_classes(docs, classes.select("uid", "n", "bands"), width, percent), "dedup_classes")
    named = classes.select("print", "first_id", "uid").join(labels, "uid", "left")
    named = persist(spark, named.select("print", "first_id", F.coalesce("label", "uid").alias("label")), "dedup_named")
    names = persist(spark, named.groupBy("label").agg(F.min("first_id").alias("component_id")), "dedup_names")
    by_print = persist(spark, named.join(names, "label").select("print", "component_id"), "dedup_prints")
    out = signed.drop("bands").join(by_print, "print", "left")
    component = F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "uid", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates and one copy of each repeated row."""
    kept = near_duplicates(docs, width, percent).where("kept").select("uid").distinct()
    kept = persist(docs.sparkSession, kept, "dedup_kept")
    rows = docs.withColumn("_uid", uid()).join(kept.withColumnRenamed("uid", "_uid"), "_uid", "left_semi")
    return rows.dropDuplicates(["_uid"]).drop("_uid")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), width=4).drop("uid")
