"""A content-addressed manifest: one digest for a whole table, and a short proof for each of its rows.

Rows are the leaves of a tree per source. Up to 16 neighbouring digests are hashed into the digest of their
run, level by level, until one is left per source; the sources' digests are hashed into the root alike. What
is stored is a graph of records, each a run's digest with the digests in it, so equal runs share a record.

To prove a row, a request for its rank descends from the root. Each base-16 digit of the rank selects one
child of the record at hand; the others are collected. The path, reversed, is the proof: hashing
the row's digest with them step by step must give the root. Requests that share a run descend together, so a
level handles no more rows than the tree has there, and no task gets a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.numbering import keyed_running
from feedloom.plans._io import persist
from feedloom.tables import table

DIGIT_BITS = 4
PATH = "array<struct<left:string,right:string>>"


class Manifest(NamedTuple):
    """``leaves(tree, rank, digest, row)``, ``subroots(tree, rank, digest, height)`` per source, ``root`` (no or one
    row ``digest, height``) and the stored ``records(digest, children)``."""

    leaves: DataFrame
    subroots: DataFrame
    root: DataFrame
    records: DataFrame


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``rank`` from 0 in their ``tree``."""
    return keyed_running(nodes, ["tree"], order, position="rank").withColumn("rank", F.col("rank") - 1)


def build(leaves: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Hash ``leaves(tree, rank, digest)`` up to one top per tree: ``tree, digest, height`` and the records made.

    A digest alone in its tree is its top as it is, with height 0.
    """
    spark = leaves.sparkSession
    nodes = leaves.select("tree", "rank", "digest", F.lit(0).alias("height"))
    last, records = leaves.agg(F.max("rank")).first()[0] or 0, None
    level = 0
    while last > 0:
        level, last = level + 1, last >> DIGIT_BITS
        runs = nodes.groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest", "height"))).alias("nodes")
        )
        # Only the first run of a tree with a single node left can hold one node and have rank 0.
        done = (F.col("rank") == 0) & (F.size("nodes") == 1)
        children = F.col("nodes.digest")
        hashed = runs.select(
            "tree",
            "rank",
            F.when(done, children[0]).otherwise(F.sha2(F.array_join(children, ""), 256)).alias("digest"),
            F.when(done, F.col("nodes.height")[0]).otherwise(F.lit(level)).alias("height"),
            F.when(~done, children).alias("children"),
        )
        nodes = persist(spark, hashed, f"{name}_level")
        new = nodes.where("children is not null").select("digest", "children")
        records = new if records is None else records.unionByName(new)
    if records is None:
        records = nodes.select("digest", F.array("digest").alias("children")).limit(0)
    return nodes.select("tree", "digest", "height"), records


def write_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows(source, order, digest, row)``: a tree per source, its leaves by ``order``, then digest.

    Null sources form a tree of their own, which comes first; null orders come first in their tree. ``row``
    is carried along. An empty table has no root.
    """
    spark = rows.sparkSession
    # A leading digit tells null from the empty name and keeps the order of the names.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    # Ranking reads its input twice; written first, the rows are hashed once.
    hashed = persist(spark, rows.select(tree.alias("tree"), "order", "digest", "row"), "manifest_rows")
    leaves = persist(spark, ranked(hashed, ["order", "digest"]).drop("order"), "manifest_leaves")
    tops, of_rows = build(leaves, "manifest")
    named = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "height")
    subroots = persist(spark, ranked(named, ["name"]), "manifest_subroots")
    root, of_sources = build(subroots, "manifest_sources")
    # Repeated rows can give the same run twice.
    records = persist(spark, of_rows.unionByName(of_sources).dropDuplicates(["digest"]), "manifest_records")
    subroots = subroots.select(F.col("name").alias("tree"), "rank", "digest", "height")
    return Manifest(leaves, subroots, root.select("digest", "height"), records)


def descend(starts: DataFrame, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow ``requests(tree, rank, request)`` from ``starts(tree, digest, height, path)`` down to their leaves.

    Returns ``tree, request, start, digest, path``: the digests at both ends of the way, and the path with a step more
    per level, which holds the digests to the left and to the right of the one selected.
    """
    at = None
    starts = starts.withColumn("start", F.col("digest"))
    for level in range(starts.agg(F.max("height")).first()[0] or 0, 0, -1):
        entering = starts.where(F.col("height") == level).select("tree", F.lit(0).cast("long").alias("run"), "start", "digest", "path")
        at = entering if at is None else at.unionByName(entering)
        asked = ["request"] * (level == 1)
        turns = requests.select("tree", F.shiftright("rank", DIGIT_BITS * (level - 1)).alias("next"), *asked)
        turns = turns if asked else turns.distinct()
        turns = turns.withColumn("run", F.shiftright("next", DIGIT_BITS))
        digit = (F.col("next") % (1 << DIGIT_BITS)).cast("int")
        left = F.array_join(F.slice("children", F.lit(1), digit), "")
        right = F.array_join(F.slice("children", digit + 2, F.size("children")), "")
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        at = at.join(records, "digest").join(turns, ["tree", "run"]).where(digit < F.size("children")).select(
            "tree",
            F.col("next").alias("run"),
            "start",
            F.get("children", digit).alias("digest"),
            F.concat("path", step).alias("path"),
            *asked,
        )
    # A leaf alone in its tree is reached at once.
    alone = starts.where("height = 0").join(requests.where("rank = 0"), "tree").select("tree", "request", "start", "digest", "path")
    return alone if at is None else at.select(*alone.columns).unionByName(alone)


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The ways from the root to the leaves at ``requests(tree, rank, request)``: ``request, subroot, digest, path``.

    ``tree`` and ``rank`` are those of the manifest's leaves. Requests for ranks that no leaf has get no row.
    """
    root = manifest.root.select(F.lit("").alias("tree"), "digest", "height", F.array().cast(PATH).alias("path"))
    sources = manifest.subroots.select(F.lit("").alias("tree"), "rank", F.struct("tree", "height").alias("request"))
    found = descend(root, manifest.records, sources).select("request.*", "digest", "path")
    subroots = persist(requests.sparkSession, found, "manifest_source_paths")
    asked = descend(subroots, manifest.records, requests)
    return asked.select("request", F.col("start").alias("subroot"), "digest", "path")


def siblings(path: Column) -> Column:
    """All digests collected on a path, from the leaf's run up to the root's, as one text."""
    return F.array_join(F.transform(F.reverse(path), lambda step: F.concat(step["left"], step["right"])), "")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    step = lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256)
    return F.aggregate(F.reverse(path), digest, step)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Make a manifest of all documents, then check every document against it.

    A fifth of them, by a hash of the id, is presented with its text in lower case, which the check must notice
    wherever that changes the text. Repeated rows are leaves of their own.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    shown = F.when(altered, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    docs = table(spark, folder, "documents").withColumn("shown", shown)
    original, presented = (row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)]) for text in ("text", "shown"))
    row = F.struct("doc_id", presented.alias("presented")).alias("row")
    rows = docs.select("source", F.col("doc_id").alias("order"), original.alias("digest"), row)
    manifest = write_manifest(rows)
    root = manifest.root.first()
    found = proofs(manifest, manifest.leaves.select("tree", "rank", F.col("row").alias("request")))
    out = found.select(
        "request.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root and root.digest).cast("string").alias("root"),
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(F.col("request.presented"), F.col("path")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
