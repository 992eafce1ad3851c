"""Manifest digests and proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from feedloom.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The top of a tree of 16-fold runs, and the digests beside each leaf's way up."""
    ways, nodes = [[] for _ in digests], [(d, [k]) for k, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[a : a + 16] for a in range(0, len(nodes), 16)):
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    ways[leaf].append("".join(d for d, _ in run[:k] + run[k + 1 :]))
            above.append((sha("".join(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0][0], ways


def frame(spark, rows):
    found = spark.createDataFrame(rows, "source string, order long, row string")
    return found.withColumn("digest", manifest.row_digest([F.col("source"), F.col("order"), F.col("row")]))


def test_digest_of_a_row(spark):
    digest = manifest.row_digest([F.lit(12), F.lit("é"), F.lit(None), F.lit("")])
    assert spark.range(1).select(digest).first()[0] == sha("2:122:é-0:")


def test_proofs_of_all_rows(spark):
    # Sources of 1, 16, 17 and 300 rows, a null and an empty name, a null order, and rows that are repeated.
    sizes = {None: 17, "": 1, "a": 300, "b": 16, "é": 2, "z": 1}
    rows = [(s, k, f"text {k}") for s, n in sizes.items() for k in range(n)] + [("b", None, None)] + [("z", 5, "same")] * 40
    leaves = frame(spark, rows)
    made = manifest.write_manifest(leaves)
    asked = made.leaves.select("tree", "rank", F.struct("tree", "rank").alias("request"))
    found = manifest.proofs(made, asked).select(
        "*", manifest.siblings(F.col("path")).alias("siblings"), manifest.folded(F.col("digest"), F.col("path")).alias("folded")
    )
    found = {(r.request.tree, r.request["rank"]): r for r in found.collect()}
    by_source = {}
    for r in leaves.collect():
        by_source.setdefault("0" if r.source is None else "1" + r.source, []).append((r.order is not None, r.order or 0, r.digest))
    names = sorted(by_source, key=str.encode)
    tops = [tree([d for *_, d in sorted(by_source[name])]) for name in names]
    root, last = tree([top for top, _ in tops])
    assert made.root.first().digest == root and len(found) == len(rows)
    for name, (top, ways), way_up in zip(names, tops, last):
        for k, ((*_, digest), way) in enumerate(zip(sorted(by_source[name]), ways)):
            r = found[name, k]
            assert (r.digest, r.subroot, r.siblings, r.folded) == (digest, top, "".join(way + way_up), root)


def test_some_requests_and_altered_rows(spark):
    made = manifest.write_manifest(frame(spark, [("a", k, str(k)) for k in range(70)]))
    asked = spark.createDataFrame([("1a", 69, "last"), ("1a", 70, "none"), ("1b", 0, "none")], "tree string, rank long, request string")
    found = manifest.proofs(made, asked).withColumn("other", manifest.folded(F.sha2(F.lit("altered"), 256), F.col("path"))).collect()
    assert [r.request for r in found] == ["last"] and found[0].other != made.root.first().digest


def test_single_rows_and_empty_tables(spark):
    one = manifest.write_manifest(frame(spark, [("a", 1, "x")]))
    assert one.root.first().digest == one.leaves.first().digest and one.records.count() == 0
    assert manifest.proofs(one, one.leaves.select("tree", "rank", F.col("row").alias("request"))).first().path == []
    none = manifest.write_manifest(frame(spark, []))
    assert none.root.count() == 0
    assert manifest.proofs(none, none.leaves.select("tree", "rank", F.col("row").alias("request"))).count() == 0
