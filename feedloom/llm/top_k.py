"""Exact top-k search by inner product over vector approximations.

Every vector has a short approximation: the number of the cell that each component falls into, one byte each. Cells
bound the score of a vector from both sides. All cells are scanned first; then exact vectors are read only where the upper
bound reaches the k-th best lower bound of the query, since no other vector can be among its best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.plans._io import persist
from feedloom.tables import table

CELLS = 256
BLOCK_ROWS, BLOCK_QUERIES, QUERIES_AT_ONCE = 16_384, 2_048, 128
BOUNDED = "query long, row long, vec_id long, print long, lower double, upper double"


def bounds(edges: np.ndarray, cells: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that vectors in ``cells`` can have, per query; ``edges`` are each dimension's borders."""
    column = np.arange(cells.shape[1])
    low, high = edges[column, cells].T, edges[column, cells + 1].T - 1
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low + down @ high, up @ high + down @ low


def candidates(lower: np.ndarray, upper: np.ndarray, prints: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Per query the vectors that may be among its best ``k``; of equal ones, by ``prints``, the first ``k``.

    Vectors come in the order in which ties are broken. Bounds of minus infinity leave a vector out.
    """
    for least, most in zip(lower, upper):
        reach = np.partition(least, -k)[-k] if k < len(least) else -np.inf
        near = np.flatnonzero((most >= reach) & (most > -np.inf))
        if len(near) > k:
            order = np.argsort(prints[near], kind="stable")
            equal = prints[near][order]
            place = np.arange(len(near)) - np.searchsorted(equal, equal)
            near = near[order[place < k]]
        yield near


def top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows of ``vectors(vec_id, components)`` per query row.

    ``components`` are whole numbers. A row is never its own result, but another row with
    the same id may be. Vectors without components don't take part; shorter ones count as 0 where longer ones go on. Null
    ids rank last among equal scores. Fewer than ``k`` other rows give fewer results, an empty table none.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.size("components") > 0).withColumn("row", F.monotonically_increasing_id())
    rows = persist(spark, rows.withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    n, n_queries, width = rows.agg(
        F.count("*"), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0)), F.coalesce(F.max(F.size("components")), F.lit(1))
    ).first()
    filled = F.concat("components", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("components")))
    rows = rows.select("vec_id", "row", "is_query", filled.alias("components"))
    ranges = rows.select(F.posexplode("components").alias("dim", "x")).groupBy("dim").agg(F.min("x"), F.max("x"))
    spans = np.array(sorted(map(tuple, ranges.collect())), "f8").reshape(-1, 3)
    edges = np.ceil(np.linspace(spans[:, 1], spans[:, 2] + 1, CELLS + 1, axis=1))

    def approximate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.pop("components").to_numpy()).astype("f8")
            cells = np.stack([np.searchsorted(e, c, "right") - 1 for e, c in zip(edges, x.T)], 1).clip(0, CELLS - 1)
            yield batch.assign(cells=[c.tobytes() for c in cells.astype("u1")])

    printed = rows.select("vec_id", "row", F.xxhash64("components").alias("print"), "components")
    stored = persist(spark, printed.mapInPandas(approximate, "vec_id long, row long, print long, cells binary"), "vector_cells")
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    spread = F.xxhash64("row")
    block, query_block = F.pmod(spread, F.lit(blocks)), F.pmod(spread, F.lit(query_blocks))
    every = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    data = stored.select("*", block.alias("block"), every(query_blocks).alias("part"))
    asked = rows.where("is_query").select("row", "components", query_block.alias("part"), every(blocks).alias("block"))

    def scan(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        names = [field.split()[0] for field in BOUNDED.split(", ")]
        if found.empty or queries.empty:
            return pd.DataFrame({name: [] for name in names})
        found = found.assign(vec_id=found["vec_id"].astype("Int64")).sort_values(["vec_id", "row"], ignore_index=True)
        cells = np.stack([np.frombuffer(c, "u1") for c in found["cells"]]).astype("i8")
        own = pd.Series(np.arange(len(found)), found["row"]).reindex(queries["row"]).fillna(-1).to_numpy("i8")
        questions, asking, out = np.stack(queries["components"].to_numpy()).astype("f8"), queries["row"].to_numpy(), []
        for at in range(0, len(questions), QUERIES_AT_ONCE):
            lower, upper = bounds(edges, cells, questions[at : at + QUERIES_AT_ONCE])
            itself = own[at : at + QUERIES_AT_ONCE]
            here = np.flatnonzero(itself >= 0)
            lower[here, itself[here]] = upper[here, itself[here]] = -np.inf
            for i, near in enumerate(candidates(lower, upper, found["print"].to_numpy(), k)):
                kept = found.loc[near, ["row", "vec_id", "print"]]
                out.append(kept.assign(query=asking[at + i], lower=lower[i, near], upper=upper[i, near])[names])
        return pd.concat(out)

    near = data.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(scan, BOUNDED)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("lower")))
    reach = F.min(F.when(F.col("place") <= k, F.col("lower"))).over(Window.partitionBy("query"))
    copies = F.row_number().over(Window.partitionBy("query", "print").orderBy(F.asc_nulls_last("vec_id"), "row"))
    near = near.withColumn("place", place).withColumn("reach", reach).where("upper >= reach")
    near = persist(spark, near.withColumn("copy", copies).where(F.col("copy") <= k).select("query", "row"), "vector_candidates")
    exact = rows.select("row", "vec_id", "components")
    questions = rows.where("is_query").select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("components").alias("asked"))
    products = F.zip_with("components", "asked", lambda x, y: x * y)
    scored = near.join(exact, "row").join(questions, "query").select(
        "query", "query_id", "vec_id", "row", F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias("score")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others, on components in steps of 1/64."""
    vectors = table(spark, folder, "embeddings")
    x = F.col("embedding")
    # A null or non-finite component makes its vector take no part.
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.when(sound, F.transform(x, lambda v: F.floor(v.cast("double") * 64)))
    return top_k(vectors.select("vec_id", steps.alias("components")), F.col("vec_id") % 20 == 0, 20)
