"""Mixing sources to target weights by drawing fixed-length blocks of words.

The words of a source, document after document, are cut into blocks of equal
length. Output shards have a fixed number of slots. Slots are dealt to sources
as tickets in pseudorandom order, so the number a shard gets from each source
is a multinomial draw under the condition that every source's total over all shards meets
its target. A source's tickets then run through a pseudorandom permutation
of its block numbers, pass after pass, and the blocks are joined by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.numbering import keyed_running
from feedloom.plans._io import persist
from feedloom.tables import table

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
SHARD_SLOTS = 1024
ROUNDS = 24


def shuffled(index: Column, size: Column, seed: Column, back: bool = False) -> Column:
    """``index`` in a pseudorandom permutation of 0 .. size - 1; ``back`` gives the inverse.

    Every round pairs the numbers up (x with key - x) and swaps a pair or leaves it,
    as a hash of its larger member says, so each round is its own inverse.
    """
    rounds = F.lit(list(reversed(range(ROUNDS)) if back else range(ROUNDS)))

    def swap(x: Column, k: Column) -> Column:
        other = F.pmod(F.xxhash64(seed, k) - x, size)
        return F.when(F.xxhash64(seed, k, F.greatest(x, other)) < 0, other).otherwise(x)

    return F.aggregate(rounds, index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, cap: float) -> DataFrame:
    """Words to take from each row of ``sizes(source, source_size)``, one row per source.

    The sources in code point order, null last, weigh ``weights`` in turn and share
    ``total`` times all words. None gets more than ``cap`` times its own size; what it
    can't use goes to the others by weight. Sources hit their caps in the order of size
    per weight. ``level`` is what a unit of weight gets if all sources before this one
    are full; it grows until the full ones are exactly those, so the highest level holds.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn + 1))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(float(cap)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(total)) - F.coalesce(
        F.sum("limit").over(before), F.lit(0.0)
    )
    levels = weighted.withColumn("level", rest / F.sum("weight").over(onward))
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def draw_slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """The slots of all output shards: ``shard, slot, queue, pass, block, words`` to take from the block's start.

    Each source takes whole passes over its blocks and then the first blocks of one
    more permutation, the last of them in part, so that its words meet the target exactly.
    """
    size, n = F.col("source_size"), F.ceil(F.col("source_size") / block_words)
    wanted = F.round("target").cast("long")
    plans = targets.where("source_size > 0").select(
        queue_of("source").alias("queue"),
        size.alias("size"),
        n.alias("n"),
        (wanted / size).cast("long").alias("passes"),
        F.pmod(wanted, size).alias("rest"),
    )
    # The last block may be short; its place in the last pass decides how many slots that pass fills.
    last_seed = F.xxhash64(F.lit(seed), "queue", "passes")
    plans = plans.withColumn("gap", F.col("n") * block_words - F.col("size")).withColumn(
        "gap_at", shuffled(F.col("n") - 1, F.col("n"), last_seed, back=True)
    )
    whole = F.ceil(F.col("rest") / block_words)
    slots = F.when(F.col("gap_at") < whole, F.ceil((F.col("rest") + F.col("gap")) / block_words)).otherwise(whole)
    plans = plans.withColumn("tickets", F.col("passes") * F.col("n") + slots)
    before = Window.orderBy("queue").rowsBetween(Window.unboundedPreceding, -1)
    plans = plans.withColumn("first", F.coalesce(F.sum("tickets").over(before), F.lit(0)))
    plans = plans.withColumn("all", F.sum("tickets").over(Window.partitionBy()))
    # One source may own a third of all tickets: they are made in chunks that are dealt out evenly.
    chunks = plans.where("tickets > 0").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.expr("(tickets - 1) div 4096"))))
    # With a stated number of partitions they aren't put together again for holding few rows.
    spread = chunks.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "queue", "chunk")
    last = F.least((F.col("chunk") + 1) * 4096, F.col("tickets")) - 1
    tickets = spread.withColumn("ticket", F.explode(F.sequence(F.col("chunk") * 4096, last)))
    at = F.pmod("ticket", "n")
    drawn = tickets.withColumn("pass", F.expr("ticket div n")).withColumn("at", at)
    slot = shuffled(F.col("first") + F.col("ticket"), F.col("all"), F.lit(seed))
    filled = F.col("at") * block_words - F.when(F.col("gap_at") < F.col("at"), F.col("gap")).otherwise(0)
    return drawn.select(
        slot.alias("slot"),
        "queue",
        "pass",
        shuffled(F.col("at"), F.col("n"), F.xxhash64(F.lit(seed), "queue", "pass")).alias("block"),
        F.when(F.col("pass") < F.col("passes"), F.lit(block_words))
        .otherwise(F.least(F.lit(block_words), F.col("rest") - filled))
        .alias("words"),
    ).select(F.expr(f"slot div {SHARD_SLOTS}").alias("shard"), "slot", "queue", "pass", "block", "words")


def queue_of(source: str) -> Column:
    """A join key for a source that may be null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total: float = 1.5,
    cap: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
    keep: tuple[str, ...] = ("doc_id",),
) -> tuple[DataFrame, DataFrame]:
    """The documents with their targets, and the pieces of them that the mix takes.

    The first table has ``row, size, source_size, target`` and the struct ``document`` of the ``keep`` columns,
    one row per row of ``docs(doc_id, text, source)``; the second ``row, shard, slot, pass, start, words``, a run of
    ``words`` words from word ``start`` of a document. Words are runs of characters
    other than ASCII white space. Null and empty texts have no words and are never taken; a
    source without words has target 0. Repeated rows count each for itself. No source gives more than ``cap``
    times its words, in whole passes, so no document does.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = docs.select("doc_id", "source", size, F.xxhash64("text").alias("print"), F.struct(*keep).alias("document"))
    sized = persist(spark, sized.withColumn("row", F.monotonically_increasing_id()), "mixing_sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, cap)
    targets = persist(spark, targets, "mixing_targets")
    placed = keyed_running(
        sized.where("size > 0").select("row", queue_of("source").alias("queue"), "doc_id", "print", "size"),
        ["queue"],
        ["doc_id", "print", "row"],
        {"end": F.col("size")},
        position=None,
    )
    start = F.col("end") - F.col("size")
    runs = placed.select("row", "queue", "end", start.alias("begin")).withColumn(
        "block", F.explode(F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}")))
    )
    opened = F.col("block") * block_words
    low = F.greatest("begin", opened)
    # The slots grow with the corpus, though they are made from a table of a few sources.
    joined = runs.join(draw_slots(targets, block_words, seed).hint("merge"), ["queue", "block"])
    high = F.least("end", opened + F.col("words"))
    pieces = joined.where(high > low).select(
        "row", "shard", "slot", "pass", (low - F.col("begin")).alias("start"), (high - low).alias("words")
    )
    known = sized.withColumn("queue", queue_of("source")).join(
        targets.select(queue_of("source").alias("queue"), "source_size", "target"), "queue"
    )
    return known.select("row", "document", "size", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row per document and pass over its source.

    A row's text holds the words that the pass takes from the document, in their order;
    ``n_chars`` is the length of that text. Documents of which nothing is taken are left out.
    """
    known, pieces = mix(docs, keep=tuple(docs.columns))
    runs = pieces.groupBy("row", "pass").agg(
        F.sort_array(F.collect_list(F.struct("start", "words"))).alias("runs"), F.sum("words").alias("taken")
    )
    words = F.regexp_extract_all("document.text", F.lit(WORD_AND_SPACE), F.lit(0))
    parts = F.transform("runs", lambda r: F.array_join(F.slice(words, r["start"].cast("int") + 1, r["words"].cast("int")), ""))
    text = F.when(F.col("taken") == F.col("size"), F.col("document.text")).otherwise(F.array_join(parts, ""))
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return known.join(runs, "row").withColumn("new_text", text).select(
        [changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns]
    )


def mixed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all documents takes from each document."""
    known, pieces = mix(table(spark, folder, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return known.join(taken, "row", "left").select(
        "document.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
