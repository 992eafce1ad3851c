"""Finding personal data: fixed patterns, then identifiers that stand where known ones stand.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed
forms. They seed a graph of words holding digits or ``@`` and the lexical patterns around
them: the word before, the word after, both, and how the word itself begins.
A pattern is as trustworthy as the words it holds, and a word as its patterns;
a few rounds of both let patterns learned from the seeds vouch for unseen
identifiers such as keys and passwords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.plans._io import persist
from feedloom.tables import table

#: Fixed kinds in the order in which spans with equal starts are listed. A match may only begin where
#: a run of its first characters begins or the last match ended, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word with a digit or an @ sign, and the groups of digits and capitals that go on with it after single spaces, as in
#: grouped account numbers and national phone numbers. Four capitals go on only before a group that begins with a digit.
GROUP = r"\x20(?:[A-Z]{4}\x20)?[0-9][0-9A-Z-]*+(?=[.,;:!?)]*+(?!\S))"
TOKEN = rf"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:(?<=[0-9A-Z]){GROUP})*+"
FOUND = "context"
ORDER = [*PATTERNS, FOUND]
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

ROUNDS = 3
#: What counts as evidence: distinct words per pattern added to the denominator, and the least score of a find.
DOUBT, LEAST_SCORE, LEAST_LENGTH = 2.0, 0.5, 8


def _matches(kind: str) -> Column:
    """The matches of a kind as structs, from its columns of matches and of the text between them."""
    found, gaps = F.col(f"found_{kind}"), F.col(f"gaps_{kind}")
    near = F.arrays_zip(found.alias("value"), gaps.alias("before"), F.slice(gaps, 2, F.size(gaps)).alias("after"))
    context = kind == "token"
    return F.transform(
        F.slice(near, 1, F.size(found)),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("at"),
            F.length(m["before"]).alias("gap"),
            m["value"].alias("value"),
            (F.right(m["before"], F.lit(60)) if context else F.lit("")).alias("before"),
            (F.left(m["after"], F.lit(60)) if context else F.lit("")).alias("after"),
        ),
    )


def scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row of ``docs`` as ``row``, the struct ``document`` of the ``keep`` columns, and the raw matches of all patterns in its text, written once."""
    kinds = PATTERNS | {"token": TOKEN}
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("document"), "text")
    suspect = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    searched = rows.withColumns(
        {f"found_{k}": F.regexp_extract_all(suspect, F.lit(p), F.lit(0)) for k, p in kinds.items()}
        | {f"gaps_{k}": F.split(suspect, p, -1) for k, p in kinds.items()}
    )
    return persist(docs.sparkSession, searched.select("row", "document", F.concat(*map(_matches, kinds)).alias("hits")), "pii_scan")


def valid(kind: Column, value: Column) -> Column:
    """Whether a match of a fixed pattern is an identifier of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(kind == "email")
    )


def locate(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``row, kind, start, end`` of the valid fixed spans, and the digit words outside and inside of them.

    Positions count code points from 0, ends are exclusive.
    """
    hits = scanned.select("row", F.inline("hits"))
    upto = Window.partitionBy("row", "kind").orderBy("at")
    placed = hits.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(upto))
    placed = placed.withColumn("start", F.col("end") - F.length("value"))
    # Quotes, brackets and stops around a digit word don't belong to it.
    lead = F.length(F.regexp_extract("value", r"^[^\p{L}\p{N}+]*+", 0))
    core = F.regexp_extract("value", r"[\p{L}\p{N}+](?:.*[\p{L}\p{N}])?", 0)
    is_token = F.col("kind") == "token"
    placed = (
        placed.where(is_token | valid(F.col("kind"), F.col("value")))
        .withColumn("start", F.when(is_token, F.col("start") + lead).otherwise(F.col("start")))
        .withColumn("value", F.when(is_token, core).otherwise(F.col("value")))
        .withColumn("end", F.col("start") + F.length("value"))
    )
    by_start = Window.partitionBy("row").orderBy("start")
    before = by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    covered = (F.max(F.when(~is_token, F.col("end"))).over(before) > F.col("start")) | (
        F.min(F.when(~is_token, F.col("start"))).over(after) < F.col("end")
    )
    marked = persist(scanned.sparkSession, placed.withColumn("seed", F.coalesce(covered, F.lit(False))), "pii_spans")
    return marked.where(~is_token).select("row", "kind", "start", "end"), marked.where(is_token)


def discover(tokens: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of the digit words that the patterns learned from the seeds vouch for.

    Evidence counts different words, not copies of one. Short numbers take part as
    counter-evidence but are never reported.
    """
    spark = tokens.sparkSession
    left = F.lower(F.regexp_extract("before", r"(\S+)\s*$", 1))
    right = F.lower(F.regexp_extract("after", r"^\s*(\S+)", 1))
    begins = F.regexp_extract("value", r"^[^0-9]{2,20}", 0)
    patterns = F.array(
        F.when(left != "", F.concat(F.lit("l "), left)),
        F.when(right != "", F.concat(F.lit("r "), right)),
        F.when((left != "") & (right != ""), F.concat(F.lit("b "), left, F.lit(" "), right)),
        F.when(begins != "", F.concat(F.lit("w "), begins)),
    )
    words = tokens.withColumn("word", F.xxhash64("value"))
    edges = words.select("word", F.explode(F.array_compact(patterns)).alias("pattern"), "seed")
    edges = edges.groupBy("word", F.xxhash64("pattern").alias("pattern")).agg(F.max("seed").alias("seed"))
    edges = persist(spark, edges, "pii_edges")
    scores = persist(spark, edges.groupBy("word").agg(F.max(F.col("seed").cast("double")).alias("score")), "pii_scores")
    seeds = scores.where("score = 1").select("word", F.lit(1.0).alias("fixed"))
    for _ in range(ROUNDS):
        trust = edges.join(scores, "word").groupBy("pattern").agg((F.sum("score") / (F.count("*") + DOUBT)).alias("trust"))
        trust = persist(spark, trust, "pii_trust")
        # A word is believed as far as its best pattern.
        believed = edges.join(trust, "pattern").groupBy("word").agg(F.max("trust").alias("trust"))
        scores = believed.join(seeds, "word", "left").select("word", F.coalesce("fixed", "trust").alias("score"))
        scores = persist(spark, scores, "pii_scores")
    open_words = words.where(~F.col("seed") & (F.length("value") >= LEAST_LENGTH))
    return open_words.join(scores.where(F.col("score") >= LEAST_SCORE), "word").select(
        "row", F.lit(FOUND).alias("kind"), "start", "end"
    )


def find_spans(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row``, the struct ``document`` of the ``keep`` columns and ``spans``, the array of all spans (start, rank, kind, end) in order.

    One row per row of ``docs``; null and empty texts and texts without finds have
    an empty array. Repeated rows are searched each for itself.
    """
    scanned = scan(docs, keep)
    fixed, tokens = locate(scanned)
    rank = F.array_position(F.lit(ORDER), F.col("kind"))
    spans = fixed.unionByName(discover(tokens)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")
    )
    empty = F.array().cast(spans.schema["spans"].dataType)
    return scanned.drop("hits").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", empty))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    text = F.col("document.text")

    def step(done: Column, span: Column) -> Column:
        cut = F.substring(text, done["at"] + 1, (span["start"] - done["at"]).cast("int"))
        label = F.concat(F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(done["at"], span["end"].cast("int")).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["out"], cut, label)).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    tail = F.lit(2**31 - 1)
    clean = F.aggregate("spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, tail)))
    found = find_spans(docs, tuple(docs.columns))
    found = found.withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select([changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, their digest, and all spans."""
    found = find_spans(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != FOUND)
    return found.select(
        "document.doc_id", *map(count, PATTERNS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
