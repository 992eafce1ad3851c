"""Listings of directory guides, by the layout that each kind of guide has.

Tables say how a kind is printed: ``profiles`` its body font and header rule, ``labels`` which printed labels feed which
column, ``marks`` which records open a new section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import strip_non_ascii
from feedloom.operators.contacts import split_address_phone
from feedloom.operators.directory import BOLD, LINE_KEY, WHITE, Y_MAX, Y_MIN, collapse_ws
from feedloom.operators.numbering import keyed_running
from feedloom.plans._io import persist
from feedloom.tables import broadcast_if_small

#: The colour in which guides under rule E print names.
RULE_COLOR = 12472091


def with_profile(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add what ``profiles`` says of each guide's kind, which its name holds between the first and the second-last ``_``.

    Kinds that aren't listed take the profile ``other``.
    """
    kind = F.regexp_extract("doc", r"^[^_]*_(.*)_[^_]*_[^_]*$", 1)
    small = broadcast_if_small(profiles)
    listed = small.select(F.col("profile").alias("kind"), "profile")
    named = rows.withColumn("kind", kind).join(listed, "kind", "left").drop("kind")
    return named.withColumn("profile", F.coalesce("profile", F.lit("other"))).join(small, "profile")


def is_upper(text) -> F.Column:
    return text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Ll}")


def guide_lines(spans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lines of every guide with their record numbers, by the span filter and header rule of the guide's kind.

    Blocks and lines are small and are handled whole. What runs over a whole guide, where
    the last header was and how many there are, is worked out on narrow rows that are cut over many tasks, so a guide of
    any length is no task of its own. Beside a line's text, ``label`` and ``rest`` tell a line that opens an
    attribute from its value.
    """
    outside = (F.col("block_type") != 0) | (F.col("y0") < Y_MIN) | (F.col("y1") > Y_MAX)
    in_area = ~F.bool_or(outside).over(Window.partitionBy("doc", "page", "block"))
    passes = in_area & (F.col("color") != WHITE) & F.col("size").between(F.col("size_lo"), F.col("size_hi"))
    rule = ["profile", "first_section", "header_rule", "skip_failing"]
    lines = with_profile(spans, profiles).withColumn("passes", passes).groupBy(*LINE_KEY, *rule).agg(
        F.array_sort(F.collect_list(F.struct("span", "text", "flags", "color", "passes"))).alias("all")
    )
    # Spans are kept if they pass or, unless single ones may be skipped, up to the first that doesn't.
    failing = F.array_position(F.col("all.passes"), False)
    before = F.when(failing == 0, F.col("all")).otherwise(F.slice("all", F.lit(1), F.greatest(failing - 1, F.lit(0)).cast("int")))
    kept = F.when(F.col("skip_failing"), F.filter("all", lambda x: x["passes"])).otherwise(before)
    bold = lambda x: (x["flags"] == BOLD) & ~x["text"].contains(":")
    loud = lambda x: bold(x) & is_upper(x["text"])
    tests = {
        "B": bold,
        "C": loud,
        "D": lambda x: loud(x) | (x["text"] == " "),
        "E": lambda x: (x["flags"] == BOLD) | is_upper(x["text"]) | (x["color"] == RULE_COLOR),
    }
    first = F.col("all")[0]
    opens = F.when(F.col("header_rule") == "A", first["passes"] & is_upper(first["text"]))
    for letter, test in tests.items():
        opens = opens.when(F.col("header_rule") == letter, F.forall("all", lambda x: x["passes"] & test(x)))
    joined = lambda spans: collapse_ws(strip_non_ascii(F.array_join(spans["text"], " ")))
    labelled = (kept[0]["flags"] == BOLD) & F.trim(kept[0]["text"]).endswith(":")
    lines = lines.where(F.size(kept) > 0).select(
        *LINE_KEY,
        "profile",
        "first_section",
        "header_rule",
        F.coalesce(opens, F.lit(False)).alias("opens"),
        joined(kept).alias("text"),
        F.when(labelled, F.regexp_replace(joined(F.slice(kept, 1, 1)), " *:$", "")).alias("label"),
        joined(F.slice(kept, F.lit(2), F.size(kept))).alias("rest"),
    )
    lines = persist(spans.sparkSession, lines, "guide_lines")

    order = LINE_KEY[1:]
    at = keyed_running(lines.select(*LINE_KEY, "header_rule", "opens"), ["doc"], order, position="at")
    # Within a run of lines that could open a record, every second one does, as none follows another.
    at = keyed_running(at, ["doc"], order, position=None, peaks={"plain": F.when(~F.col("opens"), F.col("at"))})
    every_second = (F.col("at") - F.coalesce("plain", F.lit(0))) % 2 == 1
    at = at.withColumn("is_header", F.col("opens") & ((F.col("header_rule") == "A") | every_second))
    at = keyed_running(at, ["doc"], order, {"record": F.col("is_header").cast("long")}, None).where("record > 0")
    return at.select(*LINE_KEY, "record", "is_header").join(lines.drop("header_rule", "opens"), LINE_KEY)


def guide_records(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """``doc, record, profile, name, section, affiliation`` of every record of ``guide_lines``.

    A record whose name fits a mark of its guide's kind (equal to it, or containing it; the lowest rank counts) opens the
    mark's section, from itself on. Mixed-case names belong to the firm or section named last, upper-case
    ones, which are firms, to the section.
    """
    rank = F.struct("rank", "name", "whole_name", F.col("section").alias("opened"))
    by_profile = broadcast_if_small(marks.groupBy("profile").agg(F.array_sort(F.collect_list(rank)).alias("marks")))
    names = lines.where("is_header").select("doc", "record", "profile", "first_section", F.col("text").alias("name"))
    fits = lambda m: F.when(m["whole_name"], F.col("name") == m["name"]).otherwise(F.col("name").contains(m["name"]))
    opened = F.get(F.filter("marks", fits), 0)["opened"]
    names = names.join(by_profile, "profile", "left").withColumn("opened", opened).drop("marks")
    names = names.withColumn("is_firm", is_upper(F.col("name")))
    last = lambda value: F.when(value.isNotNull(), F.struct("record", value.alias("value")))
    group = F.when(F.col("is_firm"), F.col("name")).otherwise(F.col("opened"))
    carried = {"in_section": last(F.col("opened")), "in_group": last(group)}
    filled = keyed_running(names, ["doc"], ["record"], position=None, peaks=carried)
    section = F.coalesce("in_section.value", "first_section")
    return filled.select(
        "doc",
        "record",
        "profile",
        "name",
        section.alias("section"),
        F.when(F.col("is_firm"), section).otherwise(F.coalesce("in_group.value", "first_section")).alias("affiliation"),
    )


LISTING_COLUMNS = ["email", "web", "contact", "services", "styles", "clients", "rates", "notes"]


def guide_listings(lines: DataFrame, records: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per record: its names, street address, phones, and the columns that ``labels`` make of its attributes.

    Lines after the name and before the first label hold the address and phones. Any other line continues the
    attribute above it; a label printed twice adds to its column. Attributes without a column are kept in ``other``.
    """
    # A record is a few lines long; guides are cut at every record.
    so_far = Window.partitionBy("doc", "record").orderBy("page", "block", "line")
    body = lines.where(~F.col("is_header")).withColumn("label", F.last("label", True).over(so_far))
    value = F.when(F.startswith("text", F.concat("label", F.lit(":"))), F.col("rest")).otherwise(F.col("text"))
    line = F.struct("page", "block", "line", value.alias("value"))
    attributes = body.groupBy("doc", "record", "profile", "label").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    attributes = attributes.select("doc", "record", "profile", "label", F.trim(F.array_join("lines.value", " ")).alias("value"))
    to = broadcast_if_small(labels.select("profile", "label", "column_name", "rank"))
    placed = attributes.join(to, ["profile", "label"], "left")
    column = lambda name: F.array_join(F.array_sort(F.collect_list(F.when(F.col("column_name") == name, F.struct("rank", "value"))))["value"], " ")
    unplaced = F.col("label").isNotNull() & F.col("column_name").isNull()
    wide = placed.groupBy("doc", "record").agg(
        F.first(F.when(F.col("label").isNull(), F.col("value")), True).alias("street"),
        *[column(name).alias(name) for name in LISTING_COLUMNS],
        F.map_from_entries(F.collect_list(F.when(unplaced, F.struct("label", "value")))).alias("other"),
    )
    listings = split_address_phone(records.join(wide, ["doc", "record"], "left"), "street")
    return listings.select(*records.columns, "address", "phones", *LISTING_COLUMNS, "other")
