"""Labelling and summarising feedback with a language model the caller supplies.

Spark does the grouping, routing, batching and parsing; the model is a
picklable callable ``list[str] -> list[(output, status, prompt_tokens,
completion_tokens)]`` called once per Arrow batch on the executors. Calls
are paid and not repeatable, so jobs write the call log before reusing it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import combine_title_body, has_text, token_count
from feedloom.operators.numbering import keyed_running
from feedloom.operators.social import latest_social
from feedloom.tables import broadcast_if_small

Answer = tuple  # (output, status, prompt_tokens, completion_tokens)
ModelFn = Callable[[list], list]

RELEVANCE_PROMPT = (
    "Does this {kind} about {company} describe using the service and give an opinion of it? "
    "Answer True or False.\n\n{text}"
)
HELPFULNESS_PROMPT = "Would this review of {company} help others? {text}"
SUMMARY_PROMPT = (
    "Summarise the feedback about {company} as JSON with keys summary, positive_aspects, "
    "negative_aspects and neutral_aspects.\n\n{texts}"
)
ROLLING_PROMPT = (
    "Previous summary of {company}: {previous}\n\nUpdate it with this feedback and answer "
    "with the new summary only.\n\n{texts}"
)
KEYWORDS_PROMPT = (
    "List keywords of this summary on three lines labelled Positive:, Neutral: and Negative:, "
    "comma separated, N/A when there are none.\n\n{summary}"
)
#: Tokens that a chat message takes beside its text.
MESSAGE_TOKENS = 8
CALL_SCHEMA = "output string, status string, prompt_tokens int, completion_tokens int"

# Tokens as counted in the JVM: runs of letters, decimal digits and underscore, or any
# other single character that is not white space.
try:
    import regex as _regex

    _TOKEN = _regex.compile(r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\s]")
except ImportError:
    _TOKEN = re.compile(r"[^\W]+|[^\w\s]")


def _call_frames(it: Iterator[pd.DataFrame], model: ModelFn, prompt_col: str) -> Iterator[pd.DataFrame]:
    for pdf in it:
        if len(pdf) == 0:
            continue
        answers = model(pdf[prompt_col].tolist())
        res = pd.DataFrame(answers, columns=["output", "status", "prompt_tokens", "completion_tokens"])
        pdf = pdf.reset_index(drop=True)
        for c in res.columns:
            pdf[c] = res[c]
        yield pdf


def call_model(df: DataFrame, prompt_col: str, model: ModelFn) -> DataFrame:
    """Add the model's answer to every row: one call per prompt, batched per Arrow batch."""
    schema = df.schema.simpleString()[len("struct<"):-1] + ", " + CALL_SCHEMA
    return df.mapInPandas(lambda it: _call_frames(it, model, prompt_col), schema)


# Something that answers the prompts of a column: (rows, prompt column) -> rows with answer columns.
Caller = Callable[[DataFrame, str], DataFrame]


def ask(df: DataFrame, prompt_col: str, model: ModelFn, caller: Caller | None = None) -> DataFrame:
    """Answers through ``caller`` when given (a call log, for instance), else straight from the model."""
    return caller(df, prompt_col) if caller is not None else call_model(df, prompt_col, model)


def parse_label(output, status) -> F.Column:
    """True/False answers only; anything else, or a failed call, is NULL."""
    o = F.lower(F.trim(output))
    return F.when((status == "ok") & (o == "true"), F.lit(True)).when((status == "ok") & (o == "false"), F.lit(False))


def fill_template(template: str, **cols) -> F.Column:
    """Replace ``{name}`` placeholders of a template with column values."""
    out = F.lit(template)
    for name, c in cols.items():
        out = F.replace(out, F.lit("{" + name + "}"), F.coalesce(c.cast("string"), F.lit("")))
    return out


def social_text() -> F.Column:
    sub = F.col("kind") == "submission"
    return F.when(sub, combine_title_body("title", "body", "skip_empty")).otherwise(F.col("body"))


def label_rows(
    df: DataFrame, template: str, model: ModelFn, target: str, limit: int, caller: Caller | None = None
) -> DataFrame:
    """Ask the model one question per row; ``target`` gets the parsed boolean.

    A prompt counts as its tokens and those around a message. One of more than ``limit`` is not sent: its label is NULL
    and its ``<target>_status`` 'too long'. ``<target>_tokens`` are the tokens sent, NULL without a call.
    """
    prompt = fill_template(template, kind=F.col("kind"), company=F.col("company"), text=F.col("text"))
    tokens = f"{target}_tokens"
    prompted = df.withColumn("_prompt", prompt).withColumn(tokens, token_count("_prompt") + MESSAGE_TOKENS)
    called = ask(prompted.where(F.col(tokens) <= limit), "_prompt", model, caller)
    sent = called.select(
        *df.columns, parse_label(F.col("output"), F.col("status")).alias(target), F.col("status").alias(f"{target}_status"), tokens
    )
    return sent.unionByName(without_call(prompted.where(F.col(tokens) > limit).select(*df.columns), target, None, "too long"))


def without_call(df: DataFrame, target: str, label: bool | None, status: str) -> DataFrame:
    """Rows that get a label, or none, without asking the model."""
    return df.select(
        "*",
        F.lit(label).cast("boolean").alias(target),
        F.lit(status).alias(f"{target}_status"),
        F.lit(None).cast("int").alias(f"{target}_tokens"),
    )


def social_items(raw: DataFrame) -> DataFrame:
    """The latest version of every post and comment, with the text that is labelled."""
    return latest_social(raw).select("company", "item_id", "kind", social_text().alias("text"))


def label_relevance(
    items: DataFrame, model: ModelFn, limit: int, template: str = RELEVANCE_PROMPT, caller: Caller | None = None
) -> DataFrame:
    """First pass over ``items(company, item_id, kind, text)``: is it about using the service?"""
    return label_rows(items, template, model, "relevant", limit, caller)


def label_helpfulness(
    labelled: DataFrame, model: ModelFn, limit: int, template: str = HELPFULNESS_PROMPT, caller: Caller | None = None
) -> DataFrame:
    """Second pass on relevant items with text; the rest become false without a call."""
    go = F.coalesce(F.col("relevant"), F.lit(False)) & has_text("text")
    asked = label_rows(labelled.where(go), template, model, "helpful", limit, caller)
    return asked.unionByName(without_call(labelled.where(~go), "helpful", False, "skipped"))


def companies_with_both_kinds(items: DataFrame) -> DataFrame:
    """Companies that have posts as well as comments."""
    kinds = [F.count_if(F.col("kind") == kind) > 0 for kind in ("submission", "comment")]
    return items.groupBy("company").agg((kinds[0] & kinds[1]).alias("both")).where("both").select("company")


def labelled_selection(labelled: DataFrame, input_cost, output_cost) -> DataFrame:
    """Twice labelled items with ``selected``, the ``calls`` they took and their ``cost``.

    Selected are helpful items of companies with posts as well as comments. A call costs its tokens and one token of
    answer at the model's prices for a thousand.
    """
    both = broadcast_if_small(companies_with_both_kinds(labelled).withColumn("_both", F.lit(True)))
    sent = [F.col("relevant_tokens"), F.col("helpful_tokens")]
    calls = sum(F.when(tokens.isNotNull(), 1).otherwise(0) for tokens in sent)
    tokens = sum(F.coalesce(tokens, F.lit(0)) for tokens in sent)
    price = lambda count, cost: count.cast("decimal(12,0)") * F.lit(cost).cast("decimal(18,8)")
    return labelled.join(both, "company", "left").select(
        "company",
        "item_id",
        "kind",
        "relevant",
        "helpful",
        F.coalesce(F.col("helpful") & F.col("_both"), F.lit(False)).alias("selected"),
        calls.alias("calls"),
        ((price(tokens, input_cost) + price(calls, output_cost)) / F.lit(1000).cast("decimal(4,0)")).cast("decimal(18,8)").alias("cost"),
    )


def parse_label_calls(calls: DataFrame, by: tuple[str, ...] = ("item_id", "stage")) -> DataFrame:
    """The latest label call for each value of ``by``, parsed to a boolean."""
    lab = calls.where(F.col("stage").isin("relevance", "helpfulness") & F.col("item_id").isNotNull())
    best = lab.groupBy(*by).agg(F.max_by(F.struct("call_id", "status", "output"), "call_id").alias("c"))
    return best.select(
        *by,
        F.col("c.call_id").alias("call_id"),
        parse_label(F.col("c.output"), F.col("c.status")).alias("label"),
        F.col("c.status").alias("status"),
    )


def compare_label_models(calls: DataFrame, costs: DataFrame) -> DataFrame:
    """Per stage and two models that labelled the same items: how well they agree, and what each took for them.

    ``costs`` has ``call_id`` and ``cost``. ``kappa`` is the agreement beyond that of chance, NULL where chance alone gives all.
    Items are paired with themselves by id, so there are as many rows as an item has models, squared.
    """
    labels = parse_label_calls(calls, ("item_id", "stage", "model")).where("label is not null").join(costs.select("call_id", "cost"), "call_id")
    labels = labels.select("item_id", "stage", "model", F.col("label").cast("int").alias("label"), F.coalesce("cost", F.lit(0)).alias("cost"))
    one, other = (labels.withColumnsRenamed({c: f"{c}_{side}" for c in ("model", "label", "cost")}) for side in "ab")
    sums = one.join(other, ["item_id", "stage"]).where("model_a < model_b").groupBy("stage", "model_a", "model_b").agg(
        F.count("*").alias("n_items"),
        F.avg((F.col("label_a") == F.col("label_b")).cast("int")).alias("agreement"),
        F.avg("label_a").alias("a"),
        F.avg("label_b").alias("b"),
        *[F.sum(cost).cast("decimal(18,8)").alias(cost) for cost in ("cost_a", "cost_b")],
    )
    chance = F.expr("a * b + (1 - a) * (1 - b)")
    kappa = F.when(chance < 1, (F.col("agreement") - chance) / (1 - chance))
    return sums.select("stage", "model_a", "model_b", "n_items", "agreement", kappa.alias("kappa"), "cost_a", "cost_b")


def helpful_selection(raw: DataFrame, calls: DataFrame) -> DataFrame:
    """Items labelled relevant and helpful, with text, of companies having posts and comments."""
    items = latest_social(raw)
    both = companies_with_both_kinds(items)
    labels = parse_label_calls(calls).groupBy("item_id").agg(
        F.max(F.when(F.col("stage") == "relevance", F.col("label"))).alias("rel"),
        F.max(F.when(F.col("stage") == "helpfulness", F.col("label"))).alias("help"),
    )
    ok = labels.where(F.col("rel") & F.col("help")).select("item_id")
    return (
        items.join(both, "company", "left_semi")
        .join(ok, "item_id", "left_semi")
        .select("company", "item_id", "kind", social_text().alias("text"), "created_at")
        .where(has_text("text"))
    )


def render_prompts(selected: DataFrame, template: str = SUMMARY_PROMPT) -> DataFrame:
    """One prompt per company with its texts as a JSON array in time order."""
    per = selected.groupBy("company").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "item_id", "text"))).alias("t")
    )
    texts = F.to_json(F.col("t.text"))
    return per.select(
        "company",
        F.size("t").cast("int").alias("n_texts"),
        fill_template(template, company=F.col("company"), texts=texts).alias("prompt"),
    )


def batch_prompts(packed: DataFrame, template: str = SUMMARY_PROMPT) -> DataFrame:
    """One prompt per (company, batch) of packed texts, texts in order."""
    per = packed.groupBy("company", "batch").agg(F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("t"))
    return per.select(
        "company",
        "batch",
        fill_template(template, company=F.col("company"), texts=F.to_json(F.col("t.text"))).alias("prompt"),
    )


def summarize_batches(packed: DataFrame, model: ModelFn, caller: Caller | None = None) -> DataFrame:
    """One model call per packed batch of a company, all batches in parallel."""
    return ask(batch_prompts(packed), "prompt", model, caller)


def merge_batch_summaries(calls: DataFrame, model: ModelFn, budget: int, caller: Caller | None = None) -> DataFrame:
    """One summary per company from the answers to its batches.

    The aspect lists are united. The summaries of a company are packed into
    prompts within ``budget`` and summarised again, in rounds, until one is
    left. Summaries whose merge fails, or of which no two fit into a prompt, are
    kept as paragraphs of their own, so nothing is lost. Tokens are those of all calls, and ``failed_calls`` counts the
    answers that could not be used. Callers that pay for calls write
    ``calls`` first; later answers are checkpointed, so a recomputed
    partition never calls the model again.
    """
    parsed = parse_summary_output(calls, "output").withColumn("usable", F.col("parsed") & (F.col("status") == "ok"))
    used = [F.when(F.col("usable"), F.col(kind)) for kind in ("positive", "negative", "neutral")]
    aspects = parsed.groupBy("company").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(f"{kind}_aspects")
          for c, kind in zip(used, ("positive", "negative", "neutral"))]
    )
    asked = ["company", "batch", "summary", "usable", "prompt_tokens", "completion_tokens"]
    every = answers = parsed.select(asked)
    paragraph = F.struct("batch", "pos", F.col("text").alias("summary")).alias("paragraph")
    kept = []
    while True:
        left = answers.where("usable").select("company", "batch", F.lit(0).cast("long").alias("pos"), F.col("summary").alias("text"))
        counts = left.groupBy("company").agg(F.count("*").alias("n"))
        kept.append(left.join(counts.where("n = 1"), "company", "left_semi").select("company", paragraph))
        several = left.join(counts.where("n > 1"), "company", "left_semi")
        if several.isEmpty():
            break
        texts = several.select("company", F.col("batch").alias("item_id"), F.lit(0).alias("created_at"), "text")
        packed = pack_texts(texts, budget).checkpoint()
        batches = packed.groupBy("company").agg(F.countDistinct("batch").alias("batches")).join(counts, "company")
        stuck = batches.where("batches >= n")
        kept.append(several.join(stuck, "company", "left_semi").select("company", paragraph))
        packed = packed.join(stuck, "company", "left_anti")
        again = parse_summary_output(summarize_batches(packed, model, caller), "output")
        answers = again.withColumn("usable", F.col("parsed") & (F.col("status") == "ok")).select(asked).checkpoint()
        kept.append(packed.join(answers.where("not usable"), ["company", "batch"], "left_semi").select("company", paragraph))
        every = every.union(answers)
    paragraphs = F.array_sort(F.collect_list("paragraph"))["summary"]
    single = reduce(DataFrame.unionByName, kept).groupBy("company").agg(F.array_join(paragraphs, "\n\n").alias("summary"))
    spent = every.groupBy("company").agg(
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.count_if(~F.col("usable")).alias("failed_calls"),
    )
    return aspects.join(single, "company", "left").join(spent, "company").select(
        "company", "summary", "positive_aspects", "negative_aspects", "neutral_aspects",
        "prompt_tokens", "completion_tokens", "failed_calls",
    )


def strip_fence(c) -> F.Column:
    """Text trimmed of white space, without a surrounding ``` fence (optionally tagged json)."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    fence = r"(?s)^```(?:json)?(.*)```$"
    return F.when(t.rlike(fence), F.regexp_extract(t, fence, 1)).otherwise(t)


def json_strings(v, path: str) -> F.Column:
    """String elements of the JSON array at ``path`` of a variant; [] when absent or not an array."""
    items = F.try_variant_get(v, path, "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.coalesce(F.transform(strings, lambda x: F.variant_get(x, "$", "string")), F.array().cast("array<string>"))


def parse_summary_output(df: DataFrame, col: str) -> DataFrame:
    """Parse a JSON summary answer: a JSON object with a string ``summary`` and three aspect lists.

    The answer is read as a VARIANT, so JSON types are checked exactly: a
    non-string summary, or an answer that is not an object, is not parsed;
    only string elements of the aspect lists are kept.
    """
    v = F.try_parse_json(strip_fence(F.col(col)))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    has_summary = F.schema_of_variant(F.try_variant_get(v, "$.summary", "variant")) == "STRING"
    ok = F.coalesce(is_object & has_summary, F.lit(False))
    return df.select(
        "*",
        ok.alias("parsed"),
        F.when(ok, F.try_variant_get(v, "$.summary", "string")).alias("summary"),
        F.when(ok, json_strings(v, "$.positive_aspects")).alias("positive"),
        F.when(ok, json_strings(v, "$.negative_aspects")).alias("negative"),
        F.when(ok, json_strings(v, "$.neutral_aspects")).alias("neutral"),
    )


def python_token_count(text: str) -> int:
    """The declared token estimate of :func:`feedloom.functions.text.token_count`, in Python."""
    return len(_TOKEN.findall(text or ""))


def head_within(text: str, room: int, size: Callable[[str], int]) -> int:
    """Characters of the longest beginning of ``text`` smaller than ``room``, up to white space if its second half has some."""
    high = 1
    while high < len(text) and size(text[:high]) < room:
        high *= 2
    low, high = high // 2, min(high, len(text)) + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if size(text[:middle]) < room else (low, middle)
    if low == 0:
        raise ValueError("the budget leaves no room for text")
    space = re.search(r"\s\S*\Z", text[low // 2 : low]) if low < len(text) else None
    return low // 2 + space.start() + 1 if space else low


def rolling_summary(
    texts: DataFrame,
    model: ModelFn,
    budget: int,
    overhead: int = 7,
    template: str = ROLLING_PROMPT,
    whole_prompt: bool = False,
) -> DataFrame:
    """Per company, fold all its texts in order through the model, carrying the summary along.

    ``texts`` has company, item_id, created_at and text. The carried summary
    uses up budget: a text joins the current batch while overhead + the
    previous summary's tokens + the batch's tokens + its own stay below
    ``budget``; otherwise the batch is sent and the text starts the next.
    A text that doesn't fit a batch of its own is cut into pieces. With
    ``whole_prompt`` the template and the texts' JSON quotes and escapes count, too.
    A failed or empty answer, or one that leaves less than a quarter of the
    room to texts, keeps the previous summary and counts in ``failed_calls``.

    Each call needs the answer before it, so a company's calls follow one another in one
    task. The task reads the sorted texts as a stream and holds one batch of them.
    """

    def size(text: str) -> int:
        return python_token_count(json.dumps(text)) + 1 if whole_prompt else python_token_count(text)

    def fold(company: str | None, rows: Iterator[str | None]) -> dict:
        named = template.replace("{company}", str(company))
        free = budget - overhead - (python_token_count(named.replace("{previous}", "").replace("{texts}", "[]")) if whole_prompt else 0)
        out = {"company": company, "summary": "", "batches": 0, "prompt_tokens": 0, "completion_tokens": 0, "failed_calls": 0}
        room = free

        def send(batch: list[str]) -> int:
            """The room beside the summary after the call."""
            prompt = json.dumps(batch).join(part.replace("{previous}", out["summary"]) for part in named.split("{texts}"))
            answer, status, p, c = model([prompt])[0]
            out["batches"] += 1
            out["prompt_tokens"] += int(p or 0)
            out["completion_tokens"] += int(c or 0)
            answer = (answer or "").strip()
            left = free - python_token_count(answer)
            if status == "ok" and answer and 4 * left >= free:
                out["summary"] = answer
                return left
            out["failed_calls"] += 1
            return room

        batch, total = [], 0
        for text in rows:
            text = text or ""
            tokens = size(text)
            if batch and total + tokens >= room:
                room = send(batch)
                batch, total = [], 0
            while tokens >= room:
                end = head_within(text, room, size)
                room = send([text[:end]])
                text = text[end:]
                tokens = size(text)
            batch.append(text)
            total += tokens
        if batch:
            send(batch)
        return out

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for company, group in groupby(rows, key=lambda row: row[0]):
            yield pd.DataFrame([fold(company, (text for _, text in group))])

    ordered = texts.repartition("company").sortWithinPartitions("company", "created_at", "item_id")
    return ordered.select("company", "text").mapInPandas(
        run, "company string, summary string, batches int, prompt_tokens long, completion_tokens long, failed_calls long"
    )


def keywords_from_summaries(
    summaries: DataFrame, model: ModelFn, template: str = KEYWORDS_PROMPT, caller: Caller | None = None
) -> DataFrame:
    prompted = summaries.withColumn("_prompt", fill_template(template, summary=F.col("summary")))
    return ask(prompted, "_prompt", model, caller).drop("_prompt")


def pack_texts(df: DataFrame, budget: int, overhead: int = 7, template: str = SUMMARY_PROMPT) -> DataFrame:
    """``company, item_id, batch, pos, text``: all texts of every company in time order, in batches for one prompt each.

    The rendered prompt counts against ``budget``: the template with the
    company's name, and every text with its JSON quotes and escapes. A text
    that takes more than a quarter of the room is cut into pieces, at white
    space where it has some, so no text is left out and every batch but a
    company's last is at least half full. Batches are ranges of a running
    sum: no company is packed by one task. The budget must leave room for
    at least 40 tokens of text.
    """
    frame = fill_template(template, company=F.col("company"), texts=F.lit("[]"))
    rows = df.select("company", "item_id", "created_at", "text", (F.lit(budget - overhead) - token_count(frame)).alias("room"))
    part = F.floor(F.col("room") / 4)
    tokens = token_count(F.to_json(F.array("text")))
    # A character takes at most two tokens once it is escaped, and quotes and brackets take four.
    width = F.greatest(F.floor((part - 4) / 2), F.lit(1)).cast("string")
    cut = F.regexp_extract_all("text", F.concat(F.lit("(?s).{1,"), width, F.lit(r"}(?!\S)|.{1,"), width, F.lit("}")), F.lit(0))
    pieces = rows.select("*", F.posexplode(F.when(tokens > part, cut).otherwise(F.array("text"))).alias("piece", "_text"))
    pieces = pieces.drop("text").withColumnRenamed("_text", "text").withColumn("tokens", tokens)
    summed = keyed_running(pieces, ["company"], ["created_at", "item_id", "piece"], {"_upto": F.col("tokens")})
    batch = F.floor((F.col("_upto") - F.col("tokens")) / (F.col("room") - part)).cast("int")
    return summed.select("company", "item_id", batch.alias("batch"), "pos", "text", "tokens")
