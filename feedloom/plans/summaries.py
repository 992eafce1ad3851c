"""Labelling, summarising and reporting queries over feedback and the call log.

Queries that need fresh answers take the model to ask. All but the rolling summary keep its answers in a call log,
so that none is paid for twice; earlier answers come from the ``llm_calls`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import has_text
from feedloom.operators import inference as I
from feedloom.operators import report as Rp
from feedloom.operators.budget import call_costs, distinct_reviews, model_spec
from feedloom.operators.entities import seed_companies
from feedloom.operators.social import latest_social
from feedloom.plans._io import persist
from feedloom.plans.calls import CallLog
from feedloom.session import work_path
from feedloom.tables import table

PACK_MODEL = "chat-base-8k"
SUMMARY_TEMPLATE = I.SUMMARY_PROMPT


def calls(spark, base):
    return table(spark, base, "llm_calls")


def parse_label_calls(spark: SparkSession, base: str) -> DataFrame:
    return I.parse_label_calls(calls(spark, base))


def label_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Where two models labelled the same items, whether the cheaper one would do."""
    return I.compare_label_models(calls(spark, base), call_costs(calls(spark, base), table(spark, base, "model_specs")))


def helpful_selection(spark, base):
    return I.helpful_selection(table(spark, base, "social_raw"), calls(spark, base)).drop("created_at")


def render_prompts(spark, base, template: str = SUMMARY_TEMPLATE):
    return I.render_prompts(I.helpful_selection(table(spark, base, "social_raw"), calls(spark, base)), template)


def label_relevance(spark: SparkSession, base: str, model: I.ModelFn) -> DataFrame:
    items = persist(spark, I.social_items(table(spark, base, "social_raw")), "label_items")
    return I.label_relevance(items, model, budget_of(spark, base), caller=CallLog(spark, model, "relevance"))


def label_helpfulness(spark: SparkSession, base: str, model: I.ModelFn) -> DataFrame:
    """Stage two on stored stage-one labels: relevant items with text are asked again."""
    rel = I.parse_label_calls(calls(spark, base)).where(F.col("stage") == "relevance").select(
        "item_id", F.col("label").alias("relevant")
    )
    items = persist(spark, I.social_items(table(spark, base, "social_raw")).join(rel, "item_id", "left"), "label_items")
    return I.label_helpfulness(items, model, budget_of(spark, base), caller=CallLog(spark, model, "helpfulness"))


def label_twice(spark: SparkSession, social_raw: DataFrame, limit: int, model: I.ModelFn) -> DataFrame:
    """Both label passes over the latest posts and comments, written before use."""
    items = persist(spark, I.social_items(social_raw), "label_items")
    first = I.label_relevance(items, model, limit, caller=CallLog(spark, model, "relevance"))
    first = persist(spark, first, "labels_relevance")
    second = I.label_helpfulness(first, model, limit, caller=CallLog(spark, model, "helpfulness"))
    return persist(spark, second, "labels_helpfulness")


def feedback_label_job(spark: SparkSession, base: str, model: I.ModelFn, priced_as: str = PACK_MODEL) -> DataFrame:
    """Label every post and comment, select the helpful ones, and say what each took.

    No prompt beyond the input limit of ``priced_as`` is sent, and a rerun sends none that has an answer in the log.
    ``calls`` and ``cost`` are those of a first run without repeated prompts.
    """
    spec = model_spec(table(spark, base, "model_specs"), priced_as)
    labelled = label_twice(spark, table(spark, base, "social_raw"), spec["max_input"], model)
    return I.labelled_selection(labelled, spec["input_cost"], spec["output_cost"])


def budget_of(spark, base, model: str = PACK_MODEL) -> int:
    return model_spec(table(spark, base, "model_specs"), model)["max_input"]


def review_texts(spark, base) -> DataFrame:
    r = distinct_reviews(table(spark, base, "app_reviews"))
    return r.select("company", F.col("review_id").alias("item_id"), F.col("at").alias("created_at"), F.col("content").alias("text")).where(
        has_text("text")
    )


def rolling_summary(spark: SparkSession, base: str, model: I.ModelFn) -> DataFrame:
    """Each company's app reviews folded in time order into one carried summary; written, so reading it asks nothing again."""
    folded = I.rolling_summary(review_texts(spark, base), model, budget_of(spark, base), whole_prompt=True)
    return persist(spark, folded, "rolling_summaries")


def summarize_with_aspects(spark: SparkSession, base: str, model: I.ModelFn) -> DataFrame:
    """Selected feedback packed into budgeted batches, one call per batch, answers merged per company.

    The packed texts and the batch answers are written before use: the
    merge reads the answers twice, and a recomputed partition must never
    call the model again.
    """
    sel = I.helpful_selection(table(spark, base, "social_raw"), calls(spark, base))
    budget = budget_of(spark, base)
    packed = persist(spark, I.pack_texts(sel, budget), "summary_packed")
    batch_calls = persist(spark, I.summarize_batches(packed, model, CallLog(spark, model, "summary")), "summary_batch_calls")
    return I.merge_batch_summaries(batch_calls, model, budget, CallLog(spark, model, "summary_merge"))


def parse_summaries(spark, base):
    return Rp.parse_summaries(calls(spark, base), table(spark, base, "model_specs"))


def parse_keyword_lines(spark, base):
    return Rp.parse_keyword_lines(calls(spark, base))


def aspect_table(spark, base):
    return Rp.aspect_table(parse_summaries(spark, base))


def keywords_from_summaries(spark: SparkSession, base: str, model: I.ModelFn) -> DataFrame:
    """Ask for keyword lines per parsed summary and split them by label."""
    s = parse_summaries(spark, base).where("parsed").select("call_id", "company", "summary")
    answered = I.keywords_from_summaries(s, model, caller=CallLog(spark, model, "keywords"))
    return answered.select(
        "call_id", "company", *[Rp.keyword_line(F.col("output"), l).alias(l.lower()) for l in Rp.KEYWORD_LABELS], "status"
    )


def skip_summarised(spark, base, overwrite: bool = False):
    companies = seed_companies(table(spark, base, "sites")).select("company")
    if overwrite:
        return companies
    done = calls(spark, base).where((F.col("stage") == "summary") & (F.col("status") == "ok")).select("company")
    return companies.join(done, "company", "left_anti")


def summarize_feedback(spark: SparkSession, social_raw: DataFrame, app_reviews: DataFrame, budget: int, model) -> DataFrame:
    """Label, select and summarise each company's feedback.

    Every model call goes through a durable call log: identical prompts are
    sent once, and a rerun sends only prompts without a successful answer.
    Stage one and two labels and the batch answers are written before
    reuse, so a lost executor never repeats a call within the run.
    """
    labelled = label_twice(spark, social_raw, budget, model)
    both = I.companies_with_both_kinds(labelled)
    times = latest_social(social_raw).select("company", "item_id", "created_at")
    social = (
        labelled.where(F.coalesce("helpful", F.lit(False)) & has_text("text"))
        .join(both, "company", "left_semi")
        .join(times, ["company", "item_id"])
        .select("company", "item_id", "created_at", "text")
    )
    reviews = distinct_reviews(app_reviews).select(
        "company", F.col("review_id").alias("item_id"), F.col("at").alias("created_at"), F.col("content").alias("text")
    ).where(has_text("text"))
    packed = I.pack_texts(social.unionByName(reviews), budget)
    batch_calls = persist(spark, I.summarize_batches(packed, model, CallLog(spark, model, "summary")), "summary_batch_calls")
    merged = I.merge_batch_summaries(batch_calls, model, budget, CallLog(spark, model, "summary_merge"))
    return persist(spark, merged, "summaries")


def summarize_feedback_job(spark: SparkSession, base: str, model: I.ModelFn) -> DataFrame:
    return summarize_feedback(
        spark, table(spark, base, "social_raw"), table(spark, base, "app_reviews"), budget_of(spark, base), model
    )


def company_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Render the Markdown report and write it as one file in seed order."""
    sections = Rp.company_report(table(spark, base, "sites"), parse_summaries(spark, base))
    stored = persist(spark, sections, "report_sections")
    path = work_path(spark, "report")
    stored.orderBy("position").select("section").coalesce(1).write.mode("overwrite").text(path)
    return stored


def multi_source_report(spark, base):
    """Sections with posts, comments and site-review subsections.

    A summary answer may name its source in a 'source' key; untagged
    summaries count as posts summaries.
    """
    s = parse_summaries(spark, base)
    src = F.get_json_object(I.strip_fence(F.col("output")), "$.source")
    tagged = s.join(calls(spark, base).select("call_id", "output"), "call_id").withColumn(
        "source", F.coalesce(src, F.lit("posts"))
    )
    return Rp.multi_source_report(table(spark, base, "sites"), tagged)
