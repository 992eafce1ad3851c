"""The call log sends each distinct prompt once and nothing again on a rerun, except failures."""

from pyspark.sql import functions as F

from feedloom.plans.calls import CALL_ROWS, CallLog


class EchoModel:
    """A made-up model: answers with the prompt's length; prompts starting with 'fail' fail."""

    name = "echo"

    def __call__(self, prompts):
        return [("", "error", None, None) if p.startswith("fail") else (str(len(p)), "ok", len(p), 1) for p in prompts]


def test_each_prompt_once_and_not_again(spark, tmp_path):
    rows = [(1, "hello"), (2, "hello"), (3, "world!"), (4, "fail me")]
    df = spark.createDataFrame(rows, "id int, prompt string")
    log = CallLog(spark, EchoModel(), "echo", str(tmp_path / "log"))
    first = {r.id: (r.output, r.status) for r in log(df, "prompt").collect()}
    assert first == {1: ("5", "ok"), 2: ("5", "ok"), 3: ("6", "ok"), 4: ("", "error")}
    assert spark.read.parquet(log.path).count() == 3  # 'hello' sent once
    again = {r.id: (r.output, r.status) for r in CallLog(spark, EchoModel(), "echo", log.path)(df, "prompt").collect()}
    assert again == first
    # only the failed prompt is sent again
    assert spark.read.parquet(log.path).count() == 4


def test_model_gets_few_prompts_at_a_time(spark, tmp_path):
    size = lambda prompts: [("", "ok", len(prompts), 0) for _ in prompts]
    prompts = spark.range(0, 1_000, 1, 1).select(F.concat(F.lit("made-up prompt "), "id").alias("prompt"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    answers = CallLog(spark, size, "size", str(tmp_path / "log"))(prompts.coalesce(1), "prompt").collect()
    assert len(answers) == 1_000 and max(r.prompt_tokens for r in answers) <= CALL_ROWS
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
