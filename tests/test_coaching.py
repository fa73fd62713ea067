import os
import random

import pytest
from pyspark.sql import functions as F

from stridekit.operators.coaching import exchanges, generate_once
from stridekit.plans import coaching
from stridekit.session import new_work_path
from tests.oracle import assert_same

CASES = [
    (coaching.ensure_ai_profiles, coaching.ENSURE_AI_PROFILES_SQL),
    (coaching.build_chat_context, coaching.BUILD_CHAT_CONTEXT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, duck_sf, job, sql):
    assert_same(job(spark, root), duck_sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same(job(spark, odd_root), duck_odd, sql)


def test_journal_plan(spark, root, duck_sf):
    got = coaching.plan_weekly_journals(spark, root).select(*coaching.PLAN_COLUMNS)
    assert assert_same(got, duck_sf, coaching.PLAN_WEEKLY_JOURNALS_SQL) > 0


def test_prompts_cover_every_question(spark, root):
    log = spark.read.parquet(f"{root}/chat_conversations.parquet")
    users = log.filter(F.lower("role") == "user").count()
    prompts = coaching.chat_prompts(spark, root)
    assert prompts.count() == users
    assert prompts.filter(~F.col("prompt").contains("QUESTION: ")).count() == 0
    assert coaching.memory_prompts(spark, root).count() == users
    weekly = coaching.journal_prompts(spark, root)
    assert weekly.filter(~F.col("prompt").contains("ACTIVITIES:\n1. ")).count() == 0


def test_model_sees_each_prompt_once_even_after_a_crash(spark):
    """A counting stand-in for a model that stops the first run in its second part and refuses one prompt."""
    calls, stop = spark.sparkContext.accumulator(0), new_work_path(spark, "stop")

    def model(prompts):
        calls.add(len(prompts))
        if os.path.exists(stop) and "p7" in prompts:
            os._exit(1)
        if "bad" in prompts:
            raise ValueError("refused")
        return [p.upper() for p in prompts]

    table = spark.createDataFrame([(i, f"p{i % 20}") for i in range(60)] + [(60, "bad"), (61, None)], "id int, prompt string")
    store = new_work_path(spark, "answers")
    open(stop, "w").close()
    with pytest.raises(Exception):
        generate_once(table, model, store, "m", parts=8, partitions=1)
    done = {r.key for r in spark.read.parquet(store).collect()}
    os.rename(stop, stop + "ped")
    calls = spark.sparkContext.accumulator(0)
    rows = {r.id: (r.response, r.error) for r in generate_once(table, model, store, "m", parts=8, partitions=1).collect()}
    assert len(rows) == 62 and all(rows[i] == (f"P{i % 20}", None) for i in range(60)) and rows[61] == ("", None)
    assert rows[60][0] is None and "refused" in rows[60][1]
    assert 0 < len(done) < 22
    before = calls.value
    again = generate_once(table.filter("id < 60"), model, store, "m").count()
    assert again == 60 and calls.value == before
    assert generate_once(table.filter("id < 2"), model, store, "other model").count() == 2 and calls.value == before + 2


def test_next_reply_of_long_threads(spark):
    """Made-up threads with every order of questions and replies, against a plain look ahead."""
    draw = random.Random(3)
    log = [(i, i % 3, None if i % 2 else f"t{i % 5}", draw.choice(["user", "assistant"]), f"m{i}", draw.randrange(40)) for i in range(300)]
    table = spark.createDataFrame(log, "id bigint, athlete_id bigint, conversation_id string, role string, message string, s int") \
        .select("*", F.timestamp_seconds("s").alias("timestamp"), F.lit(None).alias("context_used"))
    threads = {}
    for row in log:
        threads.setdefault(row[1:3], []).append(row)
    want = {}
    for rows in threads.values():
        rows.sort(key=lambda r: (r[5], r[3] == "assistant", r[0]))
        for n, row in enumerate(rows):
            if row[3] == "user":
                want[row[0]] = next((r[4] for r in rows[n + 1:] if r[3] == "assistant"), None)
    assert {r.id: r.answer for r in exchanges(table).collect()} == want
