"""Coaching jobs: default memory profiles, chat context, prompts, journals and generation.

Jobs that need a model (text generation, journal narratives, answering)
take it as a Python callable mapping a list of prompts to a list of
responses; it runs on the executors in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators import coaching, memory
from stridekit.operators.text import parse_journal_responses
from stridekit.plans.retrieval import found_for_questions
from stridekit.plans.text import CLASSIFY_QUESTIONS_SQL, DESCRIBE_ACTIVITIES_DETAILED_SQL, DESCRIBE_ACTIVITIES_SQL
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet
from stridekit.sources.tables import read_table

AS_OF = "2025-01-01 00:00:00"
JOURNAL_AS_OF = "2024-12-31 12:00:00"
JOURNAL_WEEKS = 4


def ensure_ai_profiles(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Default memory profiles for athletes without one, appended to a profile folder."""
    new = memory.ensure_profiles(read_table(spark, root, "athletes"), read_table(spark, root, "ai_profiles"), as_of)
    out = write_parquet(new, new_work_path(spark, "ai_profiles_appended"), mode="append")
    doc = F.col("core_memory")
    return read_parquet(spark, out).select(
        "athlete_id",
        F.get_json_object(doc, "$.preferences.coaching_style").alias("coaching_style"),
        F.get_json_object(doc, "$.preferences.verbosity").alias("verbosity"),
        F.to_timestamp(F.get_json_object(doc, "$.created_at")).alias("created_at"),
        "preferences")


def build_chat_context(spark: SparkSession, root: str) -> DataFrame:
    """Per user question: recent activity count, lifetime totals and whether a profile exists."""
    log = read_table(spark, root, "chat_conversations")
    return coaching.chat_context(coaching.user_questions(log), read_table(spark, root, "activities"),
                                 read_table(spark, root, "ai_profiles"))


def chat_context_activities(spark: SparkSession, root: str) -> DataFrame:
    """Per user question, every activity line its prompt quotes: recent training, then relevant history."""
    return coaching.quoted_activities(coaching.user_questions(read_table(spark, root, "chat_conversations")),
                                      read_table(spark, root, "activities"), found_for_questions(spark, root))


def chat_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Coaching prompt of every user question (relevant-activity search off)."""
    log = read_table(spark, root, "chat_conversations")
    return coaching.chat_prompts(coaching.user_questions(log), log, read_table(spark, root, "activities"),
                                 read_table(spark, root, "ai_profiles"))


def memory_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Memory-extraction prompt of every stored exchange."""
    return coaching.memory_prompts(coaching.exchanges(read_table(spark, root, "chat_conversations")))


def journal_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Narrative prompt of every athlete week with activities."""
    return coaching.journal_prompts(read_table(spark, root, "activities"), read_table(spark, root, "ai_profiles"))


def plan_weekly_journals(spark: SparkSession, root: str, as_of: str = JOURNAL_AS_OF,
                         weeks: int = JOURNAL_WEEKS) -> DataFrame:
    """The athlete weeks a journal run would write, with their statistics."""
    return coaching.plan_journal_weeks(read_table(spark, root, "activities"),
                                       read_table(spark, root, "training_journal"), as_of, weeks)


PLAN_COLUMNS = ["athlete_id", "week_start_date", "week_end_date", "activities", "miles", "hours", "pace"]


def write_weekly_journals(spark: SparkSession, activities: DataFrame, profiles: DataFrame, journal: DataFrame,
                          model: Callable[[list[str]], list[str]], as_of=JOURNAL_AS_OF, weeks: int = JOURNAL_WEEKS,
                          model_name: str = "supplied", answers: str | None = None) -> dict[str, str]:
    """Plan, prompt, generate, parse and insert journal entries for recent weeks.

    Generated text is kept in the folder ``answers``, by default a new one;
    with the folder of an earlier run, the model sees only new prompts.  Weeks whose generation failed
    are reported and left out; existing entries are never replaced.
    """
    plan_path = write_parquet(coaching.plan_journal_weeks(activities, journal, as_of, weeks),
                              new_work_path(spark, "journal_plan"))
    plan = read_parquet(spark, plan_path)
    first, last = coaching.journal_weeks(as_of, weeks + 1)
    near = (F.col("activity_date") >= F.to_timestamp(first)) & (F.col("activity_date") < F.to_timestamp(F.date_add(last, 7)))
    prompts = coaching.journal_prompts(activities.filter(near), profiles, plan)
    answers = answers or new_work_path(spark, "model_answers")
    generated_path = write_parquet(coaching.generate_once(prompts, model, answers, model_name),
                                   new_work_path(spark, "journal_generated"))
    generated = read_parquet(spark, generated_path)
    parsed = parse_journal_responses(generated.filter(F.col("error").isNull()).select(
        "athlete_id", "week_start_date", "response"))
    now = F.lit(as_of).cast("timestamp")
    stats = F.struct(F.col("miles").alias("total_distance_miles"), F.col("hours").alias("total_time_hours"),
                     F.col("activities").alias("activities_count"), F.col("pace").alias("avg_pace"),
                     F.col("longest_miles").alias("longest_run_miles"),
                     F.col("gain_feet").alias("elevation_gain_feet"), F.col("avg_hr").alias("avg_heart_rate"))
    entries = parsed.join(plan, ["athlete_id", "week_start_date"]).select(
        F.expr("uuid()").alias("id"), "athlete_id", "week_start_date", "week_end_date", "narrative",
        stats.alias("week_stats"), "insights", F.lit(None).cast("string").alias("goal_progress"),
        F.lit(model_name).alias("generation_model"), now.alias("generation_timestamp"), now.alias("updated_at"))
    entries_path = write_parquet(entries, new_work_path(spark, "training_journal_appended"), mode="append")
    failed = write_parquet(generated.filter(F.col("error").isNotNull()).select("athlete_id", "week_start_date",
                                                                               "error"),
                           new_work_path(spark, "journal_failures"))
    return {"plan": plan_path, "generated": generated_path, "entries": entries_path, "failures": failed}


ENSURE_AI_PROFILES_SQL = f"""
SELECT DISTINCT id AS athlete_id, 'supportive' AS coaching_style, 'concise' AS verbosity,
       TIMESTAMPTZ '{AS_OF}+00' AS created_at, '{{}}' AS preferences
FROM athletes WHERE id NOT IN (SELECT athlete_id FROM ai_profiles)
"""

BUILD_CHAT_CONTEXT_SQL = """
WITH q AS (SELECT id, athlete_id, timestamp FROM chat_conversations WHERE lower(role) = 'user'),
     t AS (SELECT athlete_id, count(*) AS n, CAST(sum(coalesce(distance, 0)) AS DOUBLE) AS dist,
                  sum(coalesce(moving_time, 0)) AS moving FROM activities GROUP BY athlete_id)
SELECT q.id, q.athlete_id,
       CAST(least(20, (SELECT count(*) FROM activities a WHERE a.athlete_id = q.athlete_id
                       AND a.activity_date >= q.timestamp - INTERVAL 14 DAY)) AS INTEGER) AS recent,
       0 AS relevant, coalesce(t.n, 0) AS lifetime_activities,
       CASE WHEN t.dist <> 0 THEN printf('%.2f', t.dist * 0.000621371) END AS lifetime_miles,
       coalesce(printf('%.1f', t.moving / 3600.0), '0.0') AS lifetime_hours,
       q.athlete_id IN (SELECT athlete_id FROM ai_profiles) AS has_profile
FROM q LEFT JOIN t ON t.athlete_id = q.athlete_id
"""

def _plan_sql() -> str:
    from stridekit.plans.training import WEEKLY_TRAINING_STATS_SQL

    weeks = WEEKLY_TRAINING_STATS_SQL.replace(
        "FROM activities GROUP BY 1, 2",
        f"FROM activities WHERE activity_date >= CAST(date_trunc('week', TIMESTAMPTZ '{JOURNAL_AS_OF}+00') AS DATE)"
        f" - INTERVAL {7 * (JOURNAL_WEEKS - 1)} DAY AND activity_date < "
        f"CAST(date_trunc('week', TIMESTAMPTZ '{JOURNAL_AS_OF}+00') AS DATE) + INTERVAL 7 DAY GROUP BY 1, 2")
    return f"""
WITH s AS ({weeks})
SELECT athlete_id, week_start AS week_start_date, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end_date,
       activities, miles, hours, pace
FROM s WHERE (athlete_id, week_start) NOT IN (SELECT (athlete_id, week_start_date) FROM training_journal)
"""


PLAN_WEEKLY_JOURNALS_SQL = _plan_sql()


def answer_questions_batch(spark: SparkSession, questions: DataFrame, log: DataFrame, activities: DataFrame,
                           profiles: DataFrame, embeddings: DataFrame, embedder, model, as_of=AS_OF,
                           search: bool = True) -> dict[str, str]:
    """Answer a table of questions against the state before the batch; returns the folders written.

    Steps: classify and embed each question, find relevant activities,
    assemble prompts (profile, thread history, totals, recent and relevant
    activities), generate answers (stored before reuse), append both turns
    to a chat-log folder, then extract memory updates from each exchange
    and fold them into the profiles.  ``questions`` has id, athlete_id,
    conversation_id, timestamp and message.
    """
    from stridekit.operators.memory import chat_turns, merge_memory, with_merged_memory
    from stridekit.operators.retrieval import embed_texts, relevant_activities
    from stridekit.operators.text import detailed_text, is_temporal, parse_memory_updates

    relevant = None
    if search:
        vectors = embed_texts(questions.select("id", "athlete_id", F.col("message").alias("text")), embedder) \
            .select("id", "athlete_id", F.col("embedding").alias("qvec"),
                    is_temporal("text").alias("temporal"))
        qv = read_parquet(spark, write_parquet(vectors, new_work_path(spark, "question_vectors")))
        rel = relevant_activities(qv, embeddings, activities)
        relevant = rel.select("question_id", "rank", detailed_text().alias("detailed"))
    prompts = coaching.chat_prompts(questions, log, activities, profiles, relevant)
    answers_path = write_parquet(coaching.generate_text(prompts, model), new_work_path(spark, "answers"))
    answers = read_parquet(spark, answers_path)
    ex = answers.filter(F.col("error").isNull()).join(
        questions.select("id", "conversation_id", "timestamp", F.col("message").alias("question")), "id").select(
        F.col("id").alias("exchange_id"), "athlete_id", "conversation_id", "question",
        F.col("response").alias("answer"), "recent", "relevant", F.col("timestamp").alias("time"))
    turns_path = write_parquet(chat_turns(ex), new_work_path(spark, "chat_turns_appended"), mode="append")
    pairs = ex.select(F.col("exchange_id").alias("id"), "athlete_id", "question", "answer",
                      F.struct(F.col("recent").alias("recentActivities"),
                               F.col("relevant").alias("relevantActivities")).alias("context_used"))
    extracted_path = write_parquet(coaching.generate_text(coaching.memory_prompts(pairs), model),
                                   new_work_path(spark, "memory_extracted"))
    extracted = read_parquet(spark, extracted_path).filter(F.col("error").isNull())
    updates = parse_memory_updates(extracted.select("id", "athlete_id", F.col("response").alias("text"))) \
        .filter(F.col("valid")).join(questions.select("id", "timestamp"), "id")
    merged = merge_memory(profiles, updates, as_of, ["timestamp", "id"])
    profiles_path = write_parquet(with_merged_memory(profiles, merged), new_work_path(spark, "ai_profiles"))
    return {"answers": answers_path, "turns": turns_path, "extracted": extracted_path, "profiles": profiles_path}

CHAT_CONTEXT_ACTIVITIES_SQL = f"""
WITH short AS ({DESCRIBE_ACTIVITIES_SQL}), long AS ({DESCRIBE_ACTIVITIES_DETAILED_SQL}), t AS ({CLASSIFY_QUESTIONS_SQL}),
     q AS (SELECT c.id, c.athlete_id, c.timestamp, t.temporal, CAST(v.embedding AS DOUBLE[]) AS v
           FROM chat_conversations c JOIN t USING (id) LEFT JOIN question_embeddings v ON v.chat_id = c.id),
     recent AS (SELECT q.id AS question_id, 'recent' AS section, a.id AS activity_id,
                       row_number() OVER (PARTITION BY q.id ORDER BY a.activity_date DESC, a.id DESC) AS rank
                FROM q JOIN activities a ON a.athlete_id = q.athlete_id AND a.activity_date >= q.timestamp - INTERVAL 14 DAY
                QUALIFY rank <= 20),
     e AS (SELECT a.id, a.athlete_id, a.activity_date, CAST(e.embedding AS DOUBLE[]) AS v
           FROM activity_embeddings e JOIN activities a ON a.id = e.activity_id),
     s AS (SELECT q.id AS question_id, q.temporal, e.id AS activity_id, e.activity_date,
                  list_cosine_similarity(q.v, e.v) AS similarity
           FROM q JOIN e ON e.athlete_id = q.athlete_id AND len(e.v) = len(q.v)),
     near AS (SELECT * FROM s WHERE similarity > CASE WHEN temporal THEN 0.5 ELSE 0.6 END
              QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, activity_id) <= 10),
     relevant AS (SELECT question_id, 'relevant' AS section, activity_id, row_number() OVER (PARTITION BY question_id
                         ORDER BY CASE WHEN temporal THEN activity_date END DESC,
                                  CASE WHEN temporal THEN activity_id END DESC, similarity DESC, activity_id) AS rank
                  FROM near QUALIFY rank <= 5)
SELECT question_id, section, activity_id, CAST(rank AS INTEGER) AS rank, summary AS line
FROM recent JOIN short ON short.id = activity_id
UNION ALL SELECT question_id, section, activity_id, CAST(rank AS INTEGER), detailed
FROM relevant JOIN long ON long.id = activity_id
"""
