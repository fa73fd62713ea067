"""Coaching inputs and outputs: chat context, prompts, batch generation, weekly journals.

Per-question context never joins a question to all of an athlete's
activities.  Every look-back here keeps at most the 20 newest activities
(there is no upper time bound), so each athlete's 20 newest activities are
found once with a partial top-k, kept as a bounded array, and joined to
the questions by athlete; the look-back is then a filter on that array.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridekit.operators.memory import current_memory
from stridekit.operators.ranking import top_k_per_group
from stridekit.operators.text import detailed_text, is_user, summary_text
from stridekit.operators.training import lifetime_totals, weekly_report, weekly_stats
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet

RECENT_DAYS = 14
RECENT_K = 20
HISTORY_K = 10


def newest_activities(activities: DataFrame, k: int = RECENT_K, with_text: bool = False) -> DataFrame:
    """Per athlete, an array of the k newest activities (date, id and optionally the summary text)."""
    cols = [F.col("activity_date"), F.col("id")] + ([summary_text().alias("text")] if with_text else [])
    top = top_k_per_group(activities.select("athlete_id", F.struct(*cols).alias("a"), "activity_date", "id"),
                          ["athlete_id"], [F.col("activity_date").desc(), F.col("id").desc()], k, name="_r")
    return top.groupBy("athlete_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "a"))), lambda e: e["a"]).alias("newest"))


def since(ts: Column, days: int) -> Column:
    return ts - F.make_interval(days=F.lit(days))


def user_questions(log: DataFrame) -> DataFrame:
    return log.filter(is_user())


def chat_context(questions: DataFrame, activities: DataFrame, profiles: DataFrame,
                 days: int = RECENT_DAYS, k: int = RECENT_K) -> DataFrame:
    """Per question: recent activity count (look-back from its time, capped at k), lifetime totals,
    whether a memory profile exists, and relevant = 0 (similarity search off)."""
    newest = newest_activities(activities, k)
    totals = lifetime_totals(activities).select(
        "athlete_id", F.col("activities").alias("lifetime_activities"), F.col("miles").alias("lifetime_miles"),
        F.col("hours").alias("lifetime_hours"))
    has = profiles.select("athlete_id").distinct().withColumn("has_profile", F.lit(True))
    q = questions.select("id", "athlete_id", "timestamp")
    j = q.join(newest, "athlete_id", "left").join(totals, "athlete_id", "left").join(has, "athlete_id", "left")
    cutoff = since(F.col("timestamp"), days)
    recent = F.size(F.filter(F.coalesce(F.col("newest"), F.array()), lambda a: a["activity_date"] >= cutoff))
    return j.select("id", "athlete_id", recent.cast("int").alias("recent"), F.lit(0).alias("relevant"),
                    F.coalesce("lifetime_activities", F.lit(0)).cast("bigint").alias("lifetime_activities"),
                    F.col("lifetime_miles"),
                    F.coalesce("lifetime_hours", F.lit("0.0")).alias("lifetime_hours"),
                    F.coalesce("has_profile", F.lit(False)).alias("has_profile"))


def quoted_activities(questions: DataFrame, activities: DataFrame, relevant: DataFrame,
                      days: int = RECENT_DAYS, k: int = RECENT_K) -> DataFrame:
    """Every activity line that the prompts of ``questions`` quote: recent training and relevant history.

    ``relevant`` holds the activities found for each ``question_id`` with
    their ``rank``.  Recent activities are summarised, relevant ones also
    analysed.
    """
    cutoff = since(F.col("timestamp"), days)
    recent = questions.join(newest_activities(activities, k, with_text=True), "athlete_id").select(
        F.col("id").alias("question_id"),
        F.posexplode(F.filter("newest", lambda a: a["activity_date"] >= cutoff)).alias("_pos", "_a"))
    return recent.select("question_id", F.lit("recent").alias("section"), F.col("_a.id").alias("activity_id"),
                         (F.col("_pos") + 1).alias("rank"), F.col("_a.text").alias("line")).unionByName(
        relevant.select("question_id", F.lit("relevant").alias("section"), F.col("id").alias("activity_id"),
                        F.col("rank").cast("int"), detailed_text().alias("line")))


def profile_fields(profiles: DataFrame) -> DataFrame:
    """Coaching profile fields of each athlete's memory document."""
    doc = F.col("core_memory")

    def g(path: str) -> Column:
        return F.get_json_object(doc, path)

    return current_memory(profiles).select(
        "athlete_id",
        g("$.personal.name").alias("p_name"), g("$.personal.experience_level").alias("p_level"),
        g("$.goals.primary_goal").alias("p_goal"), g("$.goals.first_race").alias("p_first_race"),
        F.from_json(g("$.physical_profile.concerns"), "array<string>").alias("p_concerns"),
        F.from_json(g("$.physical_profile.injuries"), "array<string>").alias("p_injuries"),
        g("$.training_preferences.style").alias("p_style"))


def profile_section() -> Column:
    lines = F.concat_ws(
        "\n",
        F.when(F.col("p_name").isNotNull(), F.concat(F.lit("Name: "), F.col("p_name"))),
        F.when(F.col("p_level").isNotNull(), F.concat(F.lit("Experience: "), F.col("p_level"))),
        F.when(F.col("p_goal").isNotNull(), F.concat(F.lit("Goal: "), F.col("p_goal"))),
        F.when(F.col("p_first_race") == "true", F.lit("Training for a first race")),
        F.when(F.size(F.coalesce("p_concerns", F.array())) > 0,
               F.concat(F.lit("Concerns: "), F.array_join("p_concerns", ", "))),
        F.when(F.size(F.coalesce("p_injuries", F.array())) > 0,
               F.concat(F.lit("Injuries: "), F.array_join(F.slice("p_injuries", 1, 2), ", "))),
        F.when(F.col("p_style").isNotNull(), F.concat(F.lit("Preferred coaching style: "), F.col("p_style"))))
    return F.when(lines != "", F.concat(F.lit("ATHLETE PROFILE:\n"), lines))


def thread_history(log: DataFrame, k: int = HISTORY_K) -> DataFrame:
    """Per thread, the oldest k messages (time, role, text), oldest first, as a bounded array."""
    rows = log.filter(F.col("conversation_id").isNotNull())
    order = [F.col("timestamp").asc(), (F.col("role") != "user").asc(), F.col("id").asc()]
    top = top_k_per_group(rows, ["conversation_id"], order, k, name="_p")
    return top.groupBy("conversation_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_p", "timestamp", "id", "role", "message"))),
        lambda e: F.struct(e["timestamp"].alias("timestamp"), e["id"].alias("id"), e["role"].alias("role"),
                           e["message"].alias("message"))).alias("history"))


def chat_prompts(questions: DataFrame, log: DataFrame, activities: DataFrame, profiles: DataFrame,
                 relevant: DataFrame | None = None, with_profile: bool = True, with_history: bool = True,
                 days: int = RECENT_DAYS, k: int = RECENT_K) -> DataFrame:
    """One coaching prompt per question: profile, earlier thread messages, lifetime totals,
    recent activity summaries, relevant activity summaries (when given) and the question.

    ``relevant`` has (question id, rank, detailed text) rows.  Empty
    sections are left out; the short form drops profile and history.
    """
    newest = newest_activities(activities, k, with_text=True)
    totals = lifetime_totals(activities)
    q = questions.select("id", "athlete_id", "conversation_id", "timestamp", "message")
    j = q.join(newest, "athlete_id", "left").join(totals, "athlete_id", "left")
    if with_profile:
        j = j.join(profile_fields(profiles), "athlete_id", "left")
    if with_history:
        j = j.join(thread_history(log), "conversation_id", "left")
    if relevant is not None:
        rel = relevant.groupBy("question_id").agg(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "detailed"))), lambda e: e["detailed"]).alias("rel"))
        j = j.join(rel.withColumnRenamed("question_id", "id"), "id", "left")
    cutoff = since(F.col("timestamp"), days)
    recent = F.filter(F.coalesce(F.col("newest"), F.array()), lambda a: a["activity_date"] >= cutoff)
    before = F.filter(F.coalesce(F.col("history"), F.array()) if with_history else F.array(),
                      lambda m: (m["timestamp"] < F.col("timestamp"))
                      | ((m["timestamp"] == F.col("timestamp")) & (m["id"] < F.col("id"))))
    history_text = F.array_join(F.transform(before, lambda m: F.concat(
        F.when(F.lower(m["role"]) == "user", F.lit("ATHLETE: ")).otherwise(F.lit("COACH: ")),
        F.coalesce(m["message"], F.lit("")))), "\n")
    sections = [
        profile_section() if with_profile else F.lit(None),
        F.when(history_text != "", F.concat(F.lit("CONVERSATION SO FAR:\n"), history_text)),
        F.when(F.col("activities").isNotNull(), F.format_string(
            "LIFETIME TOTALS: %s activities, %s miles, %s hours", F.col("activities"),
            F.coalesce(F.col("miles"), F.lit("0")), F.col("hours"))),
        F.when(F.size(recent) > 0, F.concat(F.lit("RECENT ACTIVITIES:\n"),
                                            F.array_join(F.transform(recent, lambda a: F.concat(F.lit("- "), a["text"])),
                                                         "\n"))),
        F.when(F.size(F.coalesce(F.col("rel"), F.array())) > 0,
               F.concat(F.lit("RELEVANT PAST ACTIVITIES:\n"),
                        F.array_join(F.transform("rel", lambda t: F.concat(F.lit("- "), t)), "\n")))
        if relevant is not None else F.lit(None),
        F.concat(F.lit("QUESTION: "), F.coalesce(F.col("message"), F.lit(""))),
    ]
    return j.select("id", "athlete_id", F.concat_ws("\n\n", *sections).alias("prompt"),
                    F.size(recent).cast("int").alias("recent"),
                    (F.size(F.coalesce(F.col("rel"), F.array())) if relevant is not None else F.lit(0)).cast("int").alias("relevant"))


def exchanges(log: DataFrame) -> DataFrame:
    """User turns paired with the next reply of the same thread (if any); rows without a thread id are one thread.

    Of equal times the question comes first.  Threads are read backwards, so
    that the next reply is carried along and each message is looked at once.
    """
    is_reply = F.lower("role") == "assistant"
    later = Window.partitionBy("athlete_id", "conversation_id").orderBy(F.desc("timestamp"), F.desc(is_reply), F.desc("id")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    answer = F.last(F.when(is_reply, F.col("message")), ignorenulls=True).over(later)
    return log.withColumn("answer", answer).filter(is_user()).select(
        "id", "athlete_id", "conversation_id", "timestamp", F.col("message").alias("question"), "context_used", "answer")


def memory_prompts(pairs: DataFrame) -> DataFrame:
    """One memory-extraction prompt per exchange: both messages and, when present, the activity counts."""
    recent = F.col("context_used.recentActivities")
    relevant = F.col("context_used.relevantActivities")
    counts = F.when(F.coalesce(recent, F.lit(0)) > 0, F.format_string(
        "Context: %d recent activities and %d relevant past activities were shown to the coach.",
        recent, F.coalesce(relevant, F.lit(0))))
    prompt = F.concat_ws(
        "\n\n",
        F.lit("Extract durable facts about the athlete from this exchange as a JSON object with any of the "
              "sections personal, goals, training_preferences, physical_profile, patterns_observed and "
              "key_conversation. Reply with {} if nothing should be remembered."),
        F.concat(F.lit("ATHLETE: "), F.coalesce(F.col("question"), F.lit(""))),
        F.concat(F.lit("COACH: "), F.coalesce(F.col("answer"), F.lit(""))),
        counts)
    return pairs.select("id", "athlete_id", prompt.alias("prompt"))


def generate_text(prompts: DataFrame, model: Callable[[list[str]], list[str]], text: str = "prompt",
                  partitions: int | None = None) -> DataFrame:
    """Batch generation: one response or one error per prompt row.

    The model takes a list of prompts and returns one response each; a
    batch that fails is retried row by row so one bad prompt only fails
    itself.  Calls run in Arrow batches on the executors.  Prompts are
    spread round-robin over ``partitions`` tasks (default
    ``spark.sql.shuffle.partitions``), which is also the bound on concurrent
    model calls, so a rate-limited model can be given a small number.
    """
    out = StructType(prompts.schema.fields + StructType.fromDDL("response string, error string").fields)
    n = partitions or int(prompts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def call(batches):
        for pdf in batches:
            texts = pdf[text].fillna("").tolist()
            try:
                responses, errors = list(model(texts)), [None] * len(texts)
                if len(responses) != len(texts):
                    raise ValueError("model returned a different number of responses")
            except Exception:  # a failing batch is retried one prompt at a time
                responses, errors = [], []
                for t in texts:
                    try:
                        responses.append(model([t])[0])
                        errors.append(None)
                    except Exception as exc:  # the row fails, the rest go on
                        responses.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
            res = pdf.copy()
            res["response"] = pd.Series(responses, dtype="object")
            res["error"] = pd.Series(errors, dtype="object")
            yield res
    return prompts.repartition(n).mapInPandas(call, out)


ANSWERS = "key string, response string, error string, at timestamp"


def generate_once(prompts: DataFrame, model: Callable[[list[str]], list[str]], store: str, model_name: str,
                  text: str = "prompt", parts: int = 1, partitions: int | None = None) -> DataFrame:
    """:func:`generate_text`, but the model sees each prompt once, however often it occurs or the job is run.

    Answers are kept in the folder ``store`` under a hash of the model's name
    and the prompt.  New prompts go to the model in ``parts``, and each part
    is stored when it is done, so a run that was cut off repeats at most one.
    Prompts that failed are tried again by the next run.
    """
    spark = prompts.sparkSession
    spark.createDataFrame([], ANSWERS).write.mode("ignore").parquet(store)
    answers = lambda: spark.read.schema(ANSWERS).parquet(store)
    key = F.sha2(F.concat(F.lit(f"{model_name}\n"), F.coalesce(F.col(text), F.lit(""))), 256)
    keyed = read_parquet(spark, write_parquet(prompts.withColumn("key", key), new_work_path(spark, "prompts")))
    new = keyed.select("key", text).dropDuplicates(["key"]).join(answers().filter("error is null"), "key", "left_anti")
    new = read_parquet(spark, write_parquet(new, new_work_path(spark, "new_prompts")))
    for part in range(parts):
        mine = new.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        generate_text(mine, model, text, partitions).select("key", "response", "error", F.current_timestamp().alias("at")) \
            .write.mode("append").parquet(store)
    best = F.max(F.struct(F.col("error").isNull().alias("good"), "at", "response", "error")).alias("best")
    found = answers().join(keyed.select("key").distinct(), "key", "left_semi").groupBy("key").agg(best)
    return keyed.join(found, "key").select(*prompts.columns, "best.response", "best.error")


def journal_weeks(as_of, weeks: int = 4, start_day: str = "monday") -> tuple[Column, Column]:
    """First and last week start of the ``weeks`` weeks ending with the week holding ``as_of``."""
    from stridekit.operators.training import week_start

    last = week_start(F.lit(as_of).cast("timestamp"), start_day)
    return F.date_sub(last, 7 * (weeks - 1)), last


def plan_journal_weeks(activities: DataFrame, journal: DataFrame, as_of, weeks: int = 4) -> DataFrame:
    """Athlete weeks to write: recent weeks with activities and no journal entry yet."""
    first, last = journal_weeks(as_of, weeks)
    lo = F.to_timestamp(first)
    hi = F.to_timestamp(F.date_add(last, 7))
    acts = activities.filter((F.col("activity_date") >= lo) & (F.col("activity_date") < hi))
    stats = weekly_stats(acts)
    done = journal.select("athlete_id", F.col("week_start_date").alias("week_start"))
    todo = stats.join(done, ["athlete_id", "week_start"], "left_anti")
    return todo.select("athlete_id", F.col("week_start").alias("week_start_date"),
                       F.date_add("week_start", 6).alias("week_end_date"), "activities", "miles", "hours",
                       "longest_miles", "gain_feet", "avg_hr", "pace")


def journal_prompts(activities: DataFrame, profiles: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Per athlete and week: goal and experience, week statistics, change against the previous week,
    and the week's activity summaries numbered by date."""
    from stridekit.operators.training import week_start

    stats = weekly_report(activities)
    rows = activities.withColumn("week_start", week_start("activity_date")) \
        .select("athlete_id", "week_start", "activity_date", "id", summary_text().alias("text"))
    if weeks is not None:
        keys = weeks.select("athlete_id", F.col("week_start_date").alias("week_start"))
        stats = stats.join(keys, ["athlete_id", "week_start"], "left_semi")
        rows = rows.join(keys, ["athlete_id", "week_start"], "left_semi")
    numbered = top_k_per_group(rows, ["athlete_id", "week_start"], [F.col("activity_date"), F.col("id")], None,
                               name="n")
    lines = numbered.groupBy("athlete_id", "week_start").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("n", "text"))),
        lambda e: F.concat(e["n"].cast("string"), F.lit(". "), e["text"])), "\n").alias("lines"))
    prof = profile_fields(profiles).select("athlete_id", "p_goal", "p_level")
    j = stats.join(lines, ["athlete_id", "week_start"]).join(prof, "athlete_id", "left")
    prompt = F.concat_ws(
        "\n\n",
        F.lit("Write a short weekly training journal entry. Start with 'NARRATIVE:' and end with 'INSIGHTS:' "
              "followed by a few '- ' bullet points."),
        F.concat_ws("\n", F.when(F.col("p_goal").isNotNull(), F.concat(F.lit("Goal: "), F.col("p_goal"))),
                    F.when(F.col("p_level").isNotNull(), F.concat(F.lit("Experience: "), F.col("p_level")))),
        F.format_string("WEEK OF %s: %d activities, %s miles, %s hours, pace %s/mile, longest %s miles, "
                        "%d ft climbing", F.col("week_start").cast("string"), F.col("activities"),
                        F.coalesce(F.col("miles"), F.lit("0")), F.col("hours"), F.col("pace"),
                        F.col("longest_miles"), F.col("gain_feet")),
        F.when(F.col("change_pct").isNotNull(),
               F.format_string("Change from last week: %s%% (last week %s miles)", F.col("change_pct"),
                               F.col("prev_miles"))),
        F.concat(F.lit("ACTIVITIES:\n"), F.col("lines")))
    return j.select("athlete_id", F.col("week_start").alias("week_start_date"), prompt.alias("prompt"))
