"""Coaching memory and chat log: default profiles, memory merges, chat turns.

A memory document is open-ended JSON.  Updates are folded in order per
athlete without gathering an athlete's updates in one place: each
(section, key) keeps its latest value by an aggregate, and the prepended
key conversations keep the newest twenty by a partial top-k, so an
athlete with a huge update stream costs one row per task and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.operators.ranking import latest_per_key, top_k_per_group

KEY_CONVERSATIONS = "key_conversations"
KEY_CONVERSATION = "key_conversation"
MAX_KEY_CONVERSATIONS = 20
# Preferences every new coaching profile starts with.
DEFAULT_STYLE = "supportive"
DEFAULT_VERBOSITY = "concise"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def iso_text(t: Column) -> Column:
    """UTC instant as ISO 8601 text with milliseconds and 'Z'."""
    return F.date_format(t, ISO_FORMAT)


def json_string(s: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(s)), r"^\[(.*)\]$", 1)


def json_object(entries: Column) -> Column:
    """JSON object text from an array of (key, raw JSON value) structs; NULL values print null."""
    parts = F.transform(entries, lambda e: F.concat(json_string(e["key"]), F.lit(":"),
                                                    F.coalesce(e["value"], F.lit("null"))))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def default_memory(athlete_id: Column, as_of: Column) -> Column:
    """The memory document of a new profile."""
    prefs = F.to_json(F.struct(F.lit(DEFAULT_STYLE).alias("coaching_style"),
                               F.lit(DEFAULT_VERBOSITY).alias("verbosity")))
    return F.concat(F.lit('{"athlete_id":'), athlete_id.cast("string"), F.lit(',"created_at":'),
                    json_string(iso_text(as_of)), F.lit(',"preferences":'), prefs, F.lit("}"))


def ensure_profiles(athletes: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """New default profiles for athletes that have none (existing profiles are not returned)."""
    now = F.lit(as_of).cast("timestamp")
    missing = athletes.select(F.col("id").alias("athlete_id")).distinct() \
        .join(profiles.select("athlete_id"), "athlete_id", "left_anti")
    return missing.select("athlete_id", default_memory(F.col("athlete_id"), now).alias("core_memory"),
                          F.lit("{}").alias("preferences"))


TOP_MAP = "map<string,string>"


def json_entries(doc) -> Column:
    """Top-level values of a JSON object by key, each as JSON text (texts quoted, null as ``null``); NULL otherwise."""
    return F.transform_values(F.from_json(doc, "map<string,variant>"), lambda k, v: F.to_json(v))


def json_elements(doc) -> Column:
    """Elements of a JSON array, each as JSON text; NULL otherwise."""
    return F.transform(F.from_json(doc, "array<variant>"), lambda v: F.to_json(v))


def kc_size(doc: Column) -> Column:
    arr = F.from_json(F.get_json_object(doc, f"$.{KEY_CONVERSATIONS}"), "array<string>")
    return F.coalesce(F.size(arr), F.lit(0))


def current_memory(profiles: DataFrame) -> DataFrame:
    """One memory document per athlete: with several rows, the one with most key conversations."""
    parsed = F.try_parse_json(F.col("core_memory"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    usable = profiles.withColumn("core_memory", F.when(is_object, F.col("core_memory")).otherwise(F.lit("{}")))
    scored = usable.withColumn("_kc", kc_size(F.col("core_memory")))
    return latest_per_key(scored, ["athlete_id"], [F.col("_kc").desc(), F.col("core_memory").asc_nulls_last()]) \
        .drop("_kc")


def merge_memory(profiles: DataFrame, updates: DataFrame, as_of, order: list[str]) -> DataFrame:
    """Fold ordered JSON updates (column ``update``) into each athlete's memory document.

    Sections merge one level deep, later keys win (explicit null included),
    a non-object section value replaces the section, and
    ``key_conversation`` values are prepended to ``key_conversations``,
    which keeps its first twenty.  Empty or invalid updates change nothing.
    Returns one row per athlete with at least one effective update:
    athlete_id, core_memory (new text), kc_count, prepended (newest first).
    """
    seq = F.struct(*[F.col(c) for c in order])
    ups = updates.select("athlete_id", seq.alias("_seq"),
                         json_entries(F.col("update")).alias("_top")) \
        .filter(F.col("_top").isNotNull() & (F.size("_top") > 0))
    entries = ups.select("athlete_id", "_seq", F.explode("_top").alias("section", "data"))
    # Prepended key conversations: the newest twenty per athlete survive in any case.
    kc = top_k_per_group(entries.filter(F.col("section") == KEY_CONVERSATION), ["athlete_id"],
                         [F.col("_seq").desc()], MAX_KEY_CONVERSATIONS, name="_pos")
    kc_new = kc.groupBy("athlete_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "data"))), lambda e: e["data"]).alias("_kc_new"))
    # Section updates: object values merge key by key; other values replace the section.
    sec = entries.filter(F.col("section") != KEY_CONVERSATION) \
        .withColumn("_obj", json_entries("data")) \
        .withColumn("_is_obj", F.col("data").startswith("{") & F.col("_obj").isNotNull())
    replaces = sec.filter(~F.col("_is_obj")).groupBy("athlete_id", "section").agg(
        F.max_by("data", "_seq").alias("_replace"), F.max("_seq").alias("_replace_seq"))
    keyed = sec.filter(F.col("_is_obj")).select("athlete_id", "section", "_seq",
                                                  F.explode("_obj").alias("key", "value"))
    keyed = keyed.join(replaces.select("athlete_id", "section", "_replace_seq"), ["athlete_id", "section"], "left") \
        .filter(F.col("_replace_seq").isNull() | (F.col("_seq") > F.col("_replace_seq")))
    winners = keyed.groupBy("athlete_id", "section", "key").agg(F.max_by("value", "_seq").alias("value"))
    per_section = winners.groupBy("athlete_id", "section").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_upd"))
    touched = per_section.join(replaces.select("athlete_id", "section", "_replace"), ["athlete_id", "section"], "full")
    touched_ath = ups.select("athlete_id").distinct()
    base = current_memory(profiles).select("athlete_id", json_entries("core_memory").alias("_doc"))
    docs = touched_ath.join(base, "athlete_id", "left") \
        .withColumn("_doc", F.coalesce(F.col("_doc"), F.create_map().cast(TOP_MAP)))
    # Rebuild each touched section from its base (the replacing value or the stored section).
    sections = touched.join(docs.select("athlete_id", "_doc"), "athlete_id", "left").select(
        "athlete_id", "section",
        F.coalesce(json_entries(F.coalesce(F.col("_replace"), F.col("_doc")[F.col("section")])),
                   F.create_map().cast(TOP_MAP)).alias("_base"),
        F.col("_replace"),
        F.coalesce(F.col("_upd"), F.create_map().cast(TOP_MAP)).alias("_upd"))
    kept = F.map_filter("_base", lambda k, v: ~F.array_contains(F.map_keys("_upd"), k))
    merged_obj = json_object(F.map_entries(F.map_concat(kept, F.col("_upd"))))
    sec_text = F.when(F.col("_replace").isNotNull() & (F.size("_upd") == 0)
                      & ~F.coalesce(F.col("_replace").startswith("{"), F.lit(False)), F.col("_replace")) \
        .otherwise(merged_obj)
    new_sections = sections.groupBy("athlete_id").agg(
        F.map_from_entries(F.collect_list(F.struct("section", sec_text.alias("text")))).alias("_new"))
    out = docs.join(new_sections, "athlete_id", "left").join(kc_new, "athlete_id", "left")
    old_kc = F.coalesce(json_elements(F.col("_doc")[KEY_CONVERSATIONS]), F.array().cast("array<string>"))
    new_kc = F.slice(F.concat(F.coalesce(F.col("_kc_new"), F.array().cast("array<string>")), old_kc),
                     1, MAX_KEY_CONVERSATIONS)
    kc_text = F.concat(F.lit("["), F.array_join(new_kc, ","), F.lit("]"))
    new_map = F.coalesce(F.col("_new"), F.create_map().cast(TOP_MAP))
    content = F.map_concat(
        F.map_filter("_doc", lambda k, v: ~(F.array_contains(F.map_keys(new_map), k)
                                            | (k == KEY_CONVERSATIONS) | (k == "updated_at"))),
        new_map,
        F.when(F.col("_kc_new").isNotNull() | F.col("_doc").getItem(KEY_CONVERSATIONS).isNotNull(),
               F.create_map(F.lit(KEY_CONVERSATIONS), kc_text)).otherwise(F.create_map().cast(TOP_MAP)))
    in_order = lambda entries: F.to_json(F.array_sort(F.map_entries(entries)))
    unchanged = in_order(content) == in_order(F.map_filter("_doc", lambda k, v: k != "updated_at"))
    changed_at = F.create_map(F.lit("updated_at"), json_string(iso_text(F.lit(as_of).cast("timestamp"))))
    doc = F.when(unchanged, F.col("_doc")).otherwise(F.map_concat(content, changed_at))
    return out.select("athlete_id", json_object(F.map_entries(doc)).alias("core_memory"),
                      F.size(new_kc).alias("kc_count"),
                      F.coalesce(F.col("_kc_new"), F.array().cast("array<string>")).alias("prepended"))


def with_merged_memory(profiles: DataFrame, merged: DataFrame) -> DataFrame:
    """The profile table after a merge: new documents for the merged athletes, with the preferences they had."""
    had = profiles.groupBy("athlete_id").agg(F.max("preferences").alias("preferences"))
    updated = merged.select("athlete_id", "core_memory").join(had, "athlete_id", "left").withColumn(
        "preferences", F.coalesce("preferences", F.lit("{}")))
    return profiles.join(merged.select("athlete_id"), "athlete_id", "left_anti").unionByName(updated)


def thread_id(key: Column) -> Column:
    """A UUID-shaped thread id derived from a key, so a replay generates the same id."""
    h = F.md5(key.cast("string"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def chat_turns(exchanges: DataFrame) -> DataFrame:
    """Two chat-log rows per exchange: the user turn with its context counts, then the reply.

    ``exchanges`` has exchange_id, athlete_id, conversation_id, question,
    answer, recent, relevant and time.  A missing thread id is derived from
    the exchange id, the same for both rows of an exchange.
    """
    conv = F.coalesce(F.col("conversation_id"), thread_id(F.concat(F.lit("thread:"), F.col("exchange_id"))))
    ctx = F.struct(F.coalesce(F.col("recent"), F.lit(0)).cast("int").alias("recentActivities"),
                   F.coalesce(F.col("relevant"), F.lit(0)).cast("int").alias("relevantActivities"))
    turns = F.array(
        F.struct(F.lit("user").alias("role"), F.col("question").alias("message"), ctx.alias("context_used")),
        F.struct(F.lit("assistant").alias("role"), F.col("answer").alias("message"),
                 F.lit(None).cast(ctx_type()).alias("context_used")))
    rows = exchanges.select("exchange_id", "athlete_id", conv.alias("conversation_id"), F.col("time").alias("timestamp"),
                            F.posexplode(turns).alias("_turn", "t"))
    return rows.select(
        F.abs(F.xxhash64(F.lit("chat"), F.col("exchange_id"), F.col("_turn"))).alias("id"),
        "athlete_id", "conversation_id", F.col("t.role").alias("role"), F.col("t.message").alias("message"),
        F.col("t.context_used").alias("context_used"), "timestamp",
        F.lit(None).cast("string").alias("conversation_summary"))


def ctx_type() -> str:
    return "struct<recentActivities:int,relevantActivities:int>"
