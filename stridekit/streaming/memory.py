"""Live memory updates: each athlete's profile changes as the updates arrive, in whatever order.

Updates (athlete_id, timestamp, id, update JSON text) arrive as JSON Lines.
What an update says about a section or one of its keys holds until a later
update says something else, so the stream keeps only the latest word on each,
with its time, and the newest key conversations.  That is all a profile
depends on: an update that comes late is weighed against it and takes its
place in time, and old updates are never read again.  Each micro-batch
publishes the profiles that it changed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stridekit.operators.memory import KEY_CONVERSATION, MAX_KEY_CONVERSATIONS, json_entries, json_object, merge_memory, \
    with_merged_memory
from stridekit.operators.ranking import latest_per_key
from stridekit.streaming.versions import BEFORE_FIRST, version_path

UPDATE_DDL = "athlete_id bigint, timestamp timestamp, id bigint, update string"
# What one update says: a value for a key of a section, or, with an empty list of keys, for the section itself.
WORD = "athlete_id bigint, micros bigint, id bigint, section string, keys array<string>, value string"
PROFILE = "athlete_id bigint, core_memory string, preferences string"


def words(updates: DataFrame) -> DataFrame:
    """The single statements of each update, as rows of ``WORD``; updates that are no JSON object have none."""
    none = F.array().cast("array<string>")
    sections = updates.select("athlete_id", F.unix_micros("timestamp").alias("micros"), "id",
                              F.explode(json_entries(F.col("update"))).alias("section", "data"))
    inner = F.when((F.col("section") != KEY_CONVERSATION) & F.col("data").startswith("{"), json_entries("data"))
    said = F.coalesce(F.transform(F.map_entries(inner), lambda e: F.struct(F.array(e["key"]).alias("keys"), e["value"].alias("value"))),
                      F.array(F.struct(none.alias("keys"), F.col("data").alias("value"))))
    return sections.select("athlete_id", "micros", "id", "section", F.inline(said))


def latest_words(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All statements that still hold for one athlete, if new ones changed them."""
    before = json.loads(state.get[0]) if state.exists else []
    given = [[int(r.micros), int(r.id), r.section, list(r.keys_), r.value] for rows in batches
             for r in rows.rename(columns={"keys": "keys_"}).itertuples(index=False)]
    newest: dict[tuple, list] = {}
    talks = []
    for word in before + given:
        if word[2] == KEY_CONVERSATION:
            talks.append(word)
        else:
            place = (word[2], *word[3])
            newest[place] = max(newest.get(place, word), word)
    held = [w for place, w in newest.items() if len(place) == 1 or w[:2] > newest.get(place[:1], [-1 << 62])[:2]]
    talks = sorted({json.dumps(t): t for t in talks}.values(), reverse=True)[:MAX_KEY_CONVERSATIONS]
    after = sorted(held + talks)
    if after != before:
        state.update((json.dumps(after),))
        yield pd.DataFrame([(key[0], *w) for w in after], columns=["athlete_id", "micros", "id", "section", "keys", "value"])


def publish(batch: DataFrame, epoch: int, out_root: str, initial: DataFrame, as_of) -> None:
    """Write the profiles of the athletes in ``batch``; doing it again changes nothing."""
    inside = json_object(F.transform("keys", lambda k: F.struct(k.alias("key"), F.col("value").alias("value"))))
    value = F.when(F.size("keys") > 0, inside).otherwise(F.col("value"))
    updates = batch.select("athlete_id", "micros", "id", json_object(
        F.array(F.struct(F.col("section").alias("key"), value.alias("value")))).alias("update"))
    touched = initial.join(batch.select("athlete_id").distinct(), "athlete_id", "left_semi")
    with_merged_memory(touched, merge_memory(touched, updates, as_of, ["micros", "id"])) \
        .select("athlete_id", "core_memory", "preferences").write.mode("overwrite").parquet(version_path(f"{out_root}/profiles", epoch))


def stream_memory(spark: SparkSession, landing: str, out_root: str, checkpoint: str, initial: DataFrame, as_of,
                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the update stream over what has landed; the checkpoint makes a restart resume.

    ``initial`` is the profile table before the stream, the same on every start.
    """
    spark.createDataFrame([], PROFILE).write.mode("ignore").parquet(version_path(f"{out_root}/profiles", BEFORE_FIRST))
    reader = spark.readStream.schema(UPDATE_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    held = words(reader.json(landing)).groupBy("athlete_id").applyInPandasWithState(
        latest_words, WORD, "words string", "update", GroupStateTimeout.NoTimeout)
    return (held.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(lambda df, epoch: publish(df, epoch, out_root, initial, as_of)).start())


def current_profiles(spark: SparkSession, out_root: str, initial: DataFrame) -> DataFrame:
    """The profile table as of the last micro-batch; ``initial`` is the table before the stream."""
    published = spark.read.schema(f"{PROFILE}, v int").parquet(f"{out_root}/profiles")
    changed = latest_per_key(published, ["athlete_id"], [F.desc("v")]).drop("v")
    return initial.join(changed.select("athlete_id"), "athlete_id", "left_anti").select(*changed.columns).unionByName(changed)
