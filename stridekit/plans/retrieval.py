"""Retrieval jobs: exact per-athlete similarity search and approximate global search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators.retrieval import approx_top_similar, fresh, relevant_activities as relevant, top_similar
from stridekit.operators.text import is_temporal
from stridekit.sources.tables import read_table, table_path

THRESHOLD = 0.7
TOP_K = 10


def owned_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of existing activities with the activity's owner and core fields."""
    emb = read_table(spark, root, "activity_embeddings")
    acts = read_table(spark, root, "activities").select(F.col("id").alias("activity_id"), "athlete_id",
                                                       "activity_date", "distance", "moving_time")
    return emb.join(acts, "activity_id")


def match_activities(spark: SparkSession, root: str, threshold: float = THRESHOLD, k: int = TOP_K) -> DataFrame:
    """Per embedded activity, the k most similar activities of the same athlete above the threshold."""
    owned = owned_embeddings(spark, root)
    queries = owned.select("athlete_id", F.col("activity_id").alias("query_id"), F.col("embedding").alias("qvec"))
    cands = owned.select("athlete_id", "activity_id", F.col("embedding").alias("cvec"))
    best = top_similar(queries, cands, ["athlete_id"], k, threshold)
    info = fresh(owned).select("activity_id", "summary", "activity_date", "distance", "moving_time",
                        F.col("athlete_id").alias("owner"))
    return best.join(info, "activity_id").select(
        "query_id", "activity_id", F.col("rank").cast("int"), "similarity", F.col("owner").alias("athlete_id"),
        "summary", "activity_date", "distance", "moving_time")


def found_for_questions(spark: SparkSession, root: str) -> DataFrame:
    """Whole activity rows that bear on each question with a stored vector, ranked per question."""
    vectors = spark.read.parquet(table_path(root, "question_embeddings")).filter("embedding is not null")
    asked = read_table(spark, root, "chat_conversations").filter(F.lower("role") == "user")
    questions = asked.join(vectors, asked["id"] == vectors["chat_id"]).select(
        "id", "athlete_id", F.col("embedding").alias("qvec"), is_temporal("message").alias("temporal"))
    return relevant(questions, read_table(spark, root, "activity_embeddings"), read_table(spark, root, "activities"))


def relevant_activities(spark: SparkSession, root: str) -> DataFrame:
    """Per stored question vector, the activities of its athlete that bear on the question."""
    return found_for_questions(spark, root).select(
        "question_id", "rank", "similarity", "id", "athlete_id", "activity_date", "name")


def match_activities_approx(spark: SparkSession, root: str, threshold: float = THRESHOLD, k: int = TOP_K) -> DataFrame:
    """Per embedding, near top-k activities of any athlete above the threshold (exact similarities)."""
    emb = read_table(spark, root, "activity_embeddings")
    queries = emb.select(F.col("activity_id").alias("query_id"), F.col("embedding").alias("qvec"))
    cands = owned_embeddings(spark, root).select("activity_id", F.col("embedding").alias("cvec"))
    return approx_top_similar(queries, cands, k, threshold)


_VALID = ("e.embedding IS NOT NULL AND len(e.embedding) > 0 AND "
          "list_dot_product(CAST(e.embedding AS DOUBLE[]), CAST(e.embedding AS DOUBLE[])) > 0")

MATCH_ACTIVITIES_SQL = f"""
WITH e AS (SELECT e.activity_id, e.summary, CAST(e.embedding AS DOUBLE[]) AS v, a.athlete_id, a.activity_date,
                  a.distance, a.moving_time
           FROM activity_embeddings e JOIN activities a ON a.id = e.activity_id WHERE {_VALID}),
     p AS (SELECT q.activity_id AS query_id, c.activity_id, list_cosine_similarity(q.v, c.v) AS similarity,
                  c.athlete_id, c.summary, c.activity_date, c.distance, c.moving_time
           FROM e q JOIN e c ON q.athlete_id = c.athlete_id AND len(q.v) = len(c.v))
SELECT query_id, activity_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, activity_id) AS INTEGER) AS rank,
       similarity, athlete_id, summary, activity_date, distance, moving_time
FROM p WHERE similarity > {THRESHOLD} QUALIFY rank <= {TOP_K}
"""

# The exact answer the approximate search is measured against (global, any athlete).
EXACT_GLOBAL_MATCHES_SQL = f"""
WITH q AS (SELECT e.activity_id, CAST(e.embedding AS DOUBLE[]) AS v FROM activity_embeddings e WHERE {_VALID}),
     c AS (SELECT e.activity_id, CAST(e.embedding AS DOUBLE[]) AS v FROM activity_embeddings e
           WHERE {_VALID} AND e.activity_id IN (SELECT id FROM activities)),
     p AS (SELECT q.activity_id AS query_id, c.activity_id, list_cosine_similarity(q.v, c.v) AS similarity
           FROM q JOIN c ON len(q.v) = len(c.v))
SELECT query_id, activity_id, similarity FROM p WHERE similarity > {THRESHOLD}
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, activity_id) <= {TOP_K}
"""
