"""Whole prompts, word for word.  All athletes, training and messages are made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest

from stridekit.operators.coaching import chat_prompts, journal_prompts
from stridekit.schemas import schema

MEMORY = ('{"personal": {"name": "Ada", "experience_level": "beginner"}, "goals": {"primary_goal": "10K under an hour"},'
          ' "physical_profile": {"injuries": ["knee", "heel", "hip"]}}')


def activity(number, name, day, meters, seconds, athlete=1):
    return {"id": number, "athlete_id": athlete, "name": name, "activity_date": datetime(2025, *day, 7), "distance": meters,
            "moving_time": seconds, "elapsed_time": seconds, "elevation_gain": 5}


@pytest.fixture(scope="module")
def tables(spark):
    def table(name, rows):
        return spark.createDataFrame([{**r, **{k: Decimal(r[k]) for k in ("distance", "elevation_gain") if k in r}} for r in rows], schema(name))

    def message(number, thread, role, text, minute, athlete=1):
        return {"id": number, "athlete_id": athlete, "conversation_id": thread, "role": role, "message": text,
                "timestamp": datetime(2025, 3, 14, 9, minute)}

    return {
        "activities": table("activities", [
            activity(1, "Winter run", (1, 10), 8000, 3000), activity(2, "Easy run", (3, 3), 5000, 1800),
            activity(3, "Tempo", (3, 12), 10000, 3000), activity(4, "Jog", (3, 11), 3000, 1200)]),
        "profiles": table("ai_profiles", [{"athlete_id": 1, "core_memory": MEMORY}]),
        "log": table("chat_conversations", [
            message(1, "t", "user", "Hello", 0), message(2, "t", "assistant", "Hi Ada", 1),
            message(3, "t", "user", "How was my week?", 2), message(4, "t", "assistant", "Not yet said", 3),
            message(5, None, "user", None, 4, athlete=2)]),
    }


def test_chat_prompt(spark, tables):
    log = tables["log"]
    relevant = spark.createDataFrame([(3, 2, "second"), (3, 1, "first")], "question_id bigint, rank int, detailed string")
    got = {r.id: r for r in chat_prompts(log.filter("role = 'user'"), log, tables["activities"], tables["profiles"], relevant).collect()}
    assert got[3].prompt == """ATHLETE PROFILE:
Name: Ada
Experience: beginner
Goal: 10K under an hour
Injuries: knee, heel

CONVERSATION SO FAR:
ATHLETE: Hello
COACH: Hi Ada

LIFETIME TOTALS: 4 activities, 16.16 miles, 2.5 hours

RECENT ACTIVITIES:
- Tempo. on Wednesday, Mar 12, 2025. 6.21 miles in 50:00.
- Jog. on Tuesday, Mar 11, 2025. 1.86 miles in 20:00.
- Easy run. on Monday, Mar 3, 2025. 3.11 miles in 30:00.

RELEVANT PAST ACTIVITIES:
- first
- second

QUESTION: How was my week?"""
    assert (got[3].recent, got[3].relevant) == (3, 2)
    assert got[5].prompt == "QUESTION: "


def test_journal_prompt(tables):
    got = {str(r.week_start_date): r.prompt for r in journal_prompts(tables["activities"], tables["profiles"]).collect()}
    task, about, first_week = got["2025-03-03"].split("\n\n", 2)
    assert first_week == """WEEK OF 2025-03-03: 1 activities, 3.11 miles, 0.5 hours, pace 9:39/mile, longest 3.11 miles, 16 ft climbing

ACTIVITIES:
1. Easy run. on Monday, Mar 3, 2025. 3.11 miles in 30:00."""
    assert about == "Goal: 10K under an hour\nExperience: beginner"
    assert got["2025-03-10"] == f"""{task}

{about}

WEEK OF 2025-03-10: 2 activities, 8.08 miles, 1.2 hours, pace 8:40/mile, longest 6.21 miles, 33 ft climbing

Change from last week: +159.8% (last week 3.11 miles)

ACTIVITIES:
1. Jog. on Tuesday, Mar 11, 2025. 1.86 miles in 20:00.
2. Tempo. on Wednesday, Mar 12, 2025. 6.21 miles in 50:00."""
