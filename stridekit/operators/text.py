"""Activity text: display metrics, analysis signals, English summaries, embedding text,
and parsing of generated text (journal responses, memory updates, question intent).

Everything is a built-in expression (string functions, ``concat_ws`` that
skips NULL parts, higher-order array functions), so rendering millions of
activities stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.units import (activity_duration, feet, fixed, half_up, hr_zone, hr_zone_label,
                                       miles, miles_text, pace_text, present)

# White space as JavaScript's trim() and \s see it (ASCII plus the Unicode spaces).
JS_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def js_trim(c: Column) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, f"^{JS_SPACE}+|{JS_SPACE}+$", "")


def _s(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def activity_metrics(activities: DataFrame) -> DataFrame:
    """Miles, pace, duration, feet and heart-rate zone per activity."""
    return activities.select(
        "id",
        miles_text("distance").alias("miles"),
        pace_text("average_speed").alias("pace"),
        activity_duration("moving_time", "elapsed_time").alias("duration"),
        feet("elevation_gain").alias("feet"),
        hr_zone("average_heart_rate", "max_heart_rate").alias("hr_zone"))


def _variability() -> Column:
    avg, mx = F.col("average_speed").cast("double"), F.col("max_speed").cast("double")
    v = (mx - avg) / avg * F.lit(100.0)
    return F.when(present("average_speed") & present("max_speed"),
                  F.when(v > 50, F.lit("high")).when(v < 15, F.lit("consistent")))


def _efficiency() -> Column:
    return F.when(present("average_speed") & present("average_heart_rate"),
                  fixed(F.col("average_speed").cast("double") / F.col("average_heart_rate"), 4))


def _cadence_band() -> Column:
    c = F.col("average_cadence")
    return F.when(present(c), F.when(c < 165, F.lit("below")).when(c <= 180, F.lit("optimal"))
                  .otherwise(F.lit("above")))


def _watts_per_mile() -> Column:
    m = fixed(miles("distance"), 2).cast("double")
    return F.when(present("average_watts") & present("distance") & (m != 0),
                  half_up(F.col("average_watts").cast("double") / m))


def activity_insights(activities: DataFrame) -> DataFrame:
    """Pace variability, cardiovascular efficiency, cadence band and power per mile."""
    return activities.select("id", _variability().alias("variability"), _efficiency().alias("efficiency"),
                             _cadence_band().alias("cadence_band"), _watts_per_mile().alias("watts_per_mile"))


def _max_hr_text() -> Column:
    return F.coalesce(_s("max_heart_rate"), F.lit("null"))


def summary_text() -> Column:
    """One-paragraph English summary of an activity row."""
    mi = miles_text("distance")
    dur = activity_duration("moving_time", "elapsed_time")
    pace = pace_text("average_speed")
    zone = hr_zone("average_heart_rate", "max_heart_rate")
    gain_ft = feet("elevation_gain")
    weather = F.concat_ws(
        ", ",
        F.when(present("average_temperature"), F.concat(_s("average_temperature"), F.lit("°F"))),
        F.when(present("humidity"), F.concat(_s("humidity"), F.lit("% humidity"))),
        _nonempty("weather_condition"),
        F.when(present("wind_speed") & (F.col("wind_speed") > 5),
               F.concat(_s(half_up("wind_speed")), F.lit(" mph wind"))))
    flags = F.concat_ws(
        ", ",
        F.when(F.col("long_run"), F.lit("long run")),
        F.when(F.col("competition"), F.lit("race")),
        F.when(F.col("trainer"), F.lit("treadmill")),
        F.when(F.col("commute"), F.lit("commute")))
    parts = [
        _nonempty("name"),
        F.concat(F.lit("on "), F.date_format("activity_date", "EEEE, MMM d, yyyy")),
        F.when(mi.isNotNull() & dur.isNotNull(), F.concat(mi, F.lit(" miles in "), dur)),
        F.when(pace.isNotNull(), F.concat(F.lit("averaging "), pace, F.lit("/mile pace"))),
        F.when(present("average_heart_rate"),
               F.concat(F.lit("HR averaged "), _s("average_heart_rate"), F.lit(" bpm (max "), _max_hr_text(),
                        F.lit(") in "), hr_zone_label(zone))),
        F.when(F.col("elevation_gain") > 10,
               F.concat(F.lit("with "), _s(gain_ft), F.lit("ft of elevation gain"))),
        F.when(present("average_cadence"),
               F.concat(F.lit("cadence averaged "), _s("average_cadence"), F.lit(" spm"))),
        F.when(present("average_watts"), F.concat(F.lit("power averaged "), _s("average_watts"), F.lit("W"))),
        F.when(present("calories"), F.concat(F.lit("burned "), _s("calories"), F.lit(" calories"))),
        F.when(weather != "", F.concat(F.lit("Weather: "), weather)),
        F.when(flags != "", F.concat(F.lit("["), flags, F.lit("]"))),
        F.when(present("perceived_exertion"),
               F.concat(F.lit("Felt "), _s("perceived_exertion"), F.lit("/10 exertion"))),
    ]
    return F.concat(F.concat_ws(". ", *parts), F.lit("."))


def describe_activities(activities: DataFrame) -> DataFrame:
    """(id, summary) for every activity."""
    return activities.select("id", summary_text().alias("summary"))


# Sentences of the analysis paragraph, keyed by the insight value they explain.
VARIABILITY_TEXT = {"high": "High pace variability suggests intervals or terrain changes",
                    "consistent": "Very consistent pacing - good tempo control"}
CADENCE_TEXT = {"below": "Cadence below optimal range (165-180 spm) - consider shorter, quicker steps",
                "optimal": "Cadence in optimal range (165-180 spm)",
                "above": "Cadence above typical range - very quick turnover"}


def _lookup(c: Column, table: dict[str, str]) -> Column:
    expr = None
    for key, text in table.items():
        expr = F.when(c == key, F.lit(text)) if expr is None else expr.when(c == key, F.lit(text))
    return expr


def detailed_text() -> Column:
    """The summary, plus a blank line and an 'Analysis:' paragraph when any insight applies."""
    analysis = F.concat_ws(
        ". ",
        _lookup(_variability(), VARIABILITY_TEXT),
        F.when(_efficiency().isNotNull(),
               F.concat(F.lit("Cardiovascular efficiency: "), _efficiency(), F.lit(" m/s per bpm"))),
        _lookup(_cadence_band(), CADENCE_TEXT),
        F.when(_watts_per_mile().isNotNull(),
               F.concat(F.lit("Power efficiency: "), _s(_watts_per_mile()), F.lit(" watts per mile"))))
    summary = summary_text()
    return F.when(analysis != "", F.concat(summary, F.lit("\n\nAnalysis: "), analysis, F.lit("."))) \
        .otherwise(summary)


def describe_activities_detailed(activities: DataFrame) -> DataFrame:
    """(id, detailed) for every activity."""
    return activities.select("id", detailed_text().alias("detailed"))


def embedding_text_expr() -> Column:
    """Labelled 'Key: value' text of an activity, as embedded for similarity search."""
    mi = miles_text("distance")
    dur = activity_duration("moving_time", "elapsed_time")
    pace = pace_text("average_speed")
    tags = F.concat_ws(", ", F.when(F.col("long_run"), F.lit("long_run")),
                       F.when(F.col("competition"), F.lit("race")),
                       F.when(F.col("trainer"), F.lit("treadmill")))
    parts = [
        F.concat(F.lit("Activity: "), F.coalesce(_nonempty("name"), F.lit("Run"))),
        F.concat(F.lit("Date: "), F.date_format("activity_date", "yyyy-MM-dd")),
        F.when(mi.isNotNull(), F.concat(F.lit("Distance: "), mi, F.lit(" miles"))),
        F.when(dur.isNotNull(), F.concat(F.lit("Duration: "), dur)),
        F.when(pace.isNotNull(), F.concat(F.lit("Pace: "), pace, F.lit("/mile"))),
        F.when(present("average_heart_rate"),
               F.concat(F.lit("Heart Rate: "), _s("average_heart_rate"), F.lit(" bpm avg, "), _max_hr_text(),
                        F.lit(" bpm max"))),
        F.when(present("elevation_gain"), F.concat(F.lit("Elevation Gain: "), _s(feet("elevation_gain")),
                                                   F.lit("ft"))),
        F.when(present("average_cadence"), F.concat(F.lit("Cadence: "), _s("average_cadence"), F.lit(" spm"))),
        F.when(present("average_watts"), F.concat(F.lit("Power: "), _s("average_watts"), F.lit("W avg"))),
        F.when(present("average_temperature"),
               F.concat(F.lit("Temperature: "), _s("average_temperature"), F.lit("°F"))),
        F.when(present("humidity"), F.concat(F.lit("Humidity: "), _s("humidity"), F.lit("%"))),
        F.when(tags != "", F.concat(F.lit("Tags: "), tags)),
    ]
    return F.concat(F.concat_ws(". ", *parts), F.lit("."))


def embedding_text(activities: DataFrame) -> DataFrame:
    """(id, text) for every activity."""
    return activities.select("id", embedding_text_expr().alias("text"))


# Words and phrases that mark a question about recent activities.
TEMPORAL_WORDS = ["last", "recent", "latest", "when did i", "most recent"]
TEMPORAL_PATTERN = r"(?i)(^|[^A-Za-z0-9_])(" + "|".join(TEMPORAL_WORDS) + r")($|[^A-Za-z0-9_])"


def is_temporal(message) -> Column:
    """True when the text holds a temporal word or phrase as a whole word; false for NULL."""
    m = F.col(message) if isinstance(message, str) else message
    return F.coalesce(m.rlike(TEMPORAL_PATTERN), F.lit(False))


def is_user(role: str = "role") -> Column:
    return F.lower(F.col(role)) == "user"


def classify_questions(log: DataFrame) -> DataFrame:
    """(id, temporal) for every user chat row."""
    return log.filter(is_user()).select("id", is_temporal("message").alias("temporal"))


# Insight types and the lower-case words that select them, tested in this order.
INSIGHT_TYPES = [("achievement", ["achievement", "pr", "milestone"]),
                 ("recommendation", ["recommend", "should", "consider"]),
                 ("pattern", ["pattern", "consistently", "trend"])]


def insight_type(text: Column) -> Column:
    low = F.lower(text)
    expr = None
    for kind, words in INSIGHT_TYPES:
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("observation"))


def remove_first(text: Column, token: str) -> Column:
    """The text without the first occurrence of ``token``."""
    pos = F.instr(text, token)
    rest = text.substr(pos + F.lit(len(token)), F.length(text) + F.lit(1))
    return F.when(pos > 0, F.concat(F.substring_index(text, token, 1), rest)).otherwise(text)


def parse_journal_responses(responses: DataFrame, text: str = "response") -> DataFrame:
    """Split generated journal text into a narrative and typed insight bullets.

    The text before the first 'INSIGHTS:' is the narrative (its first
    'NARRATIVE:' removed); the dash lines of the next part are insights,
    typed by the first keyword group that matches.
    """
    parts = F.split(F.col(text), "INSIGHTS:")
    narrative = js_trim(remove_first(F.element_at(parts, 1), "NARRATIVE:"))
    section = js_trim(F.coalesce(F.get(parts, 1), F.lit("")))
    lines = F.split(section, "\n")
    bullets = F.filter(lines, lambda ln: js_trim(ln).startswith("-"))

    def to_insight(ln: Column) -> Column:
        body = js_trim(F.regexp_replace(ln, f"^-{JS_SPACE}*", ""))
        return F.struct(insight_type(body).alias("type"), body.alias("text"))

    insights = F.when(F.size(parts) > 1, F.transform(bullets, to_insight)) \
        .otherwise(F.array().cast("array<struct<type:string,text:string>>"))
    cols = [c for c in responses.columns if c != text]
    return responses.select(*cols, narrative.alias("narrative"), insights.alias("insights"))


def json_candidate(text) -> Column:
    """Text from the first '{' to the last '}' (across lines), else the whole text."""
    t = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract(t, r"(?s)\{.*\}", 0)
    return F.when(found != "", found).otherwise(t)


def parse_memory_updates(responses: DataFrame, text: str = "text") -> DataFrame:
    """Validity and sorted top-level keys of the JSON object in model output.

    ``update`` keeps the candidate JSON text when it parses, for merging.
    """
    cand = json_candidate(text)
    parsed = F.try_parse_json(cand)
    valid = F.coalesce(parsed.isNotNull() & F.col(text).isNotNull(), F.lit(False))
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    sections = F.when(valid & is_object, F.array_sort(F.json_object_keys(cand)))
    cols = [c for c in responses.columns if c != text]
    return responses.select(*cols, valid.alias("valid"), sections.alias("sections"),
                            F.when(valid, cand).alias("update"))
