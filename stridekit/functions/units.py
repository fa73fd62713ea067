"""Unit conversions and display formats for activity measures.

Stored units are metres, seconds and metres per second; reports show
miles, feet, minutes per mile and clock-style durations.  Decimal text
follows the rule of rounding the exact binary double half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors used by every report: metres to miles, metres to feet,
# metres per second to miles per hour, and the assumed maximum heart rate
# when an activity has none.
METERS_TO_MILES = 0.000621371
METERS_TO_FEET = 3.28084
MPS_TO_MPH = 2.23694
DEFAULT_MAX_HR = 185


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c) -> Column:
    """True when a value is neither NULL nor zero (a 'truthy' number)."""
    c = col_(c)
    return c.isNotNull() & (c != 0)


def half_up(x) -> Column:
    """floor(x + 0.5) as bigint: the usual 'round half up' of a double."""
    return F.floor(col_(x).cast("double") + F.lit(0.5)).cast("bigint")


def fixed(x, digits: int) -> Column:
    """Text of ``x`` with ``digits`` decimals, half away from zero on the exact double.

    ``format_number`` rounds the exact binary value but sends exact ties to
    even; ``format_string`` rounds ties away from zero.  A double is an exact
    tie at ``digits`` places only when ``x * 2**(digits+1)`` is an odd
    integer, so ties go to ``format_string`` and the rest to
    ``format_number`` (without its grouping commas).
    """
    x = col_(x).cast("double")
    scale = float(2 ** (digits + 1))
    tie = (F.abs(x) * F.lit(scale)) % F.lit(2.0) == F.lit(1.0)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(tie, F.format_string(f"%.{digits}f", x))
            .otherwise(F.regexp_replace(F.format_number(x, digits), ",", "")))


def miles(distance) -> Column:
    """Distance in miles as a double."""
    return col_(distance).cast("double") * F.lit(METERS_TO_MILES)


def miles_text(distance) -> Column:
    """Miles with two decimals; NULL when the distance is absent or zero."""
    d = col_(distance)
    return F.when(present(d), fixed(miles(d), 2))


def feet(gain) -> Column:
    """Elevation in whole feet, rounded half up; NULL stays NULL."""
    return half_up(col_(gain).cast("double") * F.lit(METERS_TO_FEET))


def minutes_text(minutes) -> Column:
    """m:ss from minutes; seconds round half up and are never carried (7:60)."""
    p = col_(minutes).cast("double")
    whole = F.floor(p)
    secs = F.floor((p - whole) * F.lit(60.0) + F.lit(0.5))
    return F.concat(whole.cast("string"), F.lit(":"), F.lpad(secs.cast("string"), 2, "0"))


def pace_text(speed) -> Column:
    """Minutes per mile from metres per second, as m:ss; NULL unless the speed is present."""
    s = col_(speed).cast("double")
    return F.when(present(s), minutes_text(F.lit(60.0) / (s * F.lit(MPS_TO_MPH))))


def duration_text(seconds) -> Column:
    """h:mm:ss when at least an hour, else m:ss; NULL when absent or zero."""
    s = col_(seconds).cast("bigint")
    h = F.floor(s / 3600)
    m = F.floor((s % 3600) / 60)
    sec = s % 60
    text = F.when(h > 0, F.concat(h.cast("string"), F.lit(":"), two_digits(m), F.lit(":"), two_digits(sec))) \
        .otherwise(F.concat(m.cast("string"), F.lit(":"), two_digits(sec)))
    return F.when(present(s), text)


def two_digits(c) -> Column:
    """Zero-padded two-digit text of a whole number."""
    return F.lpad(col_(c).cast("string"), 2, "0")


def activity_duration(moving, elapsed) -> Column:
    """Duration text from moving time, else elapsed time."""
    mv, el = col_(moving), col_(elapsed)
    return duration_text(F.when(present(mv), mv).otherwise(el))


def hr_zone(avg_hr, max_hr) -> Column:
    """Heart-rate zone 1-5 from average / (max, else 185) x 100."""
    a, m = col_(avg_hr).cast("double"), col_(max_hr).cast("double")
    ratio = a / F.when(present(m), m).otherwise(F.lit(float(DEFAULT_MAX_HR))) * F.lit(100.0)
    zone = (F.when(ratio < 60, 1).when(ratio < 70, 2).when(ratio < 80, 3)
            .when(ratio < 90, 4).otherwise(5))
    return F.when(present(a), zone).cast("int")


# Names of the five heart-rate zones, in zone order.
ZONE_NAMES = ["easy", "aerobic", "tempo", "threshold", "max effort"]


def hr_zone_label(zone) -> Column:
    """'Zone k (name)' for a zone number."""
    z = col_(zone)
    names = F.array(*[F.lit(n) for n in ZONE_NAMES])
    return F.when(z.isNotNull(), F.format_string("Zone %d (%s)", z, F.element_at(names, z)))
