"""Tolerant parsing of raw export cells, as the export loaders read them.

Numbers take their longest leading numeric literal, booleans accept a few
spellings, and dates accept the export's ``Jun 30, 2023, 9:26:21 PM`` form
or ISO 8601, read as UTC.  All rules are built-in expressions, NULL-safe
and ANSI-safe (they never raise on bad text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridekit.functions.units import col_

INT_PREFIX = r"^\s*([+-]?[0-9]+)"
NUMBER_PREFIX = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
EXPORT_DATE_FORMAT = "MMM d, yyyy, h:mm:ss a"
TRUE_WORDS = ("true", "1", "yes")


def int_digits(text) -> Column:
    """Text of the leading integer: optional sign, then the longest digit run after white space; else NULL."""
    return F.nullif(F.regexp_extract(col_(text), INT_PREFIX, 1), F.lit(""))


def number_literal(text) -> Column:
    """Text of the longest leading decimal literal (fraction and exponent allowed); else NULL."""
    return F.nullif(F.regexp_extract(col_(text), NUMBER_PREFIX, 1), F.lit(""))


def int_prefix(text, to: str = "bigint") -> Column:
    """The leading integer of a cell; NULL if there is none or it does not fit."""
    return int_digits(text).try_cast(to)


def number_prefix(text) -> Column:
    """The longest leading decimal literal of a cell as a double; else NULL."""
    return number_literal(text).try_cast("double")


def tolerant_bool(text) -> Column:
    """True for 'true', '1' or 'yes' in any letter case; false otherwise, never NULL."""
    return F.coalesce(F.lower(col_(text)).isin(*TRUE_WORDS), F.lit(False))


def export_date(text) -> Column:
    """Export-style or ISO 8601 date text as a UTC timestamp; NULL when unparseable."""
    t = col_(text)
    return F.coalesce(F.try_to_timestamp(t, F.lit(EXPORT_DATE_FORMAT)),
                      F.try_to_timestamp(t))


def iso_instant(text) -> Column:
    """ISO 8601 text as a timestamp (zone suffix honoured, none means UTC)."""
    return F.try_to_timestamp(col_(text))


def digits_only(text) -> Column:
    """True when the text is made only of ASCII digits (no trimming)."""
    return col_(text).rlike(r"^[0-9]+$")
