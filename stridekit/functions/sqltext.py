"""SQL text for the same display rules, used by the reference SQL of each job.

Each job that can be stated in plain SQL carries that SQL beside its code;
tests run it on DuckDB over the same tables and compare.  These helpers
spell the rounding and formatting rules once.
"""

from __future__ import annotations


def sql_fixed(expr: str, digits: int) -> str:
    """Text with ``digits`` decimals, half away from zero on the exact double."""
    x = f"CAST(({expr}) AS DOUBLE)"
    scale = 2 ** (digits + 1)
    return (f"(CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN (abs({x}) * {scale}) % 2 = 1 THEN printf('%.{digits}f', round({x}, {digits})) "
            f"ELSE printf('%.{digits}f', {x}) END)")


def sql_half_up(expr: str) -> str:
    """floor(x + 0.5) as BIGINT."""
    return f"CAST(floor(CAST(({expr}) AS DOUBLE) + 0.5) AS BIGINT)"


def sql_minutes_text(expr: str) -> str:
    """m:ss from minutes, seconds rounded half up and never carried."""
    p = f"CAST(({expr}) AS DOUBLE)"
    return (f"(CAST(CAST(floor({p}) AS BIGINT) AS VARCHAR) || ':' || "
            f"lpad(CAST(CAST(floor(({p} - floor({p})) * 60 + 0.5) AS BIGINT) AS VARCHAR), 2, '0'))")


def sql_miles_text(expr: str) -> str:
    """Miles text of a distance in metres; NULL when absent or zero."""
    return f"(CASE WHEN ({expr}) IS NOT NULL AND ({expr}) <> 0 THEN {sql_fixed(f'({expr}) * 0.000621371', 2)} END)"


def sql_change_pct(m: str, p: str) -> str:
    """Percent change between two mile texts, '+' when positive, NULL without a base."""
    cur = f"coalesce(CAST({m} AS DOUBLE), 0)"
    prev = f"CAST({p} AS DOUBLE)"
    pct = f"(({cur} - {prev}) / {prev} * 100)"
    return (f"(CASE WHEN {prev} IS NOT NULL AND {prev} <> 0 THEN "
            f"(CASE WHEN {pct} > 0 THEN '+' ELSE '' END) || {sql_fixed(pct, 1)} END)")


def sql_int(text: str, kind: str = "BIGINT") -> str:
    """The leading integer of an export cell."""
    return rf"TRY_CAST(nullif(regexp_extract({text}, '^\s*([+-]?[0-9]+)', 1), '') AS {kind})"


def sql_number(text: str) -> str:
    """The leading decimal literal of an export cell."""
    literal = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'"
    return f"TRY_CAST(nullif(regexp_extract({text}, {literal}, 1), '') AS DOUBLE)"


def sql_date(text: str) -> str:
    """An export-style or ISO 8601 date cell as an instant."""
    return (f"coalesce(try_strptime({text}, '%b %-d, %Y, %-I:%M:%S %p')::TIMESTAMPTZ, "
            f"TRY_CAST({text} AS TIMESTAMPTZ))")
