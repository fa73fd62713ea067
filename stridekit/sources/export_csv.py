"""Read landed account-export CSV files into one all-string table.

Exports land as ``<base>/.../athlete_id=<owner>/<file>.csv``.  The
activities file repeats five header names; the reader ignores the header
text and applies our own column names by position, so the second copies
arrive as ``distance_1``, ``elapsed_time_1`` and so on.  Multi-line quoted
cells are read whole, large files by many tasks, and each record gets its
number in its file (header = 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stridekit.schemas import column_names, schema
from stridekit.session import use_utc
from stridekit.sources.csv_records import read_records
from stridekit.sources.files import owner_from_path

LANDING_COLUMNS = ["athlete_id", "source_file", "line_no"]
# Read a quoted empty cell ("") as this marker, then as '', so only truly empty cells become NULL.
EMPTY_MARKER = "\u0000empty\u0000"


def activity_csv_columns() -> list[str]:
    """Our names of the activities.csv columns in file order (second copies suffixed _1)."""
    return [c for c in column_names("activity_export_rows") if c not in LANDING_COLUMNS]


def export_header(columns: list[str]) -> list[str]:
    """The header text as the export writes it: second copies under the bare name again."""
    return [c[:-2] if c.endswith("_1") else c for c in columns]


def _read_cells(spark: SparkSession, base: str, names: list[str], columns: list[str]) -> DataFrame:
    """Records of all files below ``base`` with one of the ``names``, cells by position; none if there is no such file."""
    use_utc(spark)
    cells = StructType([StructField(c, StringType()) for c in columns])
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "emptyValue": EMPTY_MARKER}
    rows = read_records(spark, base, names).filter("number > 1").select(
        "path", F.col("number").cast("int").alias("line_no"),
        F.from_csv(F.regexp_replace("record", r"\r\z", ""), cells.simpleString(), options).alias("cell"))
    return rows.select(
        owner_from_path(F.col("path")).alias("athlete_id"),
        F.regexp_replace(F.col("path"), r"^(.*?)" + _escape(base.rstrip("/").lstrip("/")) + "/", "")
        .alias("source_file"),
        "line_no",
        *[F.when(F.col("cell")[c] == EMPTY_MARKER, F.lit("")).otherwise(F.col("cell")[c]).alias(c) for c in columns])


def read_export_csv(spark: SparkSession, base: str, name: str = "activities.csv",
                    columns: list[str] | None = None) -> DataFrame:
    """All export files called ``name`` below ``base`` as one all-string table.

    Adds ``athlete_id`` (from the ``athlete_id=`` folder), ``source_file``
    (the path below ``base``) and ``line_no``; empty cells are NULL.
    """
    return _read_cells(spark, base, [name], columns or activity_csv_columns())


# The other files of an account export and the kind of record that each holds.
ACCOUNT_FILES = {
    "profile.csv": "profile", "media.csv": "media", "reactions.csv": "reaction", "comments.csv": "comment",
    "goals.csv": "goal", "logins.csv": "login", "connected_apps.csv": "connected_app", "routes.csv": "route",
    "challenges.csv": "challenge", "general_preferences.csv": "preference", "email_preferences.csv": "preference",
    "social_settings.csv": "preference", "visibility_settings.csv": "preference",
}


def account_cells() -> dict[str, list[str]]:
    """The cells of each kind of record, in file order."""
    return {f.name: f.dataType.names for f in schema("account_export_rows").fields if isinstance(f.dataType, StructType)}


def read_account_files(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the other export files below ``base``: owner, kind, line number and cells.

    One scan reads all kinds.  An export that lacks a file has no rows of that kind.
    """
    kinds = account_cells()
    columns = [f"c{i}" for i in range(max(map(len, kinds.values())))]
    rows = _read_cells(spark, base, list(ACCOUNT_FILES), columns)
    file_kind = F.create_map(*[F.lit(x) for pair in ACCOUNT_FILES.items() for x in pair])
    widths = F.create_map(*[F.lit(x) for kind, cells in kinds.items() for x in (kind, len(cells))])
    return rows.withColumn("kind", file_kind[F.substring_index("source_file", "/", -1)]).select(
        "athlete_id", "kind", "line_no", F.slice(F.array(*columns), F.lit(1), widths[F.col("kind")]).alias("cells"))


def _escape(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)
