"""Export files cut into many small blocks give the same records as Python's csv module."""

import csv
import random

import pytest

from stridekit.sources.csv_records import read_records
from stridekit.sources.export_csv import read_export_csv

# Made up for the test: cells with every character that matters to the format.
PIECES = ["a", ",", '"', "\n", "\r\n", "é", " ", '""', "long " * 9]


def written(path, seed):
    rng = random.Random(seed)
    rows = [["".join(rng.choices(PIECES, k=rng.randrange(5))) for _ in range(3)] for _ in range(300)]
    path.parent.mkdir(parents=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        quoted = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n")
        bare = csv.writer(file, lineterminator="\r\n")
        for row in [["x", "y", "z"], *rows]:
            (bare if rng.random() < 0.5 else quoted).writerow(row)
            if rng.random() < 0.05:
                file.write("\n")
    return rows


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_cells_and_numbers_do_not_depend_on_blocks(spark, tmp_path, small_blocks):
    made = {owner: written(tmp_path / f"athlete_id={owner}" / "notes.csv", owner) for owner in (1, 2)}
    got = read_export_csv(spark, str(tmp_path), "notes.csv", ["x", "y", "z"])
    assert read_records(spark, str(tmp_path), ["notes.csv"]).count() == 602
    for owner, rows in made.items():
        found = sorted((r.line_no, [r.x or "", r.y or "", r.z or ""]) for r in got.filter(f"athlete_id = {owner}").collect())
        assert found == [(i, row) for i, row in enumerate(rows, start=2)]


def test_a_quote_inside_a_bare_cell_is_a_character(spark, tmp_path, small_blocks):
    folder = tmp_path / "athlete_id=3"
    folder.mkdir()
    (folder / "notes.csv").write_text('x,y\n5" nail,1\n,"two\nlines"\nlast,"",\n')
    got = read_export_csv(spark, str(tmp_path), "notes.csv", ["x", "y"]).orderBy("line_no").collect()
    assert [(r.x, r.y) for r in got] == [('5" nail', "1"), (None, "two\nlines"), ("last", "")]
