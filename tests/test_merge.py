import datetime as dt

from stridekit.operators import merge

SCHEMA = "id bigint, name string, distance double, note string, created_at timestamp, updated_at timestamp"
T0 = dt.datetime(2024, 1, 1)
NOW = "2024-06-01 00:00:00"


def brute_upsert(target, source, carried, now):
    """Row-by-row upsert: the rule the join plan must reproduce."""
    by_key = {s["id"]: s for s in source if s["id"] is not None}
    out = []
    for t in target:
        s = by_key.get(t["id"]) if t["id"] is not None else None
        row = dict(t)
        if s is not None:
            row.update({c: s[c] for c in carried})
            row["updated_at"] = now
        out.append(row)
    hit = {t["id"] for t in target if t["id"] is not None}
    for s in source:
        if s["id"] is None or s["id"] not in hit:
            row = {c: None for c in ("id", "name", "distance", "note")}
            row.update({"id": s["id"], **{c: s[c] for c in carried}})
            row["created_at"] = row["updated_at"] = now
            out.append(row)
    return out


def as_tuples(rows):
    return sorted((tuple(r[c] for c in ("id", "name", "distance", "note", "created_at", "updated_at"))
                   for r in rows), key=repr)


def test_upsert_matches_row_by_row_rule_with_odd_rows(spark):
    target = [
        {"id": 1, "name": "a", "distance": 1.0, "note": "keep", "created_at": T0, "updated_at": T0},
        {"id": 2, "name": "b", "distance": None, "note": None, "created_at": T0, "updated_at": T0},
        {"id": None, "name": "keyless", "distance": 3.0, "note": "x", "created_at": T0, "updated_at": T0},
        {"id": 4, "name": "d", "distance": 4.0, "note": "d", "created_at": T0, "updated_at": T0},
    ]
    # the batch overwrites name and distance (NULLs included), adds id 5 and a keyless row
    source = [
        {"id": 1, "name": None, "distance": 10.0},
        {"id": 2, "name": "B", "distance": 20.0},
        {"id": 5, "name": "e", "distance": None},
        {"id": None, "name": "orphan", "distance": 7.0},
    ]
    t = spark.createDataFrame([tuple(r.values()) for r in target], SCHEMA)
    s = spark.createDataFrame([tuple(r.values()) for r in source], "id bigint, name string, distance double")
    got = [r.asDict() for r in merge.upsert(t, s, ["id"], NOW).collect()]
    want = brute_upsert(target, source, ["name", "distance"], dt.datetime(2024, 6, 1))
    assert as_tuples(got) == as_tuples(want)


def test_insert_missing_keeps_target_and_adds_only_new_keys(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id bigint, name string")
    s = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c"), (None, "m")], "id bigint, name string")
    got = sorted(((r.id, r.name) for r in merge.insert_missing(t, s, ["id"]).collect()), key=repr)
    assert got == sorted([(1, "a"), (2, "b"), (None, "n"), (3, "c"), (3, "c"), (None, "m")], key=repr)
