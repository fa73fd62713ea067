import random
from collections import Counter

import pytest

from stridekit.operators.selection import follow_suggestions


def expected(edges, k):
    """Counts every path one by one."""
    accepted = [(a, b) for a, b, status in edges if status == "Accepted" and a != b]
    known = {(a, b) for a, b, _ in edges}
    out = set()
    for athlete in {a for a, _ in accepted}:
        mine = {b for a, b in accepted if a == athlete}
        shared = Counter(s for via, s in accepted if via in mine and s != athlete and (athlete, s) not in known)
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:k]
        out |= {(athlete, s, n, rank) for rank, (s, n) in enumerate(best, start=1)}
    return out


@pytest.mark.parametrize("busy_paths", [0, 40, 1_000_000])
def test_busy_accounts_change_nothing(spark, busy_paths):
    """60 athletes, of whom nearly all follow the first two, who follow many in turn."""
    rng = random.Random(5)
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(200)}
    pairs |= {(a, b) for a in range(60) for b in (0, 1) if rng.random() < 0.9}
    pairs |= {(a, b) for a in (0, 1) for b in range(60) if rng.random() < 0.6}
    edges = [(a, b, rng.choice(["Accepted", "Accepted", "Accepted", "Pending"])) for a, b in sorted(pairs)]
    df = spark.createDataFrame(edges, "follower_id bigint, following_id bigint, follow_status string")
    got = follow_suggestions(df, 3, busy_paths).collect()
    assert {(r.athlete_id, r.suggested_id, r.shared, r.rank) for r in got} == expected(edges, 3)
    assert len(got) == len(expected(edges, 3)) > 100
