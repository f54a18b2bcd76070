"""Botnets, moves between clustering runs and trending pages on made-up rows."""

import datetime as dt
import random
from collections import Counter

from flowscope.operators.botnets import botnets
from flowscope.operators.clustering import compare_runs
from flowscope.operators.pageviews import trending_pages


def brute_botnets(rows):
    group = {h: h for r in rows for h in r[:2]}
    for _ in group:
        for a, b, _f in rows:
            group[a] = group[b] = min(group[a], group[b])
    out = set()
    for h, g in group.items():
        members = [x for x in group if group[x] == g]
        bots, servers = {a for a, _, _ in rows}, {b for _, b, _ in rows}
        families = Counter(f for a, _, f in rows if group[a] == g)
        best = min(families, key=lambda f: (-families[f], f))
        out.add((h, g, h in bots, h in servers, sum(m in bots for m in members), sum(m in servers for m in members), best))
    return out


def test_botnets_over_long_chains(spark):
    rng = random.Random(4)
    order = rng.sample(range(100, 160), 60)
    rows = [(f"h{a}", f"h{b}", "Chain") for a, b in zip(order, order[1:])]
    rows += [("own", "own", "Solo"), ("b1", "s", "B"), ("b2", "s", "A"), ("b1", "s", "B"), ("b3", "s", "A"), ("s", "b9", "C")]
    rows += [(f"m{rng.randrange(40)}", f"n{rng.randrange(40)}", rng.choice("XY")) for _ in range(30)]
    flagged = spark.createDataFrame(rows, "src_ip STRING, dest_ip STRING, family STRING")
    got = botnets(flagged).collect()
    assert len(got) == len({r.host_ip for r in got})
    assert set(map(tuple, got)) == brute_botnets(rows)
    assert botnets(flagged.limit(0)).collect() == []


def test_moves_between_runs(spark):
    rows = [(1, "a", 0), (1, "b", 0), (1, "c", 2), (5, "a", 1), (5, "b", 0), (5, "d", 3), (9, "d", 3)]
    got = compare_runs(spark.createDataFrame(rows, "run_time BIGINT, record_id STRING, centroid_id INT"))
    assert {tuple(r) for r in got.select("run_time", "from_centroid", "to_centroid", "n", "share").collect()} == {
        (5, 0, 1, 1, 0.5), (5, 0, 0, 1, 0.5), (5, 2, None, 1, 1.0), (5, None, 3, 1, 1.0),
        (9, 1, None, 1, 1.0), (9, 0, None, 1, 1.0), (9, 3, 3, 1, 1.0)}


def test_only_growing_pages_of_comparable_days_trend(spark):
    rows = [("20240304-000000", "en", "A", 10), ("20240305-000000", "en", "A", 15), ("20240305-230000", "en", "A", 5),
            ("20240305-000000", "en", "B", 10), ("20240305-000000", "de", "B", 10), ("20240305-000000", "en", "Z", 1),
            ("20240304-000000", "en", "Z", 1), ("20240307-000000", "en", "A", 99), ("20241399-000000", "en", "A", 9)]
    got = trending_pages(spark.createDataFrame(rows, "stamp STRING, project STRING, title STRING, requests BIGINT"), 2)
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2024, 3, 5), 1, "de", "B", 10, 0, 10), (dt.date(2024, 3, 5), 2, "en", "A", 20, 10, 10)]
