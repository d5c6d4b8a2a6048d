"""Controlling-project resolution against a brute-force walk, on graphs built here."""

from __future__ import annotations

import random

from fundflow.plans.hierarchy import controlling_project_rollup


def brute_force(rows):
    nodes = sorted({c for c, _ in rows if c is not None})
    parents = {}
    for c, p in rows:
        if c is not None and p is not None and p != c:
            parents[c] = min(parents.get(c, p), p)
    out = {}
    for v in nodes:
        seen, walk, x = {}, [], v
        while True:
            if x in seen:
                cycle = walk[seen[x]:]
                m = min(cycle)
                out[v] = (m, walk.index(m))
                break
            if x != v and (x not in parents or x not in set(nodes)):
                out[v] = (x, len(walk))
                break
            if x == v and x not in parents:
                out[v] = (v, 0)
                break
            seen[x] = len(walk)
            walk.append(x)
            x = parents[x]
    return out


def _lines(spark, rows):
    return spark.createDataFrame(rows, "csj string, ccsj string")


def test_small_graph(spark):
    rows = [("a", "b"), ("b", "c"), ("c", None), ("d", "x"), ("e", "f"), ("f", "e"), ("g", "e"),
            ("h", "h"), ("i", "j"), ("i", "k"), ("j", None), ("k", None), (None, "a"), ("c", "c")]
    got = {r.csj: (r.root_csj, r.depth) for r in controlling_project_rollup(_lines(spark, rows)).collect()}
    assert got == brute_force(rows)
    assert got["e"] == ("e", 0) and got["f"] == ("e", 1) and got["g"] == ("e", 1)
    assert got["d"] == ("x", 1)


def test_random_graphs(spark):
    rnd = random.Random(7)
    for n in (30, 80):
        names = [f"p{i:03d}" for i in range(n)]
        rows = []
        for v in names:
            for _ in range(rnd.randint(1, 2)):
                r = rnd.random()
                rows.append((v, None if r < 0.2 else f"q{rnd.randint(0, 9)}" if r < 0.3
                             else rnd.choice(names)))
        got = {r.csj: (r.root_csj, r.depth)
               for r in controlling_project_rollup(_lines(spark, rows)).collect()}
        assert got == brute_force(rows)
