"""Controlling-project hierarchy: resolve each project to its ultimate controller.

Each project points to at most one controlling project, so the links form a
functional graph whose walks end at a root or enter a cycle.  The walk is
resolved by pointer jumping: every round joins each unresolved project with
the state of the project it points to, doubling the distance covered, so a
chain of length n needs about log2(n) rounds.  Each round's state is
checkpointed to the session's shared checkpoint folder, which cuts the lineage
and lets a lost executor be recovered from the stored state.

Projects whose walk enters a cycle are finished on their (small) subgraph:
the cycle's smallest member becomes the root, which breaks the cycle, and the
same resolution runs again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_links(project_lines: DataFrame) -> DataFrame:
    """One row per distinct project: its controlling project, if any.

    The parent is the smallest controlling project, other than the project
    itself, among the project's lines.
    """
    nodes = project_lines.where(F.col("csj").isNotNull()).select("csj").distinct()
    links = (project_lines.where(F.col("csj").isNotNull() & F.col("ccsj").isNotNull()
                                 & (F.col("ccsj") != F.col("csj")))
             .groupBy("csj").agg(F.min("ccsj").alias("parent")))
    return nodes.join(links, "csj", "left")


def _initial_state(links: DataFrame) -> DataFrame:
    """State per project: pointer ``p`` at distance ``d``, smallest project ``mn``
    seen on the way, and ``root``/``depth`` once resolved."""
    known = links.select(F.col("csj").alias("_known"))
    j = links.join(known, links["parent"] == known["_known"], "left")
    no_parent = F.col("parent").isNull()
    outside = F.col("parent").isNotNull() & F.col("_known").isNull()
    return j.select(
        F.col("csj").alias("v"),
        F.col("parent").alias("p"),
        F.lit(1).cast("long").alias("d"),
        F.least("csj", "parent").alias("mn"),
        F.when(no_parent, F.col("csj")).when(outside, F.col("parent")).alias("root"),
        F.when(no_parent, F.lit(0)).when(outside, F.lit(1)).cast("long").alias("depth"))


def _jump(state: DataFrame) -> DataFrame:
    """One round of pointer jumping for the unresolved projects."""
    target = state.select(F.col("v").alias("_v"), F.col("p").alias("_p"),
                          F.col("d").alias("_d"), F.col("mn").alias("_mn"),
                          F.col("root").alias("_root"), F.col("depth").alias("_depth"))
    done = state.where(F.col("root").isNotNull())
    todo = state.where(F.col("root").isNull())
    j = todo.join(target, todo["p"] == target["_v"], "inner")
    resolved = F.col("_root").isNotNull()
    moved = j.select(
        "v",
        F.when(resolved, F.col("p")).otherwise(F.col("_p")).alias("p"),
        F.when(resolved, F.col("d")).otherwise(F.col("d") + F.col("_d")).alias("d"),
        F.least("mn", "_mn").alias("mn"),
        F.col("_root").alias("root"),
        F.when(resolved, F.col("d") + F.col("_depth")).alias("depth"))
    return done.unionByName(moved)


def _resolve(state: DataFrame, min_rounds: int) -> DataFrame:
    """Jump until every project is resolved, or at least ``min_rounds`` rounds
    have run and the unresolved set no longer shrinks (its walks are cyclic)."""
    state = state.checkpoint()
    open_ = state.where(F.col("root").isNull()).count()
    rounds = 0
    while open_ > 0:
        state = _jump(state).checkpoint()
        rounds += 1
        still = state.where(F.col("root").isNull()).count()
        if still == open_ and rounds >= min_rounds:
            break
        open_ = still
    return state


def _rounds_for(n: int) -> int:
    return max(1, math.ceil(math.log2(n + 1)))


def controlling_project_rollup(project_lines: DataFrame) -> DataFrame:
    """Each project's ultimate controlling project and the number of steps to it.

    A controlling project outside the table is itself the root.  A walk that
    enters a cycle ends at the cycle's smallest project.
    """
    links = project_links(project_lines)
    state = _initial_state(links)
    # First pass over all projects: most resolve in a few rounds.
    state = _resolve(state, 1)
    cyclic = state.where(F.col("root").isNull())
    n = cyclic.count()
    done = state.where(F.col("root").isNotNull()).select(
        F.col("v").alias("csj"), F.col("root").alias("root_csj"), F.col("depth").cast("int"))
    if n == 0:
        return done
    # Unresolved walks stay among the unresolved projects.  Jump there until the
    # distance covered exceeds their number: every pointer is then on a cycle
    # and has seen the whole cycle, so its smallest project is the cycle's.
    cyclic = _resolve(cyclic, _rounds_for(n))
    pointers = cyclic.select(F.col("v").alias("_c"), F.col("mn").alias("_cycle_min"))
    with_min = cyclic.join(pointers, cyclic["p"] == pointers["_c"], "inner")
    # Break each cycle at its smallest member and resolve the now acyclic subgraph.
    sub = (with_min.join(links, with_min["v"] == links["csj"], "inner")
           .select("csj", F.when(F.col("csj") == F.col("_cycle_min"), F.lit(None))
                   .otherwise(F.col("parent")).alias("parent")))
    finished = _resolve(_initial_state(sub), 1)
    rest = finished.select(F.col("v").alias("csj"), F.col("root").alias("root_csj"),
                           F.col("depth").cast("int"))
    return done.unionByName(rest)
