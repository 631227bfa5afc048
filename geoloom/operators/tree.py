"""Totals along a table of links that each lead one step on, such as rivers into rivers.

Pointers are doubled: after k rounds a row knows what lies 2^k steps further on, and what lies up to
2^k - 1 steps before it. So the rounds grow with the logarithm of the longest path, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.operators.components import connected_components
from geoloom.session import cut_lineage


def _doubled(state: DataFrame) -> DataFrame:
    ahead = state.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("last").alias("next_last"), F.col("steps").alias("next_steps"))
    # many rows may lead to one: they are added up before the shuffle
    gains = state.where("to IS NOT NULL").groupBy(F.col("to").alias("id")).agg(F.sum("n").alias("more"), F.sum("amount").alias("more_amount"))
    moved = state.where("to IS NOT NULL").join(ahead, "to").select(
        "id", F.col("next").alias("to"), F.col("next_last").alias("last"), (F.col("steps") + F.col("next_steps")).alias("steps"), "n", "amount")
    return state.where("to IS NULL").select("id", "to", "last", "steps", "n", "amount").unionByName(moved).join(gains, "id", "left").select(
        "id", "to", "last", "steps", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"),
        (F.col("amount") + F.coalesce("more_amount", F.lit(0.0))).alias("amount"))


def path_totals(links: DataFrame) -> DataFrame:
    """(id, last, steps, n, amount) for ``links`` (id, to, amount), where ``id`` is unique and ``to`` may be null or unknown.

    ``last`` is the end of the path from ``id`` and ``steps`` the way to it, both null if the path runs into a loop.
    ``n`` and ``amount`` count and add up all rows whose path holds ``id``, itself included."""
    known = links.select(F.col("id").alias("to"), F.lit(True).alias("known"))
    start = cut_lineage(links.join(known, "to", "left").select("id", F.when(F.col("known"), F.col("to")).alias("to"), F.col("amount").cast("double").alias("amount")))
    done, left = _totals(start)
    if left is None:
        return done
    ring = cut_lineage(start.join(_loops(left).select("id"), "id"))
    # without the links of the loops only trees are left; what they bring to a loop reaches all of it
    loops = connected_components(ring.select(F.col("id").alias("u"), F.col("to").alias("v")), ring.select(F.col("id").alias("u")))
    loops = loops.select(F.col("node").alias("id"), "component")
    cut = cut_lineage(start.join(loops, "id", "left").select("id", F.when(F.col("component").isNull(), F.col("to")).alias("to"), "amount"))
    done, _ = _totals(cut)
    whole = loops.join(done, "id").groupBy("component").agg(F.sum("n").alias("all_n"), F.sum("amount").alias("all_amount"))
    whole = loops.join(whole, "component").drop("component")
    endless = loops.select(F.col("id").alias("last"), F.lit(True).alias("endless"))
    return done.join(endless, "last", "left").join(whole, "id", "left").select(
        "id", F.when(F.col("endless").isNull(), F.col("last")).alias("last"), F.when(F.col("endless").isNull(), F.col("steps")).alias("steps"),
        F.coalesce("all_n", "n").alias("n"), F.coalesce("all_amount", "amount").alias("amount"))


def _totals(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The totals, and the rows whose path never ends, if there are any (the totals are then not those of the loops)."""
    ends = F.col("to").isNull()
    state = links.select("id", "to", F.when(ends, F.col("id")).alias("last"), F.when(ends, 0).otherwise(1).cast("long").alias("steps"),
                         F.lit(1).cast("long").alias("n"), "amount")
    before = None
    while True:
        going = state.where("to IS NOT NULL").count()
        if not going:
            return state.drop("to"), None
        if going == before:  # a path that ends would have brought some row to its end in the last round
            return state.drop("to"), state.where("to IS NOT NULL").select("id", "to")
        before, state = going, cut_lineage(_doubled(state))


def _loops(endless: DataFrame) -> DataFrame:
    """The rows that lie on a loop, given (id, to) of all rows that lead to one, ``to`` being any power of two steps on.

    What others reach in ever more steps are in the end only the loops themselves."""
    before, state = None, endless
    while True:
        reached = state.select(F.col("to").alias("id")).distinct()
        n = reached.count()
        if n == before:
            return reached
        before = n
        state = cut_lineage(state.join(state.select(F.col("id").alias("to"), F.col("to").alias("next")), "to").select("id", F.col("next").alias("to")))
