"""Sums over every subtree of a forest, by parallel tree contraction.

Going level by level would take as many rounds as the tree is deep. Here each
round first rakes all leaves, adding their totals to their parents, and then
compresses chains: of nodes with a single child left, those that do not touch
each other are taken out, and the child hangs on to the node above with what it
will add on its way up. A chain thereby halves each round, so the number of
rounds grows with the logarithm of the depth. At the end the nodes taken out are
put back, last ones first; each gets the total of the child it had plus what lay between.

Every join is on a node's own id on both sides, so a node with very many children
overloads no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import new_work_dir, stored


def _turn(depth: str, round_: int, bits: int):
    """Whether a node at ``depth`` may be taken out this round; alternates along chains, finely first."""
    bit = F.shiftright(F.col(depth), round_ % bits).bitwiseAND(F.lit(1))
    return bit == 1 - round_ // bits % 2


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values`` (bigint), its sum over the node's subtree, the node included.

    ``nodes`` holds ``node`` (unique, not null), ``parent`` (null at roots),
    ``depth`` (int, greater than the parent's), ``children`` (their number) and the values.
    An empty table gives an empty result.
    """
    work = new_work_dir(nodes.sparkSession, "tree")
    bits = max(1, int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    # `_on_<value>` is what a node adds to its parent's total on top of its own, for nodes taken out between them.
    live = stored(nodes.select("node", "parent", "depth", F.col("children").cast("long").alias("children"), *values,
                               *(F.lit(0).cast("long").alias(f"_on_{v}") for v in values)), f"{work}/live0")
    raked, taken = [live.filter("children = 0").select("node", *values)], []
    for round_ in range(1 << 30):
        inner = F.col("children") > 0
        gains = live.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(inner).alias("_left"), F.max(F.when(inner, F.struct("depth", "node"))).alias("_child"),
            *(F.coalesce(F.sum(F.when(~inner, F.col(v) + F.col(f"_on_{v}"))), F.lit(0)).alias(f"_gain_{v}") for v in values))
        rest = (live.filter(inner).join(gains, "node")
                .select("node", "parent", "depth", F.col("_left").alias("children"), F.col("_child.node").alias("child"),
                        *((F.col(v) + F.col(f"_gain_{v}")).alias(v) for v in values), *(f"_on_{v}" for v in values),
                        F.coalesce((F.col("_left") == 1) & F.col("parent").isNotNull() & _turn("depth", round_, bits)
                                   & ~_turn("_child.depth", round_, bits), F.lit(False)).alias("out")))
        rest = stored(rest, f"{work}/rest{round_}")
        if rest.isEmpty():
            break
        out = rest.filter("out").select(F.col("child").alias("node"), F.col("node").alias("above"), F.col("parent").alias("_up"),
                                        *(F.col(v).alias(f"_out_{v}") for v in values),
                                        *(F.col(f"_on_{v}").alias(f"_out_on_{v}") for v in values))
        moved = F.col("above").isNotNull()
        to_above = {v: F.col(f"_on_{v}") + F.col(f"_out_{v}") for v in values}
        live = stored(rest.filter("not out").join(out, "node", "left").select(
            "node", F.when(moved, F.col("_up")).otherwise(F.col("parent")).alias("parent"), "depth", "children", *values,
            *(F.when(moved, to_above[v] + F.col(f"_out_on_{v}")).otherwise(F.col(f"_on_{v}")).alias(f"_on_{v}") for v in values),
            "above", *(to_above[v].alias(f"_above_{v}") for v in values)), f"{work}/live{round_ + 1}")
        raked.append(live.filter("children = 0").select("node", *values))
        taken.append(live.filter("above is not null").select("node", "above", *(f"_above_{v}" for v in values)))
    known = raked
    for round_, cut in reversed(list(enumerate(taken))):
        totals = known[0]
        for more in known[1:]:
            totals = totals.unionAll(more)
        back = cut.join(totals, "node").select(F.col("above").alias("node"), *((F.col(v) + F.col(f"_above_{v}")).alias(v) for v in values))
        known.append(stored(back, f"{work}/back{round_}"))
    totals = known[0]
    for more in known[1:]:
        totals = totals.unionAll(more)
    return totals
