"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges ``(u, v)`` with u > v.

    Large star: every node links its larger neighbours to the smallest node it knows.
    Small star: every node links itself and its smaller neighbours to the smallest of them.
    The smallest neighbour is a grouped minimum, combined before the shuffle, so a node
    with a large share of all edges costs no task more than others.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        pairs = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        pairs = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return pairs.where("u != v").distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or one that has a smaller one itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").count() > 0


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """The smallest node that each node with an edge can reach.

    ``edges`` has two columns of ids, in either order; repeated edges, loops and
    NULLs do no harm.  Returns ``node`` and ``component`` for every node that has
    a smaller one in its component; all other nodes are their own component.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = scratch.save(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), f"{name}-0")
    step = 0
    while _unsettled(now):
        step += 1
        now = scratch.save(_star(_star(now, True), False), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
