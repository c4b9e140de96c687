"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.durable import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the same for all nodes that links connect, from links ``a`` to ``b``.

    Each round hangs every node below its smallest neighbour and keeps only the links
    between different ones, so the graph shrinks until none is left. Node ids should be
    hashes: on a path in sorted order the rounds would be as many as its nodes. Nodes
    without a link to another are left out.
    """
    links = saved(links.filter("a != b").select("a", "b").distinct())
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        above = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                      .select("node", F.least("node", "low").alias("root")))
        first, second = above.toDF("a", "_a"), above.toDF("b", "_b")
        links = saved(links.join(first, "a").join(second, "b").filter("_a != _b").selectExpr("_a AS a", "_b AS b").distinct())
        if roots is None:
            roots = above
        else:
            moved = above.toDF("root", "_root")
            roots = saved(roots.join(moved, "root", "left").select("node", F.coalesce("_root", "root").alias("root")))
    return roots if roots is not None else links.selectExpr("a AS node", "b AS root")
