"""Connected components of a link table, by alternating star contractions.

Every pass links the neighbours of each node to their smallest one, first those
above the node, then those below it, until each component is a star around its
smallest node.  The number of passes grows with the logarithm of the longest
chain.  Links never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest neighbour of ``u`` or ``u`` itself.

    The join is on the complement of ``u``, so that both sides are exchanged and
    adaptive execution can split the links of a node with very many of them."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select(F.bitwise_not("u").alias("k"), F.least("least", "u").alias("least"))
    return links.withColumn("k", F.bitwise_not("u")).join(least, "k").drop("k")


def _each(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Links (u, v) from every pair of columns.  A union would read, and join, ``rows``
    once for each pair."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs))))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has long columns u and v.  Returns (node, root) for every node
    that has a link; root is the smallest node reachable from it."""
    pairs = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen = None
    while True:
        pairs = stored(pairs, "components")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        upper = _with_least(_each(pairs, ("u", "v"), ("v", "u"))).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        pairs = _each(_with_least(upper.distinct()), ("u", "least"), ("v", "least")).where("u <> v").distinct()
    return pairs.toDF("node", "root").union(pairs.select("v", "v").distinct())
