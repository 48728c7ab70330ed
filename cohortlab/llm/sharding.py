"""Uniform shuffle of a table into shards of exact sizes.

A communication matrix says how many rows each input partition sends to each
shard.  Its counts are drawn from the hypergeometric distribution, as a shuffle
of all rows at once would make them.  Rows are then put in random order inside
their partition and dealt out by these counts, and put in random order again
inside their shard.  Only the matrix, a few numbers for each partition, is made
on the driver.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import free_name, small_table, stored
from cohortlab.operators.sequence import running_totals


def hypergeometric(rng: random.Random, good: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` items taken from ``total`` are among its ``good`` ones."""
    low, high = max(0, drawn + good - total), min(good, drawn)
    if low == high:
        return low

    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    up = min(high, max(low, (good + 1) * (drawn + 1) // (total + 2)))
    p_up = math.exp(ways(good, up) + ways(total - good, drawn - up) - ways(total, drawn))
    down, p_down, u = up, p_up, rng.random() - p_up
    last = up
    # From the likeliest count outwards, each neighbour's chance follows from the one before.
    while u > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (total - good - drawn + up + 1))
            up, last = up + 1, up + 1
            u -= p_up
        if u > 0 and down > low:
            p_down *= down * (total - good - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down, last = down - 1, down - 1
            u -= p_down
        if p_up + p_down < 1e-18:
            break
    return last


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each partition of so many rows, how many go to each shard.  The shards'
    sizes differ by one at most."""
    rng, total = random.Random(seed), sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in rows:
        sent = []
        rest, pool = count, sum(left)
        for s in range(shards):
            n = hypergeometric(rng, left[s], pool, rest)
            pool, rest = pool - left[s], rest - n
            left[s] -= n
            sent.append(n)
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = 8, seed: int = 1, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``df`` with columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ...
    in the shard's order).  Columns that have these names are replaced.

    Every row counts by itself: repeated rows and null keys are dealt out like any
    others.  An empty table stays empty."""
    df = df.drop(shard, slot)
    part, row = free_name(df, "part"), free_name(df, "row")
    # Written once: a row's partition and number must not change if tasks run again.
    rows = stored(df.withColumns({part: F.spark_partition_id(), row: F.monotonically_increasing_id()}), "shards")
    narrow = rows.select(F.col(part).alias("part"), F.col(row).alias("row"))
    counts = sorted(tuple(r) for r in narrow.groupBy("part").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    cuts = [{"part": p, "ends": list(accumulate(sent))} for (p, _), sent in zip(counts, matrix)]
    ends = small_table(df.sparkSession, cuts, "part:int,ends:array<bigint>")
    order = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "row"), "row"))
    dealt = narrow.withColumn("order", order).join(ends, "part")
    dealt = dealt.select("row", F.size(F.filter("ends", lambda end: end < F.col("order"))).alias("shard"))
    dealt = dealt.withColumns({"key": F.xxhash64(F.lit(seed + 1), "row"), "one": F.lit(1)})
    placed = running_totals(dealt, ["shard"], ["key", "row"], "one", "slot")
    placed = placed.select(F.col("row").alias(row), F.col("shard").alias(shard), F.col("slot").cast("long").alias(slot))
    return rows.join(placed, row).select(*df.columns, shard, slot)
