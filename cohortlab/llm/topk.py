"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are grouped by length into buckets of bounded size, and queries into blocks.
Every query first searches the bucket of the longest vectors.  Its k-th best score
there tells how long a vector must be to do better, so it goes on only to the buckets
that hold such vectors; queries that reach equally far share a block.

Inside a bucket the k-th best score gives the cosine that a better vector must reach.
Above 1 the bucket is passed over.  Otherwise the query takes the cheaper of two
prunings: by length, the bucket down to the shortest vector that can still do; or by
coordinate, the vectors whose component on the query's strongest axis leaves the
cosine in reach.  What is left is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import small_table, stored

#: Vectors in a bucket, and queries in a block, about.
BUCKET = BLOCK = 16_384
#: Vectors of a bucket that are searched at once.
SLICE = 2048
#: Lengths in one level differ by a factor of 2 ** (1 / LEVELS) at most.
LEVELS = 16


def quantised(vector: Column, steps: int = 64) -> Column:
    """Components as whole numbers of 1 / ``steps``, rounded down.  Null for a vector
    that is null or holds a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; shorter vectors end in zeros."""
    ends = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (ends == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < ends[:, None]] = values
    return out


class Best:
    """The k best (score, id) of every query so far; of equal scores the smaller ids.
    Scores below ``least`` do not count."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.length = np.sqrt((queries * queries).sum(1))
        self.least = least.copy()
        self.scores = [np.empty(0)] * len(ids)
        self.found = [np.empty(0, np.int64)] * len(ids)

    def take(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = (scores >= self.least[q]) & (ids != self.ids[q])
        if keep.any():
            scores, ids = np.append(self.scores[q], scores[keep]), np.append(self.found[q], ids[keep])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores[q], self.found[q] = scores[order], ids[order]
            if len(order) == self.k:
                self.least[q] = self.scores[q][-1]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search some vectors of similar length."""
        lengths = np.sqrt((vectors * vectors).sum(1))
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        bound = self.length * lengths[0]
        cosine = np.where(self.least > 0, self.least / np.where(bound > 0, bound, 1e-300), -1.0) - 1e-9
        open_ = np.flatnonzero(cosine <= 1)
        # How many of the longest vectors can reach the score at all.
        need = np.where(self.least > 0, self.least / np.where(self.length > 0, self.length, 1e-300), 0) * (1 - 1e-9)
        prefix = np.searchsorted(-lengths, -need, side="right")
        by_length, axes = [], {}
        unit = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        for q in open_:
            if cosine[q] > 0.5:
                axis = int(np.argmax(np.abs(self.queries[q])))
                if axis not in axes:
                    at = np.argsort(unit[:, axis], kind="stable")
                    axes[axis] = at, unit[at, axis]
                at, sorted_ = axes[axis]
                angle, reach = np.arccos(np.clip(self.queries[q, axis] / self.length[q], -1, 1)), np.arccos(min(cosine[q], 1))
                low, high = np.cos(min(np.pi, angle + reach)) - 1e-9, np.cos(max(0.0, angle - reach)) + 1e-9
                a, b = np.searchsorted(sorted_, low), np.searchsorted(sorted_, high, side="right")
                if b - a < prefix[q] // 2:
                    rows = at[a:b]
                    self.take(q, ids[rows], vectors[rows] @ self.queries[q])
                    continue
            by_length.append(q)
        for start in range(0, len(by_length), 256):
            some = np.array(by_length[start : start + 256])
            size = prefix[some].max()
            scores = self.queries[some] @ vectors[:size].T
            hits = scores >= self.least[some][:, None]
            for n in np.flatnonzero(hits.any(1)):
                self.take(some[n], ids[:size][hits[n]], scores[n][hits[n]])


def level(length: Column) -> Column:
    """The level of a length; -1 for those below 1, which only zero vectors have."""
    return F.when(length >= 1, F.floor(F.log2(length) * LEVELS)).otherwise(-1).cast("int")


def cut(counts: dict[int, int], top: int, size: int) -> list[dict[str, int]]:
    """The levels from ``top`` down to -1, put into groups of about ``size`` rows.

    Levels with few rows share a group; one with more is dealt over ``parts`` groups,
    from number ``first``."""
    plan, group, held = [], 0, 0
    for at in range(top, -2, -1):
        if held > size // 2:
            group, held = group + 1, 0
        parts = max(1, -(-counts.get(at, 0) // size))
        plan.append({"level": at, "first": group, "parts": parts})
        group, held = group + parts - 1, counts.get(at, 0) // parts + (held if parts == 1 else 0)
    return plan


def searched(vectors: DataFrame, queries: DataFrame, pairs: int, k: int) -> DataFrame:
    """(query, query_id, id, score): the k best of each query in each bucket, where
    ``vectors`` and ``queries`` meet on block and bucket, ``pairs`` of them at most."""

    def run(asked: pa.Table, bucket: pa.Table) -> pa.Table:
        asked, bucket = asked.combine_chunks(), bucket.combine_chunks()
        lists = [t["vector"].combine_chunks() for t in (asked, bucket)]
        width = max((int(np.diff(c.offsets.to_numpy()).max()) for c in lists if len(c)), default=0)
        found = Best(asked["id"].to_numpy(), matrix(lists[0], width), asked["least"].to_numpy(), k)
        if len(asked) and len(bucket):
            ids, rows = bucket["id"].to_numpy(), matrix(lists[1], width)
            order = np.argsort(-(rows * rows).sum(1), kind="stable")
            for start in range(0, len(order), SLICE):
                some = order[start : start + SLICE]
                found.add(ids[some], rows[some])
        sizes = [len(x) for x in found.found]
        none = [np.empty(0)]
        return pa.table({
            "query": pa.array(np.repeat(asked["query"].to_numpy(), sizes), pa.int64()),
            "query_id": pa.array(np.repeat(found.ids, sizes), pa.int64()),
            "id": pa.array(np.concatenate(found.found or none).astype(np.int64)),
            "score": pa.array(np.concatenate(found.scores or none).astype(np.int64)),
        })

    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // 16)
    # Both sides may come from one table; new names for their columns keep them apart.
    sides = [
        df.select(*(F.col(c).alias(c) for c in ("block", "bucket", *columns))).repartition(tasks, "block", "bucket").groupBy("block", "bucket")
        for df, columns in ((queries, ["query", "id", "vector", "least"]), (vectors, ["id", "vector"]))
    ]
    return sides[0].cogroup(sides[1]).applyInArrow(run, "query bigint, query_id bigint, id bigint, score bigint")


def top_k(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row where ``queries`` holds, the k other
    rows with the largest inner products, ties to the smaller id.

    Vectors hold whole numbers as doubles, so that products are exact.  Rows with a
    null id or vector take no part; a query never finds a row with its own id, and
    repeated rows are found as often as they come.  A query that comes again with the
    same vector is answered once, one with another vector on its own.  An empty table
    gives an empty result.  Only the number of rows on each level reaches the driver."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks"))
    rows = rows.where("id is not null and vector is not null")
    rows = rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    rows = stored(rows.withColumns({"level": level(F.col("length")), "row": F.monotonically_increasing_id()}), "vectors")
    found = rows.groupBy("level").agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks")).collect()
    top = max((r.level for r in found), default=-1)

    def grouped(df: DataFrame, plan: list[dict[str, int]], key: str, name: str) -> DataFrame:
        table = small_table(spark, plan, "level:int,first:int,parts:int")
        number = F.col("first") + F.pmod(F.xxhash64(key), F.col("parts"))
        return df.join(table, "level").withColumn(name, number.cast("int")).drop("first", "parts")

    plan = cut({r.level: r.rows for r in found}, top, BUCKET)
    buckets = grouped(rows, plan, "row", "bucket").select("id", "vector", "level", "bucket")
    asks = rows.where("asks").select("id", "vector", "length").distinct().withColumn("query", F.xxhash64("id", "vector"))

    blocks = 1 + sum(r.asks for r in found) // BLOCK
    begin = asks.withColumns({"block": F.pmod("query", F.lit(blocks)).cast("int"), "bucket": F.lit(0), "least": F.lit(float("-inf"))})
    longest = buckets.where("bucket = 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    near = stored(searched(longest, begin, blocks, k), "longest_vectors")

    # A product is at most the product of the lengths, so the k-th best score tells how
    # short a better vector can be.
    least = near.groupBy("query", F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    asks = asks.join(least, ["query", "id"], "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    shortest = level(F.col("least") / F.col("length") * (1 - 1e-9))
    asks = stored(asks.withColumn("level", F.when(F.col("least") > 0, shortest).otherwise(-1)).where(F.col("level") <= top), "vector_queries")
    reach = cut({r.level: r["count"] for r in asks.groupBy("level").count().collect()}, top, BLOCK)
    last_block = reach[-1]["first"] + reach[-1]["parts"] - 1
    last_bucket = small_table(spark, [{"level": p["level"], "last": p["first"] + p["parts"] - 1} for p in plan], "level:int,last:int")
    asks = grouped(asks, reach, "query", "block").join(last_bucket, "level").where("last > 0")
    asks = asks.withColumn("bucket", F.explode(F.sequence(F.lit(1), "last")))
    # A vector is wanted by the blocks of all queries that reach its level.
    first_block = small_table(spark, reach, "level:int,first:int")
    others = buckets.where("bucket > 0").join(first_block, "level").withColumn("block", F.explode(F.sequence("first", F.lit(last_block))))
    far = searched(others, asks, (last_block + 1) * (plan[-1]["first"] + plan[-1]["parts"]), k)

    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "id")
    ranked = near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
