"""Previous and next row of every row in (key, order) sequence, without putting
any key's rows into one task.

A window partitioned by the key would hold all rows of a key in one task, so a
key with a large share of all rows would become one oversized task.  Instead
the rows are range-partitioned on (key, order): the sampled boundaries split a
large key across several partitions by its order columns.  Each partition finds
its neighbours locally; the first and last row of every partition (one pair per
partition, so a table bounded by the partition count) supply the neighbours
across partition edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import qcol
from cohortlab.sources.store import work_root


def with_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``carry`` columns of the previous
    and next row with the same ``key`` in ``order`` (null at the ends).

    ``order`` must be a total order within each key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    row = F.struct(F.col(key).alias("k"), *[F.col(c) for c in carry])
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id(), "_row": row})
    # Partition ids and positions must be the same in both uses below, and a
    # recomputation could sample other range boundaries (shuffle output order
    # is not fixed), so the tagged rows are checkpointed once into the
    # session's checkpoint folder.
    work_root(spark)
    tagged = tagged.checkpoint(eager=True)
    local = Window.partitionBy("_pid").orderBy("_pos")
    inside = tagged.withColumns({"_lp": F.lag("_row").over(local), "_ln": F.lead("_row").over(local)})
    edges = tagged.groupBy("_pid").agg(F.min_by("_row", "_pos").alias("_first"), F.max_by("_row", "_pos").alias("_last"))
    # One row per non-empty partition: the previous partition's last row and
    # the next partition's first row.  Bounded by the partition count.
    across = Window.orderBy("_pid")
    edges = edges.select(
        "_pid", F.lag("_last").over(across).alias("_ep"), F.lead("_first").over(across).alias("_en")
    )
    joined = inside.join(F.broadcast(edges), "_pid", "left")
    prev = F.coalesce(F.col("_lp"), F.col("_ep"))
    nxt = F.coalesce(F.col("_ln"), F.col("_en"))

    def same(r):
        return r.isNotNull() & (r["k"] == F.col(key))

    out = joined.withColumns(
        {
            "_prev": F.when(same(prev), prev.dropFields("k")),
            "_next": F.when(same(nxt), nxt.dropFields("k")),
        }
    )
    return out.drop("_pid", "_pos", "_row", "_lp", "_ln", "_ep", "_en")


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence,
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that
    come strictly before each row in ``order`` (0 for the first).

    ``order`` (columns or sort expressions) must be a total order within each
    group.  Rows are range-partitioned on (groups, order), so a large group is
    split over several tasks; each partition sums locally, and per-partition
    group totals -- at most one row per partition and group -- give the offsets.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *groups, *order).sortWithinPartitions(*groups, *order)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    work_root(spark)
    tagged = tagged.checkpoint(eager=True)
    local = Window.partitionBy("_pid", *groups).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    inside = tagged.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    totals = tagged.groupBy("_pid", *groups).agg(F.sum(value).alias("_t"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    same = inside["_pid"] == offsets["_pid"]
    for g in groups:
        same &= inside[g].eqNullSafe(offsets[g])
    kept = [inside[c] for c in df.columns]
    return inside.join(offsets, same).select(*kept, (F.col("_off") + F.col("_local")).alias(out))


def as_of(
    df: DataFrame,
    known: DataFrame,
    key: str,
    at: str,
    since: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_known``: the row of ``known`` that held for each row's ``key`` at time
    ``at``, that is the one with the greatest ``since`` at or before it (null if none).

    ``since`` must be unique within each key of ``known``.  Both tables are scanned in
    one (key, time) order over range partitions, each row taking the last known one
    before it, so a key with a large share of all rows is split over several tasks.
    The last known row of every partition -- a table bounded by their number -- is
    carried on into the partitions after it.  A null key or time finds nothing.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = F.struct(*[qcol(c) for c in known.columns])
    row = F.struct(*[qcol(c) for c in df.columns])
    both = known.select(qcol(key).alias("_k"), qcol(since).alias("_t"), F.lit(0).alias("_asks"), held.alias("_held")).unionByName(
        df.select(qcol(key).alias("_k"), qcol(at).alias("_t"), F.lit(1).alias("_asks"), row.alias("_row")),
        allowMissingColumns=True,
    )
    order = ["_k", "_t", "_asks"]
    tagged = both.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    )
    # Checkpointed for the reason given in ``with_neighbours``.
    work_root(spark)
    tagged = tagged.checkpoint(eager=True)
    so_far = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = tagged.withColumn("_last", F.last("_held", ignorenulls=True).over(so_far))
    ends = tagged.groupBy("_pid").agg(F.max_by("_held", F.when(F.col("_held").isNotNull(), F.col("_pos"))).alias("_end"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_pid", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    joined = inside.where("_asks = 1").join(F.broadcast(ends), "_pid", "left")
    last = F.coalesce("_last", "_before")
    return joined.select("_row.*", F.when((last[key] == F.col("_k")) & F.col("_t").isNotNull(), last).alias("_known"))
