"""Levels of items rated by many people, with each person's own strength taken out.

Every value is taken as the level of its item plus the strength of its person.  The
levels and strengths sought have the least sum of squared errors plus squared
strengths, so a person with few values is drawn towards the average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources.store import work_root


def _beyond_strength(cells: DataFrame, item: str, person: str, total: Column) -> dict[str, float]:
    """Per item, the sum of ``total`` less what the strengths of its people explain."""
    explained = F.sum(total).over(Window.partitionBy(person)) / (F.sum("_n").over(Window.partitionBy(person)) + 1)
    left = cells.select(item, (total - F.col("_n") * explained).alias("_left"))
    return {r[0]: r[1] for r in left.groupBy(item).agg(F.sum("_left")).collect()}


def item_levels(df: DataFrame, item: str, person: str, value: str, tolerance: float = 1e-7, passes: int = 500) -> DataFrame:
    """(item, level) for every item of ``df``; no column may be null.

    For given levels the best strengths are known, which leaves one linear equation for
    each item.  Conjugate gradients solve them: each step is one pass over the table of
    people and items, and the driver holds a few numbers per item.  Steps end when no
    item's mean error is over ``tolerance`` times the largest value of the first step.

    People are spread over the tasks; of each, a task holds at most one row per item.
    """
    spark = df.sparkSession
    work_root(spark)
    cells = df.groupBy(person, item).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_y"))
    cells = cells.repartition(person).sortWithinPartitions(person).checkpoint()
    sizes = {r[0]: r[1] for r in cells.groupBy(item).agg(F.sum("_n")).collect()}
    items = sorted(sizes)
    weight = np.array([sizes[k] for k in items], float)

    def table(numbers: np.ndarray) -> DataFrame:
        return spark.createDataFrame(pa.table({item: pa.array(items, pa.string()), "_level": pa.array(numbers, pa.float64())}))

    def per_item(found: dict[str, float]) -> np.ndarray:
        return np.array([found[k] for k in items], float)

    level = np.zeros(len(items))
    error = per_item(_beyond_strength(cells, item, person, F.col("_y")))
    step, fall, goal = np.zeros(len(items)), 1.0, tolerance * np.max(np.abs(error / weight), initial=0)
    for _ in range(passes):
        if np.max(np.abs(error / weight), initial=0) <= goal:
            break
        last, fall = fall, float(error @ (error / weight))
        step = error / weight + step * (fall / last)
        moved = cells.join(F.broadcast(table(step)), item)
        change = per_item(_beyond_strength(moved, item, person, F.col("_n") * F.col("_level")))
        size = fall / float(step @ change)
        level += size * step
        error -= size * change
    return table(level).select(item, F.col("_level").alias("level"))
