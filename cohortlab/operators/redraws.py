"""Sums over random redraws of people, for intervals that allow for chance.

A redraw takes as many people as there are, with replacement, each with all their
rows.  How often a person is taken then follows a Poisson distribution of mean 1 in all
but tiny groups; it comes from a hash of the person and the redraw, so every task and
every run takes the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARES = [math.exp(-1) / math.factorial(k) for k in range(9)]
_TIMES = np.searchsorted(np.cumsum(_SHARES), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int32)


def times_taken(people: np.ndarray, redraws: int) -> np.ndarray:
    """How often each person is taken, by person and redraw; number 0 takes all once."""
    x = people.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(redraws + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift in (30, 27):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(0xBF58476D1CE4E5B9)
    taken = _TIMES[(x >> np.uint64(48)).astype(np.int64)]
    taken[:, 0] = 1
    return taken


def redrawn_sums(df: DataFrame, item: str, person: str, values: Sequence[str], redraws: int = 1000, held: int = 2000) -> DataFrame:
    """(item, redraw, values): whole-number ``values`` summed per item over each redraw.
    Redraw 0 is the rows as they are.  ``person`` is a number and no column may be null.

    Each task adds up its own rows and sends one row per item and redraw; it holds the
    sums of ``held`` items at most."""
    kinds = [pa.list_(pa.int64())] * len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            lists = [pa.array([s[k] for s in sums.values()], kind) for k, kind in enumerate(kinds)]
            out = pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), *lists], [item, *values])
            sums.clear()
            return out

        for batch in batches:
            for start in range(0, len(batch), 5000):
                part = batch.slice(start, 5000).to_pandas()
                people, place = np.unique(part[person].to_numpy(), return_inverse=True)
                names, at = np.unique(part[item].to_numpy().astype(str), return_inverse=True)
                # One product of (item, person) by (person, redraw) adds up all redraws, in the
                # smallest number type that holds every sum exactly.
                most = max(float(part[v].abs().sum()) for v in values) * (len(_SHARES) + 1)
                kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
                taken = times_taken(people, redraws).astype(kind)
                found = []
                for v in values:
                    held_by = np.zeros((len(names), len(people)), kind)
                    np.add.at(held_by, (at, place), part[v].to_numpy().astype(kind))
                    found.append((held_by @ taken).astype(np.int64))
                for k, name in enumerate(names):
                    sums[name] = sums.get(name, 0) + np.array([f[k] for f in found])
                if len(sums) > held:
                    yield flush()
        if sums:
            yield flush()

    rows = df.select(item, person, *[F.col(v).cast("long").alias(v) for v in values])
    lists = rows.mapInArrow(run, f"{item} string, " + ", ".join(f"{v} array<long>" for v in values))
    each = lists.select(item, F.posexplode(F.arrays_zip(*values)).alias("redraw", "_s"))
    return each.groupBy(item, "redraw").agg(*[F.sum(f"_s.{v}").alias(v) for v in values])
