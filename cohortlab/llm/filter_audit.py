"""What each quality filter removes, in every order the filters could run.

The filters are a removal game: a coalition of them removes every document that fails
one of its members.  Its Hart-Mas-Colell potential is the mean, over its members, of
the potential without that member, plus what the coalition removes divided by its size.
A filter's Shapley value is the potential of all filters less that without it.  What a
step of an order removes is the difference of two coalitions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored, word_blocks

#: Filters by letter; E, repeated texts, is decided over the whole table.
FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")
ORDERS = 120
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = re.compile(rb"[#$%&*|]")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: str | None) -> int:
    """Bits of the filters A to D that a text fails: under 200 words; under half of its
    words distinct; over 3 % of its characters A to Z; one of the signs # $ % & * |."""
    data, n_words, distinct = (text or "").encode(), 0, set()
    for words in word_blocks(data):
        n_words += len(words)
        distinct.update(words)
    upper = len(data) - len(data.translate(None, _UPPER))
    fails = n_words < 200, 100 * len(distinct) < 50 * n_words, 100 * upper > 3 * len(text or ""), bool(_SIGNS.search(data))
    return sum(1 << k for k, failed in enumerate(fails) if failed)


def potentials(removed: list[int]) -> list[int]:
    """``ORDERS`` times the potential of every coalition, from what each removes.

    Coalitions are bit masks.  For up to five filters the results are whole numbers."""
    out = [0] * len(removed)
    for team in range(1, len(removed)):
        without = [out[team ^ 1 << k] for k in range(team.bit_length()) if team >> k & 1]
        out[team] = (ORDERS * removed[team] + sum(without)) // len(without)
    return out


def removed_by_team(counts: list[int]) -> list[int]:
    """What each coalition removes, from the number of documents by failed filters."""
    return [sum(n for failed, n in enumerate(counts) if failed & team) for team in range(len(counts))]


def audit_part(part: str, counts: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """The rows of ``STEPS`` for one part of the corpus."""
    total, everyone = sum(counts), len(counts) - 1
    removed, lost_good, lost_toxic = map(removed_by_team, (counts, good, toxic))
    potential = potentials(removed)
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[k] for k in order), 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            here = removed[after] - removed[before]
            yield (
                part, name, step, total - removed[after], here, removed[1 << k] - here, counts[1 << k],
                lost_good[after] - lost_good[before], lost_toxic[after] - lost_toxic[before],
                potential[everyone] - potential[everyone ^ 1 << k],
            )
            before = after


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
    good_col: str = "quality", toxic_col: str = "toxic",
) -> DataFrame:
    """For every part, order of the filters and step, the counts of ``STEPS``.

    ``redundant`` documents fail the step's filter but are gone already;
    ``unique_fails`` fail no other.  ``shapley`` sums ``removed`` over all orders.
    Null texts count as empty, null parts as ''.  A document is repeated if a smaller
    id has the same text; a null id is neither smaller nor larger.  Repeated rows count
    each, and a label holds if any row of its id says so.  An empty table has no parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(2)]
            columns = [
                batch.column(0), batch.column(1), pa.array([failed_filters(t) for t in texts], pa.int32()),
                pa.array([hashlib.sha256((t or "").encode()).hexdigest() for t in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "failed", "same"])

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), part.alias("part"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = stored(rows.mapInArrow(run, f"id {kind}, part string, failed int, same string"), "failed_filters")

    first = rows.groupBy("same").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Written first, so that the join exchanges both sides and can split a text that very many documents share.
    first = stored(first.select("same", "first"), "repeated_texts")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(good_col) == 1).alias("good"), F.max(F.col(toxic_col) == 1).alias("toxic")
    )
    repeated = F.when(F.col("id") > F.col("first"), 1 << REPEATED).otherwise(0)
    counted = (
        rows.join(first, "same", "left").join(marks, "id", "left")
        .groupBy("part", F.col("failed").bitwiseOR(repeated).alias("failed"))
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    # One row for each part and set of failed filters, 32 at most.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = [[0] * (1 << len(FILTERS)) for _ in range(3)]
                for cell in row["cells"]:
                    for column, name in zip(counts, ("n", "good", "toxic")):
                        column[cell["failed"]] = cell[name]
                found = list(zip(*audit_part(row["part"], *counts)))
                kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], [f.split()[0] for f in STEPS.split(", ")])

    return parts.mapInArrow(steps, STEPS)
