"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; bit b is 1 if more than half of the document's word
shingles have it set in their hash.  Fingerprints at most ``distance`` bits apart
are linked, and linked documents form one component.

Candidates come from a ring of 16 segments of 4 bits.  If two fingerprints
differ in at most d bits, then from some segment on, every chain of l segments
holds at most l * d / 16 of the differences.  The first segments of such a chain
are therefore equal, and of the next ones one half is; these bits are the join
key.  The budgets of the longer chains are checked before the whole distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.tables import free_name, stored, text_key, word_blocks

SEGMENTS = 16
WIDTH = 64 // SEGMENTS


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; A-Z count as a-z.

    A text of fewer than ``shingle`` words is one shingle; one without words, or
    null, has fingerprint 0."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_blocks((text or "").encode().lower()):
        words = tail + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.uint32)
            total += len(hashes)
        tail = words[-(shingle - 1) :] if shingle > 1 else []
    if not total and tail:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(tail), 42)).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) for every row of ``docs``; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array((fingerprint(t.as_py(), shingle) for t in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _rotated(bits: Column, segment: int) -> Column:
    return F.shiftleft(bits, segment * WIDTH).bitwiseOR(F.shiftrightunsigned(bits, 64 - segment * WIDTH))


def _chain(errors: int, distance: int) -> int:
    """The longest chain, in segments, that may hold at most ``errors`` differences."""
    return min(SEGMENTS, -(-(errors + 1) * SEGMENTS // distance) - 1)


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (u, v) of distinct values of ``prints.fingerprint``, u < v, that differ
    in at most ``distance`` bits (1 or more); each pair once."""
    same, one = _chain(0, distance) * WIDTH, _chain(1, distance) * WIDTH
    half = (one - same) // 2
    keys = []
    for s in range(SEGMENTS):
        ring = _rotated(F.col("fingerprint"), s)
        head = F.shiftrightunsigned(ring, 64 - same)
        for part in (0, 1):
            piece = F.shiftrightunsigned(F.shiftleft(ring, same + part * half), 64 - half) if half else F.lit(0)
            key = F.shiftleft(head, half).bitwiseOR(piece)
            keys.append(F.struct(F.lit(2 * s + part).alias("at"), key.alias("bits"), ring.alias("ring")))
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*keys)))
    a, b = keyed.toDF("u", "at", "bits", "ring"), keyed.toDF("v", "at", "bits", "other")
    differ = F.col("ring").bitwiseXOR(F.col("other"))
    fits = F.col("u") < F.col("v")
    for errors in range(1, distance):
        fits &= F.bit_count(F.shiftrightunsigned(differ, 64 - _chain(errors, distance) * WIDTH)) <= errors
    fits &= F.bit_count(differ) <= distance
    # A chain that holds still does when it starts earlier, after the next difference
    # before it; only those starts count, so a pair is found ``distance`` times at most.
    fits &= differ.bitwiseAND(F.lit((1 << WIDTH) - 1)) != 0
    # Each fingerprint has 32 keys, which the size of the input does not show: without the
    # hint, tables just below the broadcast limit would be gathered many times that large.
    return a.join(b.hint("merge"), ["at", "bits"]).where(fits).select("u", "v").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """(id, fingerprint, component) for every row: component is the smallest id
    reachable over links, the row's own included.

    Equal fingerprints are linked whatever the distance.  Rows with a null id are
    returned; they never name a component, except null where no row of it has an
    id.  Repeated ids are returned as often as they come."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint_groups")
    if distance:
        roots = stored(connected_components(links(nodes, distance)), "fingerprint_roots")
        linked = roots.join(nodes, roots.node == nodes.fingerprint)
        named = linked.groupBy("root").agg(F.min("first").alias("component"))
        named = named.select(F.bitwise_not("root").alias("k"), "component")
        merged = linked.withColumn("k", F.bitwise_not("root")).join(named, "k").select("fingerprint", "component")
        nodes = nodes.join(merged, "fingerprint", "left")
        nodes = stored(nodes.select("fingerprint", F.coalesce("component", "first").alias("component")), "fingerprint_components")
    else:
        nodes = nodes.withColumnRenamed("first", "component")
    return prints.join(nodes, "fingerprint").select("id", "fingerprint", "component")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, one row
    with its smallest id.  Unrelated texts that share an id are components of their
    own.  Rows with a null id cannot be told apart and stay."""
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.when(F.col(id_col).isNotNull(), text_key(id_col, text_col)))
    found = near_duplicates(keyed, key, text_col, shingle, distance)
    many = free_name(docs, "many")
    kept = stored(found.where("id = component").groupBy(F.col("id").alias(key)).agg(F.count("*").alias(many)), "kept_rows")
    # Rows that come more than once are few as a rule: written apart, they can be broadcast,
    # and the other texts are moved once at most.
    again = stored(kept.where(F.col(many) > 1).select(key), "kept_repeated_rows")
    once = keyed.join(kept.where(F.col(many) == 1), key, "left_semi").select(*docs.columns)
    once = once.unionByName(keyed.join(again, key, "left_semi").dropDuplicates([key]).select(*docs.columns))
    return once.unionByName(docs.where(docs[id_col].isNull()))
