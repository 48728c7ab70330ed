"""Removal of repeated passages: every byte covered by a string of 100 bytes that
also starts earlier in the corpus.

Sorting the suffixes of all texts would bring equal strings together, but most
suffixes are unique.  So each window of 100 bytes is filed under its anchor, the
place inside it whose next 32 bytes have the smallest hash; equal windows have equal
anchors.  Anchors with text found nowhere else need no more work, and those whose
windows all appear earlier in one piece are repeats.

Only the anchors in between are sorted as suffixes.  Each task sorts its own and
sends them as front-coded runs, in which a suffix leaves out what it shares with the
one before.  The runs are merged by a loser tree that keeps the length of the common
prefix of each suffix and the last one out, and so never compares these bytes again.
Suffixes that share their anchor come out together, and their windows are compared.

A common phrase can be the anchor of any number of different windows.  Such crowded
anchors are cut into single windows, which are dealt to the tasks by their whole text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored

LENGTH, ANCHOR = 100, 32
REACH = LENGTH - ANCHOR + 1
BLOCK = 1 << 20
#: Suffixes merged by one task, about.  An anchor with more of them is crowded.
GROUP = 20_000
#: Windows of crowded anchors that a task holds before it sends them.
HELD = 200_000
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + LENGTH, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Anchors:
    """Finds the anchors of texts with rolling hashes."""

    def __init__(self):
        self.bytes = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def find(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each anchor: the hash of its bytes, that of all its windows together,
        and their place, packed by ``pack``."""
        version = zlib.crc32(text) & 0x7FFF
        for begin in range(0, len(text) - LENGTH + 1, BLOCK):
            data = np.frombuffer(text, np.uint8)[begin : begin + BLOCK + LENGTH - 1]
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(self.bytes[data] * self.up[: len(data)], out=total[1:])
            key = (total[ANCHOR:] - total[:-ANCHOR]) * self.down[: len(data) - ANCHOR + 1]
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            least = (key >> np.uint64(24) << np.uint64(24)) | np.arange(len(key), dtype=np.uint64)
            seen = 1
            while seen < REACH:
                step = min(seen, REACH - seen)
                least, seen = np.minimum(least[:-step], least[step:]), seen + step
            at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            last = np.append(first[1:], len(at))
            at = at[first]
            whole = (total[last + LENGTH - 1] - total[first]) * self.down[first]
            whole ^= ((last - first) * 128 + at - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            yield key[at].view(np.int64), whole.view(np.int64), pack(version, begin + first, last - first, at - first)


def pack(version, start, count, offset):
    """A place in one number: the text's checksum (15 bits), first window (34), number
    of windows (7), and how far into the first the anchor lies (7)."""
    return (version << 48) | (start << 14) | (count << 7) | offset


def unpack(place):
    return place >> 48, (place >> 14) & ((1 << 34) - 1), (place >> 7) & 127, place & 127


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each anchor.  Of those in a batch that are equal in all their
    windows only the first can be one; the others are known repeats, and get a key
    of their own, so that a passage found everywhere does not gather in one task."""
    finder = Anchors()
    for batch in batches:
        docs, parts = batch.column(0).to_numpy(), []
        for k, text in enumerate(batch.column(1)):
            parts += [(np.full(len(key), docs[k]), key, whole, place) for key, whole, place in finder.find(text.as_py().encode())]
        if parts:
            doc, key, whole, place = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((place, doc, whole, key))
            doc, key, whole, place = doc[order], key[order], whole[order], place[order]
            same = np.append(False, (key[1:] == key[:-1]) & (whole[1:] == whole[:-1]))
            again = np.append(False, (doc[1:] == doc[:-1]) & (place[1:] == place[:-1])) & same
            known = same & ~again
            key = np.where(known, (doc * 1_000_003) ^ place, key)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc, key, whole, place, known)], ["doc", "key", "whole", "place", "known"])


def _common(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two strings that share ``start`` bytes."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[np.ndarray, bytes]:
    """Sorted strings as the length each shares with the one before, and the rest."""
    shared = [0, *(_common(a, b, 0) for a, b in zip(suffixes, suffixes[1:]))]
    return np.array(shared[: len(suffixes)], np.uint8), b"".join(s[n:] for s, n in zip(suffixes, shared))


def decoded(shared: np.ndarray, rest: bytes, sizes: np.ndarray) -> Iterator[tuple[bytes, int]]:
    last, at = b"", 0
    for n, size in zip(shared.tolist(), sizes.tolist()):
        last = last[:n] + rest[at : at + size - n]
        at += size - n
        yield last, n


def merged(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of (string, bytes shared with the one before) by a loser tree.

    Yields (run, string, bytes shared with the last string out).  Every run's head
    keeps the length of its common prefix with the last winner it met: the head with
    the longer one is smaller, and only heads with equal ones are compared, from there."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    head: list[bytes] = [b""] * size
    shared = [-1] * size

    def advance(run: int) -> None:
        head[run], shared[run] = next(runs[run], (b"", -1)) if run < len(runs) else (b"", -1)

    def play(a: int, b: int) -> tuple[int, int]:
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        n = _common(head[a], head[b], shared[a])
        if head[b][n:] < head[a][n:]:
            a, b = b, a
        shared[b] = n
        return a, b

    losers = [0] * size
    for run in range(size):
        advance(run)
    level = list(range(size))
    while len(level) > 1:
        half, winners = len(level) // 2, []
        for k in range(half):
            winner, losers[half + k] = play(level[2 * k], level[2 * k + 1])
            winners.append(winner)
        level = winners
    winner = level[0]
    while shared[winner] >= 0:
        yield winner, head[winner], shared[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _runs(cut: dict[int, list], windows: dict[bytes, set], parts: int) -> pa.RecordBatch:
    """Front-coded runs of the (suffix, text before it, doc, place) filed for each part.

    Of equal windows only the first can be one, so only it is sent to be compared.  The
    others are known repeats: a row without a run, for any part."""
    known = []
    for window, found in windows.items():
        ordered = sorted(found)
        for doc, start, place in ordered:
            if (doc, start) == ordered[0][:2]:
                ahead = place & 127
                cut.setdefault(zlib.crc32(window) % parts, []).append((window[ahead:], window[:ahead], doc, place))
            else:
                known.append((doc, place))
    rows = []
    for part, found in cut.items():
        found.sort()
        shared, rest = front_coded([f[0] for f in found])
        numbers = (np.array([f[k] for f in found], np.int64).tobytes() for k in (2, 3))
        rows.append((part, shared.tobytes(), rest, b"".join(f[1] for f in found), *numbers))
    if known:
        docs, places = np.array(known, np.int64).T
        rows.append((int(places.sum() % parts), None, None, None, docs.tobytes(), places.tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 5]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "shared", "rest", "before", "docs", "places"])


def _cut_runs(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut: dict[int, list] = {}
            windows: dict[bytes, set] = {}
            held = 0
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                version = zlib.crc32(text) & 0x7FFF
                for place in set(places):
                    crowded = place < 0
                    place = ~place if crowded else place
                    own, start, count, offset = unpack(place)
                    if own != version:
                        continue
                    anchor = start + offset
                    if not crowded:
                        suffix = text[anchor : start + count + LENGTH - 1]
                        cut.setdefault(zlib.crc32(suffix[:ANCHOR]) % parts, []).append((suffix, text[start:anchor], doc, place))
                        continue
                    for at in range(start, start + count):
                        windows.setdefault(text[at : at + LENGTH], set()).add((doc, at, pack(version, at, 1, anchor - at)))
                    held += count
                    if held > HELD:
                        yield _runs(cut, windows, parts)
                        cut, windows, held = {}, {}, 0
            yield _runs(cut, windows, parts)

    return run


def _repeated_windows(group: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """(doc, place) of the windows in a group of equal anchors that start earlier too."""
    group = sorted({(doc, place >> 14, place, text) for doc, place, text in group})
    found: list[list[int]] = [[] for _ in group]
    for ahead in range(REACH):  # windows that begin so many bytes before the anchor
        seen: dict[bytes, tuple[int, int]] = {}
        for k, (doc, start, place, text) in enumerate(group):
            at = (place & 127) - ahead
            if 0 <= at < (place >> 7) & 127 and seen.setdefault(text[at : at + LENGTH], (doc, start + at)) != (doc, start + at):
                found[k].append(at)
    for (doc, _, place, _), windows in zip(group, found):
        version, start, _, _ = unpack(place)
        for at in windows:
            yield doc, pack(version, start + at, 1, 0)


def _merge_runs(table: pa.Table) -> pa.Table:
    runs, details, out, group = [], [], [], []
    for shared, rest, before, docs, places in zip(*(table[c].to_pylist() for c in ("shared", "rest", "before", "docs", "places"))):
        places = np.frombuffer(places, np.int64)
        if shared is None:
            out += zip(np.frombuffer(docs, np.int64).tolist(), places.tolist())
            continue
        _, _, count, offset = unpack(places)
        runs.append(decoded(np.frombuffer(shared, np.uint8), rest, count + LENGTH - 1 - offset))
        ends = np.cumsum(offset)
        details.append(iter(zip(np.frombuffer(docs, np.int64).tolist(), places.tolist(), [before[a:b] for a, b in zip((ends - offset).tolist(), ends.tolist())])))
    for run, suffix, shared in merged(runs):
        if shared < ANCHOR and group:
            out += _repeated_windows(group) if len(group) > 1 else ()
            group = []
        doc, place, ahead = next(details[run])
        group.append((doc, place, ahead + suffix))
    out += _repeated_windows(group) if len(group) > 1 else ()
    return pa.table({"doc": pa.array([o[0] for o in out], pa.int64()), "place": pa.array([o[1] for o in out], pa.int64())})


def _removed(text: bytes, places: list[int] | None) -> np.ndarray:
    """Which bytes of a text its repeated windows cover."""
    edges = np.zeros(len(text) + 1, np.int64)
    if places:
        version, start, count, _ = unpack(np.array(places, np.int64))
        own = version == (zlib.crc32(text) & 0x7FFF)
        np.add.at(edges, start[own], 1)
        np.add.at(edges, (start + count + LENGTH - 1)[own], -1)
    return np.cumsum(edges[:-1]) > 0


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places in zip(batch.column(1), batch.column(2)):
            text = text.as_py().encode()
            gone = _removed(text, places.as_py())
            kept = text if not gone.any() else np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_places(docs: DataFrame) -> DataFrame:
    """(doc, place) of all repeated windows of ``docs`` (doc, text)."""
    anchors = docs.where("doc is not null").mapInArrow(_anchor_rows, "doc bigint, key bigint, whole bigint, place bigint, known boolean")
    alike, near = Window.partitionBy("key", "whole").orderBy("doc", "place"), Window.partitionBy("key")
    judged = anchors.repartition("key").select(
        "doc", "place", "key", (F.col("known") | (F.rank().over(alike) > 1)).alias("repeat"), (F.min("whole").over(near) != F.max("whole").over(near)).alias("open")
    )
    judged = stored(judged.where("repeat or open"), "anchors")
    open_ = judged.where("not repeat")
    crowded = open_.groupBy("key").count().where(F.col("count") > GROUP).select("key", F.lit(True).alias("crowded"))
    # The sign of a place, else unused, marks a crowded anchor.
    open_ = open_.join(crowded, "key", "left").select("doc", F.when(F.col("crowded"), F.bitwise_not("place")).otherwise(F.col("place")).alias("place"))
    windows = F.when(F.col("place") < 0, F.shiftright(F.bitwise_not("place"), 7).bitwiseAND(127)).otherwise(1)
    parts = 1 + (open_.agg(F.sum(windows)).first()[0] or 0) // GROUP
    texts = docs.join(open_.groupBy("doc").agg(F.collect_list("place").alias("places")), "doc").select("doc", "text", "places")
    runs = texts.mapInArrow(_cut_runs(parts), "part int, shared binary, rest binary, before binary, docs binary, places binary")
    found = runs.groupBy("part").applyInArrow(_merge_runs, "doc bigint, place bigint")
    return judged.where("repeat").select("doc", "place").union(found)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row: ``kept`` are
    the bytes of the text that no earlier string of ``LENGTH`` bytes covers.

    Earlier means in a document with a smaller id, or further up in the same one.
    Strings never run from one document into the next, and are judged on the texts as
    they came.  A null text is empty.  Rows without an id are not compared.  Rows that
    repeat an id and its text are one document, each with the same result."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    places = repeated_places(docs).groupBy("doc").agg(F.collect_list("place").alias("places"))
    rows = docs.join(places, "doc", "left").select("doc", "text", "places")
    return rows.mapInArrow(_strip, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
