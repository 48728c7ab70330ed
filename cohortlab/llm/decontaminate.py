"""Benchmark passages in documents, by pigeonhole pieces and bit-parallel edit distance.

A test item of m characters may appear with up to k = ``edit_share`` * m edits.
Cut into k + 1 pieces, at least one piece then appears unchanged.  One automaton
finds the pieces of all items in a single pass over a text; around each hit the
edit distance of the item to the best-fitting stretch of text is worked out with
one machine operation per character and row of bits.

Letter case and runs of white space do not count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import free_name, stored, text_key


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def least_edits(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any stretch of ``text``."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    at: dict[str, int] = defaultdict(int)
    for k, c in enumerate(item):
        at[c] |= 1 << k
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        equal = at.get(c, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(level | up)), up & level
        if more & top:
            score += 1
        elif less & top:
            score -= 1
            best = min(best, score)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~(vertical | more)), more & vertical
    return best


class Matcher:
    """Finds test items, given as (id, plain text), in texts.  Those of fewer than
    ``least_chars`` characters must appear unedited and as whole words."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, least_chars: int):
        self.least_chars = least_chars
        self.items = [(i, t, int(edit_share * len(t)) if len(t) >= least_chars else 0) for i, t in items]
        pieces = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [j * len(text) // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Edits of the closest appearance of each item that is within its budget, by item id."""
        text = plain(text)
        starts = defaultdict(set)
        for end, where in self.pieces.iter(text):
            for n, cut in where:
                starts[n].add(end + 1 - cut)
        found = {}
        for n, places in starts.items():
            item, body, budget = self.items[n]
            if len(body) < self.least_chars:
                if any(not text[max(0, at - 1) : at].isalnum() and not text[at + len(body) : at + len(body) + 1].isalnum() for at in places):
                    found[item] = 0
                continue
            best, done = budget + 1, -1
            for at in sorted(places):
                if at >= 0 and text.startswith(body, at):
                    best = 0
                    break
            for at in sorted(places) if best else ():
                # Hits less than the budget apart lie in one stretch, which is read once.
                if at > done:
                    done = at + budget
                    best = min(best, least_edits(body, text[max(0, at - budget) : done + len(body) + budget]))
            if best <= budget:
                found[item] = min(best, found.get(item, best))
        return found


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text: str = "text", edit_share: float = 0.05, least_chars: int = 20, block_chars: int = 1_000_000,
) -> DataFrame:
    """(id, item, edits): every test item that a document holds with at most
    ``edit_share`` of its characters edited, and its fewest edits there.

    Items of fewer than ``least_chars`` characters would match by chance if edited or
    inside words, so they count only unedited and as whole words.  Null and blank items
    are left out.  The items are taken in blocks of about
    ``block_chars`` characters, each block a pass over the documents, so that what
    an executor holds does not grow with them.  Repeated document rows give
    repeated result rows."""
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item bigint, edits int"
    out = None
    for block in range(max(1, blocks)):
        chosen = items.where(F.pmod(F.xxhash64("item"), F.lit(max(1, blocks))) == block).collect()
        chosen = [(r.item, t) for r in chosen if (t := plain(r.text))]
        shared = docs.sparkSession.sparkContext.broadcast(sorted(chosen))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, edit_share, least_chars) if shared.value else None
            for batch in batches if matcher else ():
                rows = [(k, i, e) for k, t in enumerate(batch.column(1)) for i, e in matcher.find(t.as_py()).items()]
                at = pa.array([r[0] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int32())],
                    ["id", "item", "edits"],
                )

        part = texts.mapInArrow(run, schema)
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text has no match in ``find_items``, whatever their
    ids: these may be null or repeated."""
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, text_key(id_col, text_col))
    # Written first, so that few finds are broadcast and the texts stay where they are.
    found = stored(find_items(keyed, items, key, text_col, **options).select(F.col("id").alias(key)).distinct(), "leaks")
    return keyed.join(found, key, "left_anti").select(*docs.columns)
