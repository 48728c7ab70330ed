"""Which tokens of two tokenizers stand for the same stretches of text.

The places where tokens of both end cut a text into groups; every token of one side is
linked to every token of the other in its group.  Texts are brought together first, so
each distinct text is tokenised and aligned once and its links count once for every
document that has it.  The measures then go back to the documents.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from cohortlab.llm.tables import made_once, stored

#: How byte-level vocabularies of this kind split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIELDS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]


def byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones
    stand for themselves, the others for characters from 256 on, in order."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one run after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class Aligner:
    """Aligns a byte-level BPE vocabulary (the text of its JSON file; ids in the order of
    the merges) with a SentencePiece model (the bytes of its file)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level, self.pieces = byte_level, pieces
        letters, found = byte_letters(), json.loads(byte_level)
        added = {t["content"] for t in found["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): k for name, k in found["model"]["vocab"].items() if name not in added}
        self.a = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        ids = range(self.b.vocab_size())
        names = [self.b.id_to_piece(k) for k in ids]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(ids, names)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(name) for name in ranks]
        self.b_sizes = np.array([len(name) for name in self.b_bytes])
        self.most = max(len(self.a_sizes), len(self.b_sizes))
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(self.most)]

    def tokens(self, text: str) -> tuple[np.ndarray, list[int]]:
        """Ids of both sides for a space and ``text``; none if one changes its bytes."""
        if text:
            a, b = self.a.encode_to_numpy(" " + text, disallowed_special=()), self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                return a, b
        return np.empty(0, np.int64), []

    def measure(self, texts: list[str], large: int = 1 << 20) -> list[pa.Array]:
        """``FIELDS`` of every text.  ``pairs`` are its different links, as the first id
        times ``most`` plus the second, and ``times`` how often each occurs.

        All texts are worked on together.  A group of over ``large`` links, as text
        without common token ends has, is counted from its different ids."""
        sides = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(s[k]) for s in sides], np.int64) for k in range(2))
        a = np.concatenate([s[0] for s in sides]).astype(np.int64)
        b = np.fromiter((k for s in sides for k in s[1]), np.int64, n_b.sum())

        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.zeros((2, (ends_a[-1] if len(a) else 0) + 1), bool)
        at[0, ends_a] = at[1, ends_b] = True
        last_a, last_b = at[1, ends_a], at[0, ends_b]  # tokens that end a group
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        groups = int(last_a.sum())
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        text_a = np.repeat(np.arange(len(texts)), n_a)

        # The ids in order of the groups, first side first, each with the mark that follows it.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = a + self.most * last_a
        order[np.arange(len(b)) + (before_a + in_a)[group_b]] = b + 2 * self.most * last_b
        cuts = np.concatenate(([0], np.cumsum(n_a + n_b)))
        digests = []
        for start, end in zip(cuts, cuts[1:]):
            listed = "".join(map(self.written.__getitem__, order[start:end].tolist()))[:-1]
            digests.append(hashlib.sha256(listed.encode()).hexdigest() if listed else "")

        partners = np.where((in_a * in_b > large)[group_a], 0, in_b[group_a])
        linked = np.repeat(text_a * self.most + a, partners) * self.most + b[_spread(before_b[group_a], partners)]
        linked, times = np.unique(linked, return_counts=True)
        for g in np.flatnonzero(in_a * in_b > large):
            x, many_x = np.unique(a[before_a[g] : before_a[g] + in_a[g]], return_counts=True)
            y, many_y = np.unique(b[before_b[g] : before_b[g] + in_b[g]], return_counts=True)
            more = ((text_a[before_a[g]] * self.most + x)[:, None] * self.most + y).ravel()
            linked, where = np.unique(np.concatenate((linked, more)), return_inverse=True)
            added = np.zeros(len(linked), np.int64)
            np.add.at(added, where, np.concatenate((times, np.outer(many_x, many_y).ravel())))
            times = added
        text = linked // self.most**2
        starts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        per_text = [np.bincount(i, w, len(texts)).astype(np.int64) for i, w in ((text_a, last_a), (text, times))]
        return [
            *map(pa.array, (n_a, n_b, *per_text)), pa.array(digests, pa.string()),
            *(pa.ListArray.from_arrays(starts, pa.array(v)) for v in (linked % self.most**2, times)),
        ]


def _blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters."""
    block, held = [], 0
    for text in texts:
        block.append(text.as_py())
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def align_texts(docs: DataFrame, aligner: Aligner, id_col: str = "doc_id", text_col: str = "text", broadcast_pairs: int = 1_000_000) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    A pair of ids counts the documents that link it, each once.  ``count_sum`` adds up
    these counts over a document's links; ``n_best`` are its links whose count is the
    highest of their first id.  ``groups_sha256`` digests the groups as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that a tokenizer does not
    give back byte for byte, have no tokens: zeros and ''.  Repeated rows count each.

    Up to ``broadcast_pairs`` different pairs are broadcast; more are joined by a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast([(aligner.byte_level, aligner.pieces)])
    measured = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = made_once(shared, Aligner)
        for batch in batches:
            done = 0
            for texts in _blocks(batch.column(2)):
                part = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *worker.measure(texts)], ["key", "n", *FIELDS])

    texts = docs.where(F.length(text_col) > 0).groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("n"))
    texts = stored(texts.select(F.sha2("text", 256).alias("key"), "n", "text").mapInArrow(run, f"key string, n long, {measured}"), "aligned_texts")

    first = F.floor(F.col("pair") / aligner.most)
    counts = texts.select("n", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("n").alias("count"))
    counts = stored(counts, "linked_ids")
    # At most one row for each id of the first vocabulary.
    best = F.broadcast(counts.groupBy(first.alias("first")).agg(F.max("count").alias("most")))
    ranked = counts.join(best, first == F.col("first")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    if counts.count() <= broadcast_pairs:
        ranked = F.broadcast(ranked)
    links = texts.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("key", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(ranked, "pair").groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    measures = stored(texts.drop("n", "pairs", "times").join(sums, "key"), "text_measures")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("key"))
    return rows.join(measures, "key", "left").select(
        "id", *[F.coalesce(n, F.lit(0)).alias(n) for n in names], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
