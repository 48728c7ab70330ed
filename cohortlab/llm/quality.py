"""Document quality scores from learned subword embeddings.

Every word, every pair of neighbouring words and every character n-gram inside a
word is hashed to a row of an embedding table.  A document is the mean of its rows; a softmax layer on top
gives the probability of label 1.  Table and layer are trained together by
stochastic gradient descent on labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortlab.llm.tables import free_name

BUCKETS = 1 << 17
NGRAMS = (3, 4)
PIECE = 1 << 20
_MIX = np.uint32(2654435761)
#: One odd multiplier for each place in a word.
_PLACES = (np.random.default_rng(7).integers(0, 1 << 32, 64, dtype=np.uint32) | np.uint32(1)).astype(np.uint32)


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _MIX) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Embedding rows of the words, word pairs and character n-grams of a text, in pieces.
    White space marks the ends of a word in its n-grams."""
    text, start = text or "", 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and not text[end].isspace():
            end += 1
        chars = np.frombuffer(f" {text[start:end]} ".encode("utf-32-le", "replace"), np.uint32)
        start = end
        inside = chars > 32
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begin, stop = edge[::2], edge[1::2]
        if not len(begin):
            continue
        place = (np.arange(len(chars)) - np.repeat(np.append(0, begin), np.diff(np.concatenate(([0], begin, [len(chars)]))))) & 63
        weighted = np.where(inside, chars * _PLACES[place], np.uint32(0))
        words = np.add.reduceat(weighted, begin, dtype=np.uint32) ^ (stop - begin).astype(np.uint32)
        yield _rows(words)
        # Pairs of words are hashed by their difference, so all repeated words share row 0.
        yield _rows(words[1:] ^ words[:-1])
        chars = np.where(inside, chars, np.uint32(32))
        for n in NGRAMS:
            gram = chars[: len(chars) - n + 1]
            whole = np.ones(len(gram), bool)
            for k in range(1, n):
                gram = gram * np.uint32(16777619) ^ chars[k : len(chars) - n + 1 + k]
                if k < n - 1:
                    whole &= inside[k : len(chars) - n + 1 + k]
            yield _rows(gram[whole] + np.uint32(n))


def pack(text: str | None) -> bytes:
    """The different embedding rows of a text and their counts, for ``unpack``.  The steps
    from row to row are small numbers, so this takes a fraction of the arrays' memory."""
    rows, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *subwords(text)]), return_counts=True)
    return zlib.compress(np.stack([np.diff(rows, prepend=0), counts]).astype("<u4").tobytes(), 1)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zlib.decompress(packed), "<u4").reshape(2, -1)
    return np.cumsum(steps, dtype=np.uint32), counts.astype(np.float32)


@dataclass
class QualityModel:
    """``weight`` and ``bias`` give, for each embedding row, what it adds to the
    difference of the two softmax inputs; a document's difference is their mean."""

    weight: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without words has that of the bias alone."""
        total, count = 0.0, 0
        for rows in subwords(text):
            total += float(self.weight[rows].sum(dtype=np.float64))
            count += len(rows)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -700, 700))))


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], dim: int = 10, epochs: int = 5, rate: float = 5.0, seed: int = 1) -> QualityModel:
    """Fit on (label, embedding rows, their counts).  Without examples, or with one
    label only, every score is the share of label 1, kept off 0 and 1."""
    share = (sum(y for y, _, _ in examples) + 1) / (len(examples) + 2)
    if not 0 < sum(y for y, _, _ in examples) < len(examples):
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            label, rows, counts = examples[k]
            parts = (counts / max(counts.sum(), 1)).astype(np.float32)
            mean = parts @ table[rows]
            out = mean @ layer + bias
            odds = np.exp(out - out.max())
            error = odds / odds.sum()
            error[label] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * error
            table[rows] -= step * np.outer(parts, back)
            done += 1
    return QualityModel(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_documents: int = 4000) -> QualityModel:
    """Train on labelled documents.

    At most ``max_documents`` labels are used, those with the smallest hash of their
    id; the whole text of each counts.  Their subword counts are gathered on the
    driver, where the model is trained.  Null labels and null ids are left out."""
    some = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    some = some.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    some = some.orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array((pack(text.as_py()) for text in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["label", "packed"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(some), "id").select("label", "text")
    examples = [(r.label, *unpack(r.packed)) for r in chosen.mapInArrow(run, "label int, packed binary").collect()]
    examples.sort(key=lambda x: (x[0], len(x[1]), x[1][:8].tobytes(), x[2][:8].tobytes()))
    return train(examples)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with column ``out`` added, the model's probability of label 1 for the
    whole text; a column that already has this name is replaced."""
    docs = docs.drop(out)
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast((model.weight, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = QualityModel(*shared.value)
        for batch in batches:
            scores = pa.array((scorer.score(t.as_py()) for t in batch.column(at)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, out])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(out, DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more."""
    name = free_name(docs, "score")
    return score_quality(docs, model, text_col, name).where(F.col(name) >= least).drop(name)
