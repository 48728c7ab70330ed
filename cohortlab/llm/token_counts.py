"""How many tokens a text has, by byte-pair merging without making the tokens.

A text starts as one symbol for each character.  The neighbouring pair of lowest rank
is merged, again and again, until no pair has a rank; of equal ranks the first in the
text goes first.  A heap holds the pairs and a linked list the neighbours.  The count
is the number of symbols at the start less the number of merges, so no token is named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from cohortlab.llm.tables import made_once

SPACE = "▁"
_RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class MergeCounter(dict):
    """Counts tokens by ``ranks`` (merged text: rank) and remembers short stretches.

    ``single`` holds the characters that are tokens; any other character counts as its
    UTF-8 bytes.  White space is written as ``SPACE`` and may only begin a token, so
    texts can be cut before it.  Memory is bounded by ``most`` remembered stretches."""

    def __init__(self, ranks: dict[str, int], single: frozenset[str], most: int = 1_000_000):
        self.ranks, self.single, self.most = ranks, single, most
        self.cut = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ranks)

    def __missing__(self, stretch: str) -> int:
        count = self.merge(stretch)
        if len(stretch) <= 40:
            if len(self) >= self.most:
                self.clear()
            self[stretch] = count
        return count

    def merge(self, stretch: str) -> int:
        """Tokens of ``stretch``, by merging."""
        symbols, size, ranks = list(stretch), len(stretch), self.ranks
        count = size
        if not self.single.issuperset(symbols):
            count += sum(len(c.encode()) - 1 for c in symbols if c not in self.single)
        # A pair stands in the heap as one number: its rank, then its place.
        heap = [ranks[pair] << 32 | k for k, pair in enumerate(map(add, stretch, stretch[1:])) if pair in ranks]
        heapify(heap)
        before, after = list(range(-1, size)), list(range(1, size + 1))
        symbols.append("")
        while heap:
            first = heappop(heap)
            k = first & 0xFFFFFFFF
            n = after[k]
            pair = symbols[k] + symbols[n]
            if not symbols[n] or not symbols[k] or ranks.get(pair) != first >> 32:
                continue  # one of the two has been merged since
            symbols[k], symbols[n] = pair, ""
            count -= 1
            after[k] = n = after[n]
            before[n] = k
            if (right := pair + symbols[n]) in ranks and n < size:
                heappush(heap, ranks[right] << 32 | k)
            if (n := before[k]) >= 0 and (left := symbols[n] + pair) in ranks:
                heappush(heap, ranks[left] << 32 | n)
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, with the space that the tokenizer puts before it."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.cut:
            return self.merge(text)
        return sum(map(self.__getitem__, _RUNS.findall(text)))


def piece_merges(model_file: str | Path) -> MergeCounter:
    """The merges of a SentencePiece BPE model that falls back to bytes and leaves texts
    as they are."""
    model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    plain = [k for k in range(model.vocab_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    order = {score: n for n, score in enumerate(sorted({model.get_score(k) for k in plain}, reverse=True))}
    pieces = {model.id_to_piece(k): order[model.get_score(k)] for k in plain}
    single = frozenset(p for p in pieces if len(p) == 1)
    return MergeCounter({p: rank for p, rank in pieces.items() if len(p) > 1}, single)


def count_tokens(docs: DataFrame, merges: MergeCounter, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with column ``out`` added, the number of tokens of the whole text.

    Null and empty texts have none.  Every row is counted by itself, repeated ones
    too; a column that already has the name ``out`` is replaced."""
    docs = docs.drop(out)
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast([(merges.ranks, merges.single, merges.most)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = made_once(shared, MergeCounter)
        for batch in batches:
            counts = pa.array((counter.count(t.as_py()) for t in batch.column(at)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, out])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(out, LongType())]))
