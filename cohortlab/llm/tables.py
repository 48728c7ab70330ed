"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources import new_run_dir

_SPACE = re.compile(rb"[\t-\r ]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    Later steps then read fixed rows, whatever executors are lost."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Rows that the driver already holds as a table marked for broadcast."""
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))))


def text_key(id_col: str, text_col: str) -> Column:
    """The id of a row and a hash of its text: rows that share an id, or have none, are
    still told apart by what they say."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data`` (runs of bytes other than ASCII white space), in
    lists of about ``size`` bytes, so a huge text is never split all at once."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + size) if start + size < len(data) else None
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def made_once(shared: Broadcast, build: Callable[..., Any]) -> Any:
    """``build(*arguments)`` for a broadcast list [arguments].

    The result is added to the list, so a Python worker makes it for its first task
    and finds it there, with all that it remembers, for the later ones."""
    if len(shared.value) == 1:
        shared.value.append(build(*shared.value[0]))
    return shared.value[1]
