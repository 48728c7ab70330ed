"""A stored table that is kept up from a log of arriving rows.

Rows are appended to the log and cost what they hold.  Now and then the log is folded
into a settled table with one row per key.  A fold writes a new table beside the old one
and ends a generation: later rows go to the next part of the log.  Readers take the
newest complete table and the part of the log that came after it, so they never read
rows that are settled, and a fold that fails half-way changes nothing.

One writer at a time may append or fold.  Superseded tables and parts are left in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GENERATION = "geracao"
OPEN_FILES = 4  # of one task that appends rows


def _names(spark: SparkSession, folder: str, marker: str = "") -> list[str]:
    """What lies in ``folder``, and in it ``marker`` if one is given."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{marker}" if marker else f"{folder}/*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted((f.getPath().getParent() if marker else f.getPath()).getName() for f in found)


def newest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The current generation, and the settled table it began with (none at first)."""
    complete = _names(spark, f"{folder}/settled", "_SUCCESS")
    return (int(complete[-1].split("-")[0]), f"{folder}/settled/{complete[-1]}") if complete else (0, None)


def append_rows(rows: DataFrame, folder: str, log: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to the current part of the log.

    ``partition_by`` is for columns with a few values: a task keeps a file open for each
    one.  With one file at a time it would first hold and sort all its rows by them."""
    now, _ = newest(rows.sparkSession, folder)
    conf, files = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(files)
    conf.set(files, max(int(before), OPEN_FILES))
    try:
        rows.withColumn(GENERATION, F.lit(now)).write.mode("append").partitionBy(GENERATION, *partition_by).parquet(f"{folder}/{log}")
    finally:
        conf.set(files, before)


def read_log(spark: SparkSession, folder: str, log: str, schema: str) -> DataFrame:
    """Every row ever appended, copies included, with the generation it came in."""
    return spark.read.schema(f"{schema}, {GENERATION} int").parquet(f"{folder}/{log}")


def has_news(spark: SparkSession, folder: str, log: str) -> bool:
    """Whether rows came after the newest settled table."""
    return f"{GENERATION}={newest(spark, folder)[0]}" in _names(spark, f"{folder}/{log}")


def settle(table: DataFrame, folder: str) -> DataFrame:
    """Store ``table``, which holds all rows up to now, as the newest settled table."""
    now, _ = newest(table.sparkSession, folder)
    path = f"{folder}/settled/{now + 1:09d}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
