"""Streaming readers for the registrar feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.raw import RAW_SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` found at ``path``.

    ``path`` is either a folder of the table's files or one Parquet file; a
    single file is read through its parent folder with a file-name filter.
    The stream uses the table's declared schema.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def table_location(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"
