"""Result tables in the session's shared work folder.

Jobs that "write a table" write Parquet under the folder named by the
session's ``spark.checkpoint.dir`` -- the location every executor of a cluster
can reach -- in a fresh sub-folder per run, and read the result back.  Reading
back cuts the lineage, so a lost executor never forces a recomputation of the
whole upstream plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    It is the session's checkpoint folder.  When none is configured and the
    session runs in local mode, a fresh temporary folder is set; on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{work_root(spark)}/cohortlab/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty partitioned table has no file to take the schema from.
    last = partition_by or []
    fields = [f for f in df.schema if f.name not in last] + [df.schema[c] for c in last]
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)
