"""Session-level helpers: shared checkpoint storage and lineage cuts.

Iterative jobs (tree growing, neighbour search, streaming sinks) write
intermediate tables to the shared folder named by ``spark.checkpoint.dir`` so
that a lost executor never forces a recomputation from the raw input.  The
folder is read from the session; only when it is unset in a single-process
session (tests, a laptop) is a fresh temporary folder taken.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    Raises ``ValueError`` when it is unset on a cluster: a temporary folder
    there would be a different disk on every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="staffcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one job's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used between the rounds of iterative jobs so plans stay short and a lost
    executor re-reads the written table instead of replaying every round.
    A written table, unlike ``Dataset.checkpoint``, does not carry the origin
    plan along, so plans do not grow from round to round.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a job's result as Parquet table ``name`` and return it as written.

    The table goes to ``out_dir``, where it must not exist yet, or else to a
    new folder under the checkpoint folder.
    """
    path = os.path.join(out_dir, name) if out_dir else scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Stages:
    """Intermediate tables of one job, each deleted as soon as it is spent.

    ``write`` stores a table like ``cut_lineage`` and ``drop`` deletes tables
    that this object wrote; a table that a returned result still reads must
    not be dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._job = job
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, self._job)
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((stored, path))
        return stored

    def drop(self, *frames: DataFrame) -> None:
        """Delete the files of ``frames``, which this object wrote earlier."""
        spent = [path for stored, path in self._written if any(stored is f for f in frames)]
        self._written = [(s, path) for s, path in self._written if path not in spent]
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        for path in spent:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
