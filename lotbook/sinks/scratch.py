"""Intermediate results that outlive the executors which computed them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotbook.session import shared_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return a scan of the copy.

    The plan behind ``df`` runs exactly once, later steps read only the columns
    they need, and a lost executor costs a reread instead of a recomputation.
    The copy is removed when the session's JVM ends.
    """
    return Latest(label).keep(df)


class Latest:
    """The intermediate results of a job in which each replaces the one before.

    The copy before is removed once the next is written, so a job of many steps
    takes the space of two.
    """

    def __init__(self, label: str):
        self.label, self._folder = label, None

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``materialize`` does, then remove what this object kept before."""
        spark = df.sparkSession
        path = f"{shared_dir(spark)}/scratch/{self.label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        files.deleteOnExit(folder)
        before, self._folder = self._folder, folder
        if before is not None:
            files.delete(before, True)
        return spark.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one for the tables that a run of a job keeps."""
    return f"{shared_dir(spark)}/jobs/{name}/{uuid.uuid4().hex}"
