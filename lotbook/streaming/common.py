"""Shared pieces of the streaming jobs.

Every stream writes through ``foreachBatch``. Spark's checkpoint gives each
micro-batch a stable epoch id and replays an epoch whose commit was not
recorded; the sinks below make such a replay harmless: staged rows are
committed as the part named after the epoch (a replay replaces it), and state
tables are merged with idempotent rules (latest version wins), so the final
tables are the same whatever the micro-batch boundaries, stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file
    as a glob matching exactly that file (the source lists folders or globs)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a landed Parquet table (file or folder of files) as a stream."""
    path = stream_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    A later call with the same checkpoint resumes after the last committed
    micro-batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def schema_of(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema
