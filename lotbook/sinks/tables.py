"""Table sinks with atomic replacement.

A table lives in a root folder. Each write goes to a fresh version folder and
becomes visible only when a small pointer file naming it is renamed into place, so a
failed job leaves the previous version in place and readers never see half a
write. Superseded versions stay, unless the table is told how many to keep.
A table may also be split into parts (for example one per harvest run); each
part is replaced on its own, or many in one commit.

File-system calls go through Hadoop's FileSystem, so the same code works on
local disk, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE = "_all"
#: Folder name that Spark gives the rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small file (fails if it exists)."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create ``folder/name`` in one step: written under a hidden name, then renamed."""
    hidden = f"{folder}/_{uuid.uuid4().hex}"
    write_text(spark, hidden, text)
    source, fs = _fs(spark, hidden)
    if not fs.rename(source, _fs(spark, f"{folder}/{name}")[0]):
        raise OSError(f"could not publish {folder}/{name}")


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def create_empty(spark: SparkSession, folder: str):
    """A function that creates an empty file, given its name below ``folder``, and the folders on the way to it."""
    new_path, files = spark._jvm.org.apache.hadoop.fs.Path, _fs(spark, folder)[1]
    return lambda name: files.createNewFile(new_path(f"{folder}/{name}"))


def new_version_id() -> str:
    """Sortable, unique version name."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _part_name(part) -> str:
    return WHOLE if part is None else _escape(part)


class VersionedTable:
    """A Parquet table replaced by pointer commits, as a whole or per part.

    With ``keep``, a commit removes versions that this run wrote itself, but for
    the latest ``keep`` of the same part. The current version always stays, and
    so do those that earlier runs left.
    """

    #: What this run has committed with ``keep``, oldest first: pointer folder -> (version, path).
    _written: dict[str, list[tuple[str, str]]] = {}

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("the current version has to be kept")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep

    def _pointer_dir(self, part) -> str:
        return f"{self.root}/_pointers/{_part_name(part)}"

    def commit(self, df: DataFrame, part=None, partition_by=None, extra: dict | None = None, finish=None) -> str:
        """Write ``df`` as the new content of the table (or of ``part``).

        ``extra`` maps names starting with ``_`` to small DataFrames stored in
        the same version (hidden from readers of the data) and made current by
        the same pointer, for example the log of what the version contains.
        ``finish(path)`` may add to the version before it becomes current.
        """
        version = new_version_id()
        path = f"{self.root}/data/{_part_name(part)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        for name, side in (extra or {}).items():
            if not name.startswith("_"):
                raise ValueError("side tables of a version must start with '_'")
            side.write.mode("errorifexists").parquet(f"{path}/{name}")
        if finish:
            finish(path)
        make_dirs(self.spark, self._pointer_dir(part))
        publish_text(self.spark, self._pointer_dir(part), version, path)
        if self.keep is not None:
            self._retire(self._pointer_dir(part), version, path)
        return path

    def _retire(self, pointers: str, version: str, path: str) -> None:
        """Remember a version of this run and remove its own older ones, each pointer before its data."""
        own = self._written.setdefault(pointers, [])
        own.append((version, path))
        while len(own) > self.keep:
            old_version, old_path = own.pop(0)
            for name in (f"{pointers}/{old_version}", old_path):
                p, fs = _fs(self.spark, name)
                fs.delete(p, True)

    def commit_parts(self, df: DataFrame, part_col: str, parts: DataFrame | None = None) -> str:
        """Replace every part named in ``parts`` (default: those in ``df``) in one write and one commit.

        Rows are written once, partitioned by ``part_col``; then one file that
        lists the parts makes all of them current together. A part listed in
        ``parts`` without rows becomes empty. ``parts`` is one row per part (for
        example per run); NULL and '' are one part.
        """
        version = new_version_id()
        path = f"{self.root}/data/_parts/{version}"
        (df.withColumn("_part", F.col(part_col)).write.mode("errorifexists")
         .partitionBy("_part").parquet(path))
        names = (parts if parts is not None else df).select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("name")).distinct()
        written, folders = set(list_names(self.spark, path)), {}
        for row in names.toLocalIterator():
            folder = f"_part={_escape(row['name']) or NO_VALUE}"
            folders[row["name"]] = f"{path}/{folder if folder in written else '_empty'}"
        if f"{path}/_empty" in folders.values():
            self.spark.createDataFrame([], df.schema).write.parquet(f"{path}/_empty")
        make_dirs(self.spark, f"{self.root}/_commits")
        publish_text(self.spark, f"{self.root}/_commits", version, json.dumps(folders))
        if self.keep is not None:
            self._retire_commits(version, path)
        return path

    def _retire_commits(self, version: str, path: str) -> None:
        """Remove this run's older commits of parts, but for those that still hold a current part."""
        own = self._written.setdefault(f"{self.root}/_commits", [])
        own.append((version, path))
        current = self.current_paths()
        for old in own[:-self.keep]:
            if not any(p.startswith(f"{old[1]}/") for p in current):
                own.remove(old)
                for name in (f"{self.root}/_commits/{old[0]}", old[1]):
                    p, fs = _fs(self.spark, name)
                    fs.delete(p, True)

    def _current(self) -> dict[str, str]:
        """Path of the current version of every part."""
        latest = {}
        for version in list_names(self.spark, f"{self.root}/_commits"):
            if not version.startswith("_"):
                for part, path in json.loads(read_text(self.spark, f"{self.root}/_commits/{version}")).items():
                    latest[part] = (version, path)
        for part in list_names(self.spark, f"{self.root}/_pointers"):
            versions = [v for v in list_names(self.spark, f"{self.root}/_pointers/{part}") if not v.startswith("_")]
            name = unquote(part)
            if versions and (name not in latest or versions[-1] > latest[name][0]):
                latest[name] = (versions[-1], read_text(self.spark, f"{self.root}/_pointers/{part}/{versions[-1]}"))
        return {part: latest[part][1] for part in sorted(latest)}

    def part_names(self) -> list[str]:
        return list(self._current())

    def current_paths(self, parts=None) -> list[str]:
        """Paths of the current version of every part (or of the parts whose
        name ``parts`` accepts)."""
        return list(dict.fromkeys(path for part, path in self._current().items() if parts is None or parts(part)))

    def superseded_paths(self) -> list[str]:
        """Versions that are still stored though nothing in them is current."""
        current, data = self.current_paths(), f"{self.root}/data"
        stored = [f"{data}/{part}/{version}" for part in list_names(self.spark, data) for version in list_names(self.spark, f"{data}/{part}")]
        return [path for path in stored if not any(f"{p}/".startswith(f"{path}/") for p in current)]

    def read_side(self, name: str, schema) -> DataFrame:
        """A side table of the current (whole-table) version; empty if none."""
        paths = self.current_paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{paths[0]}/{name}")

    def exists(self) -> bool:
        return bool(self.current_paths())

    def read(self, schema=None, parts=None) -> DataFrame:
        """Current content (of the parts ``parts`` accepts, if given); an empty
        table with ``schema`` if nothing is committed."""
        paths = self.current_paths(parts)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)


def _escape(value) -> str:
    """Spark's escaping of partition values in folder names."""
    out = []
    for ch in str(value):
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append("%%%02X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)
