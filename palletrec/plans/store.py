"""Where jobs keep their outputs.

A ``Store`` is a folder of Parquet tables.  Writes replace a table whole, and a
job reads the table back from storage rather than reusing the lazy plan, which
cuts lineage: a lost executor re-reads stored files instead of recomputing the
chain from the raw feeds.

Each write goes to a new version folder under the table's name, and only then does
a small pointer file name it.  So results read earlier keep the files they
stand on while another query replaces the table, and a write that stops half-way
leaves the current version in place.  Old versions are never removed here; a
deployment expires them by age once no reader can still need them.

The root comes from, in order: the ``root`` argument, the session setting
``spark.palletrec.store``, or a ``palletrec`` folder under the session's
``spark.checkpoint.dir`` -- the shared folder a cluster names for durable
intermediate data.  A session on one machine may set neither and then uses its
SQL warehouse folder; a cluster must set one.  Each input folder gets its own
namespace, so runs over different inputs never overwrite each other.  The
namespace also carries the format of the stored state (landed lines, restart
markers, stream progress), which changes only when stored tables of an
earlier release can no longer be read or continued.
"""

from __future__ import annotations

import hashlib
import logging
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


log = logging.getLogger(__name__)

STATE_FORMAT = 2
# Unless the session names another codec.  Feeds and reports repeat a row once per receiving
# location, which this one stores in far fewer bytes than Spark's default.
CODEC = "zstd"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Under a table's folder: its versions, and a pointer to each complete one.
VERSIONS, CURRENT = "_versions", "_current"


class FeedMissing(RuntimeError):
    """A job needs a stored table that has not been written yet."""


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def default_root(spark: SparkSession) -> str:
    explicit = spark.conf.get("spark.palletrec.store", None)
    if explicit:
        return explicit
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return _join(checkpoint, "palletrec")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.palletrec.store or spark.checkpoint.dir to a folder that "
                         "the driver and all executors share")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "palletrec")


def namespace_for(tables_dir: str) -> str:
    """A stable folder name for the outputs derived from one input folder."""
    full = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(full.rstrip("/")) or "tables"
    return f"{base}-{digest}-v{STATE_FORMAT}"


def input_version(*inputs: DataFrame) -> str:
    """A digest of the files behind some tables: name, size and time of change,
    so that a file replaced under its old name counts as new input."""
    digest = hashlib.sha1()
    for df in inputs:
        spark = df.sparkSession
        jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
        for name in sorted(df.inputFiles()):
            path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
            status = path.getFileSystem(conf).getFileStatus(path)
            digest.update(f"{name} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


class Store:
    """A folder of stored tables for one input."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str, root: str | None = None) -> "Store":
        base = root or default_root(spark)
        return cls(spark, _join(base, namespace_for(tables_dir)))

    def path(self, *parts: str) -> str:
        return _join(self.root, *parts)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return it read back."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option("compression", self.spark.conf.get(CODEC_SETTING, CODEC))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, VERSIONS, version))
        self._point(name, version)
        log.info("stored %s, version %s", self.path(name), version)
        return self.read(name)

    def _files(self, path: str):
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        place = hadoop.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _point(self, name: str, version: str) -> None:
        """Makes a complete version the current one: an empty file named after it."""
        files, pointer = self._files(self.path(name, CURRENT, version))
        files.create(pointer, True).close()

    def current_path(self, name: str) -> str:
        """Folder of the latest complete version; the table's own for one written in place."""
        files, pointers = self._files(self.path(name, CURRENT))
        if not files.exists(pointers):
            return self.path(name)
        latest = max(status.getPath().getName() for status in files.listStatus(pointers))
        return self.path(name, VERSIONS, latest)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table; ``FeedMissing`` when it was never written.
        Partitioned tables pass their ``schema``: one written empty has no
        files to infer it from."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(self.current_path(name))
        except AnalysisException as exc:
            raise FeedMissing(f"stored table {name!r} not found under {self.root}") from exc

    def exists(self, name: str, schema: StructType | None = None) -> bool:
        try:
            self.read(name, schema)
            return True
        except FeedMissing:
            return False
