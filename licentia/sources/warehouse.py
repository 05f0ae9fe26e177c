"""Atomic publishing of tables and a record of completed build steps.

Each publish writes a new version folder of Parquet files; only after Spark
has committed that write is a one-line entry appended to the commit log. A
reader resolves a table name through the log, so a table is either its old
version or its new one, never a partly written folder, and a write that is
stopped half-way leaves the published table untouched. Old versions are kept
(they are the previous states of the table); removing them is left to the
storage retention policy.

The warehouse root comes from the caller or from the session's
``spark.sql.warehouse.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),         # 'table' or 'step'
    T.StructField("name", T.StringType()),         # 'namespace.table' or step name
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


# Log entries without the name, which is the folder they are filed under.
_ENTRY_SCHEMA = T.StructType([f for f in LOG_SCHEMA.fields if f.name != "name"])
# Names written as folder names unchanged (no characters a path would escape).
_PLAIN_NAME = re.compile(r"[A-Za-z0-9_.-]+")


def default_root(spark: SparkSession) -> str:
    """Folder for published tables: a subfolder of the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/licentia"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context when missing.

    A cluster names shared storage in ``spark.checkpoint.dir``. When the
    setting is absent a folder under the warehouse is used on a local master;
    on any other, executors could not read each other's files there, so the
    job is refused.
    """
    context = spark.sparkContext
    if current := context.getCheckpointDir():
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = default_root(spark) + "/_checkpoints"
    context.setCheckpointDir(folder)
    return context.getCheckpointDir() or folder


def new_version() -> str:
    """Time-ordered unique version name."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Tables published atomically under one root, plus a step log for restarts."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._pending: list[tuple] | None = None
        self._log_lock = threading.Lock()

    # -- commit log -------------------------------------------------------
    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _append_log(self, kind: str, name: str, version: str, path: str | None,
                    run_id: str | None, row_count: int | None) -> None:
        row = (kind, name, version, path, run_id, row_count, datetime.now(timezone.utc).replace(tzinfo=None))
        if self._pending is not None:
            self._pending.append(row)
            return
        self._write_log([row])

    def _write_log(self, rows: list[tuple]) -> None:
        # One append, filed under each entry's name, so that looking up one
        # table reads only that table's entries however long the log grows.
        # Appends are serialized: two jobs writing into one folder at once
        # would share the committer's temporary folder.
        with self._log_lock:
            (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
             .write.partitionBy("name").mode("append").json(self.log_path))

    def begin_step(self) -> None:
        """Hold back log entries until ``record_step``, which commits them with the step."""
        self._pending = []

    def abandon_step(self) -> None:
        """Drop the held entries of a failed step; its tables never become current."""
        self._pending = None

    def _entries_of(self, name: str) -> DataFrame:
        """Log entries filed under one name; the other names' folders are not listed."""
        if not _PLAIN_NAME.fullmatch(name):
            return self.log().where(F.col("name") == name)
        try:
            return (self.spark.read.schema(_ENTRY_SCHEMA).json(f"{self.log_path}/name={name}")
                    .withColumn("name", F.lit(name)))
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _latest(self, kind: str, name: str, run_id: str | None = None):
        log = self._entries_of(name).where(F.col("kind") == kind)
        if run_id is not None:
            log = log.where(F.col("run_id") == run_id)
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    # -- tables -----------------------------------------------------------
    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                      run_id: str | None = None, count: bool = False) -> str:
        """Write ``df`` as a new version of table ``name``, make it current, return its path.

        With ``count`` the row count (read from the Parquet footers) is kept
        in the log entry. Safe to call from several threads at once.
        """
        version = new_version()
        path = f"{self.root}/{name.replace('.', '/')}/v={version}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count() if count else None
        self._append_log("table", name, version, path, run_id, rows)
        return path

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                run_id: str | None = None, count: bool = False) -> DataFrame:
        """Write ``df`` as a new version of table ``name``, make it current and read it back."""
        return self.spark.read.parquet(self.write_version(df, name, partition_by, run_id, count))

    def run_entries(self, run_id: str) -> tuple[set[str], dict[str, str]]:
        """Steps completed by a run and the latest table paths it published, in one read."""
        rows = self.log().where(F.col("run_id") == run_id).orderBy("version").collect()
        steps = {r.name for r in rows if r.kind == "step"}
        paths = {r.name: r.path for r in rows if r.kind == "table"}
        return steps, paths

    def location(self, name: str) -> str | None:
        entry = self._latest("table", name)
        return entry.path if entry else None

    def table(self, name: str) -> DataFrame:
        """The current version of a published table."""
        path = self.location(name)
        if path is None:
            raise LookupError(f"table {name} has not been published under {self.root}")
        return self.spark.read.parquet(path)

    def row_count(self, name: str) -> int | None:
        entry = self._latest("table", name)
        return entry.row_count if entry else None

    # -- steps ------------------------------------------------------------
    def record_step(self, run_id: str, step: str) -> None:
        """Mark a step complete; tables it published become current in the same log append."""
        pending, self._pending = self._pending or [], None
        row = ("step", step, new_version(), None, run_id, None, datetime.now(timezone.utc).replace(tzinfo=None))
        self._write_log(pending + [row])

    def completed_steps(self, run_id: str) -> set[str]:
        rows = (self.log().where((F.col("kind") == "step") & (F.col("run_id") == run_id))
                .select("name").distinct().collect())
        return {r.name for r in rows}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation under a session-wide name without storing it."""
    df.createOrReplaceTempView(name)
    return df
