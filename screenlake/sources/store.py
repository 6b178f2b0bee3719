"""The lake store: bronze, silver, gold and dashboard tables as Parquet folders under one root.

Layout under ``root``::

    bronze/<epoch>/<feed>/_batch=<n>/    bronze rows; -1 is the full load, n >= 0 a stream batch
    silver/<epoch>/<dataset>/            silver tables, rewritten in full on every refresh
    gold/<epoch>/<dataset>/              gold tables
    dashboard/<epoch>/<dataset>/         figures for the dashboard
    _state/epoch/                        ids of the full loads, the newest is current
    _state/checkpoints/<epoch>/<feed>/   stream resume points of that full load

A full load starts a new epoch with empty layers and becomes current when its
bronze tables are complete.  If it dies before that, the previous epoch goes on
unchanged.  Tables and resume points of earlier epochs are left behind unused
instead of being deleted.  Before the first load the epoch part is absent.  Every stream batch overwrites its own ``_batch`` folder, which
makes a replayed batch idempotent.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "_batch"
FULL_LOAD_BATCH = -1
_REWRITES = "_state/rewrites"
LAYERS = ("bronze", "silver", "gold", "dashboard")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private temporary one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used
    as is.  A local session without the setting gets a fresh folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="screenlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the checkpoint folder for one job's stored tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/screenlake-{label}-{uuid.uuid4().hex[:12]}"


class LakeStore:
    """Path-addressed Parquet tables for the layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._epoch: str | None = None

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS and not layer.startswith("_"):
            raise ValueError(f"unknown layer {layer!r}")
        epoch = self.current_epoch() if layer in LAYERS else None
        return f"{self.root}/{layer}/{epoch}/{name}" if epoch else f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a stored table with ``df`` and return the stored table, read back."""
        df.write.mode("overwrite").parquet(self.path(layer, name))
        return self.read(layer, name)

    def publish(self, layer: str, name: str, comment: str, database_prefix: str) -> str:
        """Register a stored table in the session catalog with a comment and its layer.

        The table is external (it points at the stored folder) in database
        ``<prefix>_<layer>`` and carries the table property ``quality=<layer>``.
        Returns the qualified table name.
        """
        database = f"{database_prefix}_{layer}"
        table = f"{database}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(
            table, path=self.path(layer, name), source="parquet", description=comment
        )
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('quality' = '{layer}')")
        return table

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def _file_system(self, path: str) -> tuple:
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def exists(self, layer: str, name: str) -> bool:
        fs, path = self._file_system(self.path(layer, name))
        return bool(fs.exists(path))

    def folders(self, path: str) -> list[str]:
        """Names of what lies in a folder of the lake; none if it does not exist."""
        fs, folder = self._file_system(f"{self.root}/{path}")
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def rewrite(self, path: str, keep: Column) -> None:
        """Leave only the rows that meet ``keep`` in the files under ``path`` (relative to the root).

        These rows are complete in a spare folder before the old files go, and
        :meth:`finish_rewrites` completes a rewrite that died in between.
        """
        spare = f"{self.root}/{_REWRITES}/{path.replace('/', '~')}"
        self.spark.read.parquet(f"{self.root}/{path}").where(keep).write.mode("overwrite").parquet(spare)
        self.spark.read.parquet(spare).write.mode("overwrite").parquet(f"{self.root}/{path}")
        fs, folder = self._file_system(spare)
        fs.delete(folder, True)

    def finish_rewrites(self) -> None:
        for name in self.folders(_REWRITES):
            if "_SUCCESS" in self.folders(f"{_REWRITES}/{name}"):
                target = name.replace("~", "/")
                self.spark.read.parquet(f"{self.root}/{_REWRITES}/{name}").write.mode("overwrite").parquet(f"{self.root}/{target}")
                self.rewrite(target, F.lit(True))

    def recorded(self, name: str, work: Callable[[], DataFrame]) -> DataFrame:
        """The result of a piece of work that is done once: later calls read what the first one recorded.

        The record only counts when it is complete, so work that died is done again.
        """
        if self.exists("_state", f"{name}/_SUCCESS"):
            return self.read("_state", name)
        return self.write(work().coalesce(1), "_state", name)

    # Bronze tables carry a batch partition so batch and stream writers never collide.

    def bronze_path(self, feed: str) -> str:
        return self.path("bronze", feed)

    def write_bronze_full(self, df: DataFrame, feed: str) -> None:
        """Replace the whole bronze table (all batches) with a full load."""
        (
            df.withColumn(BATCH_COLUMN, F.lit(FULL_LOAD_BATCH))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.bronze_path(feed))
        )

    def write_bronze_batch(self, df: DataFrame, feed: str, batch_id: int | str) -> None:
        """Write one stream batch into its own partition, replacing an earlier attempt."""
        df.write.mode("overwrite").parquet(f"{self.bronze_path(feed)}/{BATCH_COLUMN}={batch_id}")

    def read_bronze(self, feed: str, schema: StructType | None = None) -> DataFrame:
        """All bronze rows of a feed, older batches reading newly added columns as NULL.

        Without ``schema`` the columns are merged from the footers of all
        files, so give it where they are known.
        """
        reader = self.spark.read.schema(schema) if schema else self.spark.read.option("mergeSchema", "true")
        df = reader.parquet(self.bronze_path(feed))
        return df.drop(*[c for c in df.columns if c.startswith("_")])

    # Resume state: one epoch per full load.

    def current_epoch(self) -> str | None:
        if self._epoch is None and self.exists("_state", "epoch"):
            newest = self.read("_state", "epoch").agg(F.max(F.struct("started", "epoch"))).first()[0]
            self._epoch = newest.epoch if newest else None
        return self._epoch

    def open_epoch(self) -> str:
        """Start an epoch that only this store object writes to until it is made current."""
        self._epoch = uuid.uuid4().hex
        return self._epoch

    def make_current(self) -> None:
        """Switch every later reader to this store's epoch; one appended file decides."""
        row = self.spark.createDataFrame([(time.time_ns(), self._epoch)], "started long, epoch string")
        row.coalesce(1).write.mode("append").parquet(self.path("_state", "epoch"))

    def start_epoch(self) -> str:
        epoch = self.open_epoch()
        self.make_current()
        return epoch

    def checkpoint_path(self, epoch: str, name: str) -> str:
        return f"{self.root}/_state/checkpoints/{epoch}/{name}"
