"""Published tables: versioned Parquet directories with an append-only catalog.

Every write goes to a fresh version directory. A version becomes visible only when
its catalog marker is written, and the marker is written after all data of a
publish has been committed. A failed or interrupted job therefore leaves the
previously published tables readable, and a group of tables written in one
`publish` call appears all together or not at all. Old versions are kept; the
store never deletes data.

The root must be a folder every executor can reach (HDFS, object storage or, in
local runs, a local folder). `workspace(spark)` derives one from
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in `spark.checkpoint.dir`.

    Only a local-mode session without that setting gets a fresh local folder
    as its checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    root = root or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-"))
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root, e.g. for a warehouse or a stream."""
    return "/".join([checkpoint_root(spark), "turnstile", *parts])


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _data_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    @property
    def _catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def publish(self, tables: dict[str, DataFrame], version: str | None = None) -> str:
        """Write all tables, then make them visible together. Returns the version."""
        with self.begin(version) as pub:
            for name, df in tables.items():
                pub.write(name, df)
        return pub.version

    def begin(self, version: str | None = None) -> "Publication":
        """Start a publication: tables written through it stay invisible to
        readers until it is committed (on leaving a `with` block without error)."""
        return Publication(self, version or new_version())

    def catalog(self) -> DataFrame:
        """(table_name, version) of every publish, or an empty frame."""
        try:
            df = self.spark.read.parquet(self._catalog_path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return self.spark.createDataFrame([], "table_name string, version string")
            raise
        return df.select("table_name", F.col("version").cast("string"))

    def versions(self) -> dict[str, str]:
        """Latest published version of every table (a small, bounded collect)."""
        rows = self.catalog().groupBy("table_name").agg(F.max("version").alias("v")).collect()
        return {r["table_name"]: r["v"] for r in rows}

    def read_before(self, name: str, version: str) -> DataFrame | None:
        """The latest version of `name` published before `version`, or None.

        A step that is re-run under the same version therefore starts from the
        same state as its first attempt."""
        rows = (
            self.catalog()
            .filter((F.col("table_name") == name) & (F.col("version") < F.lit(version)))
            .agg(F.max("version"))
            .collect()
        )
        v = rows[0][0] if rows else None
        return None if v is None else self.spark.read.parquet(self._data_path(name, v))

    def exists(self, name: str) -> bool:
        return name in self.versions()

    def read(self, name: str, schema=None) -> DataFrame:
        v = self.versions().get(name)
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has not been published under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._data_path(name, v))



class Publication:
    """Tables written under one version, published together by `commit()`."""

    def __init__(self, store: TableStore, version: str):
        self.store = store
        self.version = version
        self.names: list[str] = []

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a table of this publication and return it read back, so later
        tables of the same run build on stored data instead of recomputing."""
        path = self.store._data_path(name, self.version)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.names.append(name)
        return self.store.spark.read.parquet(path)

    def commit(self) -> None:
        marker = self.store.spark.createDataFrame([(n,) for n in self.names], "table_name string")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.store._catalog_path}/version={self.version}")

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is None:
            self.commit()
