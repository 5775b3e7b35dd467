"""Folder operations and scratch space on any file system Spark is configured for."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORK_PREFIX = "_work-"

# Paths this process published by renaming a work folder. No other published path is ever deleted.
_published_by_process: set[str] = set()


class Folder:
    """A directory path accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._in_work_folder = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._in_work_folder = self._in_work_folder
        return child

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified URI, as the catalog requires."""
        fs, path = self._resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def names(self, prefix: str = "") -> list[str]:
        """List the sorted entry names that start with `prefix`; empty if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch the listing from the JVM as one string, since a Py4J call per entry would be slow.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (entry.rpartition("/")[2] for entry in listing.split("\0") if entry)
        return sorted(name for name in names if name.startswith(prefix))

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def rename_to(self, target: Folder) -> None:
        """Move the folder with a single rename. The target must not exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(
                f"cannot publish {target.path}; is another job writing there?"
            )
        if self._in_work_folder:
            _published_by_process.add(target.path)

    def own_subfolders(self) -> list[Folder]:
        """Return the subfolders that this process wrote and published."""
        owned_paths = (
            path
            for path in list(_published_by_process)
            if path.rpartition("/")[0] == self.path
        )
        return [Folder(self.spark, path) for path in sorted(owned_paths)]

    def remove_if_own(self) -> None:
        """Delete the folder only if this process wrote and published it."""
        if self.path in _published_by_process:
            fs, path = self._resolve()
            fs.delete(path, True)
            _published_by_process.remove(self.path)

    @contextmanager
    def work_folder(self) -> Iterator[Folder]:
        """Yield a new hidden subfolder, deleted on exit unless it was renamed into place."""
        folder = (self / f"{WORK_PREFIX}{uuid4().hex}").create()
        folder._in_work_folder = True
        try:
            yield folder
        finally:
            fs, path = folder._resolve()
            fs.delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in a new subfolder and read it back, so it is computed only once.

        Unlike a cache, the copy survives executor loss, and Spark knows its actual size when
        planning broadcast joins.
        """
        path = (self / uuid4().hex).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="somnolake-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path in the shared folder for results read after the job returns."""
    return shared_folder(spark) / f"somnolake-{uuid4().hex}"


def run_with_work_folder(
    spark: SparkSession, job: Callable[[Folder], DataFrame]
) -> DataFrame:
    """Run `job` with a temporary folder for intermediate data, retaining only its result."""
    with shared_folder(spark).work_folder() as work_dir:
        return scratch_folder(spark).keep(job(work_dir))
