"""Parquet tables with atomic writes.

Rows are staged in a hidden folder and then committed with a single rename:

    <table>/version-00000002/batch-00000001/part-*.parquet
                             batch-00000002-<label>/part-*.parquet

An append adds a batch to the latest version, and a replace adds a version. Published files are
immutable, so an interrupted job leaves the table unchanged. A running reader's snapshot stays valid
through `RETAINED_OLD_VERSIONS` replacements; older versions are deleted only by the process that
wrote them. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.operators.frames import empty_frame, join_null_safe, union_all
from somnolake.operators.layout import prefilter_by_keys
from somnolake.storage.folders import WORK_PREFIX, Folder

VERSION = "version"
BATCH = "batch"
RETAINED_OLD_VERSIONS = 2
MAX_LOG_BATCHES = 32

LayoutTransform = Callable[[DataFrame], DataFrame]


def _format_entry_name(
    prefix: str, sequence_number: int, label: str | None = None
) -> str:
    return f"{prefix}-{sequence_number:08d}" + (f"-{label}" if label else "")


def _last_sequence_number(folder: Folder, prefix: str) -> int:
    return max(
        (int(name.split("-")[1]) for name in folder.names(f"{prefix}-")), default=0
    )


def current_version(root: Folder) -> Folder:
    """Return the latest version folder under `root`, or version 0 for appends if none exists."""
    return root / _format_entry_name(VERSION, _last_sequence_number(root, VERSION))


@contextmanager
def new_version(root: Folder) -> Iterator[Folder]:
    """Yield a staging folder that is committed as the current version if the block succeeds."""
    with root.work_folder() as work_dir:
        yield work_dir
        work_dir.rename_to(
            root / _format_entry_name(VERSION, _last_sequence_number(root, VERSION) + 1)
        )
    if len(root.own_subfolders()) > RETAINED_OLD_VERSIONS:
        remove_superseded(root, RETAINED_OLD_VERSIONS)


def remove_superseded(root: Folder, num_retained: int = 0) -> None:
    """Delete this process's data from all but the latest `num_retained` superseded versions."""
    owned_paths = {version.path for version in root.own_subfolders()}
    for name in root.names(f"{VERSION}-")[: -1 - num_retained]:
        version = root / name
        for batch in version.own_subfolders():
            batch.remove_if_own()
        # Any remaining batch other than the version's first was appended by another process.
        if version.path in owned_paths and len(version.names(f"{BATCH}-")) <= 1:
            version.remove_if_own()


def list_stale_paths(root: Folder) -> list[str]:
    """Return the paths of non-empty folders left by superseded versions and abandoned writes."""
    names = [*root.names(f"{VERSION}-")[:-1], *root.names(WORK_PREFIX)]
    return [(root / name).path for name in names if (root / name).names()]


def rebalanced(rows: DataFrame) -> DataFrame:
    """Rebalance the rows into as few evenly sized partitions as needed."""
    return rows.hint("rebalance")


class Table:
    """A table that supports append and replace. It reads as empty before the first write."""

    def __init__(self, root: Folder, schema: str):
        self.spark = root.spark
        self.root = root
        self.schema = schema
        # Tables are mostly IDs and hashes, which Spark's default codec, Snappy, compresses poorly.
        self.write_options = {"compression": "zstd"}

    def location(self) -> Folder:
        """Return the current version's folder, creating it if needed."""
        return current_version(self.root).create()

    def batches(self, label: str | None = None) -> list[str]:
        """List the current version's batch paths, oldest first, optionally filtered by `label`."""
        version = current_version(self.root)
        paths = [(version / name).path for name in version.names(f"{BATCH}-")]
        return [path for path in paths if label is None or path.endswith(f"-{label}")]

    def last_label(self) -> str | None:
        """Return the label of the latest labelled batch, if any."""
        names = current_version(self.root).names(f"{BATCH}-")
        return next(
            (label for name in reversed(names) for label in name.split("-", 2)[2:]),
            None,
        )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the batches at the given paths."""
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes do not change the result."""
        return self.scan(self.batches())

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append the rows as one batch and return them as stored. Empty input creates no batch.

        The write is skipped if a batch with this `label` exists, so replays are idempotent. The
        part of a label before its last dot identifies the writer; a table accepts only one writer.
        """
        if committed_paths := self._written_before(label):
            return self.scan(committed_paths)
        with self.root.work_folder() as work_dir:
            staged_batch = work_dir / BATCH
            self._write(rows, staged_batch)
            if self.scan([staged_batch.path]).isEmpty():
                return self.scan([])
            version = self.location()
            batch = version / _format_entry_name(
                BATCH, _last_sequence_number(version, BATCH) + 1, label
            )
            staged_batch.rename_to(batch)
        return self.scan([batch.path])

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with the rows and return them as stored."""
        with new_version(self.root) as version:
            self._write(rows, version / _format_entry_name(BATCH, 1, label))
        return self.read()

    def rewrite(self, transform: LayoutTransform) -> None:
        """Overwrite the table with the result of applying `transform` to its rows.

        The latest label is preserved, since a stream may replay that batch but no earlier one.
        """
        self.replace(transform(self.read()), self.last_label())

    def compact(self, layout_transform: LayoutTransform) -> None:
        """Compact multiple batches into one, laid out by `layout_transform`."""
        if len(self.batches()) > 1:
            self.rewrite(layout_transform)

    def _written_before(self, label: str | None) -> list[str]:
        if not label:
            return []
        writer_ids = {
            batch_label.rpartition(".")[0]
            for batch_label in (label, self.last_label() or label)
        }
        if len(writer_ids) > 1:
            raise RuntimeError(
                f"{self.root.path} was written by a stream with another checkpoint, so rows could "
                "be lost or doubled; restore that checkpoint or write to a new table"
            )
        return self.batches(label)

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        rows.select(self.scan([]).columns).write.options(**self.write_options).parquet(
            folder.path
        )


class LogTable(Table):
    """A table for frequent appends that compacts automatically once it reaches `max_batches`."""

    def __init__(
        self,
        root: Folder,
        schema: str,
        layout_transform: LayoutTransform = rebalanced,
        max_batches: int = MAX_LOG_BATCHES,
    ):
        super().__init__(root, schema)
        self.arrange = layout_transform
        self.max_batches = max_batches

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Like `Table.append`. Any compaction runs first, so these rows form the latest batch."""
        if len(self.batches()) >= self.max_batches and not self._written_before(label):
            self.compact(self.arrange)
        return super().append(rows, label)


class KeyedTable(Table):
    """A merge-on-read table in which a later batch replaces all rows for the keys it contains.

    An upsert therefore writes only the changes. Once the table reaches `max_batches`, the next
    upsert compacts the batches into a new version, which keeps reads cheap.
    """

    def __init__(
        self, root: Folder, schema: str, keys: Sequence[str], max_batches: int = 16
    ):
        super().__init__(root, schema)
        self.keys = list(keys)
        self.max_batches = max_batches
        # A lookup probes hundreds of keys at once, so Bloom filter false positives must be rare.
        self.write_options |= {
            f"parquet.bloom.filter.enabled#{self.keys[0]}": "true",
            f"parquet.bloom.filter.fpp#{self.keys[0]}": "0.0001",
            f"parquet.bloom.filter.candidates.number#{self.keys[0]}": "10",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": str(4 * 2**20),
        }

    def read(self) -> DataFrame:
        paths = self.batches()
        if len(paths) < 2:
            return self.scan(paths)
        return self._overlay(self.scan(paths[:1]), self._newest_per_key(paths[1:]))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in `keys`. Small lookups skip most of the data."""
        candidates = prefilter_by_keys(self.read(), keys, self.keys[0])
        return join_null_safe(
            candidates, keys.select(self.keys).distinct(), self.keys, "semi"
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert `rows`, replacing all stored rows with the same keys. Idempotent per `label`."""
        if len(self.batches()) < self.max_batches or self._written_before(label):
            self.append(rows, label)
            return
        with self.root.work_folder() as work_dir:
            self.replace(self._overlay(self.read(), work_dir.keep(rows)), label)

    def select_from(self, source_table: str) -> str:
        """Return view SQL equivalent to `read`, over a catalog table of all the version's batches."""
        batch_number_expr = f"int(regexp_extract(_metadata.file_path, '{BATCH}-([0-9]+)[^/]*/[^/]+$', 1))"
        keys = ", ".join(self.keys)
        join_condition = " AND ".join(
            f"stored.{key} <=> later.{key}" for key in self.keys
        )
        return f"""
            WITH stored AS (SELECT *, {batch_number_expr} AS _batch FROM {source_table}),
            later AS (SELECT {keys}, max(_batch) AS _last FROM stored WHERE _batch > 1 GROUP BY ALL)
            SELECT * EXCEPT (_batch) FROM stored ANTI JOIN later ON {join_condition} AND _batch < _last
        """

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged_rows = join_null_safe(
            base, updates.select(self.keys), self.keys, "anti"
        )
        return unchanged_rows.unionByName(updates.select(base.columns))

    def _newest_per_key(self, paths: Sequence[str]) -> DataFrame:
        if len(paths) == 1:
            return self.scan(paths)
        numbered_batches = union_all(
            self.scan([path]).withColumn("_batch", F.lit(batch_number))
            for batch_number, path in enumerate(paths)
        )
        recency_rank = F.rank().over(
            Window.partitionBy(self.keys).orderBy(F.desc("_batch"))
        )
        return (
            numbered_batches.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_batch", "_age")
        )
