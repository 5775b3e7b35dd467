"""Warehouse of raw tables, staging views and analytics tables sharing a root and catalog prefix."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from somnolake.feeds import FEEDS
from somnolake.plans.schemas import ANALYTICS_SCHEMAS
from somnolake.plans.staging import STAGING_MODELS
from somnolake.sources.extracts import LOAD_HISTORY_SCHEMA, extract_path
from somnolake.storage.folders import Folder, scratch_folder
from somnolake.storage.tables import KeyedTable, LogTable, Table

AUDIT_TABLE = "ingestion_log"
BUILT_AT = "built_at"
LOAD_METADATA_SCHEMA = (
    "_file_id bigint, _delivered_at timestamp_ntz, _ingested_at timestamp_ntz"
)
FILE_OUTCOME_SCHEMA = "file_id bigint, delivered_at timestamp_ntz, outcome string"

RAW_SCHEMAS = {
    **{name: f"{feed.schema}, {LOAD_METADATA_SCHEMA}" for name, feed in FEEDS.items()},
    AUDIT_TABLE: f"{LOAD_HISTORY_SCHEMA}, {FILE_OUTCOME_SCHEMA}",
}
TABLE_SCHEMAS = {
    **RAW_SCHEMAS,
    **{
        name: f"{schema}, {BUILT_AT} timestamp_ntz"
        for name, schema in ANALYTICS_SCHEMAS.items()
    },
}
LAYERS = {
    "raw": tuple(RAW_SCHEMAS),
    "staging": tuple(STAGING_MODELS),
    "analytics": tuple(ANALYTICS_SCHEMAS),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# Upsert keys for the tables that a refresh updates incrementally.
UPSERT_KEYS = {"fct_appointments": ["appointment_id"]}
MAX_UPSERTS = 32


class Warehouse:
    """Tables stored under `root` and registered in the catalog as `<name>_<layer>.<table>`.

    All state lives on the file system. The catalog, either a metastore or the session catalog,
    only references those locations so that SQL can query tables by name. `external` maps raw
    tables to externally owned Parquet paths, which are read in place and never written.

    With `latest_only`, builds and checks see each raw table deduplicated to the latest row per ID.
    The raw tables and staging views keep every version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "clinic",
        external: Mapping[str, str] | None = None,
        latest_only: bool = False,
    ):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"warehouse name {name!r} is not a plain identifier")
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.name = name
        self.external = dict(external or {})
        self.latest_only = latest_only
        self._namespaces: set[str] = set()
        self._locations: dict[str, str] = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, external: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(
            spark, scratch_folder(spark).path, f"scratch_{uuid4().hex[:12]}", external
        )

    @classmethod
    def over_extracts(
        cls, spark: SparkSession, data_dir: str, feeds: Iterable[str] = tuple(FEEDS)
    ) -> Warehouse:
        """Create a scratch warehouse that uses typed extracts as the raw tables for `feeds`."""
        return cls.scratch(
            spark, {feed: extract_path(data_dir, feed) for feed in feeds}
        )

    def create(self) -> Warehouse:
        """Create the three namespaces and eight raw tables, leaving existing ones untouched."""
        for layer in LAYERS:
            self.create_namespace(layer)
        for name in LAYERS["raw"]:
            self._create_table(self.qualified(name), name)
        return self

    def create_namespace(self, suffix: str) -> str:
        """Create the namespace for a layer or role if it does not exist, and return its name."""
        namespace = f"{self.name}_{suffix}"
        if namespace not in self._namespaces:
            sql_args = {"path": (self.root / suffix).path}
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION :path", sql_args
            )
            self._namespaces.add(namespace)
        return namespace

    def qualified(self, name: str) -> str:
        """Return the qualified catalog name of a table or staging view."""
        return f"{self.name}_{LAYER_BY_TABLE[name]}.{name}"

    def table(self, name: str) -> Table:
        """Return a writable raw or analytics table owned by this warehouse."""
        if name in self.external:
            raise ValueError(
                f"{name} is external to the warehouse and cannot be written"
            )
        root = self.root / LAYER_BY_TABLE[name] / name
        if name in UPSERT_KEYS:
            return KeyedTable(root, TABLE_SCHEMAS[name], UPSERT_KEYS[name], MAX_UPSERTS)
        return Table(root, TABLE_SCHEMAS[name])

    def journal(self, name: str, schema: str) -> Table:
        """Return a run metadata table, stored outside the three layers."""
        return LogTable(self.root / "journal" / name, schema)

    def state(self) -> str:
        """Return a hash that changes on every write to a feed's raw table or an analytics table."""
        names = (
            name for name in (*FEEDS, *ANALYTICS_SCHEMAS) if name not in self.external
        )
        latest_batches = [
            path for name in names for path in self.table(name).batches()[-1:]
        ]
        return sha256(repr((latest_batches, self.latest_only)).encode()).hexdigest()[
            :32
        ]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a raw or analytics table as of this call."""
        if name in self.external:
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                self.external[name]
            )
        return self.table(name).read()

    def append(
        self, name: str, df: DataFrame, batch_label: str | None = None
    ) -> DataFrame:
        """Append rows with `Table.append` and update the catalog."""
        written_df = self.table(name).append(df, batch_label)
        self.register(name)
        return written_df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `Table.replace` and update the catalog."""
        written_df = self.table(name).replace(df)
        self.register(name)
        return written_df

    def restate(self, name: str, df: DataFrame) -> None:
        """Upsert into a table listed in `UPSERT_KEYS`, exposing it as a view during the write."""
        self._show_as_view(name)
        self.table(name).upsert(df)
        self.register(name)

    def register(self, name: str) -> None:
        """Sync the catalog with a table's current data or a staging view's current definition."""
        self.create_namespace(LAYER_BY_TABLE[name])
        if name in STAGING_MODELS:
            model = STAGING_MODELS[name]
            self.register(model.feed.name)
            select_sql = model.select_from(self.qualified(model.feed.name))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}"
            )
        elif name in UPSERT_KEYS and len(self.table(name).batches()) > 1:
            self._show_as_view(name)
        else:
            if name in UPSERT_KEYS and self._kind(name) == "VIEW":
                self.spark.sql(f"DROP VIEW {self.qualified(name)}")
            self._point(self.qualified(name), name)

    def _show_as_view(self, name: str) -> None:
        """Register the table as a view that filters out rows superseded by later batches.

        Dropping the external table is safe because it does not delete the data files.
        """
        qualified_name = self.qualified(name)
        self.create_namespace(LAYER_BY_TABLE[name])
        self._point(f"{qualified_name}_batches", name)
        if self._kind(name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {qualified_name}")
        select_sql = self.table(name).select_from(f"{qualified_name}_batches")
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {select_sql}")

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        return (
            catalog.getTable(qualified_name).tableType
            if catalog.tableExists(qualified_name)
            else None
        )

    def _point(self, qualified_name: str, name: str) -> None:
        """Create or update a catalog table to use the location of the table's current version."""
        path = self._location(name)
        if not self.spark.catalog.tableExists(qualified_name):
            self._create_table(qualified_name, name)
        elif self._locations.get(qualified_name) == path:
            self.spark.catalog.refreshTable(qualified_name)
        else:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :path", {"path": path}
            )
        self._locations[qualified_name] = path

    def _create_table(self, qualified_name: str, name: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({TABLE_SCHEMAS[name]}) "
            "USING parquet OPTIONS (recursiveFileLookup true) LOCATION :path",
            {"path": self._location(name)},
        )

    def _location(self, name: str) -> str:
        if name in self.external:
            return Folder(self.spark, self.external[name]).absolute().path
        return self.table(name).location().path
