"""Where reports find accepted tables: a raw delivery, validated on the fly, or a filled store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import validate
from fleetlens.schemas import LOG_TABLES
from fleetlens.sources.store import FleetStore
from fleetlens.sources.tables import read_raw


class Delivery:
    """Raw and accepted tables of one delivery folder.

    ``accepted(name)`` is the plan that ``ingest_<name>`` would store for an
    empty store: the registry is validated first and every log table is
    checked against the accepted registry.  Nothing is materialised; each
    report plans its scan from the raw files, so Catalyst prunes columns
    through validation into the Parquet reads.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._registry: DataFrame | None = None

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def registry(self) -> DataFrame:
        if self._registry is None:
            self._registry = validate.accept_servers(self.raw("servers"))
        return self._registry

    @property
    def event_types(self) -> DataFrame:
        return self.raw("event_types")

    def accepted(self, name: str) -> DataFrame:
        return validate.accept_log(self.raw(name), LOG_TABLES[name], self.registry)

    def raw_logs(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in LOG_TABLES}


class StoredTables:
    """The tables of a fleet store, which were checked on their way in and are scanned as they are.

    The folders of a log table are listed once, however many reports scan it.
    """

    def __init__(self, store: FleetStore):
        self.store = store
        self._listed: dict[str, DataFrame] = {}

    @property
    def registry(self) -> DataFrame:
        return self.store.registry()

    @property
    def event_types(self) -> DataFrame:
        return self.store.read("event_types")

    def accepted(self, name: str) -> DataFrame:
        if name not in self._listed:
            self._listed[name] = self.store.read(name)
        return self._listed[name]


def accepted_tables(spark: SparkSession, source: str | FleetStore | StoredTables) -> Delivery | StoredTables:
    """Accepted tables of a delivery folder, given by its path, or of a store."""
    if isinstance(source, StoredTables):
        return source
    return StoredTables(source) if isinstance(source, FleetStore) else Delivery(spark, source)
