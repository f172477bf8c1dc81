"""Warehouse layout: the stored tables and job outputs under a single root folder."""

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from milkshed.sources.folders import Folder
from milkshed.sources.outputs import Outputs
from milkshed.sources.schemas import SCHEMAS
from milkshed.sources.stored_table import TableLayout, StoredTable

TABLES_FOLDER = "stored_tables"

# Range deletes drop whole monthly partitions, and a revision rewrites only one bucket of its month.
FACT_LAYOUT = TableLayout(SCHEMAS["monthly_intake"], "period", bucketed_by="market_id")
# Vintage names are free text of arbitrary length, so partition by their hash.
FORECASTS_LAYOUT = TableLayout(SCHEMAS["stored_forecasts"], "sha2(vintage, 256)")


def vintage_partition(vintage: str) -> str:
    """Return the forecast table partition that holds all runs of ``vintage`` and no others."""
    return hashlib.sha256(vintage.encode()).hexdigest()


@dataclass(frozen=True)
class Warehouse:
    """Stores models, forecasts and reports per market, or as a single series via ``nation``."""

    root: Folder
    keys: tuple[str, ...] = ("market_id",)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse":
        return cls(Folder(spark, str(path)))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def nation(self) -> "Warehouse":
        """The national view: same fact table, but separate tables and outputs with no market key."""
        return replace(self, keys=())

    @property
    def fact(self) -> StoredTable:
        """The fact table of volume (litres) and price per area and month."""
        return StoredTable(self.root / TABLES_FOLDER / "monthly_intake", FACT_LAYOUT)

    @property
    def forecasts(self) -> StoredTable:
        """The forecast table, holding every published run of every vintage."""
        return self.table("stored_forecasts", FORECASTS_LAYOUT)

    def exists(self) -> bool:
        return (self.root / TABLES_FOLDER).exists()

    def table(self, name: str, layout: TableLayout) -> StoredTable:
        if not self.keys:
            layout = replace(
                layout, schema=layout.schema.removeprefix("market_id bigint, ")
            )
        return StoredTable(self.root / TABLES_FOLDER / self._own(name), layout)

    def tables(self) -> list[StoredTable]:
        """Return all existing tables."""
        folder = self.root / TABLES_FOLDER
        return [
            table
            for name in folder.names()
            if (table := StoredTable.open(folder / name))
        ]

    def outputs(self, job: str) -> Outputs:
        return Outputs(self.root / "outputs" / self._own(job))

    def stream_checkpoint(self, stream_name: str) -> str:
        return (self.root / "streams" / stream_name).path

    def _own(self, name: str) -> str:
        return name if self.keys else f"national_{name}"
