"""Storage layout for the tables, models and reports that jobs write."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lotwise.cleaning.chain import get_first_lot_per_sale
from lotwise.cleaning.releases import apply_releases
from lotwise.runtime import files
from lotwise.runtime.scratch import scratch_root
from lotwise.sources.bundle import Bundle
from lotwise.sources.documents import VersionedDocument
from lotwise.sources.stored_table import StoredTable, UpsertTable

log = logging.getLogger(__name__)

_YEAR_COLUMN = "annee_source"
_SALE_ID_COLUMN = "id_mutation"


class Warehouse:
    """The tables, models and reports under ``root``. Nothing is created until a job writes it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.raw = UpsertTable(
            spark, f"{root}/raw", _YEAR_COLUMN, _SALE_ID_COLUMN, apply_releases
        )
        self.screened = UpsertTable(
            spark,
            f"{root}/screened",
            _YEAR_COLUMN,
            _SALE_ID_COLUMN,
            _merge_and_deduplicate_lots,
        )
        self.clean = StoredTable(spark, f"{root}/clean", _YEAR_COLUMN)
        self.features = StoredTable(spark, f"{root}/features")
        self.feature_lookups = Bundle(spark, f"{root}/feature_lookups")
        self.model = Bundle(spark, f"{root}/model")
        self._side_tables: dict[str, StoredTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch folder."""
        warehouse = cls(spark, f"{scratch_root(spark)}/warehouse-{files.unique_name()}")
        log.info("Writing to %s", warehouse.root)
        return warehouse

    def table(self, name: str) -> StoredTable:
        """Return an auxiliary table, such as rejected lots or streaming aggregates."""
        table = StoredTable(self.spark, f"{self.root}/tables/{name}")
        return self._side_tables.setdefault(name, table)

    def report(self, name: str) -> VersionedDocument:
        """Return a versioned JSON document, such as the fold metrics or a stage receipt."""
        return VersionedDocument(self.spark, f"{self.root}/reports/{name}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/streams/{name}"

    def stages(self) -> dict[str, StoredTable]:
        return {"raw": self.raw, "clean": self.clean, "features": self.features}

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with the stages as temporary views ``raw``, ``clean`` and ``features``."""
        self.create_views()
        return self.spark.sql(statement)

    def create_views(self) -> None:
        for name, table in self.stages().items():
            if table.exists():
                table.read().createOrReplaceTempView(name)


def _merge_and_deduplicate_lots(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return get_first_lot_per_sale(stored.unionByName(arrived))
