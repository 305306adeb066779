"""Read input tables, whether plain Parquet or written by this library."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lotwise.runtime import files

log = logging.getLogger(__name__)

# Pipeline stages, from most to least processed.
STAGES_BY_PREFERENCE = ("features", "clean", "raw")


class Table(Protocol):
    """The common interface of stored tables and plain Parquet tables."""

    path: str

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTable:
    """An externally written Parquet file or folder."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


def read_latest_stage(stages: Mapping[str, Table]) -> tuple[str, DataFrame]:
    """Return the name and DataFrame of the most processed stage that exists."""
    for name in STAGES_BY_PREFERENCE:
        if name in stages and stages[name].exists():
            log.info("Reading the %s stage at %s", name, stages[name].path)
            return name, stages[name].read()
    paths = ", ".join(table.path for table in stages.values())
    raise FileNotFoundError(
        f"No stage of the data exists; ingest first. Looked at: {paths}"
    )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``. Other columns are pruned from the scan."""
    existing_columns = set(df.columns)
    return df.select(*[name for name in columns if name in existing_columns])
