"""Versioned bundles of related artifacts, such as a model and its lookups, replaced atomically."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from lotwise.runtime import files
from lotwise.sources.documents import VersionedDocument


class Bundle:
    """A set of artifacts. Each version is written to a new folder and committed once complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = VersionedDocument(spark, f"{path}/_manifests")

    def version(self) -> int:
        return self._manifests.version()

    def exists(self) -> bool:
        return self._manifests.exists()

    def publish(self, write_fn: Callable[[str], dict[str, Any]]) -> None:
        """Call ``write_fn(folder)``, then commit the folder with the metadata it returns."""
        folder_name = files.unique_name()
        self._manifests.publish(
            {"folder": folder_name, "details": write_fn(f"{self.path}/{folder_name}")}
        )

    def current(self) -> tuple[str, dict[str, Any]]:
        """Return the folder and metadata of the current version."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        manifest = self._manifests.read()
        return f"{self.path}/{manifest['folder']}", manifest["details"]


def require_part(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a bundle artifact, raising ``FileNotFoundError`` if it is missing."""
    path = f"{folder}/{name}"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The saved {name} are missing from {folder}")
    return path
