"""Small versioned JSON documents: reports, stage receipts and table manifests."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from lotwise.runtime import files


class VersionedDocument:
    """A folder of numbered JSON files, where the highest number is the current version.

    Publishing is atomic: it adds one file and modifies no others, so readers see either the old or
    the new content, never a partial write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published.

        Versions are contiguous, so exponential search stays cheap even for long-running streams.
        """
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )

    def exists(self) -> bool:
        return not self._is_absent(1)

    def read(self, version: int | None = None) -> dict[str, Any]:
        """Read the given version, defaulting to the current one."""
        path = self._file(version) if version else self.current_file()
        return json.loads(files.read_text(self.spark, path))

    def publish(self, content: dict[str, Any], after: int | None = None) -> None:
        """Write ``content`` as a new version. Fail if version ``after`` has been superseded."""
        previous_version = self.version() if after is None else after
        json_text = json.dumps(content, indent=2, ensure_ascii=False)
        files.create_text(
            self.spark, self._file(previous_version + 1), json_text + "\n"
        )

    def publish_row(self, df: DataFrame) -> None:
        """Publish a single-row DataFrame, serialising structs and arrays as nested JSON."""
        json_text = df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).first()[0]
        self.publish(json.loads(json_text))

    def read_row(self, schema: StructType | str) -> DataFrame:
        """Read the current version as a single-row DataFrame."""
        return self.spark.read.json(self.current_file(), schema=schema, multiLine=True)

    def current_file(self) -> str:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self._file(version)

    def _is_absent(self, version: int) -> bool:
        return not files.exists(self.spark, self._file(version))

    def _file(self, version: int) -> str:
        return f"{self.path}/{version:08d}.json"
