"""Read the yearly CSV files, plain or compressed, into raw lots."""

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error

from lotwise.operators.lookup import Lookup
from lotwise.runtime import files
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.session import run_concurrently
from lotwise.schema import RAW_COLUMNS
from lotwise.settings import DEFAULT_YEARS
from lotwise.sources.csv_files import FILE_SPLIT_COLUMNS, read_csv

log = logging.getLogger(__name__)

DEFAULT_PATTERN = "*{year}*.csv*"

# A line ID encodes the year, the split index within that year and the row offset within the task,
# so IDs stay ordered by year even when a single year is reloaded.
_IDS_PER_YEAR = 10**15
_IDS_PER_SPLIT = 2**31

_YEAR_IN_NAME = re.compile(r"(?=((?:19|20)\d\d))")
_GLOB_CHARACTER = re.compile(r"([\\*?\[\]{}])")


class NoYearLoadedError(RuntimeError):
    """None of the requested years has a readable file."""


class AmbiguousYearError(ValueError):
    """A file name matches more than one year."""


@dataclass(frozen=True)
class SourceFile:
    """A file or a folder of part files. Its ``stamp`` (mtime and size) changes on republication."""

    year: int
    name: str
    parts: tuple[str, ...]
    stamp: str


@dataclass(frozen=True)
class ScannedFile:
    """A fully scanned source file, with its part files grouped by header and its splits sorted."""

    file: SourceFile
    layouts: Mapping[str, list[str]]
    splits: list[tuple[str, int]]


@dataclass(frozen=True)
class YearlyFiles:
    """The files in ``folder`` that match the glob ``pattern`` after substituting ``{year}``.

    A wildcard next to ``{year}`` does not match adjacent digits, so ``sales_2022_v20240115.csv``
    matches only 2022. A match may also be a folder of part files, each with its own header. Large
    years should use part files or be uncompressed, since gzip is not splittable. Only ``columns``
    are selected; all except the raw numeric columns are read as strings.
    """

    spark: SparkSession
    folder: str
    pattern: str = DEFAULT_PATTERN
    columns: Sequence[str] = tuple(RAW_COLUMNS)

    def read(self, years: int | Iterable[int] = DEFAULT_YEARS) -> DataFrame:
        """Read the raw lots for ``years``, with ``line_id`` increasing by year and line."""
        return self.lots(self.require(years))

    def require(self, years: int | Iterable[int]) -> list[ScannedFile]:
        """Return the readable files for ``years``, raising ``NoYearLoadedError`` if none exist."""
        requested_years = sorted({years} if isinstance(years, int) else set(years))
        if scanned_files := self.readable(
            [file for year in requested_years for file in self.find(year)]
        ):
            return scanned_files
        raise NoYearLoadedError(
            f"No readable file for {requested_years} in {self.folder}"
        )

    def find(self, year: int) -> list[SourceFile]:
        """List the source files for ``year`` without opening them. Warn if there are none."""
        if not (entries := self._matches(year)):
            log.warning("Skipping %d: no file in %s", year, self.folder)
        return [self._describe(year, entry) for entry in entries]

    def readable(self, source_files: Sequence[SourceFile]) -> list[ScannedFile]:
        """Return the files that have a header and are fully readable. Warn about the rest."""
        scan_results = run_concurrently(
            self.spark, *[partial(self._read_through, file) for file in source_files]
        )
        return [file for file in scan_results if file]

    def lots(
        self,
        scanned_files: Sequence[ScannedFile],
        split_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Read the files into lots, numbering each year's splits from its ``split_offsets`` entry."""
        split_counts = Counter(split_offsets)
        split_rows = []
        dfs = []
        for scanned_file in scanned_files:
            year = scanned_file.file.year
            for split in scanned_file.splits:
                split_rows.append(
                    (*split, year * _IDS_PER_YEAR + split_counts[year] * _IDS_PER_SPLIT)
                )
                split_counts[year] += 1
            for header, paths in scanned_file.layouts.items():
                lines = read_csv(
                    self.spark, _escape_glob_paths(paths), header, self.columns
                )
                dfs.append(lines.withColumn("annee_source", lit(year).cast("long")))
        if max(split_counts.values()) > _IDS_PER_YEAR // _IDS_PER_SPLIT:
            raise ValueError(
                "A year has too many splits; raise spark.sql.files.maxPartitionBytes"
            )

        splits_df = create_literal_df(
            self.spark, split_rows, "_file string, _start long, _first_id long"
        )
        first_id_lookup = Lookup(
            splits_df, sum(len(path.encode()) + 40 for path, *_ in split_rows)
        )
        lines = first_id_lookup.attach(
            reduce(DataFrame.unionByName, dfs), ["_file", "_start"]
        )
        first_id = coalesce("_first_id", raise_error("A file changed during the load"))
        line_id = first_id + col("_serial") % _IDS_PER_SPLIT
        return lines.select(line_id.alias("line_id"), *self.columns, "annee_source")

    def _matches(self, year: int) -> list[files.FileInfo]:
        pattern = self.pattern.replace("*{year}", "{,*[!0-9]}{year}")
        pattern = pattern.replace("{year}*", "{year}{,[!0-9]*}").replace(
            "{year}", str(year)
        )
        return files.glob(self.spark, f"{self.folder}/{pattern}")

    def _describe(self, year: int, entry: files.FileInfo) -> SourceFile:
        name = "/".join(entry.path.split("/")[-self.pattern.count("/") - 1 :])
        for other_year in {year + 1, *map(int, _YEAR_IN_NAME.findall(name))} - {year}:
            if entry in self._matches(other_year):
                raise AmbiguousYearError(
                    f"{name} fits both {year} and {other_year} in {self.pattern}"
                )
        parts = [entry]
        if entry.is_folder:
            entries = files.list_folder(self.spark, entry.path)
            parts = [
                part
                for part in entries
                if not part.is_folder and part.name[0] not in "._"
            ]
        last_modified = max((part.modified for part in parts), default=0)
        fingerprint = f"{last_modified} {files.total_size(self.spark, entry.path)}"
        return SourceFile(year, name, tuple(part.path for part in parts), fingerprint)

    def _read_through(self, file: SourceFile) -> ScannedFile | None:
        try:
            paths_by_header = defaultdict(list)
            for path in file.parts:
                paths_by_header[files.read_first_line(self.spark, path)].append(path)
            if paths_by_header.pop("", None) or not paths_by_header:
                log.warning(
                    "Skipping a file of %d: %s has no header", file.year, file.name
                )
            # Read each header group separately so the input splits match those used for parsing.
            text_dfs = [
                self.spark.read.text(_escape_glob_paths(paths))
                for paths in paths_by_header.values()
            ]
            splits = [
                row
                for df in text_dfs
                for row in df.selectExpr(*FILE_SPLIT_COLUMNS).distinct().collect()
            ]
        except (Py4JJavaError, PySparkException) as error:
            if not re.search("FAILED_READ_FILE|java.io.|ZipException", str(error)):
                raise
            log.warning("Skipping a file of %d: cannot read %s", file.year, file.name)
            return None
        return (
            ScannedFile(file, paths_by_header, sorted(map(tuple, splits)))
            if paths_by_header
            else None
        )


def _escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters, since Spark treats every path as a glob."""
    return [_GLOB_CHARACTER.sub(r"\\\1", path) for path in paths]
