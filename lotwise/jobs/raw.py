"""Jobs that ingest and update the raw table."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from lotwise.cleaning.releases import as_first_release
from lotwise.runtime.session import run_concurrently
from lotwise.settings import DEFAULT_YEARS
from lotwise.sources.increments import append_new_rows
from lotwise.sources.yearly_files import ScannedFile, YearlyFiles
from lotwise.warehouse import Warehouse

log = logging.getLogger(__name__)

UNIDENTIFIED_REVISIONS = "unidentified_revisions"

_FILES_KEY_PREFIX = "files of "


def load_lots(lots: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the raw table with already parsed lots."""
    warehouse.raw.replace(as_first_release(lots))


def ingest(
    source: YearlyFiles,
    warehouse: Warehouse,
    years: int | Iterable[int] = DEFAULT_YEARS,
) -> None:
    """Overwrite the raw table with the source files for one or more years."""
    scanned_files = source.require(years)
    warehouse.raw.replace(
        as_first_release(source.lots(scanned_files)),
        _build_file_manifest(scanned_files),
    )


def reload_year(source: YearlyFiles, warehouse: Warehouse, year: int) -> bool:
    """Overwrite one year's partition from its republished file. Return False if none is readable.

    Other partitions are not rewritten, and the old data stays visible until the write completes.
    """
    if not (scanned_files := source.readable(source.find(year))):
        log.warning("Keeping the stored lots of %d", year)
        return False
    warehouse.raw.replace_partitions(
        as_first_release(source.lots(scanned_files)),
        [year],
        _build_file_manifest(scanned_files),
    )
    return True


def catch_up(
    source: YearlyFiles, warehouse: Warehouse, years: Iterable[int] = DEFAULT_YEARS
) -> dict[int, str]:
    """Incrementally append lots from files that have not been loaded yet. Idempotent.

    Existing rows, including merged releases, are unchanged, and loaded files are not reread.
    Missing or unreadable files are retried on the next run. Returns each year's status:
    ``loaded`` in this run, ``kept`` from an earlier run, ``absent`` or ``unreadable``.
    """
    loaded_by_year = {
        year: _get_loaded_files(warehouse, year) for year in sorted(set(years))
    }
    source_files = [file for year in loaded_by_year for file in source.find(year)]
    new_files = source.readable(
        [file for file in source_files if file.name not in loaded_by_year[file.year]]
    )
    if new_files:
        split_counts = {
            year: sum(entry["splits"] for entry in loaded.values())
            for year, loaded in loaded_by_year.items()
        }
        warehouse.raw.append(
            as_first_release(source.lots(new_files, split_counts)),
            _build_file_manifest(new_files, loaded_by_year),
        )
    return (
        dict.fromkeys(loaded_by_year, "absent")
        | {file.year: "unreadable" for file in source_files}
        | {year: "kept" for year, loaded in loaded_by_year.items() if loaded}
        | {scanned.file.year: "loaded" for scanned in new_files}
    )


def synchronise(
    source: YearlyFiles, warehouse: Warehouse, years: Sequence[int] = DEFAULT_YEARS
) -> None:
    """Sync the raw table with the source files, updating only the years whose files changed.

    New files are appended, and a year is reloaded if a loaded file was modified or replaced.
    A full reload happens only if the table's columns differ or it has no file manifest.
    """
    metadata = warehouse.raw.marks()
    expected_columns = ["line_id", *source.columns, "annee_source", "published_at"]
    if (
        not any(key.startswith(_FILES_KEY_PREFIX) for key in metadata)
        or warehouse.raw.columns() != expected_columns
    ):
        ingest(source, warehouse, years)
        return

    def is_republished(year: int) -> bool:
        loaded = {
            (name, entry["stamp"])
            for name, entry in _get_loaded_files(warehouse, year).items()
        }
        return bool(loaded) and not loaded <= {
            (f.name, f.stamp) for f in source.find(year)
        }

    republished_years = set(filter(is_republished, years))
    for year in sorted(republished_years):
        reload_year(source, warehouse, year)
    catch_up(source, warehouse, set(years) - republished_years)


def upsert_revisions(revisions: DataFrame, warehouse: Warehouse) -> None:
    """Upsert revised sales from later releases into the raw table. Idempotent.

    Revisions without a sale id cannot be matched and are quarantined in a separate table.
    """
    unidentified = revisions.where("id_mutation IS NULL")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.raw.upsert(revisions.where("id_mutation IS NOT NULL")),
        lambda: append_new_rows(
            unidentified, warehouse.table(UNIDENTIFIED_REVISIONS), "line_id"
        ),
    )


def merge_revisions(revisions: DataFrame, warehouse: Warehouse) -> None:
    """Upsert revisions and compact the affected partitions to avoid a join at read time."""
    upsert_revisions(revisions, warehouse)
    warehouse.raw.compact()


def _get_loaded_files(warehouse: Warehouse, year: int) -> dict[str, dict]:
    return warehouse.raw.marks().get(f"{_FILES_KEY_PREFIX}{year}", {})


def _build_file_manifest(
    new_files: Iterable[ScannedFile], loaded_by_year: Mapping[int, dict] | None = None
) -> dict[str, dict]:
    """Build the table metadata that lists loaded files by year and name, including the new ones."""
    manifest = {}
    for scanned in new_files:
        year = scanned.file.year
        entries = manifest.setdefault(
            f"{_FILES_KEY_PREFIX}{year}",
            dict(loaded_by_year[year] if loaded_by_year else {}),
        )
        entries[scanned.file.name] = {
            "stamp": scanned.file.stamp,
            "splits": len(scanned.splits),
        }
    return manifest
