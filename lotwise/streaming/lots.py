"""Streaming ingestion of raw CSV lines, lots and revisions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwise.cleaning.releases import as_first_release
from lotwise.cleaning.screening import filter_valid_lots
from lotwise.jobs.raw import UNIDENTIFIED_REVISIONS, upsert_revisions
from lotwise.settings import DEFAULT_YEARS, CleaningRules
from lotwise.sources.csv_lines import FileLayouts
from lotwise.streaming.runner import start, read_stream_id
from lotwise.warehouse import Warehouse


def ingest_lines(
    lines: DataFrame,
    headers: DataFrame,
    warehouse: Warehouse,
    years: Iterable[int] = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Parse incoming CSV lines using their file's header and append them to the raw table."""
    layouts = FileLayouts.from_headers(headers, years)
    checkpoint_path = warehouse.stream_checkpoint("lines")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = {
            f"stream {read_stream_id(warehouse.spark, checkpoint_path)}": batch_id
        }
        warehouse.raw.append(as_first_release(layouts.parse(batch_df)), commit_metadata)

    return start(lines, write_batch, [warehouse.raw], checkpoint_path, every)


def screen_lots(
    lots: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each sale's first valid lot into ``warehouse.screened``, regardless of arrival order.

    Quantile trimming needs all of a department's data, so it is left to the batch cleaning job.
    """
    return start(
        filter_valid_lots(lots, rules),
        lambda batch_df, _: warehouse.screened.upsert(batch_df),
        [warehouse.screened],
        warehouse.stream_checkpoint("screened"),
        every,
    )


def merge_revisions(
    revisions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert revisions into the raw table. A late, older release never overwrites a newer one."""
    return start(
        revisions,
        lambda batch_df, _: upsert_revisions(batch_df, warehouse),
        [warehouse.raw, warehouse.table(UNIDENTIFIED_REVISIONS)],
        warehouse.stream_checkpoint("revisions"),
        every,
    )
