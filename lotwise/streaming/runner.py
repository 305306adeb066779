"""Read file streams and run streaming queries that write to a warehouse.

Spark checkpoints the files in each micro-batch and replays an interrupted batch. Every sink in
this package is idempotent, so a restart neither loses nor duplicates rows. No query uses a
watermark, because sales can be filed years late and all of them must be counted.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.runtime import files
from lotwise.runtime.scratch import scratch_scope
from lotwise.sources.stored_table import StoredTable

# Caps the micro-batch size when processing a backlog, which limits the work replayed on restart.
_BATCH_BYTES_PER_CORE = 2**30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so convert the file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    """Return a started query's ID, which is stable across restarts and unique per checkpoint."""
    return json.loads(files.read_text(spark, f"{checkpoint_path}/metadata"))["id"]


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    tables: Sequence[StoredTable],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` to write each micro-batch to ``tables``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    processes the available data and stops, which suits a scheduled job. Intermediate results and
    superseded table versions are cleaned up after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, batch_id)
        for table in tables:
            table.remove_superseded()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
