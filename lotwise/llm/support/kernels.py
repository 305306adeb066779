"""Running Arrow kernels in Spark tasks, on pieces of a bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lotwise
from lotwise.llm.support.arrays import run_start_mask, find_runs
from lotwise.runtime import files
from lotwise.runtime.scratch import scratch_root

# A kernel's result: columns by name, each an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any] | pa.Table

# Kernels make several arrays of eight bytes per byte of text, which should stay in the CPU cache.
SLICE_BYTES = 2**19

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the tables of each partition through ``kernel``, whose results have ``schema``."""
    types = _prepare_execution(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(pa.table(batch) for batch in batches):
            yield _conform_to_schema(columns, types)

    run.__name__ = getattr(kernel, "func", kernel).__name__
    return rows.mapInArrow(run, schema)


def add_columns(
    rows: DataFrame,
    kernel: Callable[[pa.Table], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name.

    ``kernel`` gets a table of the ``inputs``, of which the first holds about ``slice_bytes``, and
    returns one row for each of its rows. No other column leaves the JVM.
    """
    types = _prepare_execution(rows.sparkSession, schema)
    bulkiest = next(iter(inputs))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = (pa.Table.from_struct_array(batch) for batch in batches)
        for table in slice_tables(tables, bulkiest, slice_bytes):
            yield _conform_to_schema(kernel(table), types).to_struct_array()

    run.__name__ = getattr(kernel, "func", kernel).__name__
    # Without the mark, a filter on the result would be pushed down and run the kernel twice.
    function = arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    result = f"_result_{uuid.uuid4().hex}"
    arguments = struct(*[column.alias(name) for name, column in inputs.items()])
    computed = rows.withColumn(result, function(arguments))
    return computed.withColumns({name: col(result)[name] for name in types.names}).drop(
        result
    )


def slice_tables(
    tables: Iterable[pa.Table], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Cut tables so that a text or list ``column`` holds at most ``size`` bytes and one row."""
    for table in tables:
        if pa.types.is_list(table[column].type):
            sizes = 4 * pc.list_value_length(table[column]).fill_null(
                0
            ).to_numpy().astype(np.int64)
        else:
            sizes = (
                pc.binary_length(table[column]).fill_null(0).to_numpy().astype(np.int64)
            )
        total = int(sizes.sum()) + 1
        piece = (np.cumsum(sizes) - sizes) * -(-total // size) // total
        for start, length in zip(*find_runs(run_start_mask(piece))):
            yield table.slice(start, length)


def rebatch_by_key(tables: Iterable[pa.Table], key: str) -> Iterator[pa.Table]:
    """Recut tables that are sorted by ``key`` so that no key is split between two of them."""
    held: list[pa.Table] = []
    for table in tables:
        keys = table[key].to_numpy()
        last_group = int(np.argmax(keys == keys[-1])) if len(keys) else 0
        if last_group:
            yield pa.concat_tables([*held, table.slice(0, last_group)])
            held = []
        held.append(table.slice(last_group))
    if held:
        yield pa.concat_tables(held)


def stream_build_probe(
    tables: Iterable[pa.Table], key: str, prepare: Callable[[pa.Table], Any]
) -> Iterator[tuple[Any, pa.Table]]:
    """Hold the hosts of one ``key`` at a time, and stream its visitors past them.

    Rows must be sorted by ``key`` and the flag ``visitor``. Each run of visitors comes with what
    ``prepare`` has made of the hosts, so only the hosts of a key have to fit in memory.
    """
    current, hosts, prepared = None, [], None
    for table in tables:
        keys = table[key].to_numpy()
        visitor = table["visitor"].to_numpy()
        for start, length in zip(
            *find_runs(run_start_mask(keys) | run_start_mask(visitor))
        ):
            if keys[start] != current:
                current, hosts, prepared = keys[start], [], None
            if not visitor[start]:
                hosts.append(table.slice(start, length))
            elif hosts:
                prepared = prepared or prepare(pa.concat_tables(hosts))
                yield prepared, table.slice(start, length)


def _conform_to_schema(columns: Columns, types: pa.Schema) -> pa.RecordBatch:
    def typed(values: Any, kind: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.record_batch(
        [typed(columns[field.name], field.type) for field in types], types
    )


def _prepare_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Make the library importable in tasks, and give the Arrow types that Spark expects back."""
    with _shipping_lock:
        if spark.sparkContext.applicationId not in _shipped_to:
            _ship_library(spark)
            _shipped_to.add(spark.sparkContext.applicationId)
    large = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return to_arrow_schema(StructType.fromDDL(schema), prefers_large_types=large)


def _ship_library(spark: SparkSession) -> None:
    package = Path(lotwise.__file__).parent
    if not package.is_dir():
        return  # It was submitted as an archive, which Spark distributes by itself.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    folder = files.create_temporary_folder(spark, scratch_root(spark))
    path = f"{folder}/lotwise-{files.unique_name()}.zip"
    files.create_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)
