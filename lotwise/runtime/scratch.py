"""Checkpointing of intermediate results to the shared folder set by ``spark.checkpoint.dir``.

No data is stored only on an executor, so losing one costs at most the tasks it was running.
"""

import atexit
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lotwise.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="lotwise-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            root = temp_dir.name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created within this context when it exits."""
    with files.temporary_folder(spark, scratch_root(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage."""
    if _scope_folder.get():
        return stage(rows)
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate whole-table aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return checkpoint(observed_df), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(rows, n=count("*"))
    return checkpointed_df, metrics["n"]


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as temporary Parquet, so large results benefit from column pruning."""
    spark = rows.sparkSession
    folder = _scope_folder.get() or files.create_temporary_folder(
        spark, scratch_root(spark)
    )
    path = f"{folder}/{files.unique_name()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
