"""Helpers for document ids, task sizing and intermediate tables that survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from lotwise.runtime import files
from lotwise.runtime.scratch import scratch_root

TASK_BYTES_SETTING = "spark.lotwise.llm.taskBytes"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_task_bytes(spark: SparkSession) -> int:
    """Return the bytes of text or vectors to index per task (default: half Spark's split size)."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return int(spark.conf.get(TASK_BYTES_SETTING, str(max(split_bytes // 2, 1))))


def text_column(name: str = "text") -> Column:
    return col(name).cast("string")


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    typed_columns = col("doc_id").cast("long").alias("doc_id"), text_column().alias(
        "text"
    )
    return documents.where("doc_id IS NOT NULL").select(*typed_columns)


def deduplicate_by_key(
    rows: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key_col``, dropping null keys."""
    rank_col = "_" + max(rows.columns, key=len)
    ranked_df = rows.where(col(key_col).isNotNull()).withColumn(
        rank_col,
        row_number().over(Window.partitionBy(key_col).orderBy(desc(order_col))),
    )
    return ranked_df.where(col(f"`{rank_col}`") == 1).drop(rank_col)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder until the session ends."""
    spark = rows.sparkSession
    return _materialize(rows, files.create_temporary_folder(spark, scratch_root(spark)))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`settle` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, scratch_root(spark)) as folder:
        yield lambda rows: _materialize(rows, folder)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, letting Spark free the unneeded shuffle files."""
    spark = rows.sparkSession
    path = f"{folder}/{files.unique_name()}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
