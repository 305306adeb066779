"""Read CSV files of lots with Spark's built-in reader, preserving line order."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from lotwise.functions.numbers import parse_number
from lotwise.schema import RAW_NUMERIC_COLUMNS
from lotwise.sources.csv_lines import unless_missing

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal. The column
# limit is raised so that a malformed line with thousands of commas does not fail the whole file.
_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "maxColumns": 2**18}

# Columns that identify a file split, the part of a file that one task reads sequentially.
FILE_SPLIT_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _start",
)


def read_csv(
    spark: SparkSession, paths: Sequence[str], header: str, columns: Sequence[str]
) -> DataFrame:
    """Read the requested ``columns`` from CSV files that share the same ``header`` line.

    Blank lines are skipped. Missing fields and unparseable numbers become null, extra fields are
    ignored, and all other text is unchanged. ``_serial`` increases monotonically within each file
    split (see :data:`FILE_SPLIT_COLUMNS`).
    """
    header_names = next(csv.reader([header]))

    def parse_column(name: str) -> Column:
        raw_value = (
            col(f"_c{header_names.index(name)}")
            if name in header_names
            else lit(None).cast("string")
        )
        return (
            parse_number(raw_value)
            if name in RAW_NUMERIC_COLUMNS
            else unless_missing(raw_value)
        )

    schema = ", ".join(f"_c{index} string" for index in range(len(header_names)))
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(list(paths), schema=schema)
    return raw_df.select(
        *[parse_column(name).alias(name) for name in columns],
        *map(expr, FILE_SPLIT_COLUMNS),
        monotonically_increasing_id().alias("_serial"),
    )
