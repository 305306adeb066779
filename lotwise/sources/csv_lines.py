"""Parse batch or streaming CSV lines from files with different headers.

There are two inputs: ``headers`` has ``file_id``, ``annee_source`` and ``header_text``, and
``lines`` has ``line_id``, ``file_id`` and ``line_text``. Each header is mapped to the positions of
the raw columns and joined to its lines, so files of any layout are parsed in a single pass.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from lotwise.functions.dates import parse_date
from lotwise.functions.numbers import parse_number
from lotwise.operators.lookup import Lookup
from lotwise.schema import RAW_COLUMNS, RAW_NUMERIC_COLUMNS

# Field values that are parsed as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Matches a comma and the next field. Quotes in a quoted field are escaped by doubling, and
# backslashes are literal. ``from_csv`` is no faster, and fails the whole job on one overlong line.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)'


@dataclass(frozen=True)
class FileLayouts:
    """The positions of the raw columns in each file that has a header."""

    files: Lookup

    @classmethod
    def from_headers(
        cls, headers: DataFrame, years: Iterable[int] | None = None
    ) -> "FileLayouts":
        """Build the layouts from file headers, optionally filtered to ``years``."""
        valid_headers = headers.where("header_text != ''")
        if years is not None:
            valid_headers = valid_headers.where(col("annee_source").isin(*years))
        positions = _extract_fields(
            "header_text",
            lit(list(RAW_COLUMNS)),
            lambda fields, name: array_position(transform(fields, _unquote), name) - 1,
        )
        return cls(
            Lookup.of(
                valid_headers.select("file_id", "annee_source", positions.alias("_at"))
            )
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into raw lots with ``line_id``, the raw columns and ``annee_source``.

        Blank lines and lines from unknown files are dropped. Missing fields and unparseable numbers
        become null, extra fields are ignored, and all other text is unchanged.
        """
        numeric_columns = {name: parse_number(name) for name in RAW_NUMERIC_COLUMNS}
        return self._texts(lines).withColumns(numeric_columns).drop("file_id")

    def audit(self, lines: DataFrame) -> DataFrame:
        """Report header presence and missing and invalid counts per file and raw column."""
        parsers = {"date_mutation": parse_date} | dict.fromkeys(
            RAW_NUMERIC_COLUMNS, parse_number
        )
        parsed_columns = [parsers.get(name, col)(name) for name in RAW_COLUMNS]
        counts = (
            self._texts(lines)
            .groupBy("file_id")
            .agg(
                count("*").alias("_lines"),
                array(*map(count, RAW_COLUMNS)).alias("_filled"),
                array(*map(count, parsed_columns)).alias("_readable"),
            )
        )
        return (
            self.files.table.join(counts, "file_id", "left")
            .select("*", posexplode(lit(list(RAW_COLUMNS))).alias("_i", "column_name"))
            .selectExpr(
                "file_id",
                "annee_source",
                "column_name",
                "_at[_i] >= 0 AS in_header",
                "coalesce(_lines, 0) AS n_lines",
                "coalesce(_lines - _filled[_i], 0) AS n_missing",
                "coalesce(_filled[_i] - _readable[_i], 0) AS n_invalid",
            )
        )

    def _texts(self, lines: DataFrame) -> DataFrame:
        matched_lines = self.files.attach(
            lines.where("trim(line_text) != ''"), ["file_id"], "inner"
        )
        raw_fields = _extract_fields(
            "line_text", col("_at"), lambda fields, pos: get(fields, pos.cast("int"))
        )
        values = transform(transform(raw_fields, _unquote), unless_missing)
        return matched_lines.withColumn("_wanted", values).selectExpr(
            "file_id",
            "line_id",
            *[f"_wanted[{index}] AS {name}" for index, name in enumerate(RAW_COLUMNS)],
            "annee_source",
        )


def _extract_fields(
    line_col: str, items: Column, selector: Callable[[Column, Column], Column]
) -> Column:
    """Split a CSV line and return an array of ``selector(fields, item)`` for each of ``items``."""
    regex_fields = regexp_extract_all(concat(lit(","), line_col), lit(_FIELD_PATTERN))
    fields = when(col(line_col).contains('"'), regex_fields).otherwise(
        split(line_col, ",")
    )
    # Bind the fields to a lambda variable so the line is split once rather than once per item.
    return transform(
        array(fields),
        lambda line_fields: transform(items, lambda item: selector(line_fields, item)),
    )[0]


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def unless_missing(field: Column) -> Column:
    return when(~field.isin(*MISSING_TOKENS), field)
