"""Run SQL query scripts against the warehouse tables."""

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from lotwise.runtime import files
from lotwise.warehouse import Warehouse

# A semicolon inside a comment, string literal or quoted identifier does not end a statement.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(f"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons, skipping empty and comment-only statements."""
    parts = (part.strip() for part in _STATEMENT.findall(script))
    return [
        part for part in parts if re.sub(_COMMENT, "", part, flags=re.DOTALL).strip()
    ]


def run_script(script: str, warehouse: Warehouse) -> list[DataFrame]:
    """Run each statement in order against the ``raw``, ``clean`` and ``features`` views.

    Returns one DataFrame per statement, all reading the same table snapshot. Only queries are
    allowed, so a script cannot modify stored data. If any statement is not a query, nothing runs.
    """
    statements = split_statements(script)
    parser = warehouse.spark._jsparkSession.sessionState().sqlParser()
    for number, statement in enumerate(statements, start=1):
        try:
            parser.parseQuery(statement)
        except ParseException as error:
            raise ValueError(f"Statement {number} is not a query: {error}") from error
    warehouse.create_views()
    return [warehouse.spark.sql(statement) for statement in statements]


def run_script_file(path: str, warehouse: Warehouse) -> list[DataFrame]:
    """Call :func:`run_script` on a UTF-8 file from any file system that Spark supports."""
    return run_script(
        files.read_text(warehouse.spark, path).removeprefix("\ufeff"), warehouse
    )
