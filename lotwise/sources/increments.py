"""Idempotent appends to a stored table, deduplicated by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotwise.operators.lookup import Lookup
from lotwise.sources.stored_table import StoredTable


def filter_new_rows(df: DataFrame, table: StoredTable, key: str) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and drop the keys that already exist in ``table``.

    Deduplicating against the table itself handles arbitrarily late retries without a growing state
    store. Only the key column is scanned, within the range of the incoming keys, and it is filtered
    by those keys without shuffling the table.
    """
    deduplicated_df = df.dropDuplicates([key])
    if not table.exists():
        return deduplicated_df
    incoming_keys = Lookup.of(
        deduplicated_df.select(key), low=F.min(key), high=F.max(key)
    )
    in_range = col(key).between(
        incoming_keys.measured["low"], incoming_keys.measured["high"]
    )
    existing_keys = incoming_keys.attach(
        table.read().select(key).where(in_range), [key], "inner"
    )
    return deduplicated_df.join(existing_keys, key, "left_anti")


def append_new_rows(df: DataFrame, table: StoredTable, key: str) -> None:
    """Append only the rows with new keys. This operation is idempotent."""
    table.append(filter_new_rows(df, table, key))
