"""Broadcast and salted joins between a lookup table and a large, skewed table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from lotwise.runtime.limits import max_broadcast_bytes, max_task_rows
from lotwise.runtime.scratch import checkpoint_and_count, checkpoint_with_metrics

# Beyond this many of the most frequent keys, no key can hold more than 0.01% of the rows.
HOT_KEYS = 10_000
# Hot key detection samples about this many rows of a key that is at the per-task row limit.
_SAMPLED_PER_TASK = 100

_RIGHT = "_right_"


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is cheap to re-read, with an upper bound on its size in bytes."""

    table: DataFrame
    size: int
    measured: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame, /, **aggregates: Column) -> "Lookup":
        """Checkpoint ``table``, collecting its size and any ``aggregates`` in the same pass."""
        checkpointed, metrics = checkpoint_with_metrics(
            table, _size=_size_in_bytes(table), **aggregates
        )
        return cls(checkpointed, metrics["_size"], metrics)

    def select(self, *columns: Column | str) -> "Lookup":
        return Lookup(self.table.select(*columns), self.size)

    def where(self, condition: Column | str) -> "Lookup":
        return Lookup(self.table.where(condition), self.size)

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join the lookup to ``rows``: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        A lookup within the broadcast limit is broadcast, so ``rows`` is not shuffled. A larger one
        uses a shuffle join in which hot keys are salted: their rows are spread over several tasks,
        and their lookup entries are replicated for each salt.
        """
        if self._can_broadcast():
            return _broadcast_join(rows, self.table, keys, how, match_nulls)

        key_hash = xxhash64(
            *[col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )
        hot_keys = _find_hot_keys(rows.select(key_hash.alias("_hash")))
        if hot_keys is None:
            return join_on(rows, self.table, keys, how, match_nulls)

        def add_salt(table: DataFrame, salt: Column) -> DataFrame:
            joined = table.join(broadcast(hot_keys), key_hash == col("_hash"), "left")
            return joined.withColumn("_salt", salt).drop("_hash", "_salts")

        n_salts = coalesce("_salts", lit(1))
        left = add_salt(rows, spark_partition_id() % n_salts)
        right = add_salt(self.table, explode(sequence(lit(0), n_salts - 1)))
        return join_on(left, right, [*keys, "_salt"], how, match_nulls).drop("_salt")

    def _can_broadcast(self) -> bool:
        """Check the broadcast limit, re-measuring a subset of a large lookup in case it fits."""
        max_bytes = max_broadcast_bytes(self.table.sparkSession)
        if self.size <= max_bytes or self.measured:
            return self.size <= max_bytes
        return self.table.agg(_size_in_bytes(self.table)).first()[0] <= max_bytes


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the left column order. Null-safe if ``match_nulls``."""
    equality_op = "<=>" if match_nulls else "="
    return _join(
        left,
        right,
        keys,
        how,
        [f"`{key}` {equality_op} `{_RIGHT}{key}`" for key in keys],
    )


def _find_hot_keys(hashes: DataFrame) -> DataFrame | None:
    """Return each hot key's ``_hash`` and ``_salts`` count (16 bytes), or None if no key is hot."""
    task_rows = max_task_rows(hashes.sparkSession)
    fraction = min(_SAMPLED_PER_TASK / task_rows, 1.0)
    n_salts = ceil(count("*") / (fraction * task_rows)).alias("_salts")
    salt_counts = (
        hashes.sample(fraction, seed=0)
        .groupBy("_hash")
        .agg(n_salts)
        .where("_salts > 1")
    )
    hot_keys, n_hot_keys = checkpoint_and_count(
        salt_counts.orderBy(desc("_salts")).limit(HOT_KEYS)
    )
    return hot_keys if n_hot_keys else None


def _size_in_bytes(table: DataFrame) -> Column:
    """Build an aggregate estimating the memory use of numeric, string and numeric array columns."""
    terms = [str(16 + 8 * len(table.columns))]
    for column in table.schema:
        if isinstance(column.dataType, StringType):
            terms.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(column.dataType, ArrayType):
            terms.append(f"coalesce(8 * array_size(`{column.name}`), 0)")
    return expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def _broadcast_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    """Join like :func:`join_on`, broadcasting ``lookup_df``. The caller must check its size.

    Spark probes a broadcast table about four times faster on a single numeric key than on a string
    or composite key, so this joins on a hash of the keys and compares them to rule out collisions.
    """
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return join_on(rows, broadcast(lookup_df), keys, how, match_nulls)
    left_keys, right_keys = (
        [f"`{prefix}{key}`" for key in keys] for prefix in ("", _RIGHT)
    )
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    # Written as two inequalities, because an equality would become a second join key.
    conditions += [
        f"(({a} <= {b} AND {a} >= {b}) OR ({match_nulls} AND {a} IS NULL AND {b} IS NULL))"
        for a, b in zip(left_keys, right_keys)
    ]
    return _join(rows, broadcast(lookup_df), keys, how, conditions)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    conditions: list[str],
) -> DataFrame:
    key_aliases = {key: f"{_RIGHT}{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())
