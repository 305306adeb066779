"""Label encoding of property types, so that tree models can split on them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from lotwise.operators.lookup import Lookup
from lotwise.operators.ordering import with_row_number
from lotwise.runtime.scratch import checkpoint_and_count


@dataclass(frozen=True)
class TypeClasses:
    """Maps each ``type_local`` seen in training to a zero-based index, in code-point order."""

    classes: Lookup

    @classmethod
    def fit(cls, sales: DataFrame) -> "TypeClasses":
        # Unlike ``distinct``, a count lets Spark use its fast hash map on this low-cardinality key.
        type_counts = sales.select("type_local").dropna().groupBy("type_local").count()
        types, n_types = checkpoint_and_count(type_counts)
        indexed_df = with_row_number(types, ["type_local"], "place", n_types)
        return cls(
            Lookup.of(
                indexed_df.selectExpr("type_local", "int(place - 1) AS type_number")
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``type_local_encoded``. Null or unseen types are encoded as class 0."""
        indexed_df = self.classes.attach(df, ["type_local"])
        type_index = coalesce("type_number", lit(0))
        return indexed_df.withColumn("type_local_encoded", type_index).drop(
            "type_number"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but add a ``known`` flag and relabel unknown types as class 0."""
        first_class = self.classes.table.select(F.min("type_local")).scalar()
        is_known = isnotnull("type_number")
        output_cols = {
            "known": is_known,
            "type_local": when(is_known, col("type_local")).otherwise(first_class),
            "type_local_encoded": coalesce("type_number", lit(0)),
        }
        return (
            self.classes.attach(df, ["type_local"])
            .withColumns(output_cols)
            .drop("type_number")
        )
