"""Upserts of later raw data releases. A release replaces all lots of the sales that it covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from lotwise.operators.lookup import Lookup, join_on
from lotwise.runtime.scratch import checkpoint


def as_first_release(lots: DataFrame) -> DataFrame:
    """Add a null ``published_at``, which marks a lot in the raw table as never revised."""
    return lots.withColumn("published_at", lit(None).cast("timestamp"))


def apply_releases(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions, replacing the lots of each revised sale with its latest release.

    The latest release is chosen across stored and incoming revisions, deduplicated by ``line_id``.
    The upsert is therefore idempotent, and independent of both arrival order and how a release is
    split across batches.
    """
    valid_revisions = revisions.where("id_mutation IS NOT NULL")
    all_revisions = stored.where("published_at IS NOT NULL").unionByName(
        valid_revisions
    )
    deduplicated = checkpoint(all_revisions.dropDuplicates(["line_id"]))
    latest_releases = Lookup.of(
        deduplicated.groupBy("id_mutation").agg(F.max("published_at").alias("_latest"))
    )
    candidates = stored.where("published_at IS NULL").unionByName(deduplicated)
    latest_lots = latest_releases.attach(candidates, ["id_mutation"]).where(
        "published_at <=> _latest"
    )
    return latest_lots.drop("_latest")


def compare_sales(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return the sales that differ between two clean tables, with their ``old`` and ``new`` rows.

    ``change_kind`` is ``inserted``, ``deleted``, ``updated``, or ``renumbered`` if only the
    ``line_id`` changed.
    """

    def nest_values(sales: DataFrame, struct_name: str) -> DataFrame:
        value_columns = [
            column for column in new_sales.columns if column != "id_mutation"
        ]
        return sales.select("id_mutation", struct(*value_columns).alias(struct_name))

    before = nest_values(old_sales, "old")
    after = nest_values(new_sales, "new").withColumn("_id", col("id_mutation"))
    joined = join_on(before, after, ["id_mutation"], "full", match_nulls=True)
    values_match = col("old").dropFields("line_id") == col("new").dropFields("line_id")
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(values_match, "renumbered")
        .otherwise("updated")
    )
    return joined.where("NOT old <=> new").select(
        coalesce("id_mutation", "_id").alias("id_mutation"),
        change_kind.alias("change_kind"),
        "old",
        "new",
    )
