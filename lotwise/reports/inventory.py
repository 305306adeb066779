"""Summary reports on the stored raw table, for validating a load or a merge."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, count_distinct, count_if, lit, when

from lotwise.functions.dates import utc_date
from lotwise.functions.numbers import finite
from lotwise.runtime.literals import create_literal_df
from lotwise.schema import REVISION_SCHEMA
from lotwise.sources.stored_table import StoredTable


def lots_by_source(stored_df: DataFrame) -> DataFrame:
    """Count lots, sales and priced lots, and sum built area, by source year and department."""
    return stored_df.groupBy("annee_source", "code_departement").agg(
        count("*").alias("n_lots"),
        count_distinct("id_mutation").alias("n_sales"),
        count(finite("valeur_fonciere")).alias("n_priced"),
        F.sum(finite("surface_reelle_bati")).alias("surface_total"),
    )


def lots_by_year(raw_table: StoredTable, outcomes: Mapping[int, str]) -> DataFrame:
    """Return each year's load ``outcome`` with its current lot count, revised count and area."""
    empty_df = create_literal_df(raw_table.spark, [], REVISION_SCHEMA)
    stored_df = raw_table.read() if raw_table.exists() else empty_df
    stats_df = stored_df.groupBy("annee_source").agg(
        count("*").alias("n_lots"),
        count("published_at").alias("n_revised"),
        F.sum(finite("surface_reelle_bati")).alias("surface_total"),
    )
    years_df = create_literal_df(
        raw_table.spark, outcomes.items(), "annee_source bigint, outcome string"
    )
    return years_df.join(stats_df, "annee_source", "left").fillna(
        0, ["n_lots", "n_revised"]
    )


def release_status(stored_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Classify each sale as ``unchanged``, ``replaced`` or ``inserted`` by the merged releases.

    The sale IDs in ``original_df`` are unioned with the stored lots and aggregated together, which
    takes one shuffle where a join would take two.
    """
    current_df = stored_df.select(
        "id_mutation",
        "published_at",
        "surface_reelle_bati",
        lit(True).alias("is_stored"),
    )
    original_ids_df = original_df.select("id_mutation", lit(False).alias("is_stored"))
    status = (
        when(F.max("published_at").isNull(), "unchanged")
        .when(bool_and("is_stored"), "inserted")
        .otherwise("replaced")
    )
    return (
        current_df.unionByName(original_ids_df, allowMissingColumns=True)
        .where("id_mutation IS NOT NULL")
        .groupBy("id_mutation")
        .agg(
            status.alias("status"),
            utc_date(F.max("published_at")).alias("release_date"),
            count_if("is_stored").alias("n_lots"),
            F.sum(finite("surface_reelle_bati")).alias("surface_total"),
        )
    )
