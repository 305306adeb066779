"""Queries that fit lookup tables on the sales and use them to build model features."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.features.clustering import fit_zones
from lotwise.features.coordinates import MedianPoint
from lotwise.features.encodings import ENCODINGS, TargetEncodings
from lotwise.features.income import INCOME, IncomeProxy, commune_incomes
from lotwise.features.lookups import FeatureLookups
from lotwise.features.property_types import TypeClasses
from lotwise.features.rows import (
    CALENDAR_FEATURES,
    SIZE_AND_PRICE_FEATURES,
    with_row_features,
)
from lotwise.functions.property import is_located
from lotwise.jobs import modelling
from lotwise.model.estimates import deduplicate_requests
from lotwise.model.timeline import PRE_HOLDOUT_FRACTION, Timeline
from lotwise.plans import tables
from lotwise.reports.target import correlations_with_target, input_correlations
from lotwise.schema import MODEL_INPUTS, TARGET
from lotwise.warehouse import Warehouse

_ENCODED = tuple(encoding.output for encoding in ENCODINGS)


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar, ratio and log features for each sale."""
    return with_row_features(tables.sales(spark, data_dir)).select(
        "id_mutation", *CALENDAR_FEATURES, "prix_m2", *SIZE_AND_PRICE_FEATURES
    )


def encode_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a property type label encoding on the sales, save it and apply it to the requests."""
    type_encoder = TypeClasses.fit(tables.sales(spark, data_dir))
    _save_lookup(type_encoder.classes.table, "type_classes")
    requests = deduplicate_requests(tables.requests(spark, data_dir))
    return type_encoder.conform(requests).select(
        "request_id", "known", "type_local", "type_local_encoded"
    )


def fit_geo_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sale coordinates into about 500 zones, save the centroids and return a summary."""
    sales = tables.sales(spark, data_dir)
    zones = fit_zones(sales)
    _save_lookup(zones.table(), "zone_centres")
    return zones.describe(sales)


def assign_geo_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to the nearest supplied zone centroid."""
    sales = tables.sales(spark, data_dir).select("id_mutation", "latitude", "longitude")
    sales_with_zones = tables.supplied_zones(spark, data_dir).assign_once(sales)
    return sales_with_zones.select("id_mutation", "geo_cluster", "sq_distance")


def commune_income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each commune's median price per m², sale count and income proxy."""
    return _save_lookup(
        commune_incomes(tables.priced(spark, data_dir)), "commune_incomes"
    )


def approx_commune_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commune income lookup using approximate medians."""
    return commune_incomes(tables.priced(spark, data_dir), exact=False).select(
        "code_commune", "n_transactions_commune", "prix_m2_median_commune", INCOME
    )


def attach_commune_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the income proxy on the earliest 85% of sales and apply it to the holdout set."""
    train_df, holdout_df = _holdout_split(spark, data_dir)
    enriched_df = IncomeProxy.fit(train_df, typical=holdout_df).attach(holdout_df)
    return enriched_df.select("id_mutation", INCOME, "income_source")


def fit_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return smoothed mean log prices per department, commune and supplied zone."""
    zones = tables.supplied_zones(spark, data_dir)
    sales = zones.assign(with_row_features(tables.priced(spark, data_dir)))
    return _save_lookup(TargetEncodings.fit(sales).values.table, "target_encodings")


def apply_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit target encodings on the earliest 85% of sales and apply them to the holdout set."""
    zones = tables.supplied_zones(spark, data_dir)
    train_df, holdout_df = _holdout_split(spark, data_dir)
    encodings = TargetEncodings.fit(zones.assign(with_row_features(train_df)))
    return encodings.apply(zones.assign(holdout_df)).select("id_mutation", *_ENCODED)


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with the global medians and flag the imputed rows."""
    sales = tables.sales(spark, data_dir)
    flagged_df = sales.withColumn("imputed", ~is_located().eqNullSafe(True))
    imputed_df = MedianPoint.fit(sales).fill(flagged_df)
    return imputed_df.select("id_mutation", "latitude", "longitude", "imputed")


def holdout_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdout features and target using saved lookups fitted on the training set."""
    train_df, holdout_df = _holdout_split(spark, data_dir)
    lookup_store = Warehouse.scratch(spark).feature_lookups
    zones = tables.supplied_zones(spark, data_dir)
    FeatureLookups.fit(train_df, zones, fill_gaps_from=holdout_df).save(lookup_store)
    return (
        FeatureLookups.load(lookup_store)
        .transform(holdout_df)
        .select("id_mutation", *MODEL_INPUTS, TARGET)
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table, fitting zones and all other lookups on all sales."""
    warehouse = Warehouse.scratch(spark)
    modelling.build_features(tables.sales(spark, data_dir), warehouse)
    return warehouse.features.read().select(
        "id_mutation",
        "prix_m2",
        *CALENDAR_FEATURES,
        *SIZE_AND_PRICE_FEATURES,
        "type_local_encoded",
        "geo_cluster",
        INCOME,
        *_ENCODED,
        "latitude",
        "longitude",
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and target, using the supplied zones."""
    return input_correlations(_build_features(spark, data_dir))


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by absolute correlation with the target."""
    return correlations_with_target(
        _build_features(spark, data_dir).select(*MODEL_INPUTS, TARGET)
    )


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = tables.priced(spark, data_dir)
    return FeatureLookups.fit_transform(sales, tables.supplied_zones(spark, data_dir))[
        1
    ]


def _holdout_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return Timeline(tables.priced(spark, data_dir)).split(PRE_HOLDOUT_FRACTION)


def _save_lookup(lookup: DataFrame, name: str) -> DataFrame:
    table = Warehouse.scratch(lookup.sparkSession).table(name)
    table.replace(lookup)
    return table.read()
