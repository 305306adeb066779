import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lotwise.cleaning.values import filter_priced_sales
from lotwise.features.clustering import fit_zones, choose_zone_count
from lotwise.features.coordinates import MedianPoint
from lotwise.features.encodings import Encoding, TargetEncodings
from lotwise.features.income import INCOME, IncomeProxy, commune_incomes
from lotwise.features.lookups import FeatureLookups
from lotwise.features.property_types import TypeClasses
from lotwise.features.rows import with_row_features
from lotwise.features.zones import Zones
from lotwise.jobs import modelling
from lotwise.runtime.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.scratch import stage
from lotwise.schema import MODEL_INPUTS, TARGET, MissingColumnsError
from lotwise.settings import ZoneSettings
from tests.builders import (
    INF,
    NAN,
    column,
    day,
    market,
    get_physical_plan,
    sales,
    session_settings,
)
from tests.comparison import assert_same_rows

SMALL_ZONE_SETTINGS = ZoneSettings(zones=5)


def centres(spark, *rows):
    return create_literal_df(
        spark, rows, "geo_cluster bigint, latitude double, longitude double"
    )


def build_sale_row(commune, department="11", price_m2=2_500):
    return {
        "code_commune": commune,
        "code_departement": department,
        "valeur_fonciere": 80.0 * price_m2,
    }


def at(latitude, longitude):
    return {"latitude": latitude, "longitude": longitude}


def test_row_features(spark):
    row = with_row_features(sales(spark, {"date_mutation": day("2023-11-30")})).first()
    assert (row.annee, row.mois, row.trimestre, row.annee_relative) == (2023, 11, 4, 3)
    assert (row.prix_m2, row.ratio_terrain_bati) == (2_500.0, 5.0)
    expected_logs = [math.log(200_001), math.log(2_501), math.log(81)]
    assert [row.log_prix, row.log_prix_m2, row.log_surface] == pytest.approx(
        expected_logs
    )


def test_row_features_handle_invalid_numbers(spark):
    invalid_rows = [{"surface_reelle_bati": 0.0}, {"surface_reelle_bati": NAN}]
    invalid_rows.append({"valeur_fonciere": -80.0, "surface_terrain": INF})
    features_df = with_row_features(sales(spark, *invalid_rows))
    assert column(features_df, "ratio_terrain_bati") == [0.0, 0.0, 0.0]
    assert column(features_df, "prix_m2") == [None, None, -1.0]
    assert column(features_df, TARGET) == [None, None, None]


def test_types_are_encoded_in_sort_order_and_unknown_types_map_to_first_class(
    spark, either_plan
):
    classes = TypeClasses.fit(
        sales(spark, *[{"type_local": name} for name in "bZéaXcY"])
    )
    input_df = sales(spark, *[{"type_local": name} for name in ("é", "Z", "A", None)])
    assert_same_rows(
        classes.conform(input_df).select("known", "type_local", "type_local_encoded"),
        [(True, "é", 6), (True, "Z", 2), (False, "X", 0), (False, "X", 0)],
    )
    assert column(classes.encode(input_df), "type_local_encoded") == [6, 2, 0, 0]


def test_zone_assignment_breaks_ties_by_lowest_id_and_skips_invalid_coordinates(
    spark, caplog
):
    zones = Zones.from_table(
        centres(spark, (7, 0, 2), (3, 0, 0), (5, 0, 0), (1, NAN, 1))
    )
    sales_df = sales(spark, at(0, 1), at(0, 0), at(-80, 170), at(None, 0), at(0, INF))
    assigned_df = zones.assign_with_distance(sales_df)
    assert column(assigned_df, "geo_cluster") == [3, 3, 7, -1, -1]
    assert column(assigned_df, "sq_distance") == [
        1.0,
        0.0,
        80.0**2 + 168.0**2,
        None,
        None,
    ]
    with caplog.at_level("INFO", "lotwise"):
        zones.assign_once(sales_df)
    assert "3 of 5 sales have a zone" in caplog.text
    assert "Exchange" not in get_physical_plan(assigned_df)


def test_zones_require_valid_centres(spark):
    with pytest.raises(ValueError, match="no zone centres"):
        Zones.from_table(centres(spark, (0, NAN, 1)))


def test_zone_count_is_reduced_with_warning_for_small_input(caplog):
    assert (choose_zone_count(5_000, 500), choose_zone_count(20, 5)) == (500, 5)
    assert not caplog.records
    assert choose_zone_count(4_999, 500) == 50
    assert "fitting 50 zones" in caplog.text


def test_fit_zones_recovers_separated_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    true_centres = [(43.0, 1.0), (46.0, 5.0), (49.0, 2.0)]
    points = [
        point for centre in true_centres for point in rng.normal(centre, 0.02, (200, 2))
    ]
    sales_df = sales(spark, *[at(*point) for point in points], at(None, None))

    zones = fit_zones(sales_df, ZoneSettings(zones=3))

    assert np.array(sorted(map(tuple, zones.centres))) == pytest.approx(
        np.array(true_centres), abs=0.01
    )
    assert column(zones.describe(sales_df), "n_sales") == [200, 200, 200]
    refitted_zones = fit_zones(sales_df.repartition(5), ZoneSettings(zones=3))
    assert refitted_zones.centres == pytest.approx(zones.centres)


def test_fit_zones_on_large_input_is_independent_of_partitioning(spark):
    points_df = spark.range(200_000).selectExpr(
        "45 + xxhash64(id, 1) / 5e18 AS latitude",
        "2 + xxhash64(id, 2) / 5e18 AS longitude",
    )
    zones, refitted_zones = (
        fit_zones(df, SMALL_ZONE_SETTINGS)
        for df in (points_df, points_df.repartition(3))
    )
    assert refitted_zones.centres == pytest.approx(zones.centres)


def test_distant_outliers_do_not_reduce_populated_zone_count(spark):
    clustered_rows = [
        at(*point) for point in np.random.default_rng(2).normal(45, 0.001, (3_000, 2))
    ]
    sales_df = sales(
        spark, *clustered_rows, *[at(-20.0, 55.0)] * 30, at(46.0, 45.0), at(44.0, 45.0)
    )
    assert fit_zones(sales_df, ZoneSettings(zones=20)).describe(sales_df).count() == 20


def test_fit_zones_handles_narrow_coordinate_range(spark):
    points = np.random.default_rng(1).uniform(45.0001, 45.0009, (200, 2))
    sales_df = sales(spark, *[at(*point) for point in points])
    assert fit_zones(sales_df, ZoneSettings(zones=10)).describe(sales_df).count() == 10


@pytest.mark.parametrize(("place", "zone"), [(at(45.0, 3.0), 0), (at(None, 3.0), -1)])
def test_fit_zones_handles_identical_or_missing_coordinates(spark, place, zone):
    sales_df = sales(spark, place, place)
    assert column(fit_zones(sales_df).assign(sales_df), "geo_cluster") == [zone, zone]


def test_income_is_derived_from_median_price_and_clamped(spark):
    prices = [
        ("mid", 2_000),
        ("mid", 3_000),
        ("low", 600),
        ("high", 15_000),
        (None, 1_000),
    ]
    sales_df = filter_priced_sales(
        sales(
            spark,
            *[build_sale_row(commune, price_m2=price) for commune, price in prices],
        )
    )
    assert_same_rows(
        commune_incomes(sales_df),
        [
            ("mid", 2_500.0, 2, 25_000.0),
            ("low", 600.0, 1, 15_000.0),
            ("high", 15e3, 1, 80_000.0),
        ],
    )


def test_income_falls_back_to_department_then_global_median(spark, either_plan):
    training_rows = [
        build_sale_row("a", "1", 2_000),
        build_sale_row("b", "1", 3_000),
        build_sale_row("c", "2", 9_000),
    ]
    locations = [
        ("a", "1"),
        ("a", "1"),
        ("b", "1"),
        ("new", "1"),
        (None, "1"),
        *[("c", "2")] * 3,
    ]
    input_df = sales(
        spark, *[build_sale_row(*location) for location in [*locations, ("far", "3")]]
    )

    enriched_df = IncomeProxy.fit(
        filter_priced_sales(sales(spark, *training_rows)), input_df
    ).attach(input_df)

    expected_incomes = [
        21_000.0,
        21_000.0,
        29_000.0,
        21_000.0,
        21_000.0,
        *[77_000.0] * 3,
    ]
    assert column(enriched_df, INCOME) == [
        *expected_incomes,
        statistics.median(expected_incomes),
    ]
    expected_sources = (
        ["commune"] * 3 + ["departement"] * 2 + ["commune"] * 3 + ["global"]
    )
    assert column(enriched_df, "income_source") == expected_sources


def test_target_encodings_are_smoothed_and_unseen_categories_use_global_mean(
    spark, either_plan
):
    training_rows = [
        ("a", 9.0),
        ("a", 11.0),
        ("b", 6.0),
        (None, 2.0),
        ("unpriced", None),
    ]
    training_df = create_literal_df(
        spark, training_rows, f"place string, {TARGET} double"
    )
    encodings = TargetEncodings.fit(training_df, [Encoding("place", 3.0, "code")])
    input_df = create_literal_df(
        spark, zip(["a", "b", "new", "unpriced", None]), "place string"
    )
    expected = [
        ("a", 41 / 5),
        ("b", 27 / 4),
        ("new", 7.0),
        ("unpriced", 7.0),
        (None, 7.0),
    ]
    assert_same_rows(encodings.apply(input_df), expected)


def test_coordinates_are_imputed_with_per_column_median(spark):
    sales_df = sales(spark, at(40, None), at(50, NAN), at(INF, None), at(None, None))
    imputed_df = MedianPoint.fit(sales_df).fill(sales_df)
    assert column(imputed_df, "latitude") == [40.0, 50.0, 45.0, 45.0]
    assert column(imputed_df, "longitude") == [None] * 4


@pytest.fixture(scope="module")
def lookups(spark):
    return FeatureLookups.fit(
        filter_priced_sales(sales(spark, *market(200))), SMALL_ZONE_SETTINGS
    )


def test_model_inputs_are_independent_of_sale_price_and_other_rows(spark, lookups):
    unseen_sale = {
        "id_mutation": "stranger",
        **build_sale_row("new", "99"),
        **at(None, None),
    }
    single_row_df = sales(spark, unseen_sale).drop("valeur_fonciere")
    batch_df = sales(spark, unseen_sale, *market(30, seed=2)).withColumn(
        "valeur_fonciere", lit(9e9)
    )
    assert_same_rows(
        lookups.transform(single_row_df).select(*MODEL_INPUTS).dropna(),
        lookups.transform(batch_df)
        .where("id_mutation = 'stranger'")
        .select(*MODEL_INPUTS),
    )


def test_transform_does_not_shuffle_sales(spark, lookups):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookups.transform(sales(spark, {}))
    )


def test_transform_scans_sales_once_when_lookups_exceed_broadcast_limit(spark, lookups):
    sales_df = stage(sales(spark, *market(40)))
    with session_settings(
        spark, {BROADCAST_BYTES_SETTING: "0", TASK_ROWS_SETTING: "5"}
    ):
        features_df = lookups.transform(sales_df)
    plan = get_physical_plan(features_df)
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "_salt" in plan
    assert_same_rows(features_df, lookups.transform(sales_df))


def test_transform_error_names_missing_column(spark, lookups):
    with pytest.raises(MissingColumnsError, match="surface_terrain"):
        lookups.transform(sales(spark, {}).drop("surface_terrain"))


def test_saved_lookups_reproduce_stored_features(spark, warehouse):
    sales_df = sales(
        spark,
        *market(120),
        build_sale_row(None),
        at(None, 2.0),
        {"valeur_fonciere": 0.0},
    )
    modelling.build_features(sales_df, warehouse, SMALL_ZONE_SETTINGS)

    stored_df = warehouse.features.read()
    assert set(sales_df.columns) < set(stored_df.columns)
    assert stored_df.dropna(subset=MODEL_INPUTS).count() == 122
    loaded_lookups = FeatureLookups.load(warehouse.feature_lookups)
    assert_same_rows(loaded_lookups.transform(filter_priced_sales(sales_df)), stored_df)
    assert_same_rows(
        loaded_lookups.transform(stored_df).select(stored_df.columns), stored_df
    )


def test_fit_transform_stages_zone_assignments_without_row_features(spark, monkeypatch):
    staged_columns = []
    monkeypatch.setattr(
        "lotwise.features.zones.stage",
        lambda df: staged_columns.extend(df.columns) or stage(df),
    )
    sales_df = filter_priced_sales(
        sales(spark, *market(60), {"surface_terrain": NAN, **at(INF, None)})
    )

    lookups, features_df = FeatureLookups.fit_transform(sales_df, SMALL_ZONE_SETTINGS)

    assert staged_columns == [*sales_df.columns, "geo_cluster", "sq_distance"]
    assert features_df.columns == lookups.transform(sales_df).columns
    assert_same_rows(features_df, lookups.transform(sales_df))
