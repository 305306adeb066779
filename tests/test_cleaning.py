import itertools

import numpy as np
import pytest

from lotwise.cleaning.chain import Cleaning
from lotwise.cleaning.releases import apply_releases, as_first_release
from lotwise.cleaning.screening import filter_valid_lots, rejected_lots, with_verdict
from lotwise.cleaning.trimming import trim, compute_trim_bounds
from lotwise.jobs import clean, raw
from lotwise.schema import MissingColumnsError
from lotwise.settings import CleaningRules
from tests.builders import (
    INF,
    NAN,
    column,
    day,
    parse_utc_timestamp,
    lots,
    get_physical_plan,
    revisions,
    session_settings,
)
from tests.comparison import assert_same_rows

CLEANING_CASES = [
    ({}, "kept"),
    ({"date_mutation": "2023-02-29"}, "cast"),
    ({"valeur_fonciere": NAN}, "cast"),
    ({"valeur_fonciere": None, "nature_mutation": "Echange"}, "cast"),
    ({"nature_mutation": "vente"}, "nature"),
    ({"nature_mutation": None}, "nature"),
    ({"type_local": "Local commercial"}, "type"),
    ({"type_local": "Maison "}, "type"),
    ({"surface_reelle_bati": None}, "missing"),
    ({"surface_reelle_bati": INF}, "missing"),
    ({"code_departement": None}, "missing"),
    ({"surface_reelle_bati": 0.0}, "surface"),
    ({"surface_reelle_bati": 800.5}, "surface"),
    ({"surface_reelle_bati": 9.0, "valeur_fonciere": 10_000.0}, "kept"),
    ({"surface_reelle_bati": 800.0, "valeur_fonciere": 10_000_000.0}, "kept"),
    ({"valeur_fonciere": 9_999.0}, "price"),
    ({"nombre_pieces_principales": 16}, "rooms"),
    ({"nombre_pieces_principales": 15}, "kept"),
    ({"nombre_pieces_principales": INF, "surface_terrain": NAN}, "kept"),
    ({"valeur_fonciere": 39_999.0}, "price_m2"),
    ({"valeur_fonciere": 1_600_000.0}, "kept"),
    ({"surface_terrain": 8_001.0}, "land_ratio"),
    ({"surface_terrain": 8_000.0}, "kept"),
    ({"latitude": 30.0, "longitude": 120.0}, "gps"),
    ({"latitude": NAN, "longitude": 120.0}, "kept"),
    ({"latitude": 30.0, "longitude": None}, "kept"),
    ({"latitude": -21.0, "longitude": 55.5}, "kept"),
]


def build_rows_with_prices(prices_m2, department="11"):
    return [
        {"valeur_fonciere": 80.0 * price_m2, "code_departement": department}
        for price_m2 in prices_m2
    ]


def test_verdict_is_first_failed_rule(spark):
    lots_df = lots(spark, *[overrides for overrides, _ in CLEANING_CASES])
    verdicts = [verdict for _, verdict in CLEANING_CASES]
    assert column(with_verdict(lots_df), "verdict") == verdicts
    assert column(rejected_lots(lots_df), "verdict") == [
        v for v in verdicts if v != "kept"
    ]
    valid_ids = [
        line_id
        for line_id, verdict in enumerate(verdicts, start=1)
        if verdict == "kept"
    ]
    assert column(filter_valid_lots(lots_df), "line_id") == valid_ids


def test_valid_lots_are_cast_and_normalized(spark):
    missing_values = {
        "nombre_pieces_principales": None,
        "surface_terrain": NAN,
        "latitude": INF,
    }
    lot = filter_valid_lots(lots(spark, missing_values)).first()
    assert (lot.date_mutation, lot.prix_m2, lot.latitude) == (
        day("2022-05-10"),
        2_500.0,
        None,
    )
    assert (lot.nombre_pieces_principales, lot.surface_terrain) == (0.0, 0.0)


def test_cleaning_accepts_numbers_stored_as_strings_or_integers(spark):
    lots_df = lots(spark, {}, {}).selectExpr(
        "* EXCEPT (valeur_fonciere, surface_reelle_bati)",
        "if(line_id = 1, '200000', 'unknown') AS valeur_fonciere",
        "int(surface_reelle_bati)",
    )
    assert column(Cleaning(lots_df).sales(), "prix_m2") == [2_500.0]


def test_cleaning_rules_are_configurable(spark):
    commercial_df = lots(spark, {"type_local": "Local commercial"})
    assert (
        filter_valid_lots(
            commercial_df, CleaningRules(types=("Local commercial",))
        ).count()
        == 1
    )


def test_range_filters_are_pushed_down_to_parquet_scan(spark, tmp_path):
    lots(spark, {}).write.parquet(str(tmp_path / "lots"))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(
            filter_valid_lots(spark.read.parquet(str(tmp_path / "lots")))
        )
    assert "GreaterThanOrEqual(surface_reelle_bati,9.0)" in plan
    assert "EqualTo(nature_mutation,Vente)" in plan


def test_heterogeneous_department_uses_tighter_trim_quantiles(spark, either_plan):
    uniform_prices = np.linspace(2_000, 3_000, 201)
    skewed_prices = np.geomspace(500, 20_000, 201).round()
    valid_df = filter_valid_lots(
        lots(
            spark,
            *build_rows_with_prices(uniform_prices, "even"),
            *build_rows_with_prices(skewed_prices, "mixed"),
            *build_rows_with_prices([900], "one"),
        )
    )
    bounds = compute_trim_bounds(valid_df)
    assert_same_rows(
        bounds.table.select("code_departement", "heterogeneous", "low", "high"),
        [
            ("even", False, uniform_prices[2], uniform_prices[198]),
            ("mixed", True, skewed_prices[5], skewed_prices[195]),
            ("one", False, 900.0, 900.0),
        ],
    )
    counts_df = trim(valid_df, bounds).groupBy("code_departement").count()
    assert_same_rows(counts_df, [("even", 197), ("mixed", 191), ("one", 1)])


def test_deduplication_keeps_first_lot_per_sale_after_trimming(spark):
    sale_lots = [
        {"id_mutation": "a", **lot}
        for lot in build_rows_with_prices([100, 600, 2_500, 2_500])
    ]
    lots_df = lots(spark, *sale_lots, {"id_mutation": None}, {"id_mutation": None})
    cleaned_df = Cleaning(lots_df).sales()
    assert_same_rows(cleaned_df.select("line_id", "id_mutation"), [(3, "a"), (5, None)])


def test_steps_with_missing_columns_are_skipped(spark):
    lots_df = lots(spark, {"id_mutation": "a", "latitude": 80.0}, {"id_mutation": "a"})
    cleaning = Cleaning(lots_df.drop("id_mutation", "longitude"))
    assert cleaning.sales().count() == 2
    assert not {"gps", "dedupe"} & set(column(cleaning.funnel(), "step"))


def test_deduplicates_sales_without_line_id(spark):
    lots_df = lots(
        spark, *[{"id_mutation": "a", "code_postal": code} for code in ("2", "1")]
    )
    assert column(Cleaning(lots_df.drop("line_id")).sales(), "code_postal") == ["1"]


def test_cleaning_error_lists_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="valeur_fonciere, type_local"):
        Cleaning(lots(spark, {}).drop("type_local", "valeur_fonciere"))


def test_clean_job_writes_table_and_funnel_report(spark, warehouse):
    lots_df = lots(
        spark, {"id_mutation": "a"}, {"id_mutation": "a"}, {}, {"type_local": None}
    )
    for _ in range(2):
        clean.clean(lots_df, warehouse)
    assert column(warehouse.clean.read(), "line_id") == [1, 3]
    steps = warehouse.report(clean.FUNNEL_REPORT).read()["steps"]
    steps_with_removals = [
        (s["step"], s["n_before"], s["n_after"]) for s in steps if s["n_removed"]
    ]
    assert steps_with_removals == [("type", 4, 3), ("dedupe", 3, 2)]


def test_apply_releases_is_order_independent(spark):
    initial_df = lots(
        spark,
        *[{"id_mutation": sale_id} for sale_id in ("a", "a", "a", "b", None, None)],
    )
    old_ts = parse_utc_timestamp("2025-01-01")
    new_ts = parse_utc_timestamp("2025-02-01")
    batches = [
        [{"line_id": 1, "id_mutation": "a", "published_at": old_ts}],
        [{"line_id": 2, "id_mutation": "a", "published_at": new_ts}] * 2,
        [
            {"line_id": 4, "id_mutation": "a", "published_at": new_ts},
            {"line_id": 2, "id_mutation": "a", "published_at": new_ts},
            {"line_id": 7, "id_mutation": "c"},
            {"line_id": 8, "id_mutation": None},
        ],
    ]
    for permutation in itertools.permutations(batches):
        merged_df = as_first_release(initial_df)
        for batch in permutation:
            merged_df = apply_releases(merged_df, revisions(spark, *batch))
        assert_same_rows(
            merged_df.select("id_mutation", "line_id"),
            [("a", 2), ("a", 4), ("b", 4), ("c", 7), (None, 5), (None, 6)],
        )


def test_interrupted_merge_is_safe_to_retry(spark, warehouse, either_plan):
    raw.load_lots(
        lots(spark, {"id_mutation": "a", "annee_source": 2020}, *[{}] * 20), warehouse
    )
    revisions_df = revisions(
        spark, {"id_mutation": "a", "annee_source": 2021}, {"id_mutation": None}
    )

    raw.upsert_revisions(revisions_df, warehouse)
    for _ in range(2):
        raw.merge_revisions(revisions_df, warehouse)

    assert_same_rows(
        warehouse.raw.read().groupBy("annee_source").count(), [(2021, 1), (2022, 20)]
    )
    assert column(warehouse.table(raw.UNIDENTIFIED_REVISIONS).read(), "line_id") == [2]


def test_refresh_returns_changes_and_is_idempotent(spark, warehouse):
    initial_rows = [
        {"id_mutation": sale_id}
        for sale_id in ("same", "gone", "moved", "renumbered", None)
    ]
    initial_rows[0]["annee_source"] = 2020
    clean.clean(lots(spark, *initial_rows), warehouse)
    unchanged_files = {
        path for path in warehouse.clean.read().inputFiles() if "=2020" in path
    }
    updated_df = lots(
        spark,
        initial_rows[0],
        {"id_mutation": "new"},
        {"id_mutation": "moved", "annee_source": 2023},
        {"id_mutation": "renumbered", "line_id": 40},
        {"id_mutation": None, "code_postal": "11000"},
    )

    assert_same_rows(
        clean.refresh(updated_df, warehouse),
        [
            ("gone", "deleted", 2_500.0, None),
            ("moved", "updated", 2_500.0, 2_500.0),
            ("new", "inserted", None, 2_500.0),
        ],
    )
    assert_same_rows(warehouse.clean.read(), Cleaning(updated_df).sales())
    assert unchanged_files < set(warehouse.clean.read().inputFiles())

    version = warehouse.clean.version()
    assert clean.refresh(updated_df, warehouse).isEmpty()
    assert warehouse.clean.version() == version
