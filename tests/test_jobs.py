import csv
from dataclasses import replace

import pytest

from lotwise.cli import main
from lotwise.features.lookups import FeatureLookups
from lotwise.jobs import diagnosis, modelling, raw
from lotwise.jobs.stages import STAGE_NAMES, StageFailedError, StageRunner
from lotwise.model.price_model import PriceModel
from lotwise.settings import CleaningRules
from lotwise.sources.yearly_files import YearlyFiles
from tests.builders import (
    NAN,
    TINY_BOOSTING_SETTINGS,
    column,
    lots,
    market,
    requests,
    revisions,
    sales,
)

TINY_MODEL_ARGS = ["--preset", "quick", "--max-rounds", "2", "--depth", "2"]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("files")
    sales_df = sales(spark, *market(300))
    with open(
        landing_dir / "sales_2022.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([sales_df.columns, *sales_df.collect()])
    return str(landing_dir)


def collect_section_statuses(sections_df):
    return {row.section: row.reason or row.status for row in sections_df.collect()}


def test_rerun_resumes_at_failed_stage(spark, files, warehouse, monkeypatch):
    def raise_disk_full(*args):
        raise OSError("disk full")

    runner = StageRunner(
        YearlyFiles(spark, files), warehouse, settings=TINY_BOOSTING_SETTINGS, n_folds=2
    )
    with monkeypatch.context() as patch:
        patch.setattr(modelling, "train", raise_disk_full)
        with pytest.raises(StageFailedError, match="train failed: disk full"):
            runner.run()
    assert not warehouse.report(modelling.HOLDOUT_REPORT).exists()

    result_df = runner.run()

    n = warehouse.clean.read().count()
    assert column(result_df, "stage") == list(STAGE_NAMES)
    assert column(result_df, "n_rows") == [300, n, n, n * 9 // 10, n - n * 85 // 100]
    assert [value is not None for value in column(result_df, "rmse")] == [False] * 3 + [
        True
    ] * 2
    assert runner.run().collect() == result_df.collect()
    outputs = (warehouse.raw, warehouse.clean, warehouse.features, warehouse.model)
    assert [output.version() for output in outputs] == [1, 1, 1, 1]


def test_stage_reruns_when_input_or_settings_change(spark, files, warehouse):
    runner = StageRunner(YearlyFiles(spark, files), warehouse)
    with pytest.raises(StageFailedError, match="No table has been written"):
        runner.run("clean")
    runner.run("ingest")
    n_sales = runner.run("clean").first().n_rows

    revisions_df = revisions(spark, {"id_mutation": "new", "code_departement": "99"})
    raw.merge_revisions(revisions_df, warehouse)
    assert runner.run("clean").first().n_rows == n_sales + 1
    houses_only_runner = replace(runner, rules=CleaningRules(types=("Maison",)))
    assert houses_only_runner.run("clean").first().n_rows < n_sales
    with pytest.raises(ValueError, match="Unknown stage"):
        runner.run("polish")


def test_diagnosis_skips_sections_with_missing_columns_or_model(spark, warehouse):
    edge_cases = [
        {},
        {"valeur_fonciere": 9e5},
        {"date_mutation": "?"},
        {"surface_reelle_bati": NAN},
    ]
    raw.load_lots(lots(spark, *edge_cases).drop("longitude"), warehouse)

    sections_df = diagnosis.diagnose(warehouse)

    statuses = collect_section_statuses(sections_df)
    assert statuses["gps_coverage"] == "missing columns: longitude"
    assert statuses["worst_predictions"] == "no model has been trained"
    assert statuses["seasonality"] == statuses["checklist"] == "done"
    assert diagnosis.get_section_table(warehouse, "summary").read().first()[:2] == (
        "raw",
        4,
    )
    findings_df = diagnosis.read_findings(warehouse)
    assert collect_section_statuses(findings_df) == statuses
    assert '"n_rows":4' in findings_df.where("section = 'summary'").first().finding


def test_diagnosis_runs_all_sections_with_features_and_model(spark, warehouse):
    sales_df = sales(spark, *market(150))
    modelling.build_features(sales_df, warehouse)
    modelling.train(sales_df, warehouse, TINY_BOOSTING_SETTINGS)
    sections_df = diagnosis.diagnose(warehouse)
    assert set(collect_section_statuses(sections_df).values()) == {"done"}
    assert set(column(sections_df, "stage")) == {"features"}
    assert (
        diagnosis.get_section_table(warehouse, "overall_errors").read().first().n == 150
    )


def test_cli_runs_end_to_end_from_files_to_estimates(
    spark, files, warehouse, tmp_path, capsys
):
    def run_cli(command, *args):
        assert main([command, warehouse.root, *args]) == 0
        return capsys.readouterr().out

    requests_path = str(tmp_path / "requests")
    export_path = str(tmp_path / "exported")
    requests(spark, {}, {"type_local": None}).write.parquet(requests_path)
    property_args = [
        "--type",
        "Maison",
        "--surface",
        "80",
        "--rooms",
        "4",
        "--department",
        "11",
    ]

    assert "evaluate" in run_cli(
        "run", files, "--year", "2022", "--folds", "0", *TINY_MODEL_ARGS
    )
    assert '"n_holdout"' in run_cli("report", "evaluation")
    assert "prix_total_estime" in run_cli("price", *property_args)
    assert "prix_total_estime" in run_cli("estimate", requests_path)
    assert "Appartement" not in run_cli("explore", "months", "--types", "Maison")
    assert "|300" in run_cli("sql", "SELECT count(*) FROM raw")
    run_cli("stream", "answers", requests_path)
    run_cli("show", "answers", "--output", export_path)
    assert column(spark.read.parquet(export_path), "status") == [
        "estimated",
        "rejected",
    ]


def test_study_applies_column_limit_zone_and_min_gain_options(
    spark, files, warehouse, tmp_path
):
    options = "--extra-columns note --price-m2 2000 4000 --mixed-above-cv 80 --zones 4"
    options += f" --min-gain 0.001 --folds 0 --output {tmp_path}/study"
    assert (
        main(["study", warehouse.root, files, *options.split(), *TINY_MODEL_ARGS]) == 0
    )

    study_rows = spark.read.parquet(f"{tmp_path}/study").collect()
    assert len(study_rows) == warehouse.clean.read().count() > 50
    assert all(
        2_000 <= sale.prix_m2 <= 4_000 and sale.prix_m2_estime > 0
        for sale in study_rows
    )
    assert {sale.geo_cluster for sale in study_rows} == {0, 1, 2, 3}
    assert len(FeatureLookups.load(warehouse.feature_lookups).zones.numbers) == 4
    assert all("note" in table.columns() for table in warehouse.stages().values())
    assert PriceModel.load(warehouse.model).settings.min_gain == 0.001


def test_cli_runs_catch_up_and_sql_script(spark, files, warehouse, tmp_path, capsys):
    assert main(["catch-up", warehouse.root, files]) == 0
    assert "|loaded |300" in capsys.readouterr().out
    (tmp_path / "two.sql").write_text("SELECT count(*) AS n FROM raw; SELECT 'done'")
    assert main(["script", warehouse.root, str(tmp_path / "two.sql")]) == 0
    stdout = capsys.readouterr().out
    assert 0 < stdout.index("|300|") < stdout.index("|done|")


def test_cli_reports_failure_in_one_line(spark, warehouse, caplog):
    assert main(["clean", warehouse.root]) == 1
    assert "No table has been written" in caplog.text


def test_cli_fails_when_year_cannot_be_reloaded(spark, files, warehouse, caplog):
    assert main(["reload", warehouse.root, files, "--year", "1999"]) == 1
    assert "1999 has not been reloaded" in caplog.text


def test_cli_runs_predefined_query(spark, small_data, capsys):
    assert main(["query", "price_seasonality", small_data]) == 0
    assert "prix_m2_median" in capsys.readouterr().out
