import threading

from lotwise.jobs import diagnosis, modelling
from lotwise.plans.modelling import diagnostic_report
from lotwise.reports import errors, profile
from tests.builders import market, sales
from tests.comparison import assert_same_rows


def test_profiling_overlaps_training_and_residual_spread_is_computed_once(
    spark, tmp_path, monkeypatch
):
    original_train = modelling.train
    original_summary = profile.stage_summary
    original_spread = errors.residual_spread
    profiling_started = threading.Event()
    warehouses = []
    spread_inputs = []

    def train_and_assert_profiling_started(df, warehouse, settings):
        original_train(df, warehouse, settings)
        assert (
            profiling_started.is_set()
        ), "The sections on the data waited for the model"
        warehouses.append(warehouse)

    monkeypatch.setattr(modelling, "train", train_and_assert_profiling_started)
    monkeypatch.setattr(
        profile,
        "stage_summary",
        lambda *args: profiling_started.set() or original_summary(*args),
    )
    monkeypatch.setattr(
        errors,
        "residual_spread",
        lambda scored_df: spread_inputs.append(scored_df) or original_spread(scored_df),
    )
    sales(spark, *market(60)).write.parquet(str(tmp_path / "home_sales.parquet"))

    report_df = diagnostic_report(spark, str(tmp_path), max_rounds=1, depth=2)

    sections_df = report_df.select("section_no", "status").distinct()
    assert_same_rows(sections_df, [(section_no, "done") for section_no in range(1, 35)])
    (scored_df,) = spread_inputs
    stored_df = diagnosis.get_section_table(warehouses[0], "residual_scatter").read()
    assert_same_rows(stored_df, errors.scatter_grids(scored_df))
