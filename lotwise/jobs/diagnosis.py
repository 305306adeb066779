"""Job that runs all data and model diagnostics on the latest available pipeline stage."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from lotwise.cleaning.values import (
    filter_priced_sales,
    with_sale_date,
    with_finite_numbers,
)
from lotwise.features.lookups import PROPERTY_COLUMNS
from lotwise.model.importance import input_importance
from lotwise.model.price_model import PriceModel
from lotwise.reports import dashboard, distributions, errors, market, profile, target
from lotwise.reports.checklist import quality_checklist
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.scratch import checkpoint, stage
from lotwise.runtime.session import run_concurrently, memoize
from lotwise.schema import MODEL_INPUTS, TARGET
from lotwise.sources.bundle import Bundle
from lotwise.sources.stored_table import StoredTable
from lotwise.sources.tables import Table, read_latest_stage
from lotwise.warehouse import Warehouse

log = logging.getLogger(__name__)

DIAGNOSIS = "diagnosis"

_PRICE = "valeur_fonciere"
_SURFACE = "surface_reelle_bati"
_ROOMS = "nombre_pieces_principales"
_DATE = "date_mutation"
_TYPE = "type_local"
_DEPARTMENT = "code_departement"
_CONTENTS_SCHEMA = """section_no int, section string, stage string, status string, reason string,
    n_rows bigint"""


@dataclass(frozen=True)
class Section:
    """One table of the diagnostic report, with a skip reason if it cannot be built."""

    name: str
    build: Callable[[], DataFrame]
    skipped_because: str | None = None


def diagnose(
    warehouse: Warehouse,
    stages: Mapping[str, Table] | None = None,
    train: Callable[[], None] | None = None,
) -> DataFrame:
    """Write every section that can be built, then publish and return the table of contents.

    Reads the latest available of ``stages``, which defaults to the warehouse's stages. Model
    sections use the served model, after running ``train`` if given. Sections are independent and
    run concurrently, so data sections do not wait for training or scoring.
    """
    spark = warehouse.spark
    stage_name, df = read_latest_stage(stages or warehouse.stages())
    data_sections = _build_data_sections(stage_name, df)

    def write_section(section_no: int, section: Section) -> tuple:
        if section.skipped_because:
            log.warning("Skipping %s: %s", section.name, section.skipped_because)
            return (
                section_no,
                section.name,
                stage_name,
                "skipped",
                section.skipped_because,
                None,
            )
        table = get_section_table(warehouse, section.name)
        table.replace(section.build())
        return section_no, section.name, stage_name, "done", None, table.read().count()

    def write_sections(sections: Sequence[Section], start: int) -> list[tuple]:
        return run_concurrently(
            spark,
            *[partial(write_section, *item) for item in enumerate(sections, start)],
        )

    def diagnose_model() -> list[tuple]:
        if train:
            train()
        skip_reason = _scoring_skip_reason(df, warehouse.model)
        scored_df = None if skip_reason else _score_sales(df, warehouse.model)
        sections = _build_model_sections(df, scored_df, skip_reason, warehouse.model)
        return write_sections(sections, len(data_sections) + 1)

    data_entries, model_entries = run_concurrently(
        spark, partial(write_sections, data_sections, 1), diagnose_model
    )
    contents = create_literal_df(spark, data_entries + model_entries, _CONTENTS_SCHEMA)
    warehouse.report(DIAGNOSIS).publish(
        {"sections": [row.asDict() for row in contents.collect()]}
    )
    return contents


def get_section_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the table that stores the named report section."""
    return warehouse.table(f"{DIAGNOSIS}/{name}")


def read_findings(warehouse: Warehouse) -> DataFrame:
    """Union the latest report's sections, serialising each row as JSON in ``finding``.

    A skipped or empty section produces one row with a null ``finding``.
    """
    sections = warehouse.report(DIAGNOSIS).read()["sections"]
    contents = create_literal_df(
        warehouse.spark, [entry.values() for entry in sections], _CONTENTS_SCHEMA
    )
    dfs = [
        contents.where("coalesce(n_rows, 0) = 0").selectExpr(
            "*", "string(NULL) AS finding"
        )
    ]
    for entry in sections:
        if entry["n_rows"]:
            section_df = get_section_table(warehouse, entry["section"]).read()
            dfs.append(
                section_df.select(*map(lit, entry.values()), to_json(struct("*")))
            )
    return reduce(DataFrame.union, dfs).drop("n_rows")


def _build_data_sections(stage_name: str, df: DataFrame) -> list[Section]:
    def data_section(name: str, report: Callable, *columns: str) -> Section:
        return Section(name, lambda: report(df), _missing_columns_reason(df, columns))

    def sales_section(name: str, report: Callable, *columns: str) -> Section:
        required = [_PRICE, _SURFACE, *columns]
        return data_section(
            name,
            lambda df: report(_prepare_sales(df).dropna(subset=required)),
            *required,
        )

    summary = partial(profile.stage_summary, stage_name)
    return [
        data_section(
            "summary", summary, _PRICE, _SURFACE, _DATE, _TYPE, _DEPARTMENT, "latitude"
        ),
        data_section("numbers", profile.describe_numbers, _PRICE, _SURFACE),
        data_section("texts", profile.describe_texts, _TYPE),
        data_section("missing_values", profile.missing_values),
        data_section(
            "monthly_volume",
            lambda df: market.monthly_volume(with_sale_date(df)),
            _DATE,
        ),
        data_section("value_shares", profile.value_shares, _TYPE, _DATE, _ROOMS),
        data_section(
            "value_histograms", distributions.value_histograms, _PRICE, _SURFACE
        ),
        data_section(
            "surface_by_type", distributions.surface_histogram_by_type, _SURFACE, _TYPE
        ),
        data_section("price_boxes", distributions.price_boxes, _PRICE, _TYPE),
        data_section(
            "price_range_exclusions", profile.price_range_exclusions, _PRICE, _SURFACE
        ),
        data_section(
            "price_surface_sample", distributions.price_surface_sample, _PRICE, _SURFACE
        ),
        data_section("extreme_prices", profile.extreme_prices, _PRICE, _SURFACE),
        sales_section("department_profile", market.department_profile, _DEPARTMENT),
        sales_section("top_departments", dashboard.top_departments, _DEPARTMENT),
        sales_section("mixed_departments", market.most_mixed_departments, _DEPARTMENT),
        sales_section("target_moments", target.moments),
        sales_section("target_density", target.density_against_normal),
        sales_section("target_quantiles", target.quantiles_against_normal),
        data_section(
            "target_correlations", target.correlations_with_target, _PRICE, _SURFACE
        ),
        sales_section("seasonality", market.seasonality, _DATE),
        sales_section("quarterly_prices", market.quarterly_prices, _DATE),
        data_section("gps_coverage", profile.gps_coverage, "latitude", "longitude"),
        sales_section("map_sample", distributions.map_sample, "latitude", "longitude"),
    ]


def _build_model_sections(
    df: DataFrame, scored_df: DataFrame | None, skip_reason: str | None, model: Bundle
) -> list[Section]:
    def scored_section(name: str, report: Callable) -> Section:
        return Section(name, lambda: report(scored_df), skip_reason)

    features_df = df if scored_df is None else scored_df
    get_spread = memoize(lambda: checkpoint(errors.residual_spread(scored_df)))
    return [
        Section(
            "input_correlations",
            lambda: target.input_correlations(features_df),
            _missing_columns_reason(features_df, [*MODEL_INPUTS, TARGET]),
        ),
        Section(
            "input_importance",
            lambda: input_importance(model),
            _missing_model_reason(model),
        ),
        scored_section("overall_errors", errors.overall_errors),
        scored_section("residual_histograms", errors.residual_histograms),
        Section("residual_spread", get_spread, skip_reason),
        scored_section(
            "residual_scatter", lambda df: errors.scatter_grids(df, spread=get_spread())
        ),
        scored_section("errors_by_segment", errors.errors_by_segment),
        scored_section("department_bias", errors.department_bias),
        scored_section("errors_by_price_band", errors.errors_by_price_band),
        scored_section("worst_predictions", errors.worst_predictions),
        Section(
            "checklist",
            lambda: quality_checklist(df, scored_df),
            _missing_columns_reason(df, [_PRICE, _SURFACE]),
        ),
    ]


def _prepare_sales(df: DataFrame) -> DataFrame:
    return filter_priced_sales(with_finite_numbers(with_sale_date(df)))


def _score_sales(df: DataFrame, model: Bundle) -> DataFrame:
    """Score the sales once and materialise the result for all error analysis sections."""
    scored_df = PriceModel.load(model).score(_prepare_sales(df).dropna(subset=[_DATE]))
    output_cols = [
        "id_mutation",
        _TYPE,
        _DEPARTMENT,
        *MODEL_INPUTS,
        TARGET,
        "y_true",
        "y_pred",
    ]
    return stage(scored_df.select(output_cols))


def _missing_columns_reason(df: DataFrame, columns: Sequence[str]) -> str | None:
    missing = [name for name in columns if name not in df.columns]
    return f"missing columns: {', '.join(missing)}" if missing else None


def _missing_model_reason(model: Bundle) -> str | None:
    return None if model.exists() else "no model has been trained"


def _scoring_skip_reason(df: DataFrame, model: Bundle) -> str | None:
    return _missing_model_reason(model) or _missing_columns_reason(
        df, ["id_mutation", _PRICE, *PROPERTY_COLUMNS]
    )
