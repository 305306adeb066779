"""Resumable pipeline from the yearly source files to the evaluation report.

Each completed stage writes a checkpoint of its inputs and outputs, and is skipped while that
checkpoint matches the warehouse state. Outputs are published atomically and the checkpoint is
written last, so an interrupted stage is simply rerun. Ingestion tracks files in its own manifest,
so it always runs and loads any new, changed or previously skipped files.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotwise.jobs import clean, modelling, raw
from lotwise.model.timeline import DEFAULT_FOLDS, TRAINING_FRACTION, fraction_to_count
from lotwise.runtime.literals import create_literal_df
from lotwise.settings import (
    DEFAULT_YEARS,
    BoostingSettings,
    CleaningRules,
    ZoneSettings,
)
from lotwise.sources.yearly_files import YearlyFiles
from lotwise.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGE_NAMES = ("ingest", "clean", "features", "train", "evaluate")

StageResult = tuple[int, float | None]


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""


@dataclass(frozen=True)
class _Stage:
    """``run`` executes the stage. The optional ``state`` describes inputs, settings and outputs."""

    run: Callable[[], StageResult]
    state: Callable[[], tuple] = tuple


@dataclass(frozen=True)
class StageRunner:
    """Runs the five stages for one source and warehouse. ``n_folds=0`` disables backtesting."""

    source: YearlyFiles
    warehouse: Warehouse
    years: Sequence[int] = DEFAULT_YEARS
    rules: CleaningRules = CleaningRules()
    settings: BoostingSettings = BoostingSettings()
    n_folds: int = DEFAULT_FOLDS
    zones: ZoneSettings = ZoneSettings()

    def run(self, only: str | None = None, force: bool = False) -> DataFrame:
        """Run all stages in order, or ``only`` one, and return each stage's row count and RMSE."""
        if only not in (None, *STAGE_NAMES):
            raise ValueError(
                f"Unknown stage {only!r}; choose from {', '.join(STAGE_NAMES)}"
            )
        rows = [
            (number, name, *self._run_unless_done(name, stage, force))
            for number, (name, stage) in enumerate(self._stages(force).items(), start=1)
            if only in (None, name)
        ]
        schema = "stage_no int, stage string, n_rows bigint, rmse double"
        return create_literal_df(self.warehouse.spark, rows, schema)

    def study(self) -> DataFrame:
        """Run the stages through training and return the cleaned sales with their estimates."""
        for name in STAGE_NAMES[: STAGE_NAMES.index("train") + 1]:
            self.run(name)
        return modelling.get_sales_with_estimates(
            self.warehouse.clean.read(), self.warehouse
        )

    def _run_unless_done(self, name: str, stage: _Stage, force: bool) -> StageResult:
        checkpoint_store = self.warehouse.report(f"stage_{name}")
        if not force and stage.state() and checkpoint_store.exists():
            checkpoint = checkpoint_store.read()
            if checkpoint["state"] == _hash_state(stage.state()):
                log.info("Stage %s is up to date", name)
                return checkpoint["n_rows"], checkpoint["rmse"]
        log.info("Running stage %s", name)
        try:
            n_rows, rmse = stage.run()
        except Exception as error:
            raise StageFailedError(f"Stage {name} failed: {error}") from error
        checkpoint_store.publish(
            {"state": _hash_state(stage.state()), "n_rows": n_rows, "rmse": rmse}
        )
        return n_rows, rmse

    def _stages(self, force: bool) -> dict[str, _Stage]:
        warehouse = self.warehouse
        model_config = (self.settings, self.zones)
        holdout_report = warehouse.report(modelling.HOLDOUT_REPORT)
        return {
            "ingest": _Stage(lambda: self._ingest(force)),
            "clean": _Stage(
                self._clean,
                lambda: (
                    warehouse.raw.version(),
                    self.rules,
                    warehouse.clean.version(),
                ),
            ),
            "features": _Stage(
                self._features,
                lambda: (
                    warehouse.clean.version(),
                    self.zones,
                    warehouse.features.version(),
                ),
            ),
            "train": _Stage(
                self._train,
                lambda: (
                    warehouse.clean.version(),
                    model_config,
                    self.n_folds,
                    warehouse.model.version(),
                ),
            ),
            "evaluate": _Stage(
                self._evaluate,
                lambda: (
                    warehouse.clean.version(),
                    model_config,
                    holdout_report.version(),
                ),
            ),
        }

    def _ingest(self, full_reload: bool) -> StageResult:
        (raw.ingest if full_reload else raw.synchronise)(
            self.source, self.warehouse, self.years
        )
        return self.warehouse.raw.read().count(), None

    def _clean(self) -> StageResult:
        clean.clean(self.warehouse.raw.read(), self.warehouse, self.rules)
        return self.warehouse.clean.read().count(), None

    def _features(self) -> StageResult:
        modelling.build_features(
            self.warehouse.clean.read(), self.warehouse, self.zones
        )
        return self.warehouse.features.read().count(), None

    def _train(self) -> StageResult:
        sales = self.warehouse.clean.read()
        modelling.train(sales, self.warehouse, self.settings, self.n_folds, self.zones)
        fold_report = self.warehouse.report(modelling.FOLD_REPORT)
        rmse = fold_report.read()["rmse_mean"] if self.n_folds else None
        return fraction_to_count(sales.count(), TRAINING_FRACTION), rmse

    def _evaluate(self) -> StageResult:
        modelling.evaluate(
            self.warehouse.clean.read(), self.warehouse, self.settings, self.zones
        )
        report = self.warehouse.report(modelling.HOLDOUT_REPORT).read()
        return report["n_holdout"], report["overall"]["rmse"]


def _hash_state(state: tuple) -> str:
    return hashlib.sha256(repr(state).encode()).hexdigest()
