"""Price model: gradient-boosted trees on log price per m², with their feature lookups."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expm1, posexplode

from lotwise.features.lookups import PROPERTY_COLUMNS, FeatureLookups
from lotwise.model.boosting import (
    FEATURES_COLUMN,
    PREDICTION_COLUMN,
    BoostingResult,
    boost,
    with_feature_vector,
)
from lotwise.model.timeline import TRAINING_FRACTION, SplitPoint, Fold, Timeline
from lotwise.operators.spread import repartition_for_training, training_partitions
from lotwise.runtime.session import run_concurrently
from lotwise.schema import MODEL_INPUTS, TARGET
from lotwise.settings import BoostingSettings, ZoneSettings
from lotwise.sources.bundle import Bundle, require_part
from lotwise.sources.tables import select_existing_columns

TREES_FOLDER = "trees"

_TRAINING_COLUMNS = ("id_mutation", "valeur_fonciere", "geo_cluster", *PROPERTY_COLUMNS)


@dataclass(frozen=True)
class TrainingSet:
    """Fitted lookups and feature vectors, with the latest 10% of sales held out for validation."""

    lookups: FeatureLookups
    training: DataFrame
    validation: DataFrame
    n_partitions: int

    @classmethod
    def prepare(
        cls, sales: DataFrame, zone_settings: ZoneSettings = ZoneSettings()
    ) -> "TrainingSet":
        """Run all preprocessing that does not depend on the boosting settings."""
        timeline = Timeline(sales)
        return cls._of(
            sales,
            timeline.size,
            partial(timeline.cut_after, TRAINING_FRACTION),
            zone_settings,
        )

    @classmethod
    def of_fold(
        cls, sales: DataFrame, fold: Fold, zone_settings: ZoneSettings
    ) -> "TrainingSet":
        """Prepare a fold's training set, reusing its precomputed row count and split point."""
        return cls._of(
            fold.split(sales)[0], fold.n_train, lambda: fold.last_fitted, zone_settings
        )

    @classmethod
    def _of(
        cls,
        sales: DataFrame,
        n_sales: int,
        get_split_point: Callable[[], SplitPoint],
        zone_settings: ZoneSettings,
    ) -> "TrainingSet":
        if n_sales < 2:
            raise ValueError(f"Training needs at least 2 sales, and got {n_sales}")
        inputs = select_existing_columns(sales, _TRAINING_COLUMNS)
        (lookups, features), split_point = run_concurrently(
            sales.sparkSession,
            partial(FeatureLookups.fit_transform, inputs, zone_settings),
            get_split_point,
        )
        vectors = with_feature_vector(features).select(
            "id_mutation",
            FEATURES_COLUMN,
            TARGET,
            split_point.includes().alias("trains"),
        )
        vectors = repartition_for_training(vectors, ["id_mutation"], n_sales)
        splits = vectors.where("trains"), vectors.where("NOT trains")
        return cls(lookups, *splits, training_partitions(n_sales))

    def boost(self, settings: BoostingSettings) -> BoostingResult:
        return boost(self.training, self.validation, settings)

    def fit(self, settings: BoostingSettings) -> "PriceModel":
        trees = self.boost(settings).best_trees()
        return PriceModel(self.lookups, trees, settings, self.n_partitions)

    def score(self, models: Sequence["PriceModel"], sales: DataFrame) -> DataFrame:
        """Like :meth:`PriceModel.score` for models trained on this set, building features once.

        Returns one row per sale and model, where ``model_no`` is the index into ``models``.
        """
        scored = with_feature_vector(
            self.lookups.transform(sales.drop(PREDICTION_COLUMN))
        )
        prediction_columns = [
            f"_{PREDICTION_COLUMN}_{index}" for index in range(len(models))
        ]
        for name, model in zip(prediction_columns, models):
            scored = model.trees.transform(scored).withColumnRenamed(
                PREDICTION_COLUMN, name
            )
        exploded = scored.select(
            "*",
            posexplode(array(*prediction_columns)).alias("model_no", PREDICTION_COLUMN),
        )
        price_columns = {"y_pred": expm1(PREDICTION_COLUMN), "y_true": col("prix_m2")}
        return exploded.drop(FEATURES_COLUMN, *prediction_columns).withColumns(
            price_columns
        )


@dataclass(frozen=True)
class PriceModel:
    """A fitted model. Its lookups and trees are broadcast, so inference needs no shuffle."""

    lookups: FeatureLookups
    trees: GBTRegressionModel
    settings: BoostingSettings
    n_partitions: int | None = None

    @classmethod
    def fit(
        cls,
        sales: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        zone_settings: ZoneSettings = ZoneSettings(),
    ) -> "PriceModel":
        """Train on sales with known prices, using the latest 10% for early stopping."""
        return TrainingSet.prepare(sales, zone_settings).fit(settings)

    @property
    def rounds_kept(self) -> int:
        return self.trees.getNumTrees

    def predict(self, properties: DataFrame) -> DataFrame:
        """Add the features, the predicted target, and ``y_pred``: the estimate in euros per m²."""
        vectors = with_feature_vector(
            self.lookups.transform(properties.drop(PREDICTION_COLUMN))
        )
        scored = self.trees.transform(vectors).drop(FEATURES_COLUMN)
        return scored.withColumn("y_pred", expm1(PREDICTION_COLUMN))

    def score(self, sales: DataFrame) -> DataFrame:
        """Run :meth:`predict` and add the ``y_true`` column required by error reports."""
        return self.predict(sales).withColumn("y_true", col("prix_m2"))

    def save(self, bundle: Bundle) -> None:
        """Atomically replace the saved trees and lookups so that they stay consistent."""

        def write_artifacts(folder: str) -> dict[str, Any]:
            lookup_metadata, _ = run_concurrently(
                bundle.spark,
                lambda: self.lookups.write(folder),
                lambda: self.trees.save(f"{folder}/{TREES_FOLDER}"),
            )
            return {
                "inputs": MODEL_INPUTS,
                "settings": asdict(self.settings),
                "rounds_kept": self.rounds_kept,
                "n_partitions": self.n_partitions,
                "lookups": lookup_metadata,
            }

        bundle.publish(write_artifacts)

    @classmethod
    def load(cls, bundle: Bundle) -> "PriceModel":
        """Load the latest saved model. Fails if the model or any of its lookups is missing."""
        spark = bundle.spark
        folder, metadata = bundle.current()
        if tuple(metadata["inputs"]) != MODEL_INPUTS:
            raise ValueError(
                f"The model at {folder} was trained on other inputs; train it again"
            )
        lookups, trees = run_concurrently(
            spark,
            lambda: FeatureLookups.read(spark, folder, metadata["lookups"]),
            lambda: GBTRegressionModel.load(require_part(spark, folder, TREES_FOLDER)),
        )
        settings = BoostingSettings(**metadata["settings"])
        return cls(lookups, trees, settings, metadata.get("n_partitions"))
