"""Spark ML gradient-boosted trees with patience-based early stopping."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotwise.runtime.literals import create_literal_df
from lotwise.schema import MODEL_INPUTS, TARGET, require_columns
from lotwise.settings import BoostingSettings

log = logging.getLogger(__name__)

FEATURES_COLUMN = "_features"
PREDICTION_COLUMN = "log_prix_m2_estime"

# Spark fits every tree after the first to this multiple of the residual.
GRADIENT_SCALE = 2.0


def with_feature_vector(features: DataFrame) -> DataFrame:
    """Assemble the model inputs into a vector, filling nulls with 0 as trees cannot handle them."""
    require_columns(features, MODEL_INPUTS, "the price model")
    inputs_sql = ", ".join(f"coalesce(double({name}), 0D)" for name in MODEL_INPUTS)
    return features.withColumn(
        FEATURES_COLUMN, array_to_vector(expr(f"array({inputs_sql})"))
    )


def find_early_stopping_rounds(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the 1-based best and last rounds, stopping after ``patience`` non-improving rounds."""
    best_round = 1
    for round_no, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, len(errors)


def get_round_budgets(settings: BoostingSettings) -> list[int]:
    """Return the rounds per fit: a trial run, if at most 25% of the maximum, then the maximum."""
    trial_rounds = 2 * settings.patience
    return [trial_rounds] * (4 * trial_rounds <= settings.max_rounds) + [
        settings.max_rounds
    ]


@dataclass(frozen=True)
class BoostingResult:
    """A completed training run, with the validation RMSE of each round until training stopped."""

    trees: GBTRegressionModel
    training: DataFrame
    validation: DataFrame
    validation_rmse: list[float]
    best_round: int

    def best_trees(self) -> GBTRegressionModel:
        """Return the model truncated to the best round."""
        if self.best_round == self.trees.getNumTrees:
            return self.trees
        return _truncate_model(self.training.sparkSession, self.trees, self.best_round)

    def curve(self) -> DataFrame:
        """Return the learning curve: training and validation RMSE of the target per round."""
        row_counts = self.training.count(), self.validation.count()
        errors = zip(_rmse_by_round(self.trees, self.training), self.validation_rmse)
        rows = [
            (round_no, *row_counts, *rmse_pair, round_no == self.best_round)
            for round_no, rmse_pair in enumerate(errors, start=1)
        ]
        schema = """round_no int, n_train bigint, n_validation bigint, train_rmse double,
            validation_rmse double, is_best boolean"""
        return create_literal_df(self.training.sparkSession, rows, schema)


def boost(
    training: DataFrame, validation: DataFrame, settings: BoostingSettings
) -> BoostingResult:
    """Fit gradient-boosted trees on rows containing the feature vector and the target.

    Spark's built-in early stopping triggers on the first round without improvement, and a fitted
    model cannot be warm-started. All rounds are therefore fitted first, and the stopping round is
    derived from the validation curve. A short trial run avoids the full fit if it stops early.
    """
    regressor = GBTRegressor(
        featuresCol=FEATURES_COLUMN,
        labelCol=TARGET,
        predictionCol=PREDICTION_COLUMN,
        lossType="squared",
        maxDepth=settings.depth,
        stepSize=settings.rate / GRADIENT_SCALE,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=settings.min_gain * GRADIENT_SCALE**2,
        maxBins=settings.bins,
        seed=settings.seed,
    )
    for budget in get_round_budgets(settings):
        model = regressor.setMaxIter(budget).fit(training)
        errors = _rmse_by_round(model, validation)
        best_round, last_round = find_early_stopping_rounds(errors, settings.patience)
        if last_round - best_round >= settings.patience:
            break
    else:
        log.warning(
            "The limit of %d rounds ended training; more may lower the error",
            last_round,
        )
    log.info("Keeping %d of %d boosting rounds", best_round, last_round)
    return BoostingResult(model, training, validation, errors[:last_round], best_round)


def _rmse_by_round(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    return [mse**0.5 for mse in model.evaluateEachIteration(df, "squared")]


def _truncate_model(
    spark: SparkSession, model: GBTRegressionModel, n_trees: int
) -> GBTRegressionModel:
    """Keep the first ``n_trees`` trees, using the JVM constructor to avoid refitting."""
    gateway = spark.sparkContext._gateway
    java_model = model._java_obj
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, n_trees)
    weights = gateway.new_array(gateway.jvm.double, n_trees)
    for index, tree, weight in zip(
        range(n_trees), java_model.trees(), java_model.treeWeights()
    ):
        trees[index], weights[index] = tree, weight
    truncated = regression.GBTRegressionModel(
        java_model.uid(), trees, weights, model.numFeatures
    )
    return (
        GBTRegressionModel(truncated)
        .setFeaturesCol(FEATURES_COLUMN)
        .setPredictionCol(PREDICTION_COLUMN)
    )
