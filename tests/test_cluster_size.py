"""Test each cluster size in a separate process, since Spark fixes the core count at startup."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import numpy as np

from lotwise.model.price_model import PriceModel
from lotwise.plans import tables
from lotwise.runtime.session import build_session
from lotwise.settings import ZoneSettings
from tests.builders import TINY_BOOSTING_SETTINGS


def train_on(cores: int, data_dir: str) -> tuple[int, np.ndarray, np.ndarray]:
    conf = dict.fromkeys(
        ["spark.default.parallelism", "spark.sql.shuffle.partitions"], str(cores)
    )
    with build_session("cluster size", f"local[{cores}]", conf) as spark:
        sales_df = tables.priced(spark, data_dir).repartition(cores)
        model = PriceModel.fit(sales_df, TINY_BOOSTING_SETTINGS, ZoneSettings(zones=20))
        predictions = model.predict(sales_df).select("id_mutation", "y_pred").toArrow()
        sorted_predictions = predictions.sort_by("id_mutation")["y_pred"].to_numpy()
        return model.n_partitions, model.lookups.zones.centres, sorted_predictions


def test_zones_and_predictions_are_independent_of_core_count(large_data):
    spawn_context = multiprocessing.get_context("spawn")
    with ProcessPoolExecutor(2, spawn_context, max_tasks_per_child=1) as pool:
        small_result, large_result = pool.map(train_on, [2, 5], [large_data] * 2)
    assert len(small_result[2]) > 80_000
    assert small_result[0] == large_result[0] > 2
    for small_values, large_values in zip(small_result[1:], large_result[1:]):
        np.testing.assert_allclose(small_values, large_values, rtol=1e-12, atol=1e-12)
