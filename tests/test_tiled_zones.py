import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from lotwise.features.clustering import fit_zones
from lotwise.runtime.limits import TASK_ROWS_SETTING
from lotwise.settings import ZoneSettings
from tests.builders import session_settings


@pytest.mark.parametrize("max_iterations", [2, 200])
def test_tiled_fit_matches_direct_fit_without_spark_ml_iterations(
    spark, monkeypatch, max_iterations
):
    # 10,000 distinct locations, of which 2,000 have two sales.
    points_df = spark.range(12_000).selectExpr(
        "45 + xxhash64(id % 10000, 1) / 1e19 AS latitude",
        "2 + pow(xxhash64(id % 10000, 2) / 1e19, 3) AS longitude",
    )
    settings = ZoneSettings(zones=30, max_iterations=max_iterations)
    direct_zones = fit_zones(points_df, settings)

    max_iters, original_fit = set(), KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda self, df: max_iters.add(self.getMaxIter()) or original_fit(self, df),
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "5000"}):
        tiled_zones = fit_zones(points_df, settings)

    assert max_iters == {0}
    assert list(tiled_zones.numbers) == list(direct_zones.numbers)
    np.testing.assert_allclose(tiled_zones.centres, direct_zones.centres, rtol=1e-12)
