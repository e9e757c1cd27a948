"""Tests that support vector regression trains on the existing partitions without a shuffle."""

import numpy as np
from pyspark.sql.functions import col, sin

from lotline.models.base import Examples
from lotline.models.support_vectors import SupportVectorRegressor


def test_fit_avoids_shuffle_and_is_independent_of_partitioning(spark, monkeypatch):
    def fit_and_predict(num_partitions):
        df = spark.range(0, 600, 1, num_partitions).withColumns(
            {"x": col("id") / 200, "y": sin(col("id") / 200)}
        )
        return (
            SupportVectorRegressor(waves=32)
            .fit(Examples(df, ["x"], label="y", key=["id"]))
            .predict(grid)
        )

    grid = np.linspace(0.5, 2.5, 9)[None]
    monkeypatch.delattr(Examples, "shuffled_blocks")
    baseline = fit_and_predict(1)
    np.testing.assert_allclose(baseline, np.sin(grid[0]), atol=0.05)
    np.testing.assert_allclose(fit_and_predict(5), baseline, atol=1e-6)
