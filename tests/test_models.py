"""Contract tests for every regressor in the catalog, plus checks on cross-validation and grid search."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from lotline.models import blocks, catalog
from lotline.models.base import HOLDOUT, Examples, DataFingerprint, with_predictions
from lotline.models.blocks import Blocks
from lotline.models.boosting import BoostedTrees
from lotline.models.saving import load_models, save_models
from lotline.models.validation import cross_validate, fit_folds, grid_search
from tests.support import to_sorted_pandas

SMALL_MODEL_PARAMS = {
    "boosted_squared": {
        "tree_count": 20,
        "max_depth": 3,
        "learning_rate": 0.1,
        "patience": None,
        "feature_share": 1.0,
    },
    "boosted_absolute": {
        "tree_count": 20,
        "max_depth": 3,
        "learning_rate": 0.1,
        "l2": 1.0,
    },
    "boosted": {"tree_count": 8, "max_depth": 3, "learning_rate": 0.3},
    "forest": {"tree_count": 20, "max_depth": 5, "feature_share": 0.7},
    "extra_trees": {"tree_count": 20, "max_depth": 6},
    "adaboost": {"rounds": 6},
    "neural_net": {"l2": 1.0, "batch_rows": 32},
    "stack_boosted": {"tree_count": 20},
}
REGRESSORS = {
    name: catalog.regressor(name, **SMALL_MODEL_PARAMS.get(name, {}))
    for name in catalog.REGRESSORS
}
NONLINEAR_MODELS = [*SMALL_MODEL_PARAMS, "support_vectors", "neighbors"]


@pytest.fixture(scope="module")
def rows(spark):
    a, b, noise = np.random.default_rng(2).normal(size=(3, 2000))
    pdf = pd.DataFrame(
        {"a": a, "b": 1e6 * b, "constant": 7.0, "y": np.abs(a) + 0.1 * b + 0.1 * noise}
    )
    return spark.createDataFrame(pdf.reset_index().assign(fold=np.arange(2000) % 2))


def make_examples(rows):
    return Examples(rows, ["a", "b", "constant"], label="y", key=["index"])


@pytest.fixture(scope="module")
def out_of_fold(rows):
    return to_sorted_pandas(
        cross_validate(make_examples(rows), REGRESSORS, range(2)).rows, "index"
    )


@pytest.mark.parametrize("name", NONLINEAR_MODELS)
def test_nonlinear_model_beats_least_squares_on_nonlinear_target(out_of_fold, name):
    mae = (
        out_of_fold[[name, "least_squares"]].sub(out_of_fold["y"], axis=0).abs().mean()
    )
    assert mae[name] < 0.6 * mae["least_squares"]


def test_out_of_fold_predictions_have_no_label_leakage(rows, out_of_fold):
    relabeled_df = rows.withColumn(
        "y", when(col("fold") == 0, -col("y")).otherwise(col("y"))
    )
    new_oof = to_sorted_pandas(
        cross_validate(make_examples(relabeled_df), REGRESSORS, range(2)).rows, "index"
    )
    differences = (
        (new_oof[list(REGRESSORS)] - out_of_fold[list(REGRESSORS)])
        .abs()
        .groupby(new_oof["fold"])
        .max()
    )
    assert (differences.loc[0] < 1e-9).all() and (differences.loc[1] > 0.1).all()


@pytest.mark.parametrize("count", [0, 1])
def test_empty_or_single_row_training_set_gives_finite_predictions(
    spark, rows, tmp_path, count
):
    examples = make_examples(rows.where(col("index") < count))
    save_models(
        spark,
        str(tmp_path),
        {name: regressor.fit(examples) for name, regressor in REGRESSORS.items()},
    )
    predictions = to_sorted_pandas(
        with_predictions(rows, examples.features, load_models(spark, str(tmp_path))),
        "index",
    )
    assert np.isfinite(predictions[list(REGRESSORS)].to_numpy()).all()
    np.testing.assert_allclose(
        predictions.loc[0, list(REGRESSORS)], count * predictions.loc[0, "y"], atol=1e-9
    )


def test_fit_tolerates_cache_eviction_before_every_pass(spark, rows, monkeypatch):
    regressor = catalog.regressor(
        "boosted_absolute", tree_count=24, max_depth=1, learning_rate=0.5
    )
    baseline_model = regressor.fit(make_examples(rows))
    original_total = Blocks.total

    def evict_cache_then_total(blocks, *args):
        block_manager_master = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        return original_total(blocks, *args)

    monkeypatch.setattr(Blocks, "total", evict_cache_then_total)
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    assert regressor.fit(make_examples(rows)).errors == baseline_model.errors


def test_restart_fits_only_unsaved_models(rows, tmp_path, monkeypatch):
    regressor = BoostedTrees(tree_count=2, max_depth=1)
    fitted_folds = []
    original_fit = BoostedTrees.fit_without
    monkeypatch.setattr(
        BoostedTrees,
        "fit_without",
        lambda *args: fitted_folds.append(args[-1]) or original_fit(*args),
    )
    examples = replace(
        make_examples(rows), origin=DataFingerprint(str(tmp_path), "halves")
    )
    first_run = fit_folds(regressor, examples, [0, HOLDOUT])
    second_run = fit_folds(regressor, examples, [0, 1, HOLDOUT])
    fit_folds(replace(regressor, tree_count=1), examples, [0])
    fit_folds(
        regressor,
        replace(examples, origin=DataFingerprint(str(tmp_path), "other folds")),
        [HOLDOUT],
    )
    assert fitted_folds == [[0, HOLDOUT], [1], [0]]
    np.testing.assert_array_equal(
        second_run[0].predict(np.eye(3) * 2), first_run[0].predict(np.eye(3) * 2)
    )


@pytest.mark.parametrize(("column", "value"), [("y", None), ("a", float("inf"))])
def test_fit_rejects_null_and_infinite_values(rows, column, value):
    invalid_df = rows.withColumn(
        column, when(col("index") == 7, lit(value)).otherwise(col(column))
    )
    with pytest.raises(PythonException, match="must be finite"):
        catalog.regressor("ridge").fit(make_examples(invalid_df))


def test_blocks_can_be_reduced_on_read(rows):
    actual = (
        make_examples(rows)
        .blocks(lambda block: block.features.sum(axis=1))
        .total(np.asarray)
    )
    np.testing.assert_allclose(
        actual, rows.agg(F.sum("a"), F.sum("b"), F.sum("constant")).first()
    )


def test_grid_search_ranks_by_requested_metric(rows):
    binary_examples = make_examples(rows.withColumn("y", (col("a") > 0).cast("double")))
    search = grid_search(
        binary_examples,
        catalog.regressor("ridge"),
        {"alpha": [1.0, 1e12]},
        2,
        False,
        metric="accuracy",
    )
    best, worst = to_sorted_pandas(search.scores, "position")["mean_accuracy"]
    assert search.parameters == {"alpha": 1.0} and best > 0.95 > 0.6 > worst


def test_grid_search_ranks_candidates_and_refits_best(rows):
    regressor = catalog.regressor("stack_boosted", tree_count=10)
    search = grid_search(
        make_examples(rows),
        regressor,
        {"max_depth": [3, 1], "learning_rate": [0.01, 0.2]},
        folds=2,
    )
    scores = to_sorted_pandas(search.scores, "position")
    assert scores["mean_mae"].is_monotonic_increasing and scores["mean_mae"].is_unique
    np.testing.assert_allclose(
        scores["std_mae"], scores[["fold0_mae", "fold1_mae"]].std(axis=1, ddof=0)
    )
    assert search.parameters == {"max_depth": 3, "learning_rate": 0.2}
    assert search.model.constant == pytest.approx(rows.agg(avg("y")).first()[0])


@pytest.mark.parametrize(
    ("attempt", "message"),
    [
        (lambda: catalog.regressor("no_such_model"), "unknown model"),
        (lambda: catalog.regressor("boosted_squared", loss="cubic"), "loss must be"),
        (lambda: catalog.second_level_name(2), "unknown second-level"),
        (lambda: catalog.second_level_name(-1), "unknown second-level"),
        (lambda: catalog.get_param_grid("forest"), "no grid"),
        (lambda: catalog.get_param_grid("elastic_net", {}), "no grid"),
        (lambda: catalog.get_param_grid("ridge", {"max_depth": [1]}), "no grid"),
    ],
)
def test_catalog_rejects_invalid_arguments(attempt, message):
    with pytest.raises(ValueError, match=message):
        attempt()
