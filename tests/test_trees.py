"""Tests of the distributed tree learners against recursive reference implementations, on losslessly binned data."""

import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, rand, randn, when

from lotline.models import adaboost, blocks, boosting, branches, forests, growth
from lotline.models.adaboost import AdaBoost
from lotline.models.base import (
    HOLDOUT,
    Block,
    Examples,
    Model,
    predict_by_month,
    with_predictions,
)
from lotline.models.binning import NUM_BINS, Bins, get_binned_examples, order_statistics
from lotline.models.boosting import BoostedTrees
from lotline.models.forests import ExtraTrees, RandomForest, StoredForest
from lotline.models.labels import LabelRange
from lotline.models.saving import load_models, save_models
from lotline.models.trees import NODE_ARRAYS, Tree
from lotline.operators import lookup
from tests.support import to_sorted_pandas

RNG = np.random.default_rng(7)
NUM_ROWS = 1500
X = np.column_stack([RNG.integers(0, 12, (NUM_ROWS, 4)), np.ones(NUM_ROWS)])
Y = np.sin(X[:, 0] / 2) + (X[:, 1] > 6) * X[:, 2] / 10 + RNG.normal(0, 0.3, NUM_ROWS)
WEIGHTS = RNG.choice([0.1, 1.0], NUM_ROWS)
FOLD = RNG.integers(HOLDOUT, 3, NUM_ROWS)
TRAIN_MASK = FOLD != HOLDOUT


@pytest.fixture(scope="module")
def rows(spark):
    pdf = pd.DataFrame(X, columns=list("abcde")).assign(y=Y, w=WEIGHTS, fold=FOLD)
    return spark.createDataFrame(pdf.reset_index())


def make_examples(df, weighted=False):
    return Examples(
        df, list("abcde"), col("w") if weighted else None, label="y", key=["index"]
    )


def reference_tree_predictions(
    target, weights, depth, min_rows=1, l2=0.0, node_mask=np.ones(NUM_ROWS, bool)
):
    """Fit a greedy tree on the rows with nonzero weight and return its prediction for every row."""

    def leaf_value(mask):
        return (weights * target)[mask].sum() / (weights[mask].sum() + l2)

    def score(mask):
        return leaf_value(mask) * (weights * target)[mask].sum()

    left_masks = (
        [column <= threshold for column in X.T for threshold in np.unique(column)]
        if depth
        else []
    )
    splits = [
        (node_mask & left_mask, node_mask & ~left_mask) for left_mask in left_masks
    ]
    splits = [
        split
        for split in splits
        if all(np.count_nonzero(weights[mask]) >= min_rows for mask in split)
    ]
    best_split = max(splits, key=lambda split: sum(map(score, split)), default=None)
    if best_split is None or sum(map(score, best_split)) <= score(node_mask):
        return node_mask * leaf_value(node_mask)
    return sum(
        reference_tree_predictions(target, weights, depth - 1, min_rows, l2, mask)
        for mask in best_split
    )


def holdout_error(model):
    return np.abs(Y - model.predict(X.T))[~TRAIN_MASK].mean()


def patch_partition_count(monkeypatch, num_partitions):
    monkeypatch.setattr(
        blocks, "PARTITION_SIZES", (NUM_ROWS, NUM_ROWS // num_partitions + 1)
    )


@pytest.mark.parametrize(
    ("loss", "weighted"), [("squared", False), ("squared", True), ("absolute", True)]
)
def test_boosting_matches_reference_implementation(rows, loss, weighted):
    regressor = BoostedTrees(loss, tree_count=14, min_leaf_rows=60, l2=2.0)
    for fold, model in zip(
        [1, HOLDOUT], regressor.fit_without(make_examples(rows, weighted), [1, HOLDOUT])
    ):
        weights = (WEIGHTS if weighted else 1.0) * (TRAIN_MASK & (FOLD != fold))
        base_score = np.average(Y, weights=weights)
        step = 1.0
        gradient = np.positive
        if loss == "absolute":
            sorted_labels = np.sort(Y[weights > 0].astype(np.float32)).astype(float)
            low, base_score, high = sorted_labels[
                (np.array([0.35, 0.5, 0.65]) * len(sorted_labels)).astype(int)
            ]
            step, gradient = (high - low) / 0.6, np.sign
        expected = np.full(NUM_ROWS, base_score)
        for errors in model.errors:
            expected += (
                0.1
                * step
                * reference_tree_predictions(
                    gradient(Y - expected), weights, depth=3, min_rows=60, l2=2.0
                )
            )
            abs_errors = np.abs(Y - expected)
            assert errors == pytest.approx(
                (abs_errors[weights > 0].mean(), abs_errors[FOLD == fold].mean())
            )
        assert len(model.errors) == 14
        np.testing.assert_allclose(model.predict(X.T), expected, atol=1e-9)


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_boosting_is_independent_of_partitioning(rows, monkeypatch, loss):
    regressor = BoostedTrees(
        loss,
        tree_count=3,
        max_depth=6,
        learning_rate=0.5,
        row_share=0.7,
        feature_share=0.8,
    )
    patch_partition_count(monkeypatch, 2)
    baseline_model = regressor.fit(make_examples(rows, weighted=True))
    patch_partition_count(monkeypatch, 16)
    monkeypatch.setattr(growth, "CELLS_PER_PASS", 8 * 4 * NUM_BINS)
    repartitioned_model = regressor.fit(
        make_examples(rows.repartition(3), weighted=True)
    )
    np.testing.assert_allclose(
        repartitioned_model.predict(X.T), baseline_model.predict(X.T), atol=1e-9
    )


def test_optimized_predict_each_matches_base_implementation(rows):
    model = RandomForest(30, feature_share=0.4, max_depth=3).fit(make_examples(rows))
    np.testing.assert_array_equal(
        model.predict_each(X.T, 1, [6, 7, 9]),
        Model.predict_each(model, X.T, 1, [6, 7, 9]),
    )


def test_absolute_loss_updates_root_histograms_incrementally(rows, monkeypatch):
    def spy_root_histograms(input_blocks, *args):
        rows_read.append(input_blocks.total(lambda block: len(block.fold)))
        return growth.root_histograms(input_blocks, *args)

    def check_roots_and_grow(*args, roots):
        np.testing.assert_array_equal(roots, growth.root_histograms(*args))
        return growth.grow(*args, roots=roots)

    rows_read = []
    monkeypatch.setattr(boosting, "root_histograms", spy_root_histograms)
    monkeypatch.setattr(boosting, "grow", check_roots_and_grow)
    BoostedTrees("absolute", 4, 2, learning_rate=0.02).fit_without(
        make_examples(rows, weighted=True), [0, HOLDOUT]
    )
    assert rows_read[0] == NUM_ROWS and 0 < max(rows_read[1:]) < NUM_ROWS / 10


@pytest.mark.parametrize(
    ("weighted", "sides_kept", "margin"), [(False, 32, 1.5), (True, 2, 1.0)]
)
def test_root_histogram_is_computed_once_and_repeated_root_splits_are_cached(
    rows, monkeypatch, weighted, sides_kept, margin
):
    def spy_measure(input_blocks, target_fn, seeds, trees, *args):
        depths.append(trees.depth)
        return real_measure(input_blocks, target_fn, seeds, trees, *args)

    regressor = BoostedTrees("absolute", 14, 3, learning_rate=0.05)
    examples = make_examples(rows, weighted)
    real_measure, depths = growth._measure, []
    monkeypatch.setattr(growth, "_measure", spy_measure)
    monkeypatch.setattr(boosting, "SIDES_KEPT", sides_kept)
    monkeypatch.setattr(boosting, "REACH_MARGIN", margin)
    model = regressor.fit(examples)
    assert depths.count(0) == 1
    assert (
        1
        < len({(tree.feature[0], tree.cut[0]) for tree in model.trees})
        <= depths.count(1)
        < depths.count(2)
        == 14
    )
    monkeypatch.setattr(BoostedTrees, "_roots", lambda *_: None)
    for tree, expected in zip(model.trees, regressor.fit(examples).trees, strict=True):
        for name in NODE_ARRAYS:
            np.testing.assert_array_equal(getattr(tree, name), getattr(expected, name))


def test_incremental_root_histograms_stay_correct_when_one_fold_stops_early(
    spark, rows, monkeypatch
):
    regressor = BoostedTrees("absolute", 20, 2, learning_rate=1.0, patience=1)
    examples = make_examples(rows)
    get_binned_examples(examples)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    empty_fold = 7
    models = regressor.fit_without(examples, [0, empty_fold])
    assert len(models[0].errors) <= 18 < len(models[1].errors)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
    monkeypatch.setattr(BoostedTrees, "_roots", lambda *_: None)
    for model, expected in zip(
        models, regressor.fit_without(examples, [0, empty_fold]), strict=True
    ):
        np.testing.assert_array_equal(model.predict(X.T), expected.predict(X.T))


def test_squared_loss_applies_at_most_two_pending_trees_per_pass(rows, monkeypatch):
    def spy_grow(input_blocks, params, target_fn, *args, **kwargs):
        pending_counts.append(len(target_fn.args[-1][HOLDOUT]))
        return growth.grow(input_blocks, params, target_fn, *args, **kwargs)

    pending_counts = []
    monkeypatch.setattr(boosting, "grow", spy_grow)
    BoostedTrees(tree_count=7, max_depth=1).fit(make_examples(rows))
    assert pending_counts == [0, 1, 2, 0, 1, 2, 0]


def test_absolute_loss_is_robust_to_label_outliers(rows):
    outlier_df = rows.withColumn(
        "y", when(col("index") % 20 == 0, 1e6).otherwise(col("y"))
    )
    assert (
        holdout_error(
            BoostedTrees("absolute", tree_count=40, min_leaf_rows=60).fit(
                make_examples(outlier_df)
            )
        )
        < 0.3
    )


def test_early_stopping_respects_patience_and_keeps_best_iteration(rows):
    regressor = BoostedTrees(tree_count=500, max_depth=6, learning_rate=0.3, patience=7)
    model = regressor.fit(make_examples(rows))
    validation_errors = [error for _, error in model.errors]
    assert (
        len(model.trees)
        == np.argmin(validation_errors) + 1
        == len(validation_errors) - 7
    )
    assert holdout_error(model) == pytest.approx(min(validation_errors))


def test_early_stopping_is_disabled_without_validation_rows(rows):
    regressor = BoostedTrees(tree_count=12, max_depth=1, patience=2)
    assert len(regressor.fit(make_examples(rows.drop("fold"))).trees) == 12


@pytest.mark.parametrize(
    ("name", "loss_of"),
    [("exponential", lambda e: 1 - np.exp(-e)), ("square", np.square)],
)
def test_adaboost_matches_reference_implementation(rows, name, loss_of):
    weights = WEIGHTS * TRAIN_MASK
    predictions = []
    tree_weights = []
    for _ in range(12):
        predictions.append(reference_tree_predictions(Y, weights, depth=2))
        errors = np.abs(Y - predictions[-1])
        losses = loss_of(errors / errors[TRAIN_MASK].max())
        odds = 1 / (1 / np.average(losses, weights=weights) - 1)
        tree_weights.append(-0.5 * np.log(odds))
        weights = weights * odds ** (0.5 * (1 - losses))
    model = AdaBoost(12, name, learning_rate=0.5, max_depth=2).fit(
        make_examples(rows, weighted=True)
    )
    np.testing.assert_allclose(model.weights, tree_weights, rtol=1e-4)
    expected = np.quantile(
        predictions, 0.5, axis=0, weights=np.array(tree_weights), method="inverted_cdf"
    )
    np.testing.assert_allclose(model.predict(X.T), expected, atol=1e-4)


def test_adaboost_sums_error_powers_with_bounded_memory():
    block = Block(
        X.T.astype(np.uint8),
        Y,
        WEIGHTS,
        np.zeros(NUM_ROWS),
        np.zeros(NUM_ROWS),
        {HOLDOUT: WEIGHTS},
    )
    run = adaboost._Run(AdaBoost(), HOLDOUT, LabelRange(), 1.0)
    tracemalloc.start()
    (errors,) = adaboost._compute_errors(
        {HOLDOUT: run}, {HOLDOUT: Tree.roots(1)}, block
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(
        errors.powers, WEIGHTS @ np.vander(np.abs(Y), 19, increasing=True)
    )
    assert peak_bytes < 10 * Y.nbytes


def test_adaboost_stops_on_perfect_fit(rows):
    model = AdaBoost().fit(
        make_examples(rows.withColumn("y", (col("a") > 4).cast("double")))
    )
    assert len(model.trees) == 1
    np.testing.assert_allclose(model.predict(X.T), X[:, 0] > 4, atol=1e-6)


@pytest.mark.parametrize(
    "regressor", [RandomForest(40, feature_share=0.6), ExtraTrees(40)]
)
def test_forest_trees_are_distinct_and_respect_min_leaf_size(rows, regressor):
    model = regressor.fit(make_examples(rows, weighted=True))
    bins = model.bins.of(X[TRAIN_MASK].T)
    assert (
        min(np.unique_counts(tree.leaves(bins)).counts.min() for tree in model.trees)
        >= 24
    )
    assert len({tree.predict(bins).tobytes() for tree in model.trees}) == 40
    assert holdout_error(model) < 0.33
    importances = model.importances()
    assert importances.sum() == pytest.approx(1)
    assert importances[0] > importances[1] > importances[3] > importances[4] == 0


def test_extra_trees_use_every_training_row(rows):
    model = ExtraTrees(3).fit(make_examples(rows))
    bins = model.bins.of(X[TRAIN_MASK].T)
    for tree in model.trees:
        leaf_means = (
            pd.Series(Y[TRAIN_MASK]).groupby(tree.leaves(bins)).transform("mean")
        )
        np.testing.assert_allclose(
            model.constant + tree.predict(bins), leaf_means, atol=1e-4
        )


def test_forest_is_limited_only_by_leaf_size_and_samples_features_per_split(rows):
    model = RandomForest(4, feature_share=0.4, min_leaf_rows=1).fit(make_examples(rows))
    assert max(tree.depth for tree in model.trees) > 10
    level_nodes = np.array([0])
    tree = max(model.trees, key=lambda tree: len(tree.left))
    for _ in range(6):
        split_nodes = level_nodes[tree.cut[level_nodes] < NUM_BINS]
        level_nodes = np.concatenate(
            [tree.left[split_nodes], tree.left[split_nodes] + 1]
        )
    assert len(set(tree.feature[split_nodes])) > 2


@pytest.mark.parametrize(
    "regressor", [RandomForest(3, feature_share=0.6, min_leaf_rows=5), ExtraTrees(3)]
)
def test_distributed_stored_forest_matches_in_memory_forest(
    spark, rows, monkeypatch, settings, tmp_path, regressor
):
    in_memory_forest = regressor.fit(make_examples(rows, weighted=True))
    patch_partition_count(monkeypatch, 5)
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    monkeypatch.setattr(branches, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    save_models(
        spark,
        str(tmp_path),
        {"large": regressor.fit(make_examples(rows.repartition(3), weighted=True))},
    )
    loaded = load_models(spark, str(tmp_path))
    assert isinstance(loaded["large"], StoredForest)
    predictions = to_sorted_pandas(
        with_predictions(rows, list("abcde"), loaded), "index"
    )
    np.testing.assert_allclose(
        predictions["large"], in_memory_forest.predict(X.T), atol=1e-9
    )
    np.testing.assert_allclose(
        loaded["large"].importances(), in_memory_forest.importances(), atol=1e-9
    )


def test_correlated_features_are_bundled_losslessly(rows):
    correlated_df = rows.withColumns({"b": -col("a"), "d": col("c") % 3})
    bins, binned_blocks = get_binned_examples(make_examples(correlated_df))
    collected = binned_blocks.total(lambda block: (block,))
    assert [len(block.features.codes) for block in collected] == [1, 1]
    order = np.argsort(np.concatenate([block.label for block in collected]))
    expected = bins.of(to_sorted_pandas(correlated_df, "y")[list("abcde")].to_numpy().T)
    np.testing.assert_array_equal(
        np.hstack([block.features[range(5)] for block in collected])[:, order], expected
    )


def test_forest_cleans_up_shuffle_files_between_waves(spark, rows, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_append(branch_blocks, *args):
        existing = list_shuffle_files()
        real_append(branch_blocks, *args)
        leaked_files.append(list_shuffle_files() - existing)

    examples = make_examples(rows)
    regressor = ExtraTrees(spark.sparkContext.defaultParallelism)
    baseline_model = regressor.fit(examples)
    real_append = blocks.Blocks.append_to
    leaked_files = []
    monkeypatch.setattr(branches, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(branches, "TASKS_PER_CORE", 1)
    monkeypatch.setattr(branches, "COPIES_PER_WAVE", 0)
    monkeypatch.setattr(blocks.Blocks, "append_to", spy_append)
    np.testing.assert_allclose(
        regressor.fit(examples).predict(X.T), baseline_model.predict(X.T), atol=1e-9
    )
    assert len(leaked_files) > 1 and not any(leaked_files)


def test_stored_forest_predicts_in_chunks_and_includes_leaves_without_branches(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(branches, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    forest = ExtraTrees(4, min_leaf_rows=100).fit(make_examples(rows))
    expected = forest.in_memory(spark).predict(X.T)
    branch_rows = forest._with_stumps(spark).collect()
    assert len(branch_rows) > spark.read.parquet(forest.folder).count()
    scored_df = with_predictions(rows.union(rows), list("abcde"), {"forest": forest})
    np.testing.assert_allclose(
        to_sorted_pandas(scored_df, "index")["forest"], expected.repeat(2), atol=1e-9
    )
    monkeypatch.setattr(forests, "BRANCHES_AT_ONCE", 2)
    total = sum(
        tree.predict(forest.bins.of(X.T))
        for chunk in forest._pieces(branch_rows)
        for tree in chunk
    )
    np.testing.assert_allclose(forest.labels.mean + total / 4, expected, atol=1e-9)


@pytest.mark.parametrize(
    "regressor", [BoostedTrees(tree_count=13, max_depth=1), AdaBoost(11, max_depth=1)]
)
def test_fit_checkpoints_only_updated_state(spark, rows, monkeypatch, regressor):
    def spy_update(*args):
        result = real_update(*args)
        sizes.update(
            {
                path: path.stat().st_size
                for path in set(checkpoint_dir.glob("*/part-*")) - existing - set(sizes)
            }
        )
        return result

    examples = make_examples(rows)
    real_update = blocks.Blocks.update
    sizes = {}
    expected = regressor.fit(examples).predict(X.T)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing = set(checkpoint_dir.glob("*/part-*"))
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(blocks.Blocks, "update", spy_update)
    np.testing.assert_array_equal(regressor.fit(examples).predict(X.T), expected)
    assert 0 < max(sizes.values()) < Y.nbytes


@pytest.mark.parametrize("names", [["stored"], ["stored", "small"]])
def test_stored_forest_scores_all_months_without_duplicating_input_rows(
    spark, rows, monkeypatch, names
):
    monkeypatch.setattr(branches, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    forest = RandomForest(3, feature_share=0.6, min_leaf_rows=5).fit(
        make_examples(rows)
    )
    months = [3, 4, 9]
    models = dict(zip(names, [forest, in_memory_forest := forest.in_memory(spark)]))
    scored_df = predict_by_month(
        rows.drop("b"), ["index"], ["a", "month", *"cde"], models, months
    )
    assert scored_df.columns == ["index", "month", *names]
    assert (
        spark.read.parquet(
            *[path for path in scored_df.inputFiles() if "/rows/" in path]
        ).count()
        == NUM_ROWS
    )
    actual = scored_df.toPandas().sort_values(["index", "month"])
    for name in names:
        np.testing.assert_allclose(
            actual[name],
            Model.predict_each(in_memory_forest, X.T, 1, months).T.ravel(),
            atol=1e-9,
        )


def test_order_statistics_are_exact(rows):
    arrays = (
        make_examples(rows)
        .shuffled_blocks()
        .map(lambda block: [block.label, -block.features[0], block.label[:0]])
    )
    ranks = [0, 375, 1498]
    expected = [
        np.sort(Y.astype(np.float32))[ranks],
        np.sort(-X[:, 0])[ranks],
        [0, 0, 0],
    ]
    np.testing.assert_array_equal(order_statistics(arrays, [0, 0.25, 0.999]), expected)


def test_bins_are_equal_frequency_and_preserve_sparse_feature_resolution(spark):
    columns = {
        "skewed": exp(randn(1) * 5),
        "sparse": when(rand(2) < 0.05, rand(3)).otherwise(0.0),
    }
    df = spark.range(30_000).withColumns(columns)
    bins = Bins.fit(Examples(df, list(columns), label="id", key=["id"]))
    skewed, sparse = bins.of(df.select(*columns).toArrow().to_pandas().to_numpy().T)
    np.testing.assert_allclose(np.bincount(skewed), 30_000 / NUM_BINS, rtol=0.25)
    assert len(np.unique(sparse)) > NUM_BINS / 2
