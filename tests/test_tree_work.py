"""Tests that tree learner optimizations save computation or space without changing results."""

import pickle
import weakref

import numpy as np
import pytest

from lotline.models import blocks, branches, growth
from lotline.models.base import HOLDOUT, Block
from lotline.models.binning import NUM_BINS
from lotline.models.boosting import BoostedTrees
from lotline.models.bundles import Bundled
from lotline.models.trees import NODE_ARRAYS, Seed, Tree, TreeParams

RNG = np.random.default_rng(3)
ROWS, WIDTH = 20_000, 8
X = RNG.integers(0, 12, (WIDTH, ROWS)).astype(np.uint8)
Y = np.sin(X[0] / 2) + (X[1] > 6) * X[2] / 10 + RNG.normal(0, 0.3, ROWS)
FOLD = RNG.integers(0, 3, ROWS).astype(np.int16)
BLOCK = Block(
    Bundled.of(X), Y, np.ones(ROWS), FOLD, RNG.integers(0, 2**32, ROWS, np.uint32)
)


def aim(block, fold):
    return growth.quantize_for_exact_sum(
        block.label, block.weights_without(fold), 4.0, ROWS
    )


def grow_tree(depth):
    params = TreeParams(WIDTH, depth, min_leaf_rows=5)
    return growth.grow_in_memory(
        X,
        np.arange(ROWS),
        params.amounts(BLOCK.lot, aim(BLOCK, HOLDOUT), 1),
        params,
        1,
        0,
    )


def make_level(tree, leaves, fold=HOLDOUT):
    features = np.tile(np.arange(WIDTH), (len(leaves), 1))
    return growth._LevelPlan(
        tree, leaves, features, [(0, Seed(fold, 1), np.arange(len(leaves)))]
    )


@pytest.mark.parametrize("count", [1, 8, 9, 64, 65, 128, 256, 300])
def test_histogram_pass_skips_tree_traversal_for_few_leaves(monkeypatch, count):
    tree = grow_tree(10)
    leaves = np.flatnonzero(tree.cut == NUM_BINS)[::-1][:count]
    leaf_by_row = tree.leaves(X)
    if count <= 256:
        monkeypatch.delattr(Tree, "step")
    actual = np.asarray(
        growth._partition_histograms(
            make_level(tree, leaves, 1), TreeParams(WIDTH, None), aim, [BLOCK]
        )
    )
    expected = [
        np.bincount(X[3, (leaf_by_row == leaf) & (FOLD != 1)], minlength=NUM_BINS)
        for leaf in leaves
    ]
    assert len(expected) == count
    np.testing.assert_array_equal(actual[growth.WEIGHT, 3], expected)


@pytest.mark.parametrize("depth", [0, 1, 3, 7])
def test_fitted_tree_predicts_from_any_bundled_encoding_without_traversal(
    monkeypatch, depth
):
    tree = grow_tree(depth) if depth else Tree.roots(1)
    expected = tree.predict(X)
    monkeypatch.delattr(Tree, "leaves")
    for row_slice in (slice(None), slice(5000, 5100), slice(0)):
        np.testing.assert_array_equal(
            tree.predict(Bundled.of(X[:, row_slice])), expected[row_slice]
        )


@pytest.mark.parametrize("values_at_once", [2**8, 2**16])
def test_branch_packs_row_counts_into_integer_weight_histogram(
    monkeypatch, values_at_once
):
    params = TreeParams(
        WIDTH, None, 24, bootstrap=True, feature_share=0.5, draw_per_split=True
    )
    packed_stats, row_counts = params.amounts(
        BLOCK.lot, aim(BLOCK, HOLDOUT), 2654435761
    )
    half_weight_tree = growth.grow_in_memory(
        X, np.arange(ROWS), [packed_stats / 2, row_counts], params, 1, 0
    )
    real_histograms = growth._histograms
    stat_counts = set()
    monkeypatch.setattr(growth, "VALUES_AT_ONCE", values_at_once)
    monkeypatch.setattr(
        growth,
        "_histograms",
        lambda *args: stat_counts.add(len(args[-1])) or real_histograms(*args),
    )
    integer_weight_tree = growth.grow_in_memory(
        X, np.arange(ROWS), [packed_stats, row_counts], params, 1, 0
    )
    assert stat_counts == {1}
    assert (
        np.unique_counts(integer_weight_tree.leaves(X)[row_counts > 0]).counts.min()
        == 24
    )
    np.testing.assert_array_equal(
        integer_weight_tree.predict(X), half_weight_tree.predict(X)
    )


@pytest.mark.parametrize("first_feature", [0, 125])
def test_serialized_branch_round_trips_in_under_a_fifth_of_its_size(first_feature):
    tree = grow_tree(10)
    tree.feature[:] += first_feature
    depth, *arrays = branches.serialize_branch(tree)
    row = {
        "tree": 0,
        "node": 0,
        "depth": depth,
        **dict(zip(NODE_ARRAYS, arrays, strict=True)),
    }
    restored = branches.read_branches([row])[0, 0]
    bins = np.pad(X, ((first_feature, 0), (0, 0)))
    assert sum(map(len, arrays)) < len(tree.left) * branches.BYTES_PER_NODE / 5
    np.testing.assert_array_equal(restored.predict(bins), tree.predict(bins))
    np.testing.assert_array_equal(
        np.bincount(restored.feature, restored.gain),
        np.bincount(tree.feature, tree.gain),
    )


def test_histogram_pass_releases_each_block_after_selecting_its_rows():
    tree = grow_tree(2)
    label_refs = []
    live_counts = []

    def generate_blocks():
        for indices in np.array_split(np.arange(ROWS), 8):
            block = BLOCK.at(indices)
            label_refs.append(weakref.ref(block.label))
            live_counts.append(sum(ref() is not None for ref in label_refs))
            yield block

    growth._partition_histograms(
        make_level(tree, np.array([3, 5])),
        TreeParams(WIDTH, None),
        aim,
        generate_blocks(),
    )
    assert max(live_counts) <= 2


def test_histogram_pass_batches_target_computation_for_small_selections():
    def spy_targets(block, fold):
        calls.append(fold)
        return aim(block, fold)

    level = make_level(grow_tree(2), np.array([3, 5]))
    params = TreeParams(WIDTH, None)
    calls = []
    actual = growth._partition_histograms(
        level, params, spy_targets, map(BLOCK.at, np.array_split(np.arange(ROWS), 8))
    )
    assert len(calls) == 1
    np.testing.assert_array_equal(
        actual, growth._partition_histograms(level, params, aim, [BLOCK])
    )


@pytest.mark.parametrize(
    ("value", "size"),
    [(-127, 1), (128, 2), (32768, 4), (-(2**31) - 1, 8), (0.1, 8), (1e300, 8)],
)
def test_integer_valued_histograms_are_downcast_losslessly(value, size):
    downcast = growth._downcast_histograms(np.asarray, [0.0, value])
    assert downcast.itemsize == size
    assert downcast.tolist() == [0, value]


def test_bundled_features_are_pickled_with_compressed_lookup_table():
    wide_features = np.tile(X, (14, 1))
    bundled = Bundled.of(wide_features)
    serialized = pickle.dumps(bundled)
    assert len(serialized) < bundled.codes.nbytes + bundled.table.nbytes / 4
    np.testing.assert_array_equal(
        pickle.loads(serialized)[range(len(wide_features))], wide_features
    )


def test_large_histograms_are_compressed_losslessly():
    histograms = RNG.integers(-9, 9, (2, 112, 48, NUM_BINS)) * 0.1
    serialized = pickle.dumps(blocks._compress(histograms.T))
    assert len(serialized) < blocks.MAX_UNCOMPRESSED_RESULT_BYTES < histograms.nbytes
    np.testing.assert_array_equal(
        blocks._decompress(pickle.loads(serialized)), histograms.T
    )


def test_rows_are_shuffled_to_branches_as_bundled_codes():
    wide_block = BLOCK._replace(features=Bundled.of(np.tile(X, (14, 1))))
    params = TreeParams(14 * WIDTH, 3, min_leaf_rows=5)
    tasks = [[growth.DeferredLeaf(0, 0, 1, 0, ROWS)]]
    grower = branches.BranchGrower([Tree.roots(1)], [Seed(HOLDOUT, 1)], params, aim)
    payloads = [
        part
        for idx in np.split(np.arange(ROWS), [10])
        for _, part in grower._send(tasks, wide_block.at(idx))
    ]
    assert len(pickle.dumps(payloads)) < 40 * ROWS
    assert list(grower._grow(tasks, 0, payloads)) == [
        (0, 0, *branches.serialize_branch(grow_tree(3)))
    ]


@pytest.mark.parametrize(
    ("weights", "bytes_saved"),
    [(RNG.choice([0.1, 1.0], ROWS), 18), (RNG.random(ROWS), 11)],
)
def test_boosting_prunes_unused_block_fields(weights, bytes_saved):
    block = BLOCK._replace(weight=weights)
    indices = np.arange(0, ROWS, 7)
    pruned = BoostedTrees()._needed(block)
    assert len(pickle.dumps(pruned)) < len(pickle.dumps(block)) - bytes_saved * ROWS
    np.testing.assert_array_equal(
        pruned.at(indices).weights_without(1), block.at(indices).weights_without(1)
    )
    np.testing.assert_array_equal(
        BoostedTrees(row_share=0.5)._needed(block).lot, block.lot
    )
