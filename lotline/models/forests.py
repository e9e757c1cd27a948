"""Tree-averaging ensembles: random forests (Breiman, 2001) and extremely randomised trees (Geurts, 2006).

By default only the minimum leaf size limits a tree, so model size grows with the data and branches are stored in a
table. A forest within the broadcast limit is shipped with the tasks; a larger one scores the rows in batches of
branches.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from lotline.models import branches
from lotline.models.base import (
    Block,
    Examples,
    Model,
    Regressor,
    TableModel,
    FeatureSweepTableModel,
    mean_from_sums,
)
from lotline.models.binning import NUM_BINS, Bins, get_binned_examples
from lotline.models.blocks import PARTITION_SIZES, Blocks
from lotline.models.ensembles import WeightedSumEnsemble
from lotline.models.growth import DeferredLeaf, grow, quantize_for_exact_sum
from lotline.models.labels import LabelRange
from lotline.models.trees import Seed, Tree, TreeParams
from lotline.operators import lookup
from lotline.session import run_concurrently, create_small_dataframe
from lotline.sources.store import store_folder

# A stored forest predicts with this many branches at a time, for this many Arrow batches of rows.
BRANCHES_AT_ONCE = 48
BATCHES_PER_CHUNK = 16

# Each forest in training keeps a batch of rows on disk. A second forest keeps the cores busy between batches.
MAX_CONCURRENT_FORESTS = 2

# The index of the feature to sweep and the values to evaluate, or None for no sweep.
_FeatureSweep = tuple[int, Sequence[float]] | None


@dataclass(frozen=True)
class RandomForest(Regressor):
    """Fits trees on bootstrap samples, choosing each split from a new random subset of the features."""

    tree_count: int = 250
    feature_share: float = 0.25
    min_leaf_rows: int = 24
    max_depth: int | None = None
    seed: int = 1

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[Model | TableModel]:
        """Fit one forest per fold, training on the other folds."""
        return _fit_forests(
            self, examples, folds, bootstrap=True, feature_share=self.feature_share
        )


@dataclass(frozen=True)
class ExtraTrees(Regressor):
    """Fits trees on all training rows, choosing each split from one random threshold per feature."""

    tree_count: int = 40
    min_leaf_rows: int = 24
    max_depth: int | None = None
    seed: int = 1

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[Model | TableModel]:
        """Fit one forest per fold, training on the other folds."""
        return _fit_forests(self, examples, folds, random_cuts=True)


@dataclass(frozen=True)
class StoredForest(FeatureSweepTableModel):
    """A forest with each tree's top levels (``crowns``) in memory and its branches in a Parquet table at ``folder``."""

    bins: Bins
    labels: LabelRange
    crowns: Sequence[Tree]
    folder: str

    @classmethod
    def attach_all(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        models: Mapping[str, "StoredForest"],
    ) -> DataFrame:
        """Add a prediction column for each forest."""
        return cls._attach(rows, features, models).withColumns(
            {name: col(name)[0] for name in models}
        )

    @classmethod
    def attach_each(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        models: Mapping[str, Self],
        feature_index: int,
        values: Sequence[float],
    ) -> DataFrame:
        """Add an array column for each forest, with one prediction per value of the swept feature."""
        return cls._attach(rows, features, models, (feature_index, values))

    @classmethod
    def _attach(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        models: Mapping[str, Self],
        variation: _FeatureSweep = None,
    ) -> DataFrame:
        """Assign row IDs and use them as the join key for each forest's prediction arrays."""
        spark = rows.sparkSession
        indexed_df = rows.withColumn("_row", monotonically_increasing_id())
        base_path = f"{store_folder(spark)}/predicted/{uuid.uuid4().hex}"
        # Wide rows take several times less space as Parquet than as a checkpoint.
        indexed_df.write.parquet(f"{base_path}/rows")
        indexed_df = result_df = spark.read.schema(indexed_df.schema).parquet(
            f"{base_path}/rows"
        )
        for index, (name, forest) in enumerate(models.items()):
            forest._write_predictions(
                indexed_df, features, variation, f"{base_path}/{index}"
            )
            result_df = result_df.join(
                spark.read.parquet(f"{base_path}/{index}").toDF("_row", name), "_row"
            )
        return result_df.drop("_row")

    def in_memory(self, spark: SparkSession) -> WeightedSumEnsemble:
        """Collect all branches to the driver and return an equivalent in-memory ensemble."""
        branches_by_tree = [{} for _ in self.crowns]
        for (tree, node), branch in sorted(
            branches.read_branches(self._table(spark).toArrow().to_pylist()).items()
        ):
            branches_by_tree[tree][node] = branch
        trees = [
            self.labels.limit(top_tree.grafted(subtrees))
            for top_tree, subtrees in zip(self.crowns, branches_by_tree, strict=True)
        ]
        return WeightedSumEnsemble(
            self.bins, self.labels.mean, trees, np.full(len(trees), 1 / len(trees))
        )

    def size_bytes(self, spark: SparkSession) -> int:
        """Return the in-memory size of all branches, in bytes."""
        return branches.BYTES_PER_NODE * (
            self._table(spark).agg(F.sum(octet_length("cut"))).first()[0] or 0
        )

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain."""

        def sum_gains_by_feature(trees: Sequence[Tree]) -> np.ndarray:
            return sum(
                np.bincount(tree.feature, tree.gain, len(self.bins.edges))
                for tree in trees
            )

        def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            gains = sum_gains_by_feature(
                list(branches.read_branches(batch.to_pylist()).values())
            )
            return pa.record_batch({"feature": np.arange(len(gains)), "gain": gains})

        partial_gains_df = self._table(SparkSession.active()).mapInArrow(
            lambda batches: map(aggregate_batch, batches), "feature bigint, gain double"
        )
        gains = sum_gains_by_feature(self.crowns)
        for feature, gain in partial_gains_df.groupBy("feature").sum("gain").collect():
            gains[feature] += gain
        return mean_from_sums(gains, gains.sum())

    def _table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(branches.BRANCH_SCHEMA).parquet(self.folder)

    def _write_predictions(
        self,
        rows: DataFrame,
        features: Sequence[str],
        variation: _FeatureSweep,
        output_path: str,
    ) -> None:
        """Write predictions. Each task scores a subset of rows on a subset of branches and shuffles only per-row sums."""
        spark = rows.sparkSession
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        matrices = Blocks.of(rows.select(*[f"`{name}`" for name in features], "_row"))
        branches_df = (
            self._with_stumps(spark)
            .repartitionById(parallelism, "tree")
            .sortWithinPartitions("tree", "node")
        )
        branch_rows = Blocks(spark, branches_df.rdd)
        num_row_shards = math.ceil(rows.count() / PARTITION_SIZES[1]) or 1
        with branch_rows.regrouped(self._pieces) as tree_batches, matrices.regrouped(
            self._visitors
        ) as row_chunks:
            run_concurrently(spark, Blocks.cached, [tree_batches, row_chunks])
            sums = (
                tree_batches.paired(row_chunks, num_row_shards)
                .map(partial(_predict_partial_sums, self.bins, variation))
                .regrouped(_sum_by_chunk)
            )
            means = sums.exchanged(
                lambda chunk: [(hash((chunk[0][0],)) % parallelism, chunk)],
                parallelism,
                self._means,
            )
            means.append_to(output_path, "_row bigint, predictions array<double>")

    def _pieces(self, branch_rows: Iterable[Row]) -> Iterator[list[Tree]]:
        """Yield batches of branches attached to their trees' top levels. Rows reaching no branch in a batch score 0."""
        for batch in batched(branch_rows, BRANCHES_AT_ONCE):
            branches_by_tree = defaultdict(dict)
            for (tree, node), branch in branches.read_branches(batch).items():
                branches_by_tree[tree][node] = self.labels.limit(branch)
            zeroed_trees = {
                tree: replace(
                    self.crowns[tree], value=np.zeros_like(self.crowns[tree].value)
                )
                for tree in branches_by_tree
            }
            yield [
                replace(zeroed_trees[tree].grafted(subtrees), gain=np.zeros(0))
                for tree, subtrees in branches_by_tree.items()
            ]

    def _visitors(
        self, matrices: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row IDs and binned features of each chunk of rows."""
        binned_batches = (
            (matrix[-1].astype(np.int64), self.bins.of(matrix[:-1]))
            for matrix in matrices
            if matrix.size
        )
        for chunk in batched(binned_batches, BATCHES_PER_CHUNK):
            yield tuple(
                np.concatenate(arrays, axis=-1) for arrays in zip(*chunk, strict=True)
            )

    def _means(
        self, _: int, sums: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[int, list[float]]]:
        for row_ids, total in _sum_by_chunk(sums):
            yield from zip(
                row_ids.tolist(),
                (self.labels.mean + total.T / len(self.crowns)).tolist(),
                strict=True,
            )

    def _with_stumps(self, spark: SparkSession) -> DataFrame:
        """Return the branch table plus a single-node branch for each leaf in ``crowns`` with no stored branch."""
        leaves = [
            (tree, node, *branches.serialize_branch(top_tree.part(np.array([node]))))
            for tree, top_tree in enumerate(self.crowns)
            for node in np.flatnonzero(top_tree.cut == NUM_BINS).tolist()
        ]
        leaves_df = create_small_dataframe(spark, leaves, branches.BRANCH_SCHEMA)
        branches_df = self._table(spark)
        return branches_df.unionByName(
            leaves_df.join(branches_df, ["tree", "node"], "left_anti")
        )


def _predict_partial_sums(
    edges: Bins, variation: _FeatureSweep, pair: tuple[Sequence[Tree], tuple]
) -> tuple[np.ndarray, np.ndarray]:
    trees, (row_ids, bins) = pair
    if variation is None:
        return row_ids, sum(tree.predict(bins) for tree in trees)[None]
    feature_index = variation[0]
    sweep_bins = edges.of_feature(variation[0], np.array(variation[1]))
    bins[feature_index] = sweep_bins[0]
    return row_ids, sum(
        tree.predict_each(bins, feature_index, sweep_bins) for tree in trees
    )


def _sum_by_chunk(
    sums: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Sum the partial predictions for each chunk of rows, keyed by the chunk's first row ID."""
    totals = {}
    for row_ids, values in sums:
        _, running_total = totals.get(row_ids[0], (row_ids, 0.0))
        totals[row_ids[0]] = row_ids, running_total + values
    return totals.values()


def _fit_forests(
    kind: RandomForest | ExtraTrees,
    examples: Examples,
    folds: Sequence[int],
    **sampling_params: float,
) -> list[Model | TableModel]:
    num_features = len(examples.features)
    is_weighted = examples.weight is not None
    tree_params = TreeParams(
        num_features,
        kind.max_depth,
        kind.min_leaf_rows,
        is_weighted,
        draw_per_split=True,
        **sampling_params,
    )
    bins, blocks = get_binned_examples(examples)
    spark = blocks.spark
    label_ranges = LabelRange.by_fold(blocks, folds)

    def fit_fold(fold: int) -> Model | TableModel:
        seeds = [Seed.of(fold, kind.seed, index) for index in range(kind.tree_count)]
        forest = _grow_forest(bins, blocks, tree_params, label_ranges[fold], seeds)
        return (
            forest.in_memory(spark)
            if forest.size_bytes(spark) <= lookup.BROADCAST_LIMIT_BYTES
            else forest
        )

    return run_concurrently(spark, fit_fold, folds, MAX_CONCURRENT_FORESTS)


def _grow_forest(
    bins: Bins,
    blocks: Blocks,
    tree_params: TreeParams,
    labels: LabelRange,
    seeds: Sequence[Seed],
) -> StoredForest:
    """Split nodes using distributed histograms until they fit in a task, then grow each subtree in a single task."""
    target_fn = partial(_centred_targets, labels)
    if labels.rows > branches.ROWS_PER_TASK:
        grower = grow(
            blocks, tree_params, target_fn, seeds, pause_at_rows=branches.ROWS_PER_TASK
        )
        top_trees = grower.trees()
        deferred_leaves = grower.paused()
    else:
        top_trees = [Tree.roots(1)] * len(seeds)
        deferred_leaves = [
            DeferredLeaf(tree, 0, seed.salt, 0, labels.rows)
            for tree, seed in enumerate(seeds)
        ]
    branches_path = f"{store_folder(blocks.spark)}/branches/{uuid.uuid4().hex}"
    branches.BranchGrower(top_trees, seeds, tree_params, target_fn).finish(
        blocks, deferred_leaves, labels.rows, branches_path
    )
    return StoredForest(bins, labels, top_trees, branches_path)


def _centred_targets(labels: LabelRange, block: Block, fold: int) -> np.ndarray:
    return quantize_for_exact_sum(
        block.label - labels.mean,
        block.weights_without(fold),
        labels.span,
        labels.weight,
    )
