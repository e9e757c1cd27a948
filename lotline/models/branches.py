"""Lower subtrees (branches) of deep trees, grown in tasks and stored in a table because they scale with the data.

Histogram-based splitting is efficient while a node has many rows. Once its rows fit in a single task, they are
shuffled to that task and the whole subtree is grown in memory. Rows shared by branches in the same task are sent only
once. Each tree needs its own copy of the rows, so tasks run in waves, and each wave's shuffle files are released before
the next starts.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

import numpy as np

from lotline.models.base import Block
from lotline.models.binning import NUM_BINS
from lotline.models.blocks import Blocks
from lotline.models.growth import TargetFn, DeferredLeaf, grow_in_memory
from lotline.models.trees import NODE_ARRAYS, Seed, Tree, TreeParams

ROWS_PER_TASK = 250_000

# Each wave runs TASKS_PER_CORE tasks per core, or enough to hold COPIES_PER_WAVE copies of the rows if that is more.
TASKS_PER_CORE = 3
COPIES_PER_WAVE = 2

BRANCH_SCHEMA = ", ".join(
    ["tree int", "node int", "depth int", *(f"`{name}` binary" for name in NODE_ARRAYS)]
)

BYTES_PER_NODE = sum(getattr(Tree.roots(1), name).nbytes for name in NODE_ARRAYS)


@dataclass(frozen=True)
class BranchGrower:
    """Grows the remaining branches of partially built trees, whose upper levels are held in ``crowns``."""

    crowns: Sequence[Tree]
    seeds: Sequence[Seed]
    rules: TreeParams
    aim: TargetFn

    def finish(
        self,
        blocks: Blocks,
        deferred_leaves: Sequence[DeferredLeaf],
        row_count: int,
        path: str,
    ) -> None:
        """Grow and write one ``BRANCH_SCHEMA`` row per deferred leaf. ``row_count`` is the fit's total row count."""
        cores = blocks.spark.sparkContext.defaultParallelism
        tasks_per_wave = cores * max(
            TASKS_PER_CORE,
            math.ceil(COPIES_PER_WAVE * row_count / ROWS_PER_TASK / cores),
        )
        # If there are no branches, run one empty task so the table is still created.
        for tasks in batched(
            _assign_leaves_to_tasks(deferred_leaves, row_count, cores) or [[]],
            tasks_per_wave,
        ):
            branches = blocks.merged(_concat_partition_blocks).exchanged(
                partial(self._send, tasks), len(tasks), partial(self._grow, tasks)
            )
            branches.append_to(path, BRANCH_SCHEMA)

    def _send(
        self, tasks: Sequence[Sequence[DeferredLeaf]], block: Block
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the rows each task needs and the row indices for each of its leaves, keyed by task index."""
        leaf_rows_by_tree = {}
        for task_index, leaves in enumerate(tasks):
            leaf_rows = []
            for tree, tree_leaves in groupby(leaves, attrgetter("tree")):
                leaf_rows_by_tree = (
                    leaf_rows_by_tree
                    if tree in leaf_rows_by_tree
                    else {tree: self._rows_by_leaf(block, tree)}
                )
                leaf_rows += [
                    leaf_rows_by_tree[tree][leaf.node] for leaf in tree_leaves
                ]
            if any(sizes := [len(rows) for rows in leaf_rows]):
                rows, inverse = _unique_with_inverse(
                    np.concatenate(leaf_rows), len(block.label)
                )
                chunk = block.at(rows)
                chunk = chunk._replace(features=chunk.features.smallest())
                yield task_index, (
                    chunk,
                    np.split(
                        inverse.astype(np.min_scalar_type(len(rows))),
                        np.cumsum(sizes)[:-1],
                    ),
                )

    def _grow(
        self,
        tasks: Sequence[Sequence[DeferredLeaf]],
        number: int,
        records: Iterable[tuple],
    ) -> Iterator[tuple]:
        if not (records := list(records)):
            return
        chunks, leaf_rows = zip(*records, strict=True)
        all_features = range(self.rules.width)
        block = Block.concatenate(
            chunk._replace(features=np.asfortranarray(chunk.features[all_features]))
            for chunk in chunks
        )
        offsets = np.cumsum([0, *(len(chunk.label) for chunk in chunks[:-1])])
        targets_by_fold = {
            fold: self.aim(block, fold) for fold in {seed.fold for seed in self.seeds}
        }
        for leaf, *indices_by_chunk in zip(tasks[number], *leaf_rows, strict=True):
            fold, salt = self.seeds[leaf.tree]
            rows = np.concatenate(
                [
                    offset + indices
                    for offset, indices in zip(offsets, indices_by_chunk, strict=True)
                ]
            )
            row_stats = self.rules.amounts(
                block.lot.take(rows), targets_by_fold[fold].take(rows, axis=1), salt
            )
            branch = grow_in_memory(
                block.features, rows, row_stats, self.rules, leaf.key, leaf.depth
            )
            yield leaf.tree, leaf.node, *serialize_branch(branch)

    def _rows_by_leaf(self, block: Block, tree: int) -> list[np.ndarray]:
        """Return the indices of the sampled rows that end at each node of a partially built tree."""
        (fold, salt), upper_tree = self.seeds[tree], self.crowns[tree]
        rows = np.flatnonzero(
            self.rules.is_drawn(block, fold, salt) & (block.weight > 0)
        )
        leaf_ids = np.flatnonzero(upper_tree.cut == NUM_BINS).astype(
            np.min_scalar_type(len(upper_tree.left))
        )
        leaf_by_row = leaf_ids.take(
            upper_tree.places(block.features, leaf_ids).take(rows)
        )
        end_offsets = np.bincount(leaf_by_row, minlength=len(upper_tree.left)).cumsum()
        return np.split(
            rows.take(np.argsort(leaf_by_row, kind="stable")), end_offsets[:-1]
        )


def serialize_branch(branch: Tree) -> tuple:
    """Return a branch's depth and serialized arrays, storing values only for leaves and summing gains by feature."""
    is_split = branch.cut < NUM_BINS
    feature = branch.feature[is_split]
    left = branch.left[is_split]
    gains = np.bincount(
        np.unique_inverse(feature).inverse_indices, branch.gain[is_split]
    )
    arrays = (
        _downcast_integers(feature),
        branch.cut,
        _downcast_integers(left - _default_left_children(len(left))),
        branch.value[~is_split],
        gains,
    )
    return branch.depth, *(array.tobytes() for array in arrays)


def read_branches(rows: Iterable[Mapping]) -> dict[tuple[int, int], Tree]:
    """Deserialize ``BRANCH_SCHEMA`` rows, keyed by tree and node. Each feature's total gain goes to its first split."""
    return {(row["tree"], row["node"]): _deserialize_branch(row) for row in rows}


def _deserialize_branch(row: Mapping) -> Tree:
    cut = np.frombuffer(row["cut"], np.uint8)
    branch = replace(Tree.roots(len(cut)), cut=cut, depth=row["depth"])
    splits = np.flatnonzero(cut < NUM_BINS)
    branch.value[cut == NUM_BINS] = np.frombuffer(row["value"])
    if count := len(splits):
        feature, left_offset = (
            np.frombuffer(row[name], f"i{len(row[name]) // count}")
            for name in ("feature", "left")
        )
        branch.feature[splits], branch.left[splits] = (
            feature,
            _default_left_children(count) + left_offset,
        )
        branch.gain[splits[np.unique(feature, return_index=True)[1]]] = np.frombuffer(
            row["gain"]
        )
    return branch


def _default_left_children(num_splits: int) -> np.ndarray:
    """Return the left child indices, assuming nodes were split in index order."""
    return 1 + 2 * np.arange(num_splits)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - np.abs(values).max(initial=0)))


def _concat_partition_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate a partition's blocks so that their shared lookup table is sent only once."""
    blocks = list(blocks)
    combined = Block.concatenate(
        block._replace(features=block.features.codes) for block in blocks
    )
    return combined._replace(
        features=replace(blocks[0].features, codes=combined.features)
    )


def _unique_with_inverse(
    rows: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate row indices without sorting, and return the unique values with their inverse indices."""
    index = np.arange(len(rows))
    position_by_row = np.empty(row_count, int)
    position_by_row[rows] = index
    distinct = rows[position_by_row.take(rows) == index]
    position_by_row[distinct] = index[: len(distinct)]
    return distinct, position_by_row.take(rows)


def _assign_leaves_to_tasks(
    deferred_leaves: Sequence[DeferredLeaf], row_count: int, cores: int
) -> list[list[DeferredLeaf]]:
    """Group consecutive leaves into one task per core, splitting groups that would exceed ``ROWS_PER_TASK``."""
    tasks = []
    for batch in batched(
        deferred_leaves, max(1, math.ceil(len(deferred_leaves) / cores))
    ):
        task_rows = math.inf
        for leaf in batch:
            task_rows += leaf.rows
            if task_rows == math.inf or min(task_rows, row_count) > ROWS_PER_TASK:
                tasks.append([])
                task_rows = leaf.rows
            tasks[-1].append(leaf)
    return tasks
