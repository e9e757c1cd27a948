"""Feed-forward regression network, which Spark ML lacks, trained by parameter averaging (Zinkevich, 2010).

In each pass, every block runs one epoch of mini-batch gradient descent from the current weights, and the results are
averaged. Blocks are random samples, so their updates are similar. Each task sends only one copy of the parameters.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np

from lotline.models.base import Block, Examples, Model, Regressor
from lotline.models.scaling import Scaling

MOMENTUM = 0.9

# Gradients are clipped to this norm so that a single outlier batch cannot make training diverge.
MAX_GRADIENT_NORM = 5.0


@dataclass(frozen=True)
class Network(Model):
    """Network with ReLU hidden layers and a linear output. The last row of each layer's matrix is its bias."""

    scaling: Scaling
    layers: Sequence[np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        return self.scaling.labels(
            _forward_pass(self.layers, self.scaling.inputs(features))[-1][:, 0]
        )


@dataclass(frozen=True)
class NeuralNet(Regressor):
    """Neural network regressor with squared loss.

    The ``l2`` penalty is relative to the summed loss, so its effect weakens as the dataset grows.
    """

    hidden: Sequence[int] = (32,)
    passes: int = 24
    batch_rows: int = 128
    learning_rate: float = 0.02
    l2: float = 50.0
    seed: int = 1

    def fit_without(self, examples: Examples, folds: Sequence[int]) -> list[Network]:
        """Fit one network per held-out fold, training on the remaining folds."""
        rng = np.random.default_rng(self.seed)
        sizes = pairwise([len(examples.features), *self.hidden, 1])
        init_layers = [
            rng.normal(0, n_in**-0.5, (n_in + 1, n_out)).astype(np.float32)
            for n_in, n_out in sizes
        ]
        with examples.shuffled_blocks().map(Block.compact) as blocks:
            networks = {
                fold: Network(scaling, init_layers)
                for fold, scaling in Scaling.by_fold(blocks, folds).items()
            }
            for epoch in range(self.passes):
                avg_layers = blocks.total(partial(self._epochs, networks, epoch))
                networks = {
                    fold: replace(networks[fold], layers=layers)
                    for fold, layers in zip(folds, avg_layers)
                }
        return list(networks.values())

    def _epochs(
        self, networks: Mapping[int, Network], epoch: int, block: Block
    ) -> list:
        return [
            self._epoch(network, epoch, block, block.weights_without(fold))
            for fold, network in networks.items()
        ]

    def _epoch(
        self, network: Network, epoch: int, block: Block, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Train for one epoch on a block and return the layers scaled by its fraction of the total sample weight."""
        row_indices = np.random.default_rng([self.seed, epoch]).permutation(
            np.flatnonzero(sample_weights)
        )
        layers = [layer.copy() for layer in network.layers]
        velocities = [np.zeros_like(x) for x in network.layers]
        if not len(row_indices):
            return velocities
        inputs = network.scaling.inputs(block.features)
        targets = network.scaling.targets(block.label)
        lr = self.learning_rate * (1 - epoch / self.passes)
        decay = min(1.0, self.l2 / float(network.scaling.weight))
        for batch in np.array_split(
            row_indices, math.ceil(len(row_indices) / self.batch_rows)
        ):
            batch_weights = (
                sample_weights[batch] / sample_weights[batch].sum()
            ).astype(np.float32)
            gradients = _backpropagate(
                layers, inputs[batch], targets[batch], batch_weights
            )
            grad_norm = math.sqrt(
                sum(np.vdot(gradient, gradient) for gradient in gradients)
            )
            for layer, velocity, gradient in zip(layers, velocities, gradients):
                velocity *= MOMENTUM
                velocity -= lr * (
                    gradient / max(1.0, grad_norm / MAX_GRADIENT_NORM) + decay * layer
                )
                layer += velocity
        return [
            layer * float(sample_weights.sum() / network.scaling.weight)
            for layer in layers
        ]


def _forward_pass(layers: Sequence[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    activations = [inputs]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
        )
    return activations


def _backpropagate(
    layers: Sequence[np.ndarray],
    inputs: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> list:
    *layer_inputs, output = _forward_pass(layers, inputs)
    delta = (output - targets[:, None]) * weights[:, None]
    gradients = []
    for layer, layer_input in zip(reversed(layers), reversed(layer_inputs)):
        gradients.insert(0, np.vstack([layer_input.T @ delta, delta.sum(axis=0)]))
        if layer_input is not inputs:
            delta = (delta @ layer[:-1].T) * (layer_input > 0)
    return gradients
