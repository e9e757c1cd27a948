"""Registry of named regressors, with hyperparameters tuned for predicting the estimate error."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from lotline.models.adaboost import AdaBoost
from lotline.models.base import Regressor
from lotline.models.baseline import TrainMedian
from lotline.models.boosting import BoostedTrees
from lotline.models.forests import ExtraTrees, RandomForest
from lotline.models.gradient import GradientDescent
from lotline.models.linear import ElasticNet, LeastSquares, Ridge
from lotline.models.neighbors import KNeighbors
from lotline.models.neural import NeuralNet
from lotline.models.support_vectors import SupportVectorRegressor
from lotline.models.validation import ParamGrid, validate_grid

# Either model names, which use the catalog defaults, or a mapping of model names to parameter overrides.
ModelChoice = Sequence[str] | Mapping[str, Mapping[str, object]]

REGRESSORS: dict[str, Regressor] = {
    "boosted_squared": BoostedTrees(
        loss="squared",
        tree_count=925,
        max_depth=7,
        learning_rate=0.02,
        row_share=0.575,
        feature_share=0.5,
        min_leaf_rows=3,
        l1=1.0,
        l2=0.0,
        patience=150,
    ),
    "boosted_absolute": BoostedTrees(
        loss="absolute", tree_count=675, max_depth=6, learning_rate=0.02, l2=115.0
    ),
    "boosted": BoostedTrees(
        loss="absolute", tree_count=100, max_depth=4, learning_rate=0.1, l2=10.0
    ),
    "forest": RandomForest(tree_count=250, feature_share=0.25, min_leaf_rows=24),
    "extra_trees": ExtraTrees(),
    "adaboost": AdaBoost(rounds=75, loss="exponential", learning_rate=0.1),
    "least_squares": LeastSquares(),
    "ridge": Ridge(alpha=0.001),
    "lasso": ElasticNet(alpha=1.0, l1_ratio=1.0),
    "elastic_net": ElasticNet(alpha=0.01, l1_ratio=0.05),
    "gradient_descent": GradientDescent(),
    "neural_net": NeuralNet(),
    "support_vectors": SupportVectorRegressor(),
    "neighbors": KNeighbors(),
    "train_median": TrainMedian(),
    "stack_linear": LeastSquares(fit_intercept=False),
    "stack_boosted": BoostedTrees(seed=2),
}

GRIDS: dict[str, ParamGrid] = {
    "boosted_squared": {"max_depth": (4, 6), "learning_rate": (0.02, 0.1)},
    "boosted": {"max_depth": (4, 6)},
    "ridge": {"alpha": (0.001, 1.0, 1000.0)},
    "neighbors": {"neighbor_count": (5, 10, 25, 50)},
    "elastic_net": {"alpha": (0.001, 0.01, 0.1, 1.0), "l1_ratio": (0.5, 1.0)},
    "stack_boosted": {"max_depth": (2, 3), "tree_count": (50, 100)},
}

BASE_MODELS = (
    "boosted_squared",
    "forest",
    "boosted_absolute",
    "ridge",
    "adaboost",
    "lasso",
)
TREE_MODELS = ("boosted_squared", "forest", "boosted_absolute", "adaboost")
SECOND_LEVEL_MODELS = ("stack_linear", "stack_boosted")
BASELINE = "train_median"


def regressor(name: str, **overrides: object) -> Regressor:
    """Return the named regressor with any parameter overrides applied."""
    if name not in REGRESSORS:
        raise ValueError(
            f"unknown model {name!r}; choose among {', '.join(REGRESSORS)}"
        )
    return replace(REGRESSORS[name], **overrides)


def get_regressors(models: ModelChoice) -> dict[str, Regressor]:
    """Return the selected regressors, keyed by name."""
    return {
        name: regressor(name, **(models[name] if isinstance(models, Mapping) else {}))
        for name in models
    }


def get_param_grid(name: str, custom_grid: ParamGrid | None = None) -> ParamGrid:
    """Validate and return ``custom_grid`` or the model's default grid. Raise an error if there is neither."""
    grid = GRIDS.get(name) if custom_grid is None else custom_grid
    validate_grid(regressor(name), grid)
    return grid


def get_scoring_regressor(name: str | None = None, **overrides: object) -> Regressor:
    """Return the named regressor, defaulting to the one used for final predictions."""
    return (
        regressor(name, **overrides)
        if name
        else regressor("boosted_absolute", **{"seed": 20, **overrides})
    )


def second_level_name(index: int) -> str:
    """Return the name of the second-level model at the given zero-based index."""
    if index not in range(len(SECOND_LEVEL_MODELS)):
        raise ValueError(
            f"unknown second-level model {index!r}; choose among {dict(enumerate(SECOND_LEVEL_MODELS))}"
        )
    return SECOND_LEVEL_MODELS[index]
