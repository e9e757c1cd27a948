"""Cross-validation and grid search. A model's folds share passes over the data, and models are fitted concurrently."""

import logging
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from lotline.models.base import (
    HOLDOUT,
    AnyModel,
    Examples,
    Model,
    Regressor,
    with_predictions,
)
from lotline.models.baseline import TrainMedian
from lotline.models.metrics import metric_named
from lotline.models.saving import load_models, save_models
from lotline.operators.splits import NUM_FOLDS
from lotline.session import run_concurrently, create_small_dataframe
from lotline.sources.store import StoredResult
from lotline.sources.tables import union_all

log = logging.getLogger(__name__)

ParamGrid = Mapping[str, Sequence]

# In precedence order: a parameter's column uses the first type that matches any of its values.
_SQL_TYPES = {
    str: "string",
    Sequence: "array<int>",
    float: "double",
    bool: "boolean",
    object: "int",
}


@dataclass(frozen=True)
class OutOfFoldModel(Model):
    """Predicts each row with the model that held out the row's fold. The fold ID is passed as the last feature."""

    models: Mapping[int, Model]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        predictions = np.full(features.shape[1], np.nan)
        for fold, model in self.models.items():
            if (fold_mask := features[-1] == fold).any():
                predictions[fold_mask] = model.predict(
                    features[:-1].compress(fold_mask, axis=1)
                )
        return predictions

    def column(self, features: Sequence[str]) -> Column | None:
        """Return the prediction as a native Spark expression, or None if any fold's model lacks one."""
        columns = {
            fold: model.column(features[:-1]) for fold, model in self.models.items()
        }
        if any(column is None for column in columns.values()):
            return None
        return coalesce(
            *[
                when(col(features[-1]) == fold, column)
                for fold, column in columns.items()
            ]
        )


@dataclass(frozen=True)
class FoldErrors:
    """Per-fold row counts and scores for a set of prediction columns under one metric."""

    rows: Mapping[int, int]
    errors: Mapping[str, Mapping[int, float | None]]
    folds: int

    @classmethod
    def of(
        cls,
        predictions: Examples,
        names: Sequence[str],
        folds: int = NUM_FOLDS,
        metric: str = "mae",
    ) -> "FoldErrors":
        """Evaluate all prediction columns in a single aggregation and log the scores."""
        agg_exprs = [
            metric_named(metric).of(col(predictions.label), col(name)).alias(name)
            for name in names
        ]
        fold_stats = (
            predictions.rows.groupBy("fold")
            .agg(count("*").alias("_rows"), *agg_exprs)
            .collect()
        )
        errors = {
            name: {row["fold"]: row[name] for row in fold_stats} for name in names
        }
        result = cls({row["fold"]: row["_rows"] for row in fold_stats}, errors, folds)
        for name in names:
            scores = {fold: error for fold, _, error in result.lines(name)} | {
                "holdout": errors[name].get(HOLDOUT)
            }
            log.info(
                "%s of %s: %s",
                metric,
                name,
                {k: v for k, v in scores.items() if v is not None},
            )
        return result

    def by_fold(self, name: str) -> list[float | None]:
        """Return a column's score for each fold, with None for empty folds."""
        return [self.errors[name].get(fold) for fold in range(self.folds)]

    def overall(self, name: str) -> float | None:
        """Return the mean of a column's fold scores, weighted by row count."""
        scored_folds = [
            (error, self.rows[fold])
            for fold, error in enumerate(self.by_fold(name))
            if error is not None
        ]
        return statistics.fmean(*zip(*scored_folds)) if scored_folds else None

    def lines(self, name: str) -> list[tuple[str, int, float | None]]:
        """Return (fold, row count, score) for each fold, followed by an ``all`` summary row."""
        records = [
            (str(fold), self.rows.get(fold, 0), error)
            for fold, error in enumerate(self.by_fold(name))
        ]
        return [
            *records,
            ("all", sum(row_count for _, row_count, _ in records), self.overall(name)),
        ]

    def mean_and_spread(self, name: str) -> tuple[float | None, float | None]:
        """Return the unweighted mean and population standard deviation of a column's fold scores.

        Both are None if any fold is empty.
        """
        errors = self.by_fold(name)
        return (
            (None, None)
            if None in errors
            else (statistics.fmean(errors), statistics.pstdev(errors))
        )


@dataclass(frozen=True)
class GridSearchResult:
    """Scores for all parameter combinations, plus the best parameters and their model refitted on all training rows.

    ``out_of_fold`` holds each example's key, fold and label, with the best combination's ``prediction``.
    """

    scores: DataFrame
    parameters: Mapping[str, object]
    model: AnyModel
    out_of_fold: DataFrame


def fit_folds(
    regressor: Regressor, examples: Examples, folds: Sequence[int]
) -> dict[int, AnyModel]:
    """Fit one model per held-out fold.

    If the examples have an ``origin``, each model is cached in the store, keyed by origin, regressor parameters and
    fold. Restarts and other jobs that need the same model load it instead of refitting.
    """
    if examples.origin is None:
        return dict(
            zip(folds, regressor.fit_without(examples, list(folds)), strict=True)
        )
    spark, (data_id, split_id) = examples.rows.sparkSession, examples.origin
    cache_key = {
        "rows": data_id,
        "features": examples.features,
        "label": examples.label,
        "model": regressor.essence(),
    }
    cache_entries = {
        fold: StoredResult.of(
            spark,
            "fit",
            [],
            **cache_key,
            without=None if fold == HOLDOUT else (split_id, fold),
        )
        for fold in folds
    }
    cached_paths = {fold: entry.finished() for fold, entry in cache_entries.items()}
    models = {
        fold: load_models(spark, path)["model"]
        for fold, path in cached_paths.items()
        if path
    }
    if missing_folds := [fold for fold in folds if fold not in models]:
        for fold, model in zip(
            missing_folds, regressor.fit_without(examples, missing_folds), strict=True
        ):
            cache_entries[fold].build(
                partial(save_models, spark, models={"model": model})
            )
            models[fold] = model
    return {fold: models[fold] for fold in folds}


def fit_all(regressor: Regressor, examples: Examples) -> AnyModel:
    """Fit a model on all training rows, with the same caching as ``fit_folds``."""
    return fit_folds(regressor, examples, [HOLDOUT])[HOLDOUT]


def cross_validate(
    examples: Examples,
    regressors: Mapping[str, Regressor],
    folds: Sequence[int] = range(NUM_FOLDS),
) -> Examples:
    """Return the rows in ``folds`` with one out-of-fold prediction column per regressor as the new features."""
    spark = examples.rows.sparkSession
    fold_models = run_concurrently(
        spark,
        lambda regressor: fit_folds(regressor, examples, folds),
        regressors.values(),
    )
    models_by_name = dict(zip(regressors, fold_models, strict=True))

    def predict_fold(fold: int) -> DataFrame:
        models = {name: by_fold[fold] for name, by_fold in models_by_name.items()}
        return with_predictions(
            examples.rows.filter(col("fold") == fold), examples.features, models
        )

    if all(
        isinstance(model, Model)
        for by_fold in fold_models
        for model in by_fold.values()
    ):
        oof_models = {
            name: OutOfFoldModel(by_fold) for name, by_fold in models_by_name.items()
        }
        validation_df = examples.rows.filter(col("fold").isin(*folds))
        predictions_df = with_predictions(
            validation_df, [*examples.features, "fold"], oof_models
        )
    else:
        # Process one fold at a time so that only one join's intermediate data is on disk at once.
        predictions_df = union_all(map(predict_fold, folds))
    return replace(
        examples,
        rows=predictions_df,
        features=list(regressors),
        weight=None,
        origin=None,
    )


def validate_grid(regressor: Regressor, grid: ParamGrid | None) -> None:
    """Raise ValueError if the grid is missing, empty or contains parameters the regressor does not have."""
    if not grid or not all(grid.values()):
        raise ValueError(f"there is no grid to search for {type(regressor).__name__}")
    if unknown_params := grid.keys() - {field.name for field in fields(regressor)}:
        raise ValueError(
            f"{type(regressor).__name__} has no grid parameters {sorted(unknown_params)}"
        )


def grid_search(
    examples: Examples,
    regressor: Regressor,
    grid: ParamGrid,
    folds: int = NUM_FOLDS,
    with_baseline: bool = True,
    metric: str = "mae",
) -> GridSearchResult:
    """Cross-validate every parameter combination and refit the best one.

    ``position`` ranks combinations by mean score, with ties going to smaller parameter values. Score columns are named
    after the metric: for example, ``baseline_mae`` is the mean error from predicting the training folds' median.
    """
    validate_grid(regressor, grid)
    sort_key = metric_named(metric).badness
    combinations = enumerate(product(*map(sorted, grid.values())))
    param_maps = {
        f"point_{index}": dict(zip(grid, values, strict=True))
        for index, values in combinations
    }
    log.info("grid points of %s: %s", type(regressor).__name__, param_maps)
    candidates = {
        name: replace(regressor, **params) for name, params in param_maps.items()
    }
    baselines = {"baseline": TrainMedian()} if with_baseline else {}
    predictions = cross_validate(examples, candidates | baselines, range(folds))
    errors = FoldErrors.of(predictions, predictions.features, folds, metric)

    ranked = sorted(
        param_maps, key=lambda name: sort_key(errors.mean_and_spread(name)[0])
    )
    baseline_errors = [errors.mean_and_spread(name)[0] for name in baselines]
    score_rows = [
        (
            *param_maps[name].values(),
            *errors.by_fold(name),
            *errors.mean_and_spread(name),
            *baseline_errors,
            rank,
        )
        for rank, name in enumerate(ranked, start=1)
    ]
    columns = [
        f"{parameter} {infer_sql_type(values)}" for parameter, values in grid.items()
    ]
    columns += [f"fold{fold}_{metric} double" for fold in range(folds)]
    columns += [f"{name}_{metric} double" for name in ("mean", "std", *baselines)]
    scores_df = create_small_dataframe(
        examples.rows.sparkSession, score_rows, ", ".join([*columns, "position int"])
    )

    best_name = ranked[0]
    log.info(
        "best parameters of %s: %s", type(regressor).__name__, param_maps[best_name]
    )
    oof_df = predictions.rows.select(
        *examples.key, "fold", examples.label, col(best_name).alias("prediction")
    )
    return GridSearchResult(
        scores_df,
        param_maps[best_name],
        fit_all(candidates[best_name], examples),
        oof_df,
    )


def infer_sql_type(values: Sequence) -> str:
    """Infer the Spark SQL column type for a parameter's values."""
    return next(
        name
        for cls, name in _SQL_TYPES.items()
        if any(isinstance(value, cls) for value in values)
    )
