"""Base classes for regressors and their training data, and helpers for applying fitted models to a DataFrame."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, inline, lit, pmod, xxhash64

from lotline.models.blocks import Blocks, choose_num_partitions, apply_matrix_udf
from lotline.schema import LABEL, SALE_KEY

# Fold id for rows that are never trained on. Excluding this fold therefore fits on all training rows.
HOLDOUT = -1


class Block(NamedTuple):
    """A batch of examples in a task. ``lot`` is a hash of each row's key; ``state`` holds one array per active fit."""

    features: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    fold: np.ndarray
    lot: np.ndarray
    state: Mapping[int, np.ndarray] | None = None

    @staticmethod
    def concatenate(blocks: Iterable["Block"]) -> "Block":
        """Concatenate blocks into one, dropping their state."""
        return Block(
            *(
                np.concatenate(arrays, axis=-1)
                for arrays in zip(*(block[:-1] for block in blocks), strict=True)
            )
        )

    def at(self, indices: np.ndarray) -> "Block":
        """Select rows by index."""
        state = self.state and {
            fold: values.take(indices) for fold, values in self.state.items()
        }
        return Block(*(array.take(indices, axis=-1) for array in self[:-1]), state)

    def compact(self) -> "Block":
        """Downcast the features to float32, halving the data cached and read in each pass."""
        return self._replace(features=self.features.astype(np.float32))

    def fitted_without(self, fold: int) -> np.ndarray:
        """Return a boolean mask of the training rows when ``fold`` is held out."""
        return (self.fold != fold) & (self.fold != HOLDOUT)

    def weights_without(self, fold: int) -> np.ndarray:
        """Return the row weights when ``fold`` is held out, with 0 for excluded rows."""
        return np.where(self.fitted_without(fold), self.weight, 0.0)


class DataFingerprint(NamedTuple):
    """Identifiers that match across runs only if the weighted rows and the fold assignment are the same."""

    rows: str
    folding: str = "none"


@dataclass(frozen=True, eq=False)
class Examples:
    """Labelled rows with finite numeric features. If there is no ``fold`` column, all rows are training rows."""

    rows: DataFrame
    features: Sequence[str]
    weight: Column | None = None
    label: str = LABEL
    key: Sequence[str] = SALE_KEY
    origin: DataFingerprint | None = None
    _derived: dict = field(default_factory=dict, init=False, repr=False)
    _lock: Any = field(default_factory=threading.RLock, init=False, repr=False)

    @property
    def fold(self) -> Column:
        """Each row's fold."""
        return col("fold") if "fold" in self.rows.columns else lit(0)

    @property
    def row_weight(self) -> Column:
        """Each row's weight."""
        return lit(1.0) if self.weight is None else self.weight.cast("double")

    def rows_without(self, fold: int) -> DataFrame:
        """Return the training rows when ``fold`` is held out."""
        return self.rows.filter(~self.fold.isin(fold, HOLDOUT))

    def once[Result](self, func: Callable[["Examples"], Result]) -> Result:
        """Compute ``func(self)`` once and cache the result for all models and grid search candidates."""
        with self._lock:
            if func not in self._derived:
                self._derived[func] = func(self)
            return self._derived[func]

    def blocks(self, shrink: Callable[[Block], Any] | None = None) -> Blocks:
        """Return blocks for a single pass, without repartitioning. ``shrink`` optionally reduces each block."""
        return self._as_blocks(self.rows, shrink)

    def shuffled_blocks(self) -> Blocks:
        """Return evenly hash-partitioned blocks. Their contents depend on the row keys, not on the input order."""
        return self.once(Examples._shuffle)

    def _shuffle(self) -> Blocks:
        num_partitions = choose_num_partitions(self.rows, self.rows.count())
        return self._as_blocks(
            self.rows.repartition(num_partitions, *self.key).sortWithinPartitions(
                xxhash64(*self.key)
            )
        )

    def _as_blocks(
        self, df: DataFrame, shrink: Callable[[Block], Any] | None = None
    ) -> Blocks:
        extra_columns = {
            "_weight": self.row_weight,
            "_fold": self.fold,
            "_lot": pmod(xxhash64(*self.key), lit(2**32)),
        }
        columns = [f"`{name}`" for name in (*self.features, self.label, *extra_columns)]
        return Blocks.of(
            df.withColumns(extra_columns).selectExpr(*columns), partial(_block, shrink)
        )


class Model(ABC):
    """A fitted in-memory model of bounded size, serialised with every task."""

    @abstractmethod
    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per example for a batch of shape (n_features, n_rows)."""

    def predict_each(
        self, features: np.ndarray, sweep_index: int, values: Sequence[float]
    ) -> np.ndarray:
        """Predict with the feature at ``sweep_index`` set to each of ``values``, giving shape (n_values, n_rows)."""
        sweep_mask = np.arange(len(features))[:, None] == sweep_index
        return np.array(
            [self.predict(np.where(sweep_mask, value, features)) for value in values]
        )

    def column(self, features: Sequence[str]) -> Column | None:
        """Return the prediction as a native column expression, or None if the model has no such form."""
        return None


class TableModel(ABC):
    """A fitted model whose size grows with the data. It is stored as a table and applied with a join."""

    @classmethod
    @abstractmethod
    def attach_all(
        cls, df: DataFrame, features: Sequence[str], models: Mapping[str, Self]
    ) -> DataFrame:
        """Add one prediction column per named model of this type."""


class FeatureSweepTableModel(TableModel):
    """A table model that can predict for several values of a feature without duplicating the input rows."""

    @classmethod
    @abstractmethod
    def attach_each(
        cls,
        df: DataFrame,
        features: Sequence[str],
        models: Mapping[str, Self],
        sweep_index: int,
        values: Sequence[float],
    ) -> DataFrame:
        """Add one array column per named model, with a prediction for each value of the feature at ``sweep_index``."""


AnyModel = Model | TableModel


class Regressor(ABC):
    """Base class for estimators. Subclasses are frozen dataclasses whose fields are the hyperparameters."""

    @abstractmethod
    def fit_without(self, examples: Examples, folds: Sequence[int]) -> list[AnyModel]:
        """Fit one model per fold on the training rows of all other folds. The fits share passes over the data."""

    def essence(self) -> Self:
        """Return this regressor in canonical form, ignoring parameters that cannot affect the fitted models."""
        return self

    def fit(self, examples: Examples) -> AnyModel:
        """Fit a model on all training rows."""
        return self.fit_without(examples, [HOLDOUT])[0]


def with_predictions(
    df: DataFrame, features: Sequence[str], models: Mapping[str, AnyModel]
) -> DataFrame:
    """Add one prediction column per named model."""
    in_memory_models = {
        name: model for name, model in models.items() if isinstance(model, Model)
    }
    # Apply in-memory models first, so the features need not be carried through the table models' joins.
    predictions = _predict_without_join(df, features, in_memory_models)
    for model_cls in dict.fromkeys(
        type(model) for model in models.values() if isinstance(model, TableModel)
    ):
        predictions = model_cls.attach_all(
            predictions,
            features,
            {name: m for name, m in models.items() if type(m) is model_cls},
        )
    return predictions.select(*df.columns, *models)


def predict_by_month(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    models: Mapping[str, AnyModel],
    months: Sequence[int],
) -> DataFrame:
    """Return the keys and each model's prediction per row and month. ``df`` has every feature except ``month``."""
    if not models or not all(
        isinstance(model, Model | FeatureSweepTableModel) for model in models.values()
    ):
        monthly = df.withColumn("month", explode(lit(list(months))))
        return with_predictions(monthly, features, models).select(
            *keys, "month", *models
        )
    in_memory_models = {
        name: model for name, model in models.items() if isinstance(model, Model)
    }
    table_models = {
        name: models[name] for name in models if name not in in_memory_models
    }
    month_index = list(features).index("month")

    def predict(batch: np.ndarray) -> pa.Array:
        columns = {
            name: model.predict_each(batch, month_index, months).T.ravel()
            for name, model in in_memory_models.items()
        }
        columns = {"month": np.tile(np.int32(months), batch.shape[1]), **columns}
        structs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(
            np.arange(0, len(structs) + 1, len(months), dtype=np.int32), structs
        )

    struct_fields = ", ".join(
        ["month int", *(f"`{name}` double" for name in in_memory_models)]
    )
    predictions = apply_matrix_udf(predict, features, f"array<struct<{struct_fields}>>")
    df = df.withColumn("month", lit(months[0]))
    if not table_models:
        return df.select(*keys, inline(predictions))
    df = df.withColumn("_months", predictions)
    for model_cls in dict.fromkeys(map(type, table_models.values())):
        df = model_cls.attach_each(
            df,
            features,
            {n: m for n, m in table_models.items() if type(m) is model_cls},
            month_index,
            months,
        )
    monthly = df.select(*keys, inline(arrays_zip("_months", *table_models)))
    return monthly.select("*", "_months.*").select(*keys, "month", *models)


def mean_from_sums(weighted_sum: np.ndarray, total_weight: np.ndarray) -> np.ndarray:
    """Compute a weighted mean from its sums, returning 0 where the total weight is 0."""
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.zeros(np.shape(weighted_sum)),
        where=total_weight > 0,
    )


def _predict_without_join(
    df: DataFrame, features: Sequence[str], models: Mapping[str, Model]
) -> DataFrame:
    """Apply in-memory models. If any needs Python, all share one UDF so the features are serialised only once."""
    columns = {name: model.column(features) for name, model in models.items()}
    if all(column is not None for column in columns.values()):
        return df.withColumns(columns)

    def predict(batch: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [model.predict(batch) for model in models.values()], list(models)
        )

    predictions = apply_matrix_udf(
        predict, features, ", ".join(f"`{name}` double" for name in models)
    )
    return (
        df.withColumn("_predictions", predictions)
        .select("*", "_predictions.*")
        .drop("_predictions")
    )


def _block(shrink: Callable[[Block], Any] | None, matrix: np.ndarray) -> Any:
    label, weight, fold, key_hash = matrix[-4:]
    block = Block(
        matrix[:-4], label, weight, fold.astype(np.int16), key_hash.astype(np.uint32)
    )
    return shrink(block) if shrink else block
