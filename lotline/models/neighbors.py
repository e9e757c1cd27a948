"""K-nearest neighbours regression. The model is the stored training table, and prediction is a distributed join."""

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from lotline.functions.aggregates import deviation
from lotline.functions.numeric import zero_if_null
from lotline.models.base import HOLDOUT, Examples, Regressor, TableModel
from lotline.operators.neighbors import mean_of_neighbors, nearest_neighbors
from lotline.operators.ordering import RowNumbering
from lotline.session import release_shuffles
from lotline.sources.store import store_folder


@dataclass(frozen=True)
class NeighborModel(TableModel):
    """KNN model holding the training data path and feature standard deviations. Fold ``left_out`` is not searched."""

    folder: str
    deviations: Sequence[float]
    left_out: int
    neighbor_count: int

    @classmethod
    def attach_all(
        cls,
        df: DataFrame,
        features: Sequence[str],
        models: Mapping[str, "NeighborModel"],
    ) -> DataFrame:
        """Add a column per model with the mean label of each row's neighbours, or 0 if it has none.

        Models with the same training data share one neighbour search.
        """
        searches = defaultdict(dict)
        for name, model in models.items():
            searches[model.folder, tuple(model.deviations), model.left_out][
                name
            ] = model.neighbor_count
        for (path, stddevs, held_out_fold), counts in searches.items():
            scaled_cols = _scale_features(features, stddevs)
            train_df = df.sparkSession.read.parquet(path).filter(
                F.col("fold") != held_out_fold
            )
            query_df = df.withColumns(scaled_cols)
            max_k = max(counts.values())
            summary_fn = partial(_means, counts)
            neighbors_df = nearest_neighbors(
                query_df,
                train_df,
                list(scaled_cols),
                "position",
                max_k,
                "label",
                into="_means",
                summary=summary_fn,
            )
            df = neighbors_df.withColumns(
                {name: F.col("_means")[name] for name in counts}
            ).drop("_means", *scaled_cols)
            release_shuffles(df.sparkSession)
        return df


@dataclass(frozen=True)
class KNeighbors(Regressor):
    """Exact KNN regressor with uniform weights. Distance ties are broken in favour of the smaller key.

    Each feature is scaled by its standard deviation over all training rows. Scaling does not use the labels, so it
    is shared across folds.
    """

    neighbor_count: int = 25

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[NeighborModel]:
        """Return one model per held-out fold, each searching the remaining folds."""
        path, stddevs = examples.once(_write_training_rows)
        return [
            NeighborModel(path, stddevs, fold, self.neighbor_count) for fold in folds
        ]


def _means(counts: Mapping[str, int], nearest: Column) -> Column:
    return struct(
        *[
            zero_if_null(mean_of_neighbors(F.slice(nearest, 1, k))).alias(name)
            for name, k in counts.items()
        ]
    )


def _write_training_rows(examples: Examples) -> tuple[str, list[float]]:
    """Write scaled training rows, numbered in key order, and return the path and feature standard deviations."""
    train_df = examples.rows_without(HOLDOUT)
    stddevs = list(train_df.agg(*map(deviation, examples.features)).first())
    columns = _scale_features(examples.features, stddevs) | {
        "label": F.col(examples.label),
        "fold": examples.fold,
    }
    scaled_df = train_df.select(
        struct(*examples.key).alias("key"),
        *[col.alias(name) for name, col in columns.items()],
    )
    path = f"{store_folder(train_df.sparkSession)}/neighbors/{uuid.uuid4().hex}"
    RowNumbering(scaled_df, ["key"]).rows.drop("key").write.parquet(path)
    return path, stddevs


def _scale_features(features: Sequence[str], stddevs: Sequence[float]) -> dict:
    return {
        f"_axis_{axis}": F.col(name) / stddev if stddev else lit(0.0)
        for axis, (name, stddev) in enumerate(zip(features, stddevs, strict=True))
    }
