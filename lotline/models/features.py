"""Feature pipeline that fits statistics once on the sales and applies them to both sales and unsold parcels."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from lotline.functions.attributes import (
    rescale_location_columns,
    log_transform_columns,
    ratios,
)
from lotline.functions.geometry import polar_coordinates
from lotline.functions.numeric import null_count
from lotline.models.clusters import fit_mixture
from lotline.models.mixture import Mixture
from lotline.operators.encoding import TextCodes
from lotline.operators.lookup import Lookups
from lotline.operators.outliers import IQR_MULTIPLIER
from lotline.operators.profiling import column_means
from lotline.operators.regions import (
    RegionStatistics,
    region_count_and_stddev,
    region_means,
)
from lotline.schema import (
    ATTRIBUTES,
    CONSTANT_FILL_VALUES,
    COORDINATES,
    LABEL,
    MEAN_IMPUTED_ATTRIBUTES,
    RATIOS,
    REGION_MEASURES,
    REGIONS,
    SCORING_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    UNIT_DIVISORS,
)
from lotline.session import run_concurrently
from lotline.sources.store import read_json, write_json

NUM_CLUSTERS = 125
AREA_COLUMNS = (*REGIONS, "cluster")

# A centroid within this many degrees of the imputed coordinates differs from them only by rounding error.
COORDINATE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class FeatureConfig:
    """Feature set configuration. ``product_tag`` and ``sum_tag`` name the coordinate product and sum columns."""

    attributes: tuple[str, ...]
    product_tag: str
    sum_tag: str
    error_by_build_year: bool
    fence_factor: float = IQR_MULTIPLIER
    clusters: int = NUM_CLUSTERS

    @property
    def texts(self) -> list[str]:
        """The text attributes to label-encode."""
        return [name for name in TEXT_ATTRIBUTES if name in self.attributes]

    @property
    def numbers(self) -> list[str]:
        """The numeric attributes."""
        return [name for name in self.attributes if name not in TEXT_ATTRIBUTES]

    @property
    def groupings(self) -> list[str]:
        """The grouping columns for sales statistics."""
        return (
            [*AREA_COLUMNS, "yearbuilt"]
            if self.error_by_build_year
            else list(AREA_COLUMNS)
        )

    @property
    def features(self) -> dict[str, str]:
        """The name and data type of every parcel-derived feature, in output order."""
        mean_cols = [
            f"{measure}_{area}" for measure in REGION_MEASURES for area in AREA_COLUMNS
        ]
        return {
            **dict.fromkeys(self.numbers, "float"),
            **dict.fromkeys([*self.texts, "nacnt", "cluster"], "int"),
            **dict.fromkeys(
                (
                    [*mean_cols, f"{LABEL}_yearbuilt"]
                    if self.error_by_build_year
                    else mean_cols
                ),
                "float",
            ),
            **dict.fromkeys(["radius", "polar_angle"], "float"),
            **{
                f"{area}_{stat}": dtype
                for area in AREA_COLUMNS
                for stat, dtype in (("cnt", "int"), ("std", "float"))
            },
            **{
                f"{numerator}_d_{denominator}": "float"
                for numerator, denominator in RATIOS
            },
            **{
                f"latitude_{tag}_longitude": "float"
                for tag in (self.product_tag, self.sum_tag)
            },
        }


SCORING_FEATURE_CONFIG = FeatureConfig(
    SCORING_ATTRIBUTES, product_tag="m", sum_tag="a", error_by_build_year=False
)
TUNING_FEATURE_CONFIG = FeatureConfig(
    ATTRIBUTES, product_tag="mul", sum_tag="add", error_by_build_year=True
)


@dataclass(frozen=True)
class FeatureModel:
    """The fitted state needed to compute the features defined by a ``FeatureConfig``."""

    recipe: FeatureConfig
    means: Mapping[str, float]
    centre: tuple[float, float]
    mixture: Mixture
    regions: RegionStatistics
    codes: TextCodes

    @classmethod
    def fit(
        cls,
        config: FeatureConfig,
        sales_df: DataFrame,
        inliers_df: DataFrame,
        parcels_df: DataFrame,
    ) -> "FeatureModel":
        """Fit imputation on ``sales_df``, spatial features on ``inliers_df`` and text encodings on ``parcels_df``."""

        def fit_numeric_features() -> tuple:
            means = dict.fromkeys(MEAN_IMPUTED_ATTRIBUTES, 0.0) | column_means(
                sales_df, MEAN_IMPUTED_ATTRIBUTES
            )
            imputed_df = _impute_and_rescale(inliers_df, means)
            mixture = fit_mixture(imputed_df, config.clusters)
            statistics = region_means(REGION_MEASURES) | region_count_and_stddev()
            clustered_df = imputed_df.withColumn("cluster", mixture.cluster())
            regions = RegionStatistics.fit(clustered_df, config.groupings, statistics)
            return means, _compute_centroid(imputed_df, means), mixture, regions

        steps = [fit_numeric_features, lambda: TextCodes.fit(parcels_df, config.texts)]
        numeric_state, codes = run_concurrently(
            sales_df.sparkSession, lambda step: step(), steps
        )
        return cls(config, *numeric_state, codes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the attribute columns with 32-bit feature columns. Each row is transformed independently."""
        config, (latitude, longitude) = self.recipe, map(col, COORDINATES)
        passthrough_cols = [
            name for name in df.columns if name not in config.attributes
        ]
        df = _impute_and_rescale(
            df.withColumn("nacnt", null_count(config.attributes)), self.means
        )
        interaction_cols = {
            f"latitude_{config.product_tag}_longitude": latitude * longitude,
            f"latitude_{config.sum_tag}_longitude": latitude + longitude,
        }
        # Use a single projection so the ratios are computed from the values before the log transform.
        derived_cols = (
            polar_coordinates(*self.centre)
            | ratios()
            | interaction_cols
            | log_transform_columns()
        )
        numeric_cols = {name: col(name) for name in config.numbers} | derived_cols
        # Each lookup copies rows column by column, so pack the features that need no lookup into one struct.
        numeric_struct = struct(
            *[value.cast("float").alias(name) for name, value in numeric_cols.items()]
        ).alias("_own")
        lookup_keys = [
            *config.texts,
            *COORDINATES,
            *(name for name in config.groupings if name != "cluster"),
        ]
        df = self.codes.encode(
            df.select(*passthrough_cols, "nacnt", *lookup_keys, numeric_struct),
            config.texts,
        )
        df = df.withColumn("cluster", coalesce(self.mixture.cluster(), lit(0)))
        feature_exprs = [
            f"_own.{name}" if name in numeric_cols else _cast_to_32_bit(name, dtype)
            for name, dtype in config.features.items()
        ]
        return self.regions.attach(df, config.groupings).selectExpr(
            *passthrough_cols, *feature_exprs
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted model to a new directory."""
        self.codes.codes.save(f"{path}/text_codes")
        self.regions.statistics.save(f"{path}/region_statistics")
        fitted_params = {
            "means": self.means,
            "centre": self.centre,
            "mixture": self.mixture.components.tolist(),
        }
        write_json(spark, f"{path}/figures.json", fitted_params)

    @classmethod
    def load(
        cls, spark: SparkSession, config: FeatureConfig, path: str
    ) -> "FeatureModel":
        """Load a model written by ``save``."""
        fitted_params = read_json(spark, f"{path}/figures.json")
        return cls(
            config,
            fitted_params["means"],
            tuple(fitted_params["centre"]),
            Mixture(np.array(fitted_params["mixture"])),
            RegionStatistics(Lookups.load(spark, f"{path}/region_statistics")),
            TextCodes(Lookups.load(spark, f"{path}/text_codes")),
        )


def _impute_and_rescale(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    constants = {
        name: value
        for name, value in CONSTANT_FILL_VALUES.items()
        if name in df.columns
    }
    return df.fillna({**constants, **means}).withColumns(rescale_location_columns())


def _compute_centroid(
    imputed_df: DataFrame, means: Mapping[str, float]
) -> tuple[float, float]:
    """Return the centroid, snapped to the imputed coordinates if within tolerance so their polar angle is 0."""
    fill_values = {name: means[name] / UNIT_DIVISORS[name] for name in COORDINATES}
    centroid = fill_values | column_means(imputed_df, COORDINATES)
    return tuple(
        (
            centroid[name]
            if abs(centroid[name] - fill_value) > COORDINATE_TOLERANCE
            else fill_value
        )
        for name, fill_value in fill_values.items()
    )


def _cast_to_32_bit(name: str, dtype: str) -> str:
    """Return a SQL expression that casts the column to a 32-bit type, raising an error if a count overflows."""
    checked_expr = f"if(`{name}` > {2**31 - 1}, raise_error('{name} does not fit in 32 bits'), `{name}`)"
    return (
        f"int({checked_expr}) AS `{name}`"
        if dtype == "int"
        else f"float(`{name}`) AS `{name}`"
    )
