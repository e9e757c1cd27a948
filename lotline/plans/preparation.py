"""Build feature tables once per set of inputs and parameters, and persist them for reuse across models."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lotline.functions.seasons import date_parts
from lotline.models.features import (
    NUM_CLUSTERS,
    SCORING_FEATURE_CONFIG,
    TUNING_FEATURE_CONFIG,
    FeatureModel,
    FeatureConfig,
)
from lotline.operators.outliers import IQR_MULTIPLIER, Fences
from lotline.operators.profiling import has_null_or_nonfinite, unusable_cells
from lotline.operators.splits import fourth_quarter_split, log_split_counts
from lotline.plans.assembly import load_scoring_parcels
from lotline.schema import LABEL, REGION_MEASURES, SALE_KEY, YEARS
from lotline.session import limit_codegen_method_size, log_shape, ensure_parallelism
from lotline.sources.store import StoredResult
from lotline.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Prepared:
    """A persisted sales feature table, with one column per feature, and the fitted model that produced it."""

    tables: Tables
    recipe: FeatureConfig
    folder: str

    @classmethod
    def for_scoring(
        cls, spark: SparkSession, data_dir: str, before: date | None = None
    ) -> "Prepared":
        """Build or reuse the scoring model's training table. Outliers are dropped before fitting location features.

        If ``before`` is set, only sales strictly before that date are used.
        """
        tables = Tables(spark, data_dir)
        config = SCORING_FEATURE_CONFIG

        def write(output_dir: str) -> None:
            eligible_df = tables.usable_sales().filter(
                col("transactiondate") < before if before else lit(True)
            )
            sales_df = _materialize_joined_table(
                tables, config, eligible_df, output_dir
            )
            inliers_df = sales_df.filter(
                Fences.of_quartiles(sales_df, config.fence_factor).inside()
            )
            model = FeatureModel.fit(
                config, sales_df, inliers_df, tables.parcels(config.texts)
            )
            _write_features(
                model, model.transform(ensure_parallelism(inliers_df)), output_dir
            )

        return cls(
            tables,
            config,
            _get_stored_result(
                tables, "training_features", config, before=before
            ).reuse_or_build(write),
        )

    @classmethod
    def for_tuning(
        cls,
        spark: SparkSession,
        data_dir: str,
        fence_factor: float = IQR_MULTIPLIER,
        clusters: int = NUM_CLUSTERS,
    ) -> "Prepared":
        """Build or reuse the snapshot shared by tuning runs: every usable sale with its features and ``split``.

        Region statistics use all rows, including holdout labels, so target leakage makes holdout errors optimistic.
        Use these errors to compare models; the out-of-fold region means are the leakage-free alternative.
        """
        tables = Tables(spark, data_dir)
        config = replace(
            TUNING_FEATURE_CONFIG, fence_factor=float(fence_factor), clusters=clusters
        )

        def write(output_dir: str) -> None:
            usable_df = tables.usable_sales()
            split_df = usable_df.withColumn(
                "split", fourth_quarter_split(usable_df, config.fence_factor)
            )
            sales_df = _materialize_joined_table(tables, config, split_df, output_dir)
            model = FeatureModel.fit(
                config, sales_df, sales_df, tables.parcels(config.texts)
            )
            _write_with_audit(
                model,
                model.transform(ensure_parallelism(sales_df)),
                cls(tables, config, output_dir),
            )

        return cls(
            tables,
            config,
            _get_stored_result(tables, "tuning_snapshot", config).reuse_or_build(write),
        )

    @property
    def features(self) -> list[str]:
        """The feature column names used for training."""
        return ["year", "month", *self.recipe.features]

    def sales(self) -> DataFrame:
        """Read the persisted sales feature table."""
        return self.tables.spark.read.parquet(f"{self.folder}/features")

    def parcels(
        self, years: Sequence[int] = YEARS, template_csv: str | None = None
    ) -> DataFrame:
        """Return one row per scoring parcel and year, with all features except the month."""
        return self.featured(
            load_scoring_parcels(
                replace(self.tables, years=years), self.recipe.attributes, template_csv
            )
        )

    def featured(self, df: DataFrame) -> DataFrame:
        """Apply the saved feature model, replacing the configured attributes with their derived features."""
        return FeatureModel.load(
            self.tables.spark, self.recipe, f"{self.folder}/fitted"
        ).transform(df)

    def derived(self, name: str, **parameters: object) -> StoredResult:
        """Return a stored result keyed to this build of the feature table, so it is never reused after a rebuild."""
        return StoredResult.of(
            self.tables.spark, name, [], features=self.folder, **parameters
        )


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring model's fully numeric training table, with outliers removed."""
    prepared = Prepared.for_scoring(spark, data_dir)
    return _pack_features(
        prepared.sales(),
        [*SALE_KEY, "parcelid", LABEL, "year", "month"],
        prepared.recipe,
    )


def prepare_scoring_features(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Apply the training feature model to every template parcel and year, without refitting or dropping parcels."""
    tables = Tables(spark, data_dir, years)
    prepared = Prepared.for_scoring(spark, data_dir)
    row_count = tables.template().count() * len(years)
    parcels_df = prepared.parcels(years)
    log_shape(
        "parcels to score",
        load_scoring_parcels(tables, prepared.recipe.attributes),
        row_count,
    )
    log_shape("scoring features", parcels_df, row_count)
    return _pack_features(parcels_df, ["parcelid", "year"], prepared.recipe)


def prepare_tuning_snapshot(
    spark: SparkSession,
    data_dir: str,
    fence_factor: float = IQR_MULTIPLIER,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return the audited feature table and fourth-quarter holdout shared by all tuning runs."""
    prepared = Prepared.for_tuning(spark, data_dir, fence_factor, clusters)
    sales_df = prepared.sales()
    log_split_counts(sales_df)
    return _pack_features(
        sales_df,
        [*SALE_KEY, "parcelid", LABEL, "split", "year", "month"],
        prepared.recipe,
    )


def _pack_features(
    df: DataFrame, leading_columns: Sequence[str], config: FeatureConfig
) -> DataFrame:
    """Narrow a feature table by packing the numeric attributes and the cluster means into one array column each."""
    arrays = {
        "numeric_attributes": config.numbers,
        "cluster_means": sorted(f"{m}_cluster" for m in REGION_MEASURES),
    }
    columns = list(config.features)
    for name, source_columns in arrays.items():
        columns[min(map(columns.index, source_columns))] = (
            f"array({', '.join(source_columns)}) AS {name}"
        )
        columns = [column for column in columns if column not in source_columns]
    return df.selectExpr(*leading_columns, *columns)


def _get_stored_result(
    tables: Tables, name: str, config: FeatureConfig, **parameters: object
) -> StoredResult:
    limit_codegen_method_size(tables.spark)
    input_paths = tables.paths("transactions", "properties")
    return StoredResult.of(
        tables.spark, name, input_paths, **asdict(config), **parameters
    )


def _materialize_joined_table(
    tables: Tables, config: FeatureConfig, sales_df: DataFrame, output_dir: str
) -> DataFrame:
    """Join sales to parcel attributes once and persist them, so each fitting step reads only the columns it needs."""
    joined_df = tables.with_attributes(
        sales_df.withColumns(date_parts()).drop("transactiondate"), config.attributes
    )
    return _materialize_stage("assembled sales", joined_df, f"{output_dir}/assembled")


def _write_features(
    model: FeatureModel, features_df: DataFrame, output_dir: str
) -> None:
    model.save(features_df.sparkSession, f"{output_dir}/fitted")
    _materialize_stage("features", features_df, f"{output_dir}/features")


def _write_with_audit(
    model: FeatureModel, features_df: DataFrame, prepared: Prepared
) -> None:
    """Check for null or non-finite features during the write. Rescan only if there are invalid cells to report."""
    audit = Observation()
    invalid_count = count_if(has_null_or_nonfinite(prepared.features)).alias("faulty")
    _write_features(model, features_df.observe(audit, invalid_count), prepared.folder)
    invalid_df = unusable_cells(
        prepared.sales().filter(lit(audit.get["faulty"] > 0)),
        SALE_KEY,
        prepared.features,
    )
    _materialize_stage(
        "null, NaN or infinite feature cells",
        invalid_df,
        f"{prepared.folder}/unusable_cells",
    )


def _materialize_stage(stage: str, df: DataFrame, path: str) -> DataFrame:
    """Write a stage to Parquet, log the row count observed during the write, and read it back."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(path)
    log_shape(stage, df, observation.get["rows"])
    return df.sparkSession.read.schema(df.schema).parquet(path)
