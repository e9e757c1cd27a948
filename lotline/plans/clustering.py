"""Location clusters fitted on sale coordinates, capturing shapes that axis-aligned tree splits miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lotline.functions.attributes import rescale_location_columns
from lotline.models.clusters import ClusterCentres, fit_centres, fit_mixture
from lotline.models.mixture import Mixture
from lotline.plans.features import kept_sales
from lotline.schema import COORDINATES
from lotline.sources.tables import Tables


def location_clusters_gaussian(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    clusters: int = 125,
    seed: int = 1,
) -> DataFrame:
    """Return each parcel's most likely Gaussian mixture component, with its weight, mean and covariance."""
    tables = Tables(spark, data_dir)
    return _assign_clusters(
        tables.of_year(year),
        fit_mixture(
            _convert_to_degrees(kept_sales(tables, COORDINATES)), clusters, seed
        ),
    )


def location_clusters_kmeans(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    clusters: int = 50,
    seed: int = 10,
) -> DataFrame:
    """Assign each parcel to the nearest k-means centroid."""
    tables = Tables(spark, data_dir)
    return _assign_clusters(
        tables.of_year(year),
        fit_centres(
            _convert_to_degrees(kept_sales(tables, COORDINATES)), clusters, seed
        ),
    )


def _convert_to_degrees(df: DataFrame) -> DataFrame:
    return df.withColumns(rescale_location_columns(COORDINATES))


def _assign_clusters(tables: Tables, model: ClusterCentres | Mixture) -> DataFrame:
    parcels = _convert_to_degrees(tables.parcels(COORDINATES)).withColumn(
        "cluster", model.cluster()
    )
    cluster_params = model.table(tables.spark)
    joined_df = parcels.join(broadcast(cluster_params), "cluster", "left")
    return joined_df.select("parcelid", *cluster_params.columns)
