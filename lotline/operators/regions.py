"""Per-region sales statistics, fitted on one table and joined to any other.

A "region" is any numeric grouping column, such as a zip code, location cluster or build year. Null is its own region.
All region columns are aggregated in one scan and one shuffle of partial sums.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, try_divide, when

from lotline.functions.numeric import zero_if_null
from lotline.operators.lookup import Lookup, Lookups
from lotline.schema import LABEL

REGION_KEY = ("region_kind", "region_id")

# Placeholder in statistic names, replaced with the name of the region column.
REGION_PLACEHOLDER = "REGION"


def unpivot_regions(df: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Repeat each row per region column, with that column's name as ``region_kind`` and value as ``region_id``."""
    stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in regions)
    return df.selectExpr(
        "*", f"stack({len(regions)}, {stack_args}) AS (region_kind, region_id)"
    )


def region_means(measures: Sequence[str]) -> dict[str, Column]:
    """Return a mean aggregate for each measure, named ``MEASURE_REGION``."""
    return {f"{measure}_{REGION_PLACEHOLDER}": avg(measure) for measure in measures}


def region_count_and_stddev() -> dict[str, Column]:
    """Return the aggregates ``REGION_cnt`` (sale count) and ``REGION_std`` (sample standard deviation of the label)."""
    return {
        f"{REGION_PLACEHOLDER}_cnt": F.count("*"),
        f"{REGION_PLACEHOLDER}_std": stddev_samp(LABEL),
    }


@dataclass(frozen=True)
class RegionStatistics:
    """A lookup table of statistics keyed by ``region_kind`` and ``region_id``."""

    statistics: Lookups

    @classmethod
    def fit(
        cls, df: DataFrame, regions: Sequence[str], statistics: Mapping[str, Column]
    ) -> "RegionStatistics":
        """Aggregate the rows by each of the region columns."""
        aggregates = [statistic.alias(name) for name, statistic in statistics.items()]
        return cls(
            Lookups.of(
                unpivot_regions(df, regions).groupBy(*REGION_KEY).agg(*aggregates),
                regions,
            )
        )

    def attach(self, df: DataFrame, regions: Sequence[str]) -> DataFrame:
        """Join the statistics for each row's regions, filling unseen regions and undefined statistics with 0."""
        stat_columns = [
            name for name in self.statistics.table.columns if name not in REGION_KEY
        ]
        original_df = df
        for region in regions:
            renamed_columns = [
                col(name).alias(name.replace(REGION_PLACEHOLDER, region))
                for name in stat_columns
            ]
            df = _get_region_lookup(self.statistics, region, *renamed_columns).attach(
                df, [region], original_df
            )
        return df.fillna(
            0,
            [
                name.replace(REGION_PLACEHOLDER, region)
                for name in stat_columns
                for region in regions
            ],
        )


@dataclass(frozen=True)
class OutOfFoldMeans:
    """Out-of-fold target encoding: each region's mean label excludes the row's own fold to prevent target leakage."""

    sums: Lookups
    fold_totals: Mapping[int, tuple[float, int]]

    @classmethod
    def fit(
        cls, df: DataFrame, regions: Sequence[str], num_folds: int
    ) -> "OutOfFoldMeans":
        """Compute label sums and counts by region and ``fold``."""
        fold_aggregates = [
            aggregate(when(col("fold") == fold, col(LABEL))).alias(f"_{name}{fold}")
            for fold in range(num_folds)
            for name, aggregate in (("sum", F.sum), ("count", F.count))
        ]
        sums = Lookups.of(
            unpivot_regions(df, regions).groupBy(*REGION_KEY).agg(*fold_aggregates),
            regions,
        )
        first_kind_df = sums.of_kind(regions[0], "*").table.drop(*REGION_KEY)
        totals = first_kind_df.agg(
            *[zero_if_null(F.sum(name)).alias(name) for name in first_kind_df.columns]
        ).first()
        return cls(
            sums,
            {f: (totals[f"_sum{f}"], totals[f"_count{f}"]) for f in range(num_folds)},
        )

    def attach(self, df: DataFrame, regions: Sequence[str]) -> DataFrame:
        """Add ``logerror_REGION``, falling back to the global out-of-fold mean. A null ``fold`` uses all folds."""
        stat_columns = [
            name for name in self.sums.table.columns if name not in REGION_KEY
        ]
        global_mean = _out_of_fold_mean(
            {fold: tuple(map(lit, pair)) for fold, pair in self.fold_totals.items()}
        )
        region_mean = _out_of_fold_mean(
            {
                f: (zero_if_null(f"_sum{f}"), zero_if_null(f"_count{f}"))
                for f in self.fold_totals
            }
        )
        original_df = df
        for region in regions:
            df = _get_region_lookup(self.sums, region, *stat_columns).attach(
                df, [region], original_df
            )
            df = df.withColumn(
                f"{LABEL}_{region}", coalesce(region_mean, global_mean)
            ).drop(*stat_columns)
        return df


def _get_region_lookup(lookups: Lookups, region: str, *columns: Column | str) -> Lookup:
    return lookups.of_kind(region, col("region_id").alias(region), *columns)


def _out_of_fold_mean(fold_totals: Mapping[int, tuple[Column, Column]]) -> Column:
    """Average over the other folds. Subtracting the row's fold from a total would leak its labels through rounding."""
    total, count = lit(0.0), lit(0).cast("bigint")
    for fold, (fold_total, fold_count) in fold_totals.items():
        is_own_fold = col("fold") == fold
        total += when(is_own_fold, 0.0).otherwise(fold_total)
        count += when(is_own_fold, 0).otherwise(fold_count)
    return try_divide(total, count)
