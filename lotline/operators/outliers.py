"""Outlier bounds, fitted once and applied as literals so that the filter is pushed down to the Parquet scan."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lotline.operators.quantiles import quantiles
from lotline.schema import LABEL

log = logging.getLogger(__name__)

# Distance from the quartiles to the outlier bounds on the training label, in interquartile ranges (IQRs).
IQR_MULTIPLIER = 2.5


@dataclass(frozen=True)
class Fences:
    """Exclusive lower and upper bounds on a column. Both are None if the column had no values."""

    lower: float | None
    upper: float | None
    column: str = LABEL

    @classmethod
    def of_percentiles(
        cls, df: DataFrame, low: float = 0.01, high: float = 0.99, column: str = LABEL
    ) -> "Fences":
        """Fit bounds at two exact percentiles."""
        return cls(*quantiles(df, column, [low, high]), column)

    @classmethod
    def of_quartiles(
        cls, df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER, column: str = LABEL
    ) -> "Fences":
        """Fit Tukey fences ``iqr_multiplier`` IQRs beyond the exact quartiles."""
        fences = cls.of_percentiles(df, 0.25, 0.75, column).widened(iqr_multiplier)
        log.info("outlier fences of %s: %s to %s", column, fences.lower, fences.upper)
        return fences

    def widened(self, factor: float) -> "Fences":
        """Extend each bound by ``factor`` times the interval's width."""
        if self.lower is None:
            return self
        margin = factor * (self.upper - self.lower)
        return Fences(self.lower - margin, self.upper + margin, self.column)

    def inside(self) -> Column:
        """Return whether the value is strictly within the bounds, or null if the value or bounds are missing."""
        return (col(self.column) > lit(self.lower)) & (
            col(self.column) < lit(self.upper)
        )

    def bounds(self) -> dict[str, Column]:
        """Return the bounds as the literal columns ``lower_bound`` and ``upper_bound``."""
        return {
            "lower_bound": lit(self.lower).cast("double"),
            "upper_bound": lit(self.upper).cast("double"),
        }


def remove_outliers(df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Keep rows whose label is strictly within the bounds ``iqr_multiplier`` IQRs beyond the quartiles."""
    return df.filter(Fences.of_quartiles(df, iqr_multiplier).inside())
