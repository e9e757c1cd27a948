"""Read the input tables in a data directory with explicit schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lotline.functions.numeric import finite, is_finite
from lotline.schema import (
    ATTRIBUTES,
    LABEL,
    PROPERTY_TABLE_SCHEMA,
    TEXT_ATTRIBUTES,
    TRANSACTION_TABLE_SCHEMA,
    YEARS,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class Tables:
    """Readers for the given years' sales and parcels. All but ``stored_*`` convert NaN and infinities to null."""

    spark: SparkSession
    folder: str
    years: Sequence[int] = YEARS

    def __post_init__(self) -> None:
        if not self.years or any(year not in YEARS for year in self.years):
            raise ValueError(f"years must be among {YEARS}, not {tuple(self.years)}")

    def of_year(self, year: int) -> "Tables":
        """Return a copy restricted to one year's tables."""
        return replace(self, years=(year,))

    def path(self, table: str) -> str:
        """Return a table's path, which may be a single Parquet file or a directory."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def paths(self, *prefixes: str) -> list[str]:
        """Return the paths of the yearly tables with the given name prefixes, such as ``"transactions"``."""
        return [
            self.path(f"{prefix}_{year}") for prefix in prefixes for year in self.years
        ]

    def stored_sales(self) -> DataFrame:
        """Read the raw sales, adding the year of each source table as ``source_year``."""
        return self._yearly("transactions", TRANSACTION_TABLE_SCHEMA, "source_year")

    def sales(self) -> DataFrame:
        """Read all sales, replacing non-finite labels with null."""
        return self.stored_sales().withColumn(LABEL, finite(LABEL))

    def labelled_sales(self) -> DataFrame:
        """Read the sales that have a finite log error label."""
        return self.stored_sales().filter(is_finite(LABEL))

    def usable_sales(self) -> DataFrame:
        """Read the sales that have both a finite label and a transaction date."""
        return self.labelled_sales().filter(col("transactiondate").isNotNull())

    def stored_parcels(self, year_column: str = "year") -> DataFrame:
        """Read the raw parcels for each year."""
        return self._yearly("properties", PROPERTY_TABLE_SCHEMA, year_column)

    def parcels(
        self, attributes: Sequence[str] = ATTRIBUTES, year_column: str = "year"
    ) -> DataFrame:
        """Read the parcels for each year, selecting the given attributes."""
        cleaned_columns = [
            name if name in TEXT_ATTRIBUTES else finite(name) for name in attributes
        ]
        return self.stored_parcels(year_column).select(
            year_column, "parcelid", *cleaned_columns
        )

    def with_attributes(
        self,
        df: DataFrame,
        attributes: Sequence[str] = ATTRIBUTES,
        year_column: str = "source_year",
    ) -> DataFrame:
        """Left-join parcel attributes on year and parcel id. Unmatched rows get null attributes.

        Both sides grow with the data, so there is no broadcast hint. Parcels are unique within a year, so
        any skew is on the left side, where adaptive query execution splits the skewed partitions.
        """
        joined_df = df.join(
            self.parcels(attributes, year_column), [year_column, "parcelid"], "left"
        )
        return joined_df.select(*df.columns, *attributes)

    def template(self) -> DataFrame:
        """Read the ids of the parcels to score."""
        return self._read("score_template", "parcelid bigint")

    def delivered_lines(self, table: str) -> DataFrame:
        """Read a table of delivered CSV files, with one row per line."""
        return self._read(table, "file_name string, line_text string")

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _yearly(self, prefix: str, schema: StructType, year_column: str) -> DataFrame:
        return union_all(
            self._read(f"{prefix}_{year}", schema).select(
                lit(year).alias(year_column), "*"
            )
            for year in self.years
        )
