"""Categorical encoders: ordinal encoding for strings and one-hot encoding for low-cardinality codes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, when

from lotline.functions.numeric import zero_if_null
from lotline.operators.lookup import Lookups
from lotline.operators.ordering import RowNumbering

# One-hot encoding adds one indicator per category to every row, so higher-cardinality columns are rejected.
MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class TextCodes:
    """Ordinal encoder mapping each column's strings to 1-based ranks in code-point order, or 0 if null or unseen."""

    codes: Lookups

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "TextCodes":
        """Assign codes to the distinct values of all columns in one distributed sort."""
        distinct_df = (
            rows.unpivot([], list(columns), "attribute", "text").dropna().distinct()
        )
        ranked_df = RowNumbering(distinct_df, ["attribute", "text"]).rows
        offsets = dict(ranked_df.groupBy("attribute").agg(F.min("position")).collect())
        offset = coalesce(
            *[when(col("attribute") == name, offsets.get(name, 0)) for name in columns]
        )
        code = (col("position") - offset + 1).cast("int")
        return cls(
            Lookups.of(
                ranked_df.select("attribute", "text", code.alias("code")), columns
            )
        )

    def encode(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the strings in the given columns with their ordinal codes."""
        original_df = rows
        for name in columns:
            lookup = self.codes.of_kind(
                name, col("text").alias(name), col("code").alias("_code")
            )
            rows = (
                lookup.attach(rows, [name], original_df)
                .withColumn(name, zero_if_null("_code"))
                .drop("_code")
            )
        return rows


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder for a column, with categories in ascending order. Null and unseen values encode as all zeros."""

    column: str
    categories: tuple

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> "OneHot":
        """Collect the column's distinct non-null values as categories."""
        category_rows = (
            rows.select(column)
            .dropna()
            .distinct()
            .orderBy(column)
            .take(MAX_CATEGORIES + 1)
        )
        if len(category_rows) > MAX_CATEGORIES:
            raise ValueError(
                f"{column} has over {MAX_CATEGORIES} categories; give it rank codes instead"
            )
        return cls(column, tuple(row[0] for row in category_rows))

    def as_array(self) -> Column:
        """Return all indicators as one array column."""
        return array(*map(self._indicator, self.categories)).cast("array<int>")

    def as_columns(self, prefix: str) -> dict[str, Column]:
        """Return one column per indicator, named like ``prefix_261``, with decimal points replaced by underscores."""
        return {
            f"{prefix}_{str(value).removesuffix('.0').replace('.', '_')}": self._indicator(
                value
            )
            for value in self.categories
        }

    def _indicator(self, value: object) -> Column:
        return col(self.column).eqNullSafe(value).cast("int")
