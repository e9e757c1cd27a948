"""Read and write score files: one row per parcel and one column per scoring month, e.g. ``ParcelId,201610,201611``.

Each "file" is a directory of CSV part files, each with a header, so that no single task has to write every parcel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from lotline.functions.numeric import format_four_decimals
from lotline.schema import SCORING_MONTHS, YEARS
from lotline.sources.store import publish_version

KEY_HEADER = "ParcelId"


def score_column(year: int, month: int) -> str:
    """Return the column name for a month in the wide score table, such as ``m201610``."""
    return f"m{year}{month:02d}"


def score_columns(years: Sequence[int] = YEARS) -> list[str]:
    """Return the column names for all scoring months of the given years, in chronological order."""
    return [
        score_column(year, month) for year in sorted(years) for month in SCORING_MONTHS
    ]


def read_template_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read parcel ids from a CSV in the score file layout. Fails on a mismatched header or a malformed id."""
    schema = ", ".join(
        [
            f"{KEY_HEADER} bigint",
            *[f"`{_to_csv_header(name)}` double" for name in score_columns()],
        ]
    )
    template_df = spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return template_df.select(col(KEY_HEADER).alias("parcelid"))


def pivot_scores(scores_df: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Pivot rows of ``parcelid``, ``year``, ``month`` and ``prediction`` to one row per parcel in a single shuffle."""

    def month_prediction(year: int, month: int) -> Column:
        is_target_month = (col("year") == year) & (col("month") == month)
        return F.max(when(is_target_month, col("prediction"))).alias(
            score_column(year, month)
        )

    return scores_df.groupBy("parcelid").agg(
        *[month_prediction(y, m) for y in sorted(years) for m in SCORING_MONTHS]
    )


def csv_line(years: Sequence[int] = YEARS) -> Column:
    """Format a row of the wide score table as a CSV line with four decimal places."""
    return concat_ws(
        ",",
        "parcelid",
        *[format_four_decimals(col(name)) for name in score_columns(years)],
    )


def write_score_files(
    wide_df: DataFrame,
    folder: str,
    years: Sequence[int] = YEARS,
    per_year: bool = False,
) -> None:
    """Publish ``scores_full`` and ``scores_rounded``, plus ``scores_rounded_YYYY`` if ``per_year`` is set.

    A rerun replaces them all atomically by publishing a new current version of the folder.
    """

    def write_version(version_dir: str) -> None:
        _write(wide_df, f"{version_dir}/scores_full", years, rounded=False)
        _write(wide_df, f"{version_dir}/scores_rounded", years, rounded=True)
        if per_year:
            for year in years:
                _write(
                    wide_df,
                    f"{version_dir}/scores_rounded_{year}",
                    [year],
                    rounded=True,
                )

    publish_version(wide_df.sparkSession, folder, write_version)


def _to_csv_header(column: str) -> str:
    return column.removeprefix("m")


def _write(wide_df: DataFrame, path: str, years: Sequence[int], rounded: bool) -> None:
    month_columns = [
        (format_four_decimals(wide_df[n]) if rounded else wide_df[n]).alias(
            _to_csv_header(n)
        )
        for n in score_columns(years)
    ]
    wide_df.select(col("parcelid").alias(KEY_HEADER), *month_columns).write.csv(
        path, header=True
    )
