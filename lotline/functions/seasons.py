"""Seasonal expressions. Models are scored on the fourth quarter, so its sales are upweighted and held out."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, year

from lotline.schema import SCORING_MONTHS

OFF_SEASON_WEIGHT = 0.1


def date_parts(date: Column | str = "transactiondate") -> dict[str, Column]:
    """Extract the calendar ``year`` and ``month`` from a date."""
    return {"year": year(date), "month": F.month(date)}


def in_fourth_quarter(month: Column) -> Column:
    """Return true for October through December."""
    return month >= SCORING_MONTHS[0]


def season_weight(month: Column) -> Column:
    """Return a sale's training weight: 1.0 in the fourth quarter, 0.1 for other or null months."""
    return when(in_fourth_quarter(month), 1.0).otherwise(OFF_SEASON_WEIGHT)
