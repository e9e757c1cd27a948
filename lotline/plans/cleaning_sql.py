"""DuckDB SQL equivalents of the cleaning jobs."""

from lotline.plans.common_sql import WITH_TABLES, format_each
from lotline.schema import (
    CONSTANT_FILL_VALUES,
    LOG_ATTRIBUTES,
    MEAN_IMPUTED_ATTRIBUTES,
    TEXT_ATTRIBUTES,
)

_LABEL_ENCODE_TEMPLATE = "CASE WHEN {0} IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY {0} NULLS LAST) END::INT AS {0}"
_SAFE_LOG_TEMPLATE = (
    "ln(CASE WHEN {0} > 0 THEN {0} WHEN {0} = 0 THEN 0.1 ELSE 0.01 END) AS {0}"
)

TRIM_OUTLIERS_PERCENTILE = f"""{WITH_TABLES}
SELECT * EXCLUDE (source_year)
FROM sales JOIN percentiles ON lower_bound < logerror AND logerror < upper_bound WHERE source_year = 2016"""

TRIM_OUTLIERS_IQR = f"""{WITH_TABLES}
SELECT * FROM sales JOIN fences ON lower_bound < logerror AND logerror < upper_bound"""

FILL_CONSTANT_DEFAULTS = f"""{WITH_TABLES}
SELECT year, parcelid, {", ".join(f"coalesce({name}, {fill_value}) AS {name}" for name, fill_value in CONSTANT_FILL_VALUES.items())}
FROM parcels"""

FILL_TRAINING_MEANS = f"""{WITH_TABLES},
usable AS (SELECT * FROM homes WHERE logerror IS NOT NULL AND transactiondate IS NOT NULL)
SELECT parcelid, year, {format_each("coalesce({0}, (SELECT avg(usable.{0}) FROM usable)) AS {0}", MEAN_IMPUTED_ATTRIBUTES)}
FROM listed"""

LABEL_ENCODE_TEXT = f"{WITH_TABLES} SELECT year, parcelid, {format_each(_LABEL_ENCODE_TEMPLATE, TEXT_ATTRIBUTES)} FROM parcels"

ONE_HOT_LAND_USE = f"""{WITH_TABLES},
uses AS (SELECT parcelid, propertylandusetypeid FROM parcels WHERE year = 2017),
categories AS (SELECT list_sort(list_distinct(list(propertylandusetypeid))) AS known FROM uses)
SELECT parcelid, propertylandusetypeid,
    [(category IS NOT DISTINCT FROM propertylandusetypeid)::INT FOR category IN known] AS indicators
FROM (SELECT *, (SELECT known FROM categories) AS known FROM uses)"""

RESCALE_AND_LOG_AMOUNTS = f"""{WITH_TABLES}
SELECT year, parcelid, {format_each("{0} / 1e6 AS {0}", ["latitude", "longitude", "rawcensustractandblock"])},
    {format_each(_SAFE_LOG_TEMPLATE, LOG_ATTRIBUTES)}
FROM (SELECT * REPLACE (censustractandblock / 1e12 AS censustractandblock) FROM parcels)"""
