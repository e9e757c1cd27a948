"""DuckDB SQL equivalents of the data quality jobs."""

from lotline.plans.common_sql import (
    WITH_TABLES,
    correlation,
    format_each,
    finite_or_null,
    null_count,
)
from lotline.schema import (
    ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    SCORING_ATTRIBUTES,
    TEXT_ATTRIBUTES,
)

_NUMERIC_COLUMNS_SQL = ", ".join(NUMERIC_ATTRIBUTES)

PROPERTY_COLUMN_PROFILE = f"""{WITH_TABLES},
cells AS (
    SELECT *, CASE WHEN column_name NOT IN {TEXT_ATTRIBUTES} THEN {finite_or_null("v")} END AS number
    FROM (SELECT * REPLACE ({format_each("length({0})::DOUBLE AS {0}", TEXT_ATTRIBUTES)}) FROM stored_parcels)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(ATTRIBUTES)}))
),
expected AS (SELECT year, unnest({list(ATTRIBUTES)}) AS column_name FROM (VALUES (2016), (2017)) years(year))
SELECT year, column_name, count(parcelid) AS row_count, count(parcelid) - count(v) AS null_count,
    count(*) FILTER (isnan(v)) AS nan_count, count(*) FILTER (isinf(v)) AS infinite_count,
    count(*) FILTER (isfinite(v)) AS value_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM expected LEFT JOIN cells USING (year, column_name) GROUP BY ALL"""

ROW_NULL_COUNTS = f"""{WITH_TABLES}
SELECT year, parcelid, {null_count(ATTRIBUTES)} AS nacnt_all, {null_count(SCORING_ATTRIBUTES)} AS nacnt FROM parcels"""

NONFINITE_CELL_AUDIT = f"""{WITH_TABLES},
stored_homes AS (
    SELECT s.*, {_NUMERIC_COLUMNS_SQL}
    FROM stored_sales s LEFT JOIN stored_parcels p ON p.year = s.source_year AND p.parcelid = s.parcelid
)
SELECT source_year, row_id, parcelid, column_name,
    CASE WHEN isnan(v) THEN 'nan' WHEN v > 0 THEN 'positive_infinity' ELSE 'negative_infinity' END AS problem
FROM stored_homes UNPIVOT (v FOR column_name IN (logerror, {_NUMERIC_COLUMNS_SQL})) WHERE NOT isfinite(v)"""

REDUNDANT_ATTRIBUTE_PAIRS = f"""{WITH_TABLES},
cells AS (SELECT parcelid, name, v FROM parcels UNPIVOT (v FOR name IN ({_NUMERIC_COLUMNS_SQL})) WHERE year = 2016),
names AS (SELECT unnest({list(NUMERIC_ATTRIBUTES)}) AS name),
pairs AS (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name),
found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS together, count(*) FILTER (a.v = b.v) AS equal,
        {correlation("a.v", "b.v")} AS r
    FROM cells a JOIN cells b ON a.parcelid = b.parcelid AND a.name < b.name GROUP BY ALL
)
SELECT column_a, column_b, coalesce(together, 0) AS pair_count, coalesce(equal, 0) AS equal_count,
    CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation, r IS NOT NULL AND equal = together AS redundant
FROM pairs LEFT JOIN found USING (column_a, column_b)"""
