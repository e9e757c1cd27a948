"""DuckDB SQL equivalents of the feature engineering jobs."""

from lotline.plans.common_sql import FOLD_EXPR, WITH_TABLES, format_each, finite_or_null
from lotline.schema import RATIOS, REGION_MEASURES, REGIONS

_RATIO_COLUMNS_SQL = ", ".join(
    f"coalesce({finite_or_null(f'{a} / nullif({b}, 0)')}, 0) AS {a}_d_{b}"
    for a, b in RATIOS
)


def _region_features_query(statistics: dict[str, str], columns: list[str]) -> str:
    aggregates = ", ".join(f"{expr} AS {name}" for name, expr in statistics.items())
    join_template = f"""LEFT JOIN (SELECT {{0}} AS id, {aggregates} FROM kept GROUP BY id) by_{{0}}
        ON by_{{0}}.id IS NOT DISTINCT FROM {{0}}"""
    return f"""{WITH_TABLES}
    SELECT parcelid, {format_each("coalesce({0}, 0) AS {0}", columns)}
    FROM parcels {format_each(join_template, REGIONS, " ")} WHERE year = 2017"""


_OUT_OF_FOLD_MEAN_TEMPLATE = """coalesce(
    (SELECT avg(o.logerror) FROM folded o WHERE o.fold <> f.fold AND o.{0} IS NOT DISTINCT FROM f.{0}),
    (SELECT avg(o.logerror) FROM folded o WHERE o.fold <> f.fold)
) AS logerror_{0}"""

RATIO_FEATURES = (
    f"{WITH_TABLES} SELECT year, parcelid, {_RATIO_COLUMNS_SQL} FROM parcels"
)

LOCATION_FEATURES = f"""{WITH_TABLES},
centre AS (
    SELECT avg(latitude) / 1e6 AS north, avg(longitude) / 1e6 AS east FROM kept WHERE latitude + longitude IS NOT NULL
),
degrees AS (
    SELECT parcelid, latitude / 1e6 AS lat, longitude / 1e6 AS lon,
        lat - (SELECT north FROM centre) AS x, lon - (SELECT east FROM centre) AS y
    FROM parcels WHERE year = 2017
)
SELECT parcelid, x * x + y * y AS radius, atan2(x, y) AS polar_angle, lat * lon AS latitude_m_longitude,
    lat + lon AS latitude_a_longitude, lat - lon AS latitude_sub_longitude
FROM degrees"""

SEASON_WEIGHTS = f"""{WITH_TABLES}
SELECT source_year, row_id, year(transactiondate)::INT AS year, month(transactiondate)::INT AS month,
    CASE WHEN month(transactiondate) < 10 THEN 0.1 WHEN month(transactiondate) >= 10 THEN 1 END::DOUBLE AS weight
FROM sales"""

REGION_MEAN_FEATURES = _region_features_query(
    {measure + "_{0}": f"avg({measure})" for measure in REGION_MEASURES},
    [f"{measure}_{region}" for measure in REGION_MEASURES for region in REGIONS],
)

REGION_COUNT_SPREAD_FEATURES = _region_features_query(
    {"{0}_cnt": "count(*)", "{0}_std": "stddev_samp(logerror)"},
    [f"{region}_{suffix}" for region in REGIONS for suffix in ("cnt", "std")],
)

BUILD_YEAR_TARGET_MEAN = f"""{WITH_TABLES}
SELECT source_year, row_id, yearbuilt, avg(logerror) OVER same AS logerror_yearbuilt, count(*) OVER same AS group_rows
FROM homes WHERE logerror IS NOT NULL WINDOW same AS (PARTITION BY yearbuilt)"""

OUT_OF_FOLD_REGION_TARGET = f"""{WITH_TABLES},
folded AS (SELECT *, {FOLD_EXPR} AS fold FROM homes WHERE logerror IS NOT NULL)
SELECT source_year, row_id, fold, {format_each(_OUT_OF_FOLD_MEAN_TEMPLATE, REGIONS)} FROM folded f"""
