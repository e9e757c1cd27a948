"""DuckDB SQL equivalents of the exploratory data analysis jobs."""

from itertools import combinations

from lotline.plans.common_sql import (
    UNION,
    WITH_TABLES,
    clip,
    correlation,
    format_each,
    quantile,
)
from lotline.plans.study import FEATURE_GROUPS
from lotline.schema import ATTRIBUTES

_WITH_STUDY = f"""{WITH_TABLES},
untrimmed AS (SELECT * EXCLUDE (source_year) FROM homes WHERE source_year = 2016),
zips AS (
    SELECT regionidzip, count(*) AS "count", avg(logerror) AS "mean", median(logerror) AS "median",
        stddev_samp(logerror) AS std
    FROM studied WHERE regionidzip IS NOT NULL GROUP BY ALL
),
cells AS (
    SELECT *, trunc((longitude + 119447900) / 1893000 * 516) AS x,
        516 - trunc((latitude - 33339300) / 1476710 * 516) AS y
    FROM studied WHERE x BETWEEN 0 AND 515 AND y BETWEEN 0 AND 515
),
gaps AS (
    SELECT column_name, missing_count, missing_count / nullif(n, 0) AS missing_share
    FROM (
        SELECT unnest({list(ATTRIBUTES)}) AS column_name, unnest(counts) AS missing_count, n
        FROM (SELECT [{format_each("count(*) - count({0})", ATTRIBUTES)}] AS counts, count(*) AS n FROM studied)
    )
)"""


def _box_plot_ctes(subquery: str) -> str:
    return f"""
    quartiles AS (
        SELECT box, {", ".join(f"{quantile('logerror', quartile / 4)} AS quartile{quartile}" for quartile in (1, 2, 3))}
        FROM ({subquery}) GROUP BY box
    ),
    boxed AS (
        SELECT *, quartile1 - 1.5 * (quartile3 - quartile1) AS low, quartile3 + 1.5 * (quartile3 - quartile1) AS high
        FROM ({subquery}) JOIN quartiles USING (box)
    )"""


_BOX_PLOT_AGGREGATES = f"""count(logerror) AS value_count, {format_each("min(quartile{0}) AS q{0}", [1, 2, 3])},
    min(logerror) FILTER (logerror >= low) AS whisker_low, max(logerror) FILTER (logerror <= high) AS whisker_high,
    count(*) FILTER (logerror < low) AS outliers_low, count(*) FILTER (logerror > high) AS outliers_high"""


def _bin_index(expr: str, low: str, high: str) -> str:
    return f"CASE WHEN {high} = {low} THEN 0 ELSE least(49, floor(({expr} - {low}) * 50 / ({high} - {low}))) END::INT"


def _normal_pdf(x: str, mean: str, stddev: str) -> str:
    return (
        f"exp(-0.5 * pow(({x} - {mean}) / {stddev}, 2)) / ({stddev} * sqrt(2 * pi()))"
    )


TRANSACTIONS_BY_MONTH = """
SELECT month(transactiondate)::INT AS month, count(*) AS transaction_count
FROM transactions_2016 WHERE transactiondate IS NOT NULL GROUP BY ALL"""

LOGERROR_SUMMARY = f"""{WITH_TABLES}
SELECT source_year, count(logerror) AS value_count, avg(logerror) AS mean_logerror,
    stddev_samp(logerror) AS std_logerror, min(logerror) AS min_logerror,
    {", ".join(f"{quantile('logerror', percentile / 100)} AS p{percentile:02d}" for percentile in (1, 25, 50, 75, 99))},
    max(logerror) AS max_logerror
FROM (VALUES (2016), (2017)) years(source_year) LEFT JOIN sales USING (source_year) GROUP BY source_year"""

MONTHLY_ERROR_SERIES = f"""{_WITH_STUDY},
days AS (SELECT unnest(generate_series(min(transactiondate), max(transactiondate), INTERVAL 1 DAY)) AS d FROM untrimmed)
SELECT month_end, count(logerror) AS value_count, avg(logerror) AS mean_logerror,
    median(logerror) AS median_logerror, stddev_samp(logerror) AS std_logerror
FROM (SELECT DISTINCT last_day(d) AS month_end FROM days) LEFT JOIN untrimmed ON last_day(transactiondate) = month_end
GROUP BY ALL"""

ERROR_BOX_STATS = f"""{_WITH_STUDY}, {_box_plot_ctes("SELECT 0 AS box, logerror FROM untrimmed")}
SELECT {_BOX_PLOT_AGGREGATES} FROM boxed"""

ERROR_BOX_BY_BATHROOMS = f"""{WITH_TABLES}, {_box_plot_ctes("SELECT bathroomcnt AS box, logerror FROM studied")}
SELECT box AS bathroomcnt, {_BOX_PLOT_AGGREGATES} FROM boxed GROUP BY box"""

ERROR_HISTOGRAMS = f"""{WITH_TABLES},
shown AS (SELECT unnest(['signed', 'absolute']) AS series, unnest([logerror, abs(logerror)]) AS v FROM studied),
ranges AS (SELECT series, min(v) AS lo, max(v) AS hi, count(*) AS n FROM shown GROUP BY series HAVING lo < hi),
placed AS (SELECT series, {_bin_index("v", "lo", "hi")} AS bin, v FROM shown JOIN ranges USING (series))
SELECT series, bin, lo + bin * (hi - lo) / 50 AS bin_start, count(v) AS value_count,
    count(v) / n / ((hi - lo) / 50) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN placed USING (series, bin)
GROUP BY series, bin, lo, hi, n"""

ERROR_DENSITY_CURVES = f"""{WITH_TABLES},
fitted AS (
    SELECT list(logerror) AS errors, avg(logerror) AS m,
        CASE WHEN count(DISTINCT logerror) > 1 THEN stddev_samp(logerror) END AS s,
        s * pow(nullif(count(*), 0), -0.2) AS h
    FROM studied
),
grid AS (SELECT *, -0.4 + 0.8::DOUBLE * point / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM fitted)),
curves AS (
    SELECT point, x, list_avg([{_normal_pdf("x", "v", "h")} FOR v IN errors]) AS kernel,
        {_normal_pdf("x", "m", "s")} AS normal
    FROM grid
)
SELECT point, x, {format_each("CASE WHEN {0} < 1e-12 THEN 0 ELSE {0} END AS {0}_density", ["kernel", "normal"])} FROM curves"""

EXTREME_ERROR_TRANSACTIONS = (
    f"{_WITH_STUDY} SELECT * FROM untrimmed WHERE abs(logerror) > 4"
)

MISSING_SHARE_BY_COLUMN = f"""{_WITH_STUDY}
SELECT *, coalesce(missing_share > 0.99, false) AS nearly_empty,
    row_number() OVER (ORDER BY missing_count, column_name)::INT AS position
FROM gaps"""

ZIP_ERROR_STATS = f"""{_WITH_STUDY}
SELECT regionidzip, "count" AS row_count, {format_each('"{0}" AS {0}_logerror', ["mean", "median", "std"])} FROM zips"""

ZIP_STAT_CORRELATIONS = _WITH_STUDY + UNION.join(
    f"""SELECT '{a}' AS stat_a, '{b}' AS stat_b, count(zips.{a} + zips.{b}) AS zip_count,
        {correlation(f"zips.{a}", f"zips.{b}")} AS correlation FROM zips"""
    for a, b in combinations(["count", "mean", "median", "std"], 2)
)

ZIP_DRILLDOWN = f"""{_WITH_STUDY}
SELECT row_id, regionidzip, latitude, longitude, {clip("logerror", -0.4, 0.4)} AS shown_logerror,
    {clip("taxamount", 0, 10000)} AS shown_taxamount, "count" AS zip_rows,
    {format_each('"{0}" AS zip_{0}', ["mean", "median", "std"])}
FROM studied JOIN zips USING (regionidzip) WHERE regionidzip IN (96946, 96043)"""

ZIP_FOOTPRINTS = f"""{WITH_TABLES}
SELECT regionidzip, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
    avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
    {format_each("min({0}) AS min_{0}, max({0}) AS max_{0}", ["latitude", "longitude"])}
FROM studied WHERE regionidzip + latitude + longitude IS NOT NULL GROUP BY regionidzip"""

ZIP_BUILD_YEAR_DEVIATION = f"""{WITH_TABLES}
SELECT row_id, year_zip, yearbuilt - year_zip AS year_zip_dev, abs(yearbuilt - year_zip) AS abs_year_zip_dev,
    abs(logerror) AS abs_logerror
FROM (
    SELECT *, if(regionidzip IS NULL, 1969, median(yearbuilt) OVER (PARTITION BY regionidzip)) AS year_zip FROM studied
)"""

LOCATION_DENSITY_GRID = f"""{_WITH_STUDY}
SELECT x::INT AS cell_x, y::INT AS cell_y, count(*) AS row_count, ln(count(*) + 1) AS log_density
FROM cells GROUP BY ALL"""

ERROR_MAP_CELLS = f"""{_WITH_STUDY}
SELECT x::INT AS cell_x, y::INT AS cell_y, count(*) AS row_count,
    avg({clip("logerror", -0.4, 0.4)}) AS mean_logerror, avg({clip("taxamount", 0, 10000)}) AS mean_taxamount
FROM cells GROUP BY ALL"""

FEATURE_GROUP_CORRELATIONS = _WITH_STUDY + UNION.join(
    f"""SELECT '{group}' AS feature_group, '{a}' AS column_a, '{b}' AS column_b, count({a} + {b}) AS pair_count,
        {correlation(a, b)} AS correlation FROM {"untrimmed" if group in ("tax", "area") else "studied"}"""
    for group, columns in FEATURE_GROUPS.items()
    for a, b in combinations(sorted(["logerror", *columns]), 2)
)

ATTRIBUTE_ERROR_JOINT_BINS = f"""{WITH_TABLES},
pairs AS (
    SELECT * FROM (SELECT *, min(logerror) OVER () AS lowest, max(logerror) OVER () AS highest FROM studied)
    UNPIVOT (v FOR attribute IN (calculatedfinishedsquarefeet, taxamount, yearbuilt))
),
ranges AS (
    SELECT attribute, {correlation("v", "logerror")} AS correlation, if(attribute = 'yearbuilt', min(v), 0) AS lo,
        CASE attribute WHEN 'yearbuilt' THEN max(v) WHEN 'taxamount' THEN 50000 ELSE 6000 END AS hi
    FROM pairs GROUP BY attribute
),
bins AS (
    SELECT attribute, {_bin_index("v", "lo", "hi")} AS attribute_bin, {_bin_index("logerror", "lowest", "highest")} AS error_bin,
        count(*) AS row_count, correlation
    FROM pairs JOIN ranges USING (attribute) WHERE v BETWEEN lo AND hi GROUP BY ALL
)
SELECT * EXCLUDE (correlation),
    {format_each("sum(row_count) OVER (PARTITION BY attribute, {0})::BIGINT AS {0}_rows", ["attribute_bin", "error_bin"])},
    correlation
FROM bins"""

DERIVED_RATIO_ERROR_RELATION = WITH_TABLES + UNION.join(
    f"""SELECT '{name}' AS ratio_name, count(*) AS row_count, min(r) AS min_ratio, avg(r) AS mean_ratio,
        max(r) AS max_ratio, {correlation("r", "logerror")} AS correlation
    FROM (SELECT *, {numerator} / nullif({denominator}, 0) AS r FROM studied) WHERE {range_filter}"""
    for name, numerator, denominator, range_filter in [
        ("tax_per_unit_area", "taxamount", "calculatedfinishedsquarefeet", "r < 40"),
        (
            "living_to_total",
            "calculatedfinishedsquarefeet",
            "lotsizesquarefeet",
            "r < 1",
        ),
        (
            "area_per_room",
            "calculatedfinishedsquarefeet",
            "roomcnt",
            "r < 1000 AND roomcnt > 0",
        ),
    ]
)

EXPLORATION_REPORT = f"""{_WITH_STUDY}
SELECT count(*) AS transaction_rows, avg(logerror) AS mean_logerror,
    (SELECT lower_bound FROM percentiles) AS p01, (SELECT upper_bound FROM percentiles) AS p99,
    count(*) FILTER (abs(logerror) > 4) AS extreme_rows, (SELECT count(*) FROM studied) AS kept_rows,
    (SELECT count(*) FROM gaps WHERE missing_share > 0.99) AS sparse_attributes,
    (SELECT count(*) FROM zips) AS zip_count,
    (SELECT {correlation("zips.count", "std")} FROM zips) AS size_spread_correlation
FROM untrimmed"""
