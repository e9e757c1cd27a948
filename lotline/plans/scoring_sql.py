"""DuckDB SQL equivalent of the model-free score table."""

from lotline.plans.common_sql import WITH_TABLES, format_each, quantile

_SCORE_EXPRS = {
    f"m{year}{month}": f"z{year} * {month} / 10"
    for year in (2016, 2017)
    for month in (10, 11, 12)
}

WRITE_WIDE_SCORES = f"""{WITH_TABLES},
medians AS (SELECT source_year AS year, regionidzip, {quantile("logerror", 0.5)} AS z FROM homes GROUP BY 1, 2),
yearly AS (
    SELECT parcelid, {format_each("coalesce(max(z) FILTER (year = {0}), 0) AS z{0}", [2016, 2017])}
    FROM listed LEFT JOIN medians USING (year, regionidzip) GROUP BY parcelid
)
SELECT *, concat_ws(',', parcelid, {format_each("printf('%.4f', {0})", _SCORE_EXPRS)}) AS csv_line
FROM (SELECT parcelid, {", ".join(f"{score} AS {name}" for name, score in _SCORE_EXPRS.items())} FROM yearly)"""
