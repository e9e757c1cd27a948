"""DuckDB reference queries for the streaming jobs' expected output once all input has been processed."""

from lotline.plans.common_sql import WITH_TABLES, null_count, iqr_bounds_query, within
from lotline.schema import REGIONS, SCORING_ATTRIBUTES

STREAM_MONTHLY_ERROR_STATS = f"""{WITH_TABLES}
SELECT last_day(transactiondate) AS month_end, count(*) AS transaction_count, count(logerror) AS value_count,
    avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror, stddev_samp(logerror) AS std_logerror
FROM sales WHERE transactiondate IS NOT NULL GROUP BY ALL"""

STREAM_JOIN_TRANSACTIONS = f"""{WITH_TABLES},
earlier_fences AS ({iqr_bounds_query("sales WHERE source_year = 2016")})
SELECT row_id, parcelid, logerror, transactiondate, parcelid IN (SELECT parcelid FROM properties_2017) AS matched,
    NOT {within("earlier_fences")} AS outlier, {null_count(SCORING_ATTRIBUTES)} AS nacnt,
    {", ".join(SCORING_ATTRIBUTES)}
FROM homes WHERE source_year = 2017"""

STREAM_REGION_STATS_UPSERT = f"""{WITH_TABLES}
SELECT region_kind, region_id, count(*) AS row_count, avg(logerror) AS mean_logerror,
    coalesce(stddev_samp(logerror), 0) AS std_logerror
FROM homes UNPIVOT (region_id FOR region_kind IN ({", ".join(REGIONS)})) WHERE logerror IS NOT NULL GROUP BY ALL"""
