"""DuckDB SQL equivalents of the metric jobs."""

from lotline.plans.common_sql import WITH_TABLES

_WITH_LAND_USES = f"""{WITH_TABLES},
uses AS (
    SELECT year, regionidzip AS zip, propertylandusetypeid AS kind
    FROM parcels WHERE zip IS NOT NULL AND kind IS NOT NULL
),
earlier AS (SELECT zip, kind, count(*) AS n FROM uses WHERE year = 2016 GROUP BY ALL)"""

METRIC_MEAN_ABSOLUTE_ERROR = f"""{WITH_TABLES},
medians AS (SELECT regionidzip, median(logerror) AS prediction FROM homes WHERE source_year = 2016 GROUP BY ALL),
misses AS (
    SELECT strftime(transactiondate, '%Y-%m') AS period, abs(logerror - coalesce(prediction, 0)) AS miss
    FROM homes LEFT JOIN medians USING (regionidzip) WHERE source_year = 2017 AND logerror IS NOT NULL
)
SELECT period, count(*) AS row_count, avg(miss) AS mae FROM misses WHERE period IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'all', count(*), avg(miss) FROM misses"""

METRIC_ACCURACY = f"""{_WITH_LAND_USES},
guesses AS (SELECT zip, first(kind ORDER BY n DESC, kind) AS guess FROM earlier GROUP BY zip)
SELECT count(*) AS row_count, count(*) FILTER (kind = guess) AS correct_count,
    correct_count / nullif(row_count, 0) AS accuracy
FROM uses LEFT JOIN guesses USING (zip) WHERE year = 2017"""

METRIC_LOG_LOSS = f"""{_WITH_LAND_USES},
shares AS (SELECT zip, kind, n / sum(n) OVER (PARTITION BY zip) AS p FROM earlier)
SELECT count(*) AS row_count, count(DISTINCT kind) AS class_count,
    avg(-ln(least(greatest(coalesce(p, 0), 1e-15), 1 - 1e-15))) AS log_loss
FROM uses LEFT JOIN shares USING (zip, kind) WHERE year = 2017"""
