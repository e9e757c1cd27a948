"""DuckDB SQL reference queries for the assembly jobs."""

from lotline.plans.common_sql import WITH_TABLES, iqr_bounds_query, within
from lotline.schema import SCORING_ATTRIBUTES

ASSEMBLE_TRAINING_TABLE = f"{WITH_TABLES} SELECT * FROM homes"

ASSEMBLE_SCORING_TABLE = f"""{WITH_TABLES}
SELECT parcelid, year, unnest([10, 11, 12]) AS month, {", ".join(SCORING_ATTRIBUTES)} FROM listed"""

PEEK_FIRST_TRANSACTIONS = f"""{WITH_TABLES}
SELECT * FROM homes QUALIFY row_number() OVER (PARTITION BY source_year ORDER BY row_id) <= 5"""

STAGE_ROW_COUNTS = f"""{WITH_TABLES},
usable AS (SELECT * FROM sales WHERE logerror IS NOT NULL AND transactiondate IS NOT NULL),
usable_fences AS ({iqr_bounds_query("usable")})
SELECT y AS year,
    (SELECT count(*) FROM parcels WHERE year = y) AS property_rows,
    (SELECT count(*) FROM sales WHERE source_year = y) AS transaction_rows,
    (SELECT count(*) FROM sales JOIN parcels USING (parcelid) WHERE source_year = y AND year = y) AS matched_rows,
    (SELECT count(*) FROM usable WHERE source_year = y) AS usable_rows,
    (SELECT count(*) FROM usable WHERE source_year = y AND {within("usable_fences")}) AS kept_rows,
    (SELECT count(*) FROM score_template) AS template_rows,
    (SELECT count(*) FROM score_template JOIN parcels USING (parcelid) WHERE year = y) AS template_matched_rows
FROM (VALUES (2016), (2017)) years(y)"""
