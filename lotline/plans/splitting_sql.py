"""DuckDB SQL equivalent of the k-fold assignment."""

from lotline.plans.common_sql import FOLD_EXPR, WITH_TABLES

KFOLD_ASSIGNMENT = f"""{WITH_TABLES}
SELECT source_year, row_id, row_number() OVER (ORDER BY source_year, row_id) - 1 AS position, {FOLD_EXPR} AS fold
FROM sales WHERE logerror IS NOT NULL"""
