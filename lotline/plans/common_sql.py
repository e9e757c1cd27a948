"""Shared SQL fragments for the DuckDB equivalents of the jobs. They favour readability over performance."""

from collections.abc import Iterable

from lotline.schema import ATTRIBUTES, TEXT_ATTRIBUTES


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def clip(expr: str, low: float, high: float) -> str:
    """Build an expression that clips values to ``[low, high]``, preserving nulls."""
    return f"CASE WHEN {expr} < {low} THEN {low} WHEN {expr} > {high} THEN {high} ELSE {expr} END"


def quantile(expr: str, probability: float) -> str:
    """Build an exact, linearly interpolated quantile aggregate that has no rounding error between equal values."""
    sorted_values = f"list({expr} ORDER BY {expr} NULLS LAST)"
    position = f"({probability}::DOUBLE * (count({expr}) - 1))"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def correlation(a: str, b: str) -> str:
    """Build a Pearson correlation aggregate; null if either input is constant over rows where both are non-null."""
    both_vary = format_each(
        f"count(DISTINCT {{0}}) FILTER ({a} IS NOT NULL AND {b} IS NOT NULL) > 1",
        [a, b],
        " AND ",
    )
    return f"CASE WHEN {both_vary} THEN corr({a}, {b}) END"


def null_count(columns: Iterable[str]) -> str:
    """Build an expression that counts the nulls per row across the given columns."""
    return f"({format_each('({0} IS NULL)::INT', columns, ' + ')})"


def iqr_bounds_query(relation: str, iqr_multiplier: float = 2.5) -> str:
    """A query of one row: the outlier fences of the errors in ``rows``."""
    return f"""
        SELECT q1 - {iqr_multiplier} * (q3 - q1) AS lower_bound, q3 + {iqr_multiplier} * (q3 - q1) AS upper_bound
        FROM (SELECT {quantile("logerror", 0.25)} AS q1, {quantile("logerror", 0.75)} AS q3 FROM {relation})"""


def within(bounds_table: str) -> str:
    """Build a predicate for log errors strictly between the bounds in the single-row ``bounds_table``."""
    return f"(logerror > (SELECT lower_bound FROM {bounds_table}) AND logerror < (SELECT upper_bound FROM {bounds_table}))"


UNION = "\nUNION ALL\n"

FOLD_EXPR = "(ntile(3) OVER (ORDER BY source_year, row_id) - 1)::INT"

_CLEANED_ATTRIBUTES_SQL = ", ".join(
    name if name in TEXT_ATTRIBUTES else f"{finite_or_null(name)} AS {name}"
    for name in ATTRIBUTES
)

WITH_TABLES = f"""
WITH stored_sales AS (
    SELECT 2016 AS source_year, * FROM transactions_2016 UNION ALL SELECT 2017, * FROM transactions_2017
),
stored_parcels AS (SELECT 2016 AS year, * FROM properties_2016 UNION ALL SELECT 2017, * FROM properties_2017),
sales AS (SELECT * REPLACE ({finite_or_null("logerror")} AS logerror) FROM stored_sales),
parcels AS (SELECT year, parcelid, {_CLEANED_ATTRIBUTES_SQL} FROM stored_parcels),
homes AS (
    SELECT s.*, p.* EXCLUDE (year, parcelid)
    FROM sales s LEFT JOIN parcels p ON p.year = s.source_year AND p.parcelid = s.parcelid
),
listed AS (
    SELECT * FROM (SELECT parcelid, unnest([2016, 2017]) AS year FROM score_template)
    LEFT JOIN parcels USING (parcelid, year)
),
fences AS ({iqr_bounds_query("sales")}),
kept AS (SELECT * FROM homes WHERE {within("fences")}),
percentiles AS (
    SELECT {quantile("logerror", 0.01)} AS lower_bound, {quantile("logerror", 0.99)} AS upper_bound
    FROM sales WHERE source_year = 2016
),
studied AS (SELECT * FROM homes WHERE source_year = 2016 AND {within("percentiles")})"""
