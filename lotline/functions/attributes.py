"""Features derived from a parcel's own attributes. Each function returns a mapping for ``withColumns``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

from lotline.functions.numeric import safe_log, zero_if_null, safe_divide
from lotline.schema import LOG_ATTRIBUTES, RATIOS, UNIT_DIVISORS


def rescale_location_columns(
    columns: Iterable[str] = tuple(UNIT_DIVISORS),
) -> dict[str, Column]:
    """Rescale coordinates to degrees and census ids to two digits before the decimal point."""
    return {name: col(name) / UNIT_DIVISORS[name] for name in columns}


def log_transform_columns() -> dict[str, Column]:
    """Log-transform the skewed attributes with ``safe_log``."""
    return {name: safe_log(col(name)) for name in LOG_ATTRIBUTES}


def ratios() -> dict[str, Column]:
    """Build the area, tax and room ratio features, named ``A_d_B``. Undefined ratios default to 0."""
    return {f"{a}_d_{b}": zero_if_null(safe_divide(a, b)) for a, b in RATIOS}
