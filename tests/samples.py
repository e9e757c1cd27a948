"""Synthetic input tables for tests."""

import datetime
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lotline.schema import ATTRIBUTES, LIVING_AREA, TEXT_ATTRIBUTES, YEARS

NUM_PARCELS = 240
NUM_SALES = 330

# Synthetic edge cases covering letter case, whitespace, quotes and three forms of Unicode.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "R1",
    "r1",
    "R1 ",
    "0100",
    "100",
    "NaN",
    'a,"b"',
    "é",
    "é",
    "Ａ",
    "\U0001f3e0",
)


def make_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate skewed tables: a third of the parcels share one zip code and location, and one parcel has a third of the sales."""
    rng = np.random.default_rng(seed)
    tables = {"score_template": pa.table({"parcelid": np.arange(10, NUM_PARCELS + 30)})}
    for year in YEARS:
        tables[f"properties_{year}"] = _make_parcels(
            rng, first_id=5 * (year - YEARS[0])
        )
        tables[f"transactions_{year}"] = _make_sales(rng, year)
    return tables


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table], part: int = 0) -> str:
    """Write one Parquet part file to each table's directory and return the data directory."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _make_parcels(rng: np.random.Generator, first_id: int) -> pa.Table:
    in_hotspot = rng.random(NUM_PARCELS) < 1 / 3
    numeric_columns = {
        "latitude": np.where(
            in_hotspot, 34_000_000, rng.integers(33_200_000, 34_900_000, NUM_PARCELS)
        ),
        "longitude": np.where(
            in_hotspot,
            -118_000_000,
            rng.integers(-119_500_000, -117_500_000, NUM_PARCELS),
        ),
        "regionidzip": np.where(
            in_hotspot, 96946, rng.integers(96030, 96070, NUM_PARCELS)
        ),
        "yearbuilt": rng.integers(1950, 1990, NUM_PARCELS),
        "taxamount": rng.integers(-1, 60_000, NUM_PARCELS),
        "lotsizesquarefeet": rng.integers(0, 20, NUM_PARCELS) * 700,
        "structuretaxvaluedollarcnt": rng.integers(10_000, 900_000, NUM_PARCELS),
        "landtaxvaluedollarcnt": rng.integers(10_000, 2_000_000, NUM_PARCELS),
        LIVING_AREA: rng.integers(0, 14, NUM_PARCELS) * 500,
        "assessmentyear": np.full(NUM_PARCELS, 2015.1),
        "storytypeid": np.full(NUM_PARCELS, np.nan),
        "taxdelinquencyyear": np.full(NUM_PARCELS, np.nan),
    }
    columns = {
        name: (
            pa.array(
                [
                    EDGE_CASE_TEXTS[index]
                    for index in rng.integers(len(EDGE_CASE_TEXTS), size=NUM_PARCELS)
                ]
            )
            if name in TEXT_ATTRIBUTES
            else _inject_invalid_values(
                rng, numeric_columns.get(name, rng.integers(-1, 5, NUM_PARCELS))
            )
        )
        for name in ATTRIBUTES
    }
    return pa.table({"parcelid": first_id + rng.permutation(NUM_PARCELS), **columns})


def _make_sales(rng: np.random.Generator, year: int) -> pa.Table:
    sale_dates = [
        datetime.date(year, 1, 1) + datetime.timedelta(int(day))
        for day in rng.integers(0, 365, NUM_SALES)
    ]
    sale_dates[0] = datetime.date(year - 1, 8, 31)
    log_errors = np.round(rng.standard_t(2, NUM_SALES) * 0.04, 3)
    log_errors[1:5] = [4.0, 4.5, -4.0, -4.2]
    return pa.table(
        {
            "row_id": rng.choice(3 * NUM_SALES, NUM_SALES, replace=False),
            "parcelid": np.where(
                rng.random(NUM_SALES) < 1 / 3,
                42,
                rng.integers(0, NUM_PARCELS + 20, NUM_SALES),
            ),
            "logerror": _inject_invalid_values(rng, log_errors + 0.0),
            "transactiondate": pa.array(sale_dates, mask=rng.random(NUM_SALES) < 0.03),
        }
    )


def _inject_invalid_values(rng: np.random.Generator, values: np.ndarray) -> pa.Array:
    draws = rng.random(len(values))
    corrupted = np.select(
        [draws < 0.01, draws < 0.02, draws < 0.03], [np.nan, np.inf, -np.inf], values
    )
    return pa.array(corrupted, mask=draws > 0.93)
