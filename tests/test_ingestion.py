"""Tests for CSV ingestion, checked against a character-by-character reference parser."""

import datetime
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lotline.plans.assembly import assemble_training_table
from lotline.plans.ingestion import (
    import_template,
    import_year,
    ingest_property_files,
    ingest_transaction_files,
)
from lotline.schema import PROPERTY_FILE_SCHEMA, TRANSACTION_FILE_SCHEMA
from lotline.sources.delivered_csv import parse_lines
from tests.samples import write_tables
from tests.support import stored_folders


def split_fields(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state, emitted = ("closed", "") if character == '"' else (state, character)
        elif character == ",":
            fields.append("")
            state, emitted = "start", ""
        elif character == '"' and state != "plain":
            state, emitted = "quoted", '"' if state == "closed" else ""
        elif character == '"' or state == "closed":
            raise ValueError("stray quote")
        else:
            state, emitted = "plain", character
        fields[-1] += emitted
    if state == "quoted":
        raise ValueError("unclosed quote")
    return fields


def parse_value(text, dtype):
    text = text if dtype == "string" else text.strip(" ")
    if text in ("", "NA", "NaN", "NULL"):
        return None
    if dtype == "string":
        return text
    if dtype == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return datetime.date.fromisoformat(text)
    if dtype == "date" or set(text) - set("0123456789+-.eE"):
        raise ValueError("not a literal")
    with np.errstate(over="ignore"):
        value = {
            "bigint": int,
            "double": float,
            "float": lambda digits: float(np.float32(digits)),
        }[dtype](text)
    if not (-(2**63) <= value < 2**63 if dtype == "bigint" else np.isfinite(value)):
        raise ValueError("out of range")
    return value


def expected_rows(lines, schema):
    dtypes = [field.dataType.simpleString() for field in schema]
    rows = Counter()
    for file_name, line in lines:
        record = (line or "").removesuffix("\r")
        if not record or record.startswith("parcelid,"):
            continue
        try:
            values = [
                parse_value(*field)
                for field in zip(split_fields(record), dtypes, strict=True)
            ]
        except ValueError:
            values = [None]
        valid = values[0] is not None
        rows[
            (
                (file_name, True, *values, None)
                if valid
                else (file_name, False, *[None] * len(dtypes), line)
            )
        ] += 1
    return rows


@pytest.mark.parametrize(
    ("job", "table", "schema"),
    [
        (ingest_transaction_files, "transaction_lines", TRANSACTION_FILE_SCHEMA),
        (ingest_property_files, "property_lines", PROPERTY_FILE_SCHEMA),
    ],
)
def test_supplied_lines_match_reference_parser(spark, supplied, job, table, schema):
    lines = [
        tuple(row.values())
        for row in pq.read_table(f"{supplied}/{table}.parquet").to_pylist()
    ]
    assert Counter(map(tuple, job(spark, supplied).collect())) == expected_rows(
        lines, schema
    )


def test_malformed_lines_match_reference_parser(spark):
    # Synthetic field values chosen to exercise parser edge cases.
    keys = [
        "1",
        "+7",
        "-0",
        " 12 ",
        '"3"',
        '" 4 "',
        "",
        "NA",
        "1.0",
        "1e3",
        "٣",
        "#1",
        "007",
    ]
    keys += [str(2**63), str(-(2**63))]
    numbers = ["1.", ".5", ".", "1e38", "1e39", "-1E-60", "1d", "0x10", "1\t", "1_0"]
    numbers += ["inf", "nan", "NaN", '"NULL"', " NA ", " "]
    strings = [
        '"a,b"',
        '"a""b"',
        '""',
        '""""',
        '" "',
        " x ",
        'a"b',
        '"a"b',
        '"a',
        "a\\",
        '"a\\"',
        " NA",
    ]
    strings += ["a\rb", "\0", "￿"]
    dates = [
        "2016-02-29",
        "2017-02-29",
        "2016-1-5",
        "2016-01-05T00",
        " 2016-12-31 ",
        "01/05/2016",
        "2016-01-05\r",
    ]
    dates += ["NULL", ""]
    rng = random.Random(1)

    def make_record():
        fields = (keys, numbers, strings, dates)
        return ",".join(
            rng.choice(field) if rng.random() < 0.5 else field[0] for field in fields
        )

    edge_cases = [
        None,
        "",
        "\r",
        " ",
        "parcelid,x",
        "parcelid",
        ",,,",
        f"1,2,{'x' * 200_000},",
    ]
    lines = [
        ("file", line)
        for line in [
            *edge_cases,
            *(make_record() + suffix for suffix in ["", "", "\r", ",", ""] * 600),
        ]
    ]
    schema = StructType.fromDDL("parcelid bigint, amount float, note string, day date")
    parsed_df = parse_lines(
        spark.createDataFrame(lines, "file_name string, line_text string"), schema
    )
    assert Counter(map(tuple, parsed_df.collect())) == expected_rows(lines, schema)


def test_rerun_reuses_only_completed_load_of_same_files(spark, tmp_path):
    def write_lines(lines, part):
        table = pa.table({"file_name": ["a.csv"] * len(lines), "line_text": lines})
        return write_tables(tmp_path, {"transaction_lines": table}, part)

    def run_ingestion():
        return (
            ingest_transaction_files(spark, folder).count(),
            stored_folders(spark, "transaction_lines")[-1],
        )

    folder = write_lines(["1,0.5,2016-01-01", "broken"], part=0)
    _, first_path = run_ingestion()
    assert run_ingestion() == (2, first_path)
    assert pq.read_table(first_path / "outcome=loaded")["parcelid"].to_pylist() == [1]
    assert pq.read_table(first_path / "outcome=quarantined")[
        "rejected_line"
    ].to_pylist() == ["broken"]

    (first_path / "_FINISHED").unlink()
    count, rebuilt_path = run_ingestion()
    assert (count, rebuilt_path.parent) == (
        2,
        first_path.parent,
    ) and rebuilt_path != first_path

    write_lines(["2,,"], part=1)
    assert run_ingestion()[0] == 3


def test_ingests_csv_files_from_disk(spark, tmp_path: Path):
    (tmp_path / "sales.csv").write_bytes(
        b"parcelid,logerror,transactiondate\r\n5,-1e-2,2016-03-04\r\n6,x,\r\n"
    )
    rows = (
        ingest_transaction_files(spark, str(tmp_path), csv_path=str(tmp_path))
        .orderBy("valid")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ("sales.csv", False, None, None, None, "6,x,\r"),
        ("sales.csv", True, 5, -0.01, datetime.date(2016, 3, 4), None),
    ]


def test_import_creates_input_tables_in_file_order(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "900"})
    folder = str(tmp_path / "tables")
    sales_csv = tmp_path / "sales.csv"
    parcels_csv = tmp_path / "parcels.csv"
    sales_csv.write_text(
        "".join(f"{line % 3},{line},2016-01-01\n" for line in range(300)) + "broken\n"
    )
    parcels_csv.write_text(
        "".join(f"{parcel},{parcel}.1{',' * 54}\n" for parcel in (0, 1))
    )
    counts = import_year(
        spark, folder, 2016, str(sales_csv), str(parcels_csv)
    ).collect()
    assert list(map(tuple, counts)) == [
        ("transactions_2016", 300, 1),
        ("properties_2016", 2, 0),
    ]

    import_year(spark, folder, 2017, str(sales_csv), str(parcels_csv))
    rows = (
        assemble_training_table(spark, folder)
        .filter("source_year = 2017")
        .orderBy("row_id")
        .collect()
    )
    assert [row.logerror for row in rows] == list(range(300))
    assert [row.airconditioningtypeid for row in rows] == [0.1, 1.1, None] * 100


def test_import_fails_on_duplicate_parcel_id(spark, tmp_path):
    (tmp_path / "parcels.csv").write_text(f"7{',' * 55}\n" * 2)
    with pytest.raises(ValueError, match="parcel 7"):
        import_year(
            spark,
            str(tmp_path / "tables"),
            2016,
            "unread.csv",
            str(tmp_path / "parcels.csv"),
        )
    assert not (tmp_path / "tables").exists()


def test_import_template_deduplicates_parcels(spark, tmp_path):
    (tmp_path / "listed.csv").write_text(
        "ParcelId,201610,201611,201612,201710,201711,201712\n" + "5,0,0,0,0,0,0\n" * 2
    )
    assert import_template(
        spark, str(tmp_path), str(tmp_path / "listed.csv")
    ).collect() == [(5,)]
