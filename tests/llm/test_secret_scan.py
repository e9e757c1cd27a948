"""Tests for secret scanning against pure-Python regex and entropy reference implementations."""

import hashlib
import math
import random
import re
from collections import Counter

import pandas as pd
import pytest

from lotline.llm import jobs
from tests.llm.samples import documents, get_physical_plan
from tests.support import to_sorted_pandas

# All keys and passwords in this file are dummy test values.
RANDOM_KEY = "q7Zx2LmN9vB4tR8kW1yHc5Jd"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"

REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def test_secret_scan_job_counts_and_hashes_known_pattern_spans_without_python_udfs(
    spark, supplied
):
    spans_df = jobs.secret_spans(spark, supplied)
    assert "Python" not in get_physical_plan(spans_df)
    actual = to_sorted_pandas(spans_df, "doc_id").merge(
        pd.read_parquet(f"{supplied}/documents.parquet")
    )
    assert actual["n_assign"].sum() > 0
    for row in actual.itertuples():
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(row.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(kind in span for span in expected_spans) for kind in REFERENCE_RULES
        ]
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)
