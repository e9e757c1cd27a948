"""Tests for linking, ordering and validating tool calls. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from lotline.llm import jobs
from lotline.llm.json_schema import find_violations
from lotline.llm.tool_calls import link_tool_calls
from lotline.session import create_small_dataframe
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
)

SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "units": {"type": "array", "items": {"enum": ["c", 1, None]}, "maxItems": 3},
        "extra": {"type": "object", "additionalProperties": {"type": "boolean"}},
    },
    "required": ["city"],
    "additionalProperties": False,
}


def call(call_id, *depends_on, name="wait", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_transcript(spark, messages):
    schema = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
    messages_df = create_small_dataframe(spark, messages, schema).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "call", "step"], lit(1))
    )
    linked_df = link_tool_calls(messages_df, {"weather": SCHEMA, "wait": {}})
    assert "Python" not in get_physical_plan(linked_df)
    return linked_df.orderBy("conv_id", "turn", "step", "json").collect()


def test_results_follow_calls_in_dependency_order_as_canonical_json(spark):
    weather_call = call(
        "b", "a", name="weather", arguments='{ "days": 2.0,\n"city": "K\\u00f6ln" }'
    )
    question = (1, 0, "user", 'Rain, or "sun"?', None, None)
    results = [
        make_tool_result_message(1, 2, "b", "rain"),
        make_tool_result_message(1, 3, "a"),
    ]
    transcript = collect_transcript(
        spark,
        [*results, make_tool_call_message(1, 1, weather_call, call("a")), question],
    )
    assert [row.json for row in transcript] == [
        '{"content":"Rain, or \\"sun\\"?","role":"user","type":"message"}',
        '{"role":"assistant","type":"message"}',
        '{"arguments":{},"id":"a","name":"wait","role":"assistant","type":"call"}',
        '{"content":"done","id":"a","name":"wait","role":"tool","type":"result"}',
        '{"arguments":{"city":"Köln","days":2},"depends_on":["a"],"id":"b","name":"weather",'
        '"role":"assistant","type":"call"}',
        '{"content":"rain","id":"b","name":"weather","role":"tool","type":"result"}',
    ]
    assert not any(row.problems for row in transcript)


def test_calls_in_random_dag_are_topologically_sorted(spark):
    rng = random.Random(1)
    dependencies = {
        f"c{n}": [
            f"c{other}" for other in rng.sample(range(n), min(n, rng.randrange(3)))
        ]
        for n in range(80)
    }
    calls = [
        call(call_id, *dependencies[call_id])
        for call_id in rng.sample(list(dependencies), len(dependencies))
    ]
    order = [
        row.call_id
        for row in collect_transcript(spark, [make_tool_call_message(1, 0, *calls)])
        if row.kind == "call"
    ]
    assert sorted(order) == sorted(dependencies)
    assert all(
        order.index(dependency) < order.index(call_id)
        for call_id in dependencies
        for dependency in dependencies[call_id]
    )


def test_reports_validation_errors_and_drops_only_duplicate_messages(spark):
    messages = [
        (None, None, None, None, None, None),
        make_tool_call_message(None, 0, call("a")),
        make_tool_call_message(
            1, 0, call("a", "b"), call("b", "a"), call("c", "later"), call(None)
        ),
        make_tool_call_message(
            1,
            1,
            call("later", "c", name="weather", arguments={"city": 5}),
            call("a", name="other", arguments="{"),
        ),
        *[make_tool_result_message(1, 2, "c")] * 2,
        make_tool_result_message(1, 3, "c", "x" * 100_000),
        make_tool_result_message(2, 0, "c"),
        make_tool_result_message(2, 1, None),
        (2, 2, "assistant", "", "not a list", None),
    ]
    assert [
        (row.kind, row.call_id, *row.problems)
        for row in collect_transcript(spark, messages)
    ] == [
        ("message", None),
        ("message", None),
        ("call", "a", "missing_id"),
        ("message", None),
        ("call", "c", "unknown_dependency"),
        ("result", "c"),
        ("call", None, "missing_id"),
        ("call", "a", "dependency_cycle", "missing_result"),
        ("call", "b", "dependency_cycle", "missing_result"),
        ("message", None),
        ("call", "later", "$.city: type", "missing_result"),
        ("call", "a", "unknown_tool", "invalid_json", "duplicate_id", "missing_result"),
        ("result", "c", "duplicate_id"),
        ("result", "c", "orphan_result"),
        ("result", None, "missing_id"),
        ("message", None, "malformed_calls"),
    ]
    assert collect_transcript(spark, []) == []


def test_arguments_are_validated_against_each_json_schema_keyword(spark):
    cases = {
        '{"city": "Rome", "days": null, "units": ["c", 1.0, null], "extra": {"a": true}}': [],
        '{"city": null}': ["$.city: type"],
        '{"city": "r"}': ["$.city: minLength", "$.city: pattern"],
        '{"days": 0.5, "other": 1}': [
            "$.city: required",
            "$.days: minimum",
            "$.days: type",
            "$: additionalProperties",
        ],
        '{"city": "Rome", "days": "9"}': ["$.days: type"],
        '{"city": "Rome", "days": 8}': ["$.days: maximum"],
        '{"city": "Rome", "units": ["f", "1", 1, 1]}': [
            "$.units: maxItems",
            "$.units[]: enum",
        ],
        '{"city": "Rome", "extra": {"a": 0}}': ["$.extra.*: type"],
        "[]": ["$: type"],
    }
    violations_df = documents(spark, list(cases)).select(
        "doc_id", find_violations(parse_json("text"), SCHEMA).alias("broken")
    )
    assert [sorted(row.broken) for row in collect_sorted_by_id(violations_df)] == list(
        cases.values()
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json(lit("1")), {"oneOf": []})


def test_conversations_without_tool_columns_are_plain_messages(spark, supplied):
    kind_counts = (
        jobs.tool_transcripts(spark, supplied, {})
        .groupBy("kind", "problems")
        .count()
        .collect()
    )
    assert kind_counts == [
        (
            "message",
            [],
            spark.read.parquet(f"{supplied}/conversations.parquet").distinct().count(),
        )
    ]
