"""Format tool-use chats: link calls to their results, order and validate them, and serialise to canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. Its ``tool_calls`` may hold a JSON array of objects with
``id``, ``name``, ``arguments`` and ``depends_on``, a list of ids from the same or an earlier turn. A message with the
role ``tool`` is the result of the call referenced by its ``tool_call_id``.

Only built-in functions are used. Joins are keyed by call and no step collects a whole conversation, so conversations
can be any length. Identical messages are deduplicated. Nothing else is dropped: errors are reported in ``problems``.

==========================  ==========================================================================
``malformed_calls``         ``tool_calls`` is not a JSON array of objects
``unknown_tool``            no schema matches the call's name
``invalid_json``            unparseable arguments, kept as a string; missing ones default to ``{}``
``$.path: keyword``         the arguments violate the tool's schema
``dependency_cycle``        the call is in or downstream of a cycle, and sorts last in its message
``unknown_dependency``      a dependency id matches no call in this or an earlier turn
``missing_id``              the call or result, or its conversation, has no id
``duplicate_id``            an earlier call, or an earlier result, has the same id
``missing_result``          the call has no matching result
``orphan_result``           the result has no matching call
==========================  ==========================================================================
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from lotline.llm.expressions import index_range, let, named_struct
from lotline.llm.json_schema import find_violations
from lotline.operators.lookup import Lookup
from lotline.session import materialize

RESULT_ROLE = "tool"

_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_CALL_KEY = ["conv_id", "call_id"]
_POSITION_AND_NAME_COLUMNS = ("turn", "step", "name")


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message, call and result, validating arguments against each tool's JSON Schema.

    Sorting by ``conv_id``, ``turn`` and ``step`` gives the transcript: a message, then its calls in dependency order
    (ties keep their input order), each followed by its result. An unlinked result keeps its own turn.
    ``kind`` identifies the row type. ``json`` has sorted keys, no whitespace and no null fields.
    """
    events = materialize(_extract_events(messages, schemas))
    canonical = named_struct(
        arguments=parse_json("arguments"),
        content=col("content"),
        depends_on=when(size("depends_on") > 0, col("depends_on")),
        id=col("call_id"),
        name=coalesce("call_name", "name"),
        role=col("role"),
        type=col("kind"),
    )
    linked = Lookup.of(_resolve_and_validate_links(events)).attach(events, ["event"])
    return linked.select(
        "conv_id",
        when(col("call_step").isNotNull(), col("call_turn"))
        .otherwise(col("turn"))
        .alias("turn"),
        coalesce(col("call_step") + 1, "step").alias("step"),
        "kind",
        "call_id",
        concat("problems", coalesce("link_problems", array())).alias("problems"),
        to_json(canonical, {"ignoreNullFields": "true"}).alias("json"),
    )


def _extract_events(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return one row with a unique event id per message and per call, applying the checks local to a message."""
    deduplicated = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    ).distinct()
    parsed = deduplicated.withColumn(
        "calls", array_compact(from_json("tool_calls", _CALLS_SCHEMA))
    )
    # Prepend a null as a placeholder for the message itself.
    sorted_calls = array_prepend(
        let(coalesce("calls", array()), _sort_topologically), None
    )
    df = parsed.withColumn(
        "malformed", col("tool_calls").isNotNull() & col("calls").isNull()
    )
    df = df.select("*", posexplode(sorted_calls).alias("place", "call"))
    df = df.withColumn("value", try_parse_json(coalesce("call.arguments", lit("{}"))))

    is_call = col("place") > 0
    is_result = col("role") == RESULT_ROLE
    name = col("call.name")
    args = col("value")
    raw_args = col("call.arguments").cast("variant")
    flags = _active_flag_names(
        malformed_calls=col("malformed"),
        unknown_tool=is_call & ~coalesce(name.isin(list(schemas)), lit(False)),
        invalid_json=args.isNull(),
        dependency_cycle=col("call.cyclic"),
    )
    violations = [
        when((name == tool) & args.isNotNull(), find_violations(args, schema))
        for tool, schema in schemas.items()
    ]
    return df.select(
        monotonically_increasing_id().alias("event"),
        "conv_id",
        "turn",
        greatest(2 * col("place") - 1, lit(0)).alias("step"),
        "role",
        when(is_call, "call")
        .when(is_result, "result")
        .otherwise("message")
        .alias("kind"),
        when(is_call, col("call.id"))
        .when(is_result, col("tool_call_id"))
        .alias("call_id"),
        "call.name",
        when(is_call, to_json(coalesce(args, raw_args))).alias("arguments"),
        "call.depends_on",
        when(~is_call, col("text")).alias("content"),
        concat(flags, coalesce(*violations, array())).alias("problems"),
    )


def _sort_topologically(calls: Column) -> Column:
    """Topologically sort one message's calls, one dependency layer at a time (Kahn, 1962)."""

    def get_dependencies(i: Column) -> Column:
        return array_compact(coalesce(calls[i]["depends_on"], array()))

    def add_next_layer(state: Column, _: Column) -> Column:
        pending = state["waiting"]
        pending_ids = array_compact(transform(pending, lambda i: calls[i]["id"]))
        ready = let(
            pending_ids,
            lambda ids: F.filter(
                pending, lambda i: ~arrays_overlap(get_dependencies(i), ids)
            ),
        )
        next_state = let(
            ready,
            lambda layer: named_struct(
                placed=concat(state["placed"], layer),
                waiting=array_except(pending, layer),
                finished=size(layer) == 0,
            ),
        )
        return when(state["finished"], state).otherwise(next_state)

    def get_calls(indices: Column, cyclic: bool) -> Column:
        def normalize_call(i: Column) -> Column:
            normalized = calls[i].withField(
                "depends_on", sort_array(array_distinct(get_dependencies(i)))
            )
            return normalized.withField("cyclic", lit(cyclic))

        return transform(indices, normalize_call)

    indices = index_range(size(calls))
    initial = named_struct(
        placed=index_range(lit(0)), waiting=indices, finished=lit(False)
    )
    return aggregate(
        indices,
        initial,
        add_next_layer,
        lambda acc: concat(
            get_calls(acc["placed"], False), get_calls(acc["waiting"], True)
        ),
    )


def _resolve_and_validate_links(events: DataFrame) -> DataFrame:
    """Return matched results with their call's position and name, plus any events with link problems.

    These joins only carry ids. Message content is not shuffled unless the output is too large to broadcast.
    """
    has_key = col("conv_id").isNotNull() & col("call_id").isNotNull()
    # Rows with a null join key would skew into a single task, so they bypass the join.
    linked = events.filter(has_key).join(
        _join_calls_to_results(events).hint("shuffle_hash"), _CALL_KEY, "left"
    )
    df = linked.unionByName(
        events.filter(~has_key & (col("kind") != "message")), allowMissingColumns=True
    )

    is_call = col("kind") == "call"
    is_first = col("event") == when(is_call, col("call.event")).otherwise(
        col("result.event")
    )
    call_columns = [
        when(~is_call & is_first, col(f"call.{name}")).alias(f"call_{name}")
        for name in _POSITION_AND_NAME_COLUMNS
    ]
    problems = _active_flag_names(
        unknown_dependency=col("unmet"),
        missing_id=~has_key,
        duplicate_id=~is_first,
        missing_result=is_call & has_key & col("result").isNull(),
        orphan_result=~is_call & has_key & col("call").isNull(),
    )
    validated = df.join(_find_unmet_dependencies(events), "event", "left")
    validated = validated.select(
        "event", *call_columns, problems.alias("link_problems")
    )
    return validated.filter(col("call_step").isNotNull() | (size("link_problems") > 0))


def _get_earliest_events(events: DataFrame, kind: str) -> DataFrame:
    """Return the earliest ``kind`` event per call key, as a struct named after the kind. A content hash breaks ties."""
    earliest = F.min(
        struct(
            *_POSITION_AND_NAME_COLUMNS,
            xxhash64("arguments", "depends_on", "content", "role"),
            "event",
        )
    )
    return (
        events.filter(col("kind") == kind)
        .dropna(subset=_CALL_KEY)
        .groupBy(*_CALL_KEY)
        .agg(earliest.alias(kind))
    )


def _join_calls_to_results(events: DataFrame) -> DataFrame:
    """Full outer join calls to results, with both sides deduplicated to one row per call key."""
    return _get_earliest_events(events, "call").join(
        _get_earliest_events(events, "result").hint("shuffle_hash"), _CALL_KEY, "full"
    )


def _find_unmet_dependencies(events: DataFrame) -> DataFrame:
    """Find calls with a dependency that matches no call in the same or an earlier turn of the conversation."""
    dependencies = events.dropna(subset="conv_id").select(
        "event", "conv_id", "turn", explode("depends_on").alias("call_id")
    )
    joined = dependencies.join(
        _get_earliest_events(events, "call").hint("shuffle_hash"), _CALL_KEY, "left"
    )
    unmet = joined.filter(col("call").isNull() | (col("call.turn") > col("turn")))
    return unmet.select("event", lit(True).alias("unmet")).distinct()


def _active_flag_names(**flags: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in flags.items()])
    )
