"""Format chat logs with tool calls as canonical JSON, using only built-in Spark functions.

A log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. An assistant
turn may contain any number of tool calls, and a ``tool`` turn contains one result::

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"page": 2}, "depends_on": ["a"]}</tool_call>
    {"id": "b", "content": ...}

Calls and results are hash-joined on conversation and call id. Calls are sorted topologically, so each comes after
its dependencies and is followed by its result. Arguments are validated against the tool schemas. Invalid messages
are never dropped; their validation errors are listed in ``problems``.

Canonical JSON has no whitespace, and its keys are sorted recursively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from claimgauge.llm.expressions import let, build_struct, text_or_empty
from claimgauge.llm.json_schema import violations
from claimgauge.llm.positions import split_by_group_size, with_positions
from claimgauge.operators.joins import join_null_safe, union_by_name
from claimgauge.sources.scratch import materialize

OPEN, CLOSE = "<tool_call>", "</tool_call>"
ROLES = ("system", "user", "assistant", "tool")
CALL_JOIN_KEYS = ["conv_id", "call_id"]


def format_messages(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text message, tool call and tool result.

    The output columns are ``conv_id``, ``turn``, ``step``, ``role``, ``call_id``, ``json`` and ``problems``.
    ``tools`` has each tool's ``name`` and its ``parameters`` as a JSON Schema; duplicate names resolve to the
    lexicographically smallest schema. Sort by turn and step for message order; a linked result takes its call's turn.

    A call and result are linked if their id has exactly one of each and the result does not precede the call.
    Calls in or downstream of a dependency cycle come last in their turn. Null text is treated as empty, null turns
    sort first, a null ``conv_id`` is treated as a regular conversation, and duplicate rows are preserved.
    """
    role = col("role")
    turns = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        role,
        text_or_empty("text").alias("text"),
    )
    has_calls = role.eqNullSafe("assistant") & col("text").contains(OPEN)
    calls = materialize(
        _validate_tool_calls(_extract_tool_calls(turns.filter(has_calls)), tools)
    )
    results = _parse_tool_results(turns.filter(role == "tool"))
    call_lookup = materialize(_build_call_lookup(calls, results))
    text_messages = _build_text_messages(
        turns.filter(~role.eqNullSafe("tool")), has_calls
    )
    return union_by_name(
        [
            text_messages,
            _build_call_messages(calls, call_lookup),
            _build_result_messages(results, call_lookup),
        ]
    )


def build_transcripts(messages: DataFrame, messages_per_part: int = 4096) -> DataFrame:
    """Aggregate formatted messages into one ``json`` array per conversation, with counts and ``problems``.

    To bound row size, a new ``part`` starts after ``messages_per_part`` messages, or one more if that keeps a
    result with its call. Concatenating the parts in order gives the full transcript. Messages with duplicate turn
    numbers are ordered by step, id and content.
    """
    sort_cols = ["turn", "place", "call_id", "step", "json"]
    keyed_messages = messages.withColumn("place", ceil(col("step") / 2)).select(
        "conv_id", "problems", *sort_cols
    )
    short_convs, long_convs = split_by_group_size(
        keyed_messages, "conv_id", messages_per_part
    )
    parts = short_convs.withColumn("part", lit(0).cast("long"))
    if long_convs is not None:
        is_linked_result = (col("step") > 0) & (col("step") % 2 == 0)
        part = floor(
            (col("position") - is_linked_result.cast("int")) / messages_per_part
        )
        parts = union_by_name(
            [
                parts,
                with_positions(long_convs, "conv_id", sort_cols).withColumn(
                    "part", part
                ),
            ]
        )
    sorted_json = sort_array(collect_list(struct(*sort_cols)))["json"]
    return parts.groupBy("conv_id", "part").agg(
        count("*").alias("n_messages"),
        count_if(col("step") % 2 == 1).alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def _build_messages(
    df: DataFrame,
    turn: Column,
    step: Column,
    fields: dict[str, Column],
    problems: Column,
) -> DataFrame:
    json = to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )
    call_id = fields.get("id", lit(None).cast("string"))
    messages = df.select("conv_id", turn, step, fields["role"], call_id, json, problems)
    return messages.toDF(
        "conv_id", "turn", "step", "role", "call_id", "json", "problems"
    )


def _get_flag_names(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.filter(
        array(*(when(condition, name) for name, condition in conditions.items())),
        lambda name: name.isNotNull(),
    )


def _split_on_call_tags() -> Column:
    return let(
        split("text", OPEN), lambda fragments: F.slice(fragments, 2, size(fragments))
    )


def _build_text_messages(turns: DataFrame, has_calls: Column) -> DataFrame:
    """Build a message per turn with tool calls stripped. An unclosed call extends to the next call or end of text."""

    def get_text_after_call(fragment: Column) -> Column:
        return substr(
            fragment, length(substring_index(fragment, CLOSE, 1)) + len(CLOSE) + 1
        )

    text_without_calls = concat(
        substring_index("text", OPEN, 1),
        array_join(transform(_split_on_call_tags(), get_text_after_call), ""),
    )
    content = when(has_calls, btrim(text_without_calls, lit(" \t\r\n"))).otherwise(
        col("text")
    )
    problems = _get_flag_names(
        unknown_role=~col("role").isin(*ROLES).eqNullSafe(True), no_turn=isnull("turn")
    )
    return _build_messages(
        turns, col("turn"), lit(0), {"role": col("role"), "content": content}, problems
    )


def _extract_tool_calls(turns: DataFrame) -> DataFrame:
    """Explode turns into one row per call, assigning odd ``step`` numbers in topological order within each turn."""

    def parse_call(raw_json: Column) -> Column:
        def extract_fields(call: Column) -> Column:
            def get_field(name: str, data_type: str = "string") -> Column:
                return try_variant_get(call, f"$.{name}", data_type)

            dependencies = coalesce(
                get_field("depends_on", "array<string>"), array(get_field("depends_on"))
            )
            return struct(
                get_field("id").alias("call_id"),
                get_field("name").alias("name"),
                # Reading as a string handles arguments logged as either an object or a JSON-encoded string.
                coalesce(get_field("arguments"), lit("{}")).alias("arguments"),
                array_distinct(
                    F.filter(dependencies, lambda dep: dep.isNotNull())
                ).alias("depends_on"),
                when(
                    get_field("id").isNull() | get_field("name").isNull(), raw_json
                ).alias("malformed"),
            )

        return let(try_parse_json(raw_json), extract_fields)

    parsed_calls = transform(
        _split_on_call_tags(),
        lambda fragment: parse_call(substring_index(fragment, CLOSE, 1)),
    )
    sorted_calls = turns.select(
        "conv_id",
        "turn",
        posexplode(let(parsed_calls, _sort_calls_topologically)).alias("place", "call"),
    )
    return sorted_calls.select(
        "conv_id", "turn", (2 * col("place") + 1).alias("step"), "call.*"
    )


def _validate_tool_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call's arguments against its tool schema, adding ``has_schema`` and ``violations`` columns."""
    schemas = tools.groupBy("name").agg(
        coalesce(F.min("parameters"), lit("{}")).alias("schema")
    )
    has_schema = isnotnull("schema")
    arguments = try_parse_json("arguments")
    can_validate = has_schema & isnull("malformed") & arguments.isNotNull()
    schema_violations = when(
        can_validate, violations(arguments, try_parse_json("schema"))
    )
    joined = calls.join(materialize(schemas), "name", "left")
    return joined.select(
        *calls.columns,
        has_schema.alias("has_schema"),
        schema_violations.alias("violations"),
    )


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort a turn's calls by :func:`_compute_topological_levels`. Unresolved calls go last, flagged ``in_cycle``.

    A dependency on an id that is duplicated within the turn resolves to the first call with that id.
    """

    def resolve_dependencies(call_ids: Column) -> Column:
        def get_dependency_indices(call: Column) -> Column:
            return array_remove(
                transform(call["depends_on"], lambda dep: _index_of(call_ids, dep)), -1
            )

        return transform(calls, get_dependency_indices)

    def reorder_calls(sorted_indices: Column) -> Column:
        order = array_union(sorted_indices, transform(calls, lambda _, index: index))
        return transform(
            order,
            lambda index, position: calls[index].withField(
                "in_cycle", position >= size(sorted_indices)
            ),
        )

    return let(
        let(let(calls["call_id"], resolve_dependencies), _compute_topological_levels),
        reorder_calls,
    )


def _compute_topological_levels(needs: Column) -> Column:
    """Return call indices sorted level by level with Kahn's algorithm, preserving input order within each level.

    ``needs`` holds each call's dependency indices. Each level checks only the dependents of the previous level,
    and the remaining iterations are no-ops once a level is empty.
    """

    def gather_neighbours(indices: Column, adjacency: Column) -> Column:
        return flatten(transform(indices, lambda index: adjacency[index]))

    def traverse(dependents: Column) -> Column:
        def advance_level(state: Column, _: Column) -> Column:
            def filter_ready(candidates: Column) -> Column:
                unmet_deps = array_except(
                    gather_neighbours(candidates, needs), state["placed"]
                )
                return sort_array(
                    array_except(candidates, gather_neighbours(unmet_deps, dependents))
                )

            next_level = let(
                array_distinct(gather_neighbours(state["wave"], dependents)),
                filter_ready,
            )
            next_state = let(
                next_level, lambda level: append_level(state["placed"], level)
            )
            return when(size(state["wave"]) > 0, next_state).otherwise(state)

        def append_level(sorted_indices: Column, level: Column) -> Column:
            return build_struct(placed=concat(sorted_indices, level), wave=level)

        roots = array_compact(
            transform(needs, lambda deps, index: when(size(deps) == 0, index))
        )
        return aggregate(needs, append_level(array(), roots), advance_level)["placed"]

    return let(_find_dependents(needs), traverse)


def _find_dependents(needs: Column) -> Column:
    """Return the indices of each call's dependents by slicing an edge list sorted by dependency."""

    def group_dependents(edges: Column) -> Column:
        def slice_dependents(index: Column) -> Column:
            start = _index_of(edges["needed"], index)
            offset_from_end = _index_of(edges["backwards"], index)
            return when(
                start >= 0,
                F.slice(
                    edges["by"], start + 1, size(edges["by"]) - offset_from_end - start
                ),
            )

        return transform(
            needs, lambda _, index: coalesce(slice_dependents(index), array())
        )

    def to_struct_of_arrays(edges: Column) -> Column:
        return build_struct(
            by=edges["by"], needed=edges["need"], backwards=reverse(edges["need"])
        )

    edges_by_call = transform(
        needs,
        lambda deps, index: transform(
            deps, lambda dep: build_struct(need=dep, by=index)
        ),
    )
    return let(
        let(sort_array(flatten(edges_by_call)), to_struct_of_arrays), group_dependents
    )


def _index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value``, or -1 if it is not found."""
    return array_position(values, value).cast("int") - 1


def _parse_tool_results(turns: DataFrame) -> DataFrame:
    return turns.withColumn(
        "call_id", try_variant_get(try_parse_json("text"), "$.id", "string")
    )


def _build_call_lookup(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Build a lookup with one row per join key, so that duplicate call ids cannot cause join fan-out."""
    is_call = col("step").isNotNull()
    calls_and_results = union_by_name(
        [
            calls.select(*CALL_JOIN_KEYS, "turn", "step", "name"),
            results.select(*CALL_JOIN_KEYS, "turn"),
        ]
    ).dropna(subset="call_id")
    call_lookup = calls_and_results.groupBy(*CALL_JOIN_KEYS).agg(
        count_if(is_call).alias("calls"),
        count_if(~is_call).alias("results"),
        F.min(when(is_call, col("turn"))).alias("call_turn"),
        F.min(when(~is_call, col("turn"))).alias("result_turn"),
        F.min("step").alias("call_step"),
        F.min("name").alias("tool"),
    )
    problems = _get_flag_names(
        no_call=col("calls") == 0,
        no_result=col("results") == 0,
        repeated_call=col("calls") > 1,
        repeated_result=col("results") > 1,
        result_before_call=col("result_turn") < col("call_turn"),
    )
    return call_lookup.select(
        *CALL_JOIN_KEYS,
        "call_turn",
        "call_step",
        "tool",
        problems.alias("link_problems"),
    )


def _build_call_messages(calls: DataFrame, call_lookup: DataFrame) -> DataFrame:
    # Turns are never reordered, so a cross-turn dependency is met if it points to an earlier turn.
    caller_keys = [*CALL_JOIN_KEYS, "turn", "step"]
    dependencies = calls.select(
        "conv_id",
        struct(*caller_keys).alias("caller"),
        explode("depends_on").alias("call_id"),
    )
    is_unmet = isnull("call_step") | (col("call_turn") > col("caller.turn"))
    unmet_deps = (
        join_null_safe(dependencies, call_lookup, CALL_JOIN_KEYS, "left")
        .filter(is_unmet)
        .select("caller.*", lit(True).alias("is_unmet"))
    )
    calls = join_null_safe(
        join_null_safe(calls, call_lookup, CALL_JOIN_KEYS, "left"),
        materialize(unmet_deps.distinct()),
        caller_keys,
        "left",
    )

    is_well_formed = isnull("malformed")
    arguments = try_parse_json("arguments")
    fields = {
        "role": lit("tool_call"),
        "id": col("call_id"),
        "name": col("name"),
        "arguments": when(
            is_well_formed, coalesce(arguments, col("arguments").cast("variant"))
        ),
        "depends_on": when(size("depends_on") > 0, sort_array("depends_on")),
        "content": col("malformed"),
    }
    call_problems = _get_flag_names(
        malformed_call=~is_well_formed,
        malformed_arguments=arguments.isNull(),
        unknown_tool=is_well_formed & ~col("has_schema"),
        cyclic_dependency=col("in_cycle"),
        unmet_dependency=col("is_unmet"),
    )
    problems = concat(
        call_problems,
        *(coalesce(col_name, array()) for col_name in ("link_problems", "violations")),
    )
    return _build_messages(calls, col("turn"), col("step"), fields, problems)


def _build_result_messages(results: DataFrame, call_lookup: DataFrame) -> DataFrame:
    is_linked = size("link_problems") == 0
    is_well_formed = isnotnull("call_id")
    content = when(
        is_well_formed, try_variant_get(try_parse_json("text"), "$.content", "variant")
    )
    fields = {
        "role": col("role"),
        "id": col("call_id"),
        "name": when(is_linked, col("tool")),
        "content": coalesce(content, col("text").cast("variant")),
    }
    turn = when(is_linked, col("call_turn")).otherwise(col("turn"))
    step = when(is_linked, col("call_step") + 1).otherwise(0)
    problems = coalesce("link_problems", array(lit("malformed_result")))
    return _build_messages(
        join_null_safe(results, call_lookup, CALL_JOIN_KEYS, "left"),
        turn,
        step,
        fields,
        problems,
    )
