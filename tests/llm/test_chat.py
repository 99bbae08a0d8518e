"""Tests for chat formatting and tool call validation. All conversations and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from claimgauge.llm.chat import format_messages, build_transcripts
from claimgauge.llm.json_schema import violations
from claimgauge.llm.queries import chat_transcripts
from claimgauge.session import configured
from claimgauge.sources.scratch import materialize
from tests.llm.support import uses_python_udf, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id string, turn long, role string, text string"
SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "type": "array",
            "items": {"properties": {"by": {"enum": ["bus", 2]}}, "required": ["by"]},
        },
    },
}


def call(call_id, *depends_on, name="trip", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"city": "Oslo"},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content="done"):
    return json.dumps({"id": call_id, "content": content})


CONVERSATIONS = {
    "linked": [
        ("user", 'Plan a "trip" é'),
        (
            "assistant",
            "On it. "
            + call("c", "b", "a")
            + call("b", "a")
            + "Wait."
            + call("a")
            + call("d")
            + "\n",
        ),
        *(
            ("tool", result(name, {"z": 1, "a": [{"y": None, "b": 2}]}))
            for name in "dcba"
        ),
        ("assistant", call("e", "c", arguments='{"days": 2, "city": "Rome"}')),
        ("tool", result("e")),
    ],
    "cyclic_dependency": [
        ("assistant", call("a", "b") + call("b", "a")),
        ("tool", result("a")),
        ("tool", result("b")),
    ],
    "unmet_dependency": [
        ("assistant", call("a", "b")),
        ("assistant", call("b")),
        *(("tool", result(n)) for n in "ab"),
    ],
    "no_result": [("assistant", call("a"))],
    "no_call": [("tool", result("a"))],
    "repeated_call": [("assistant", call("a") + call("a")), ("tool", result("a"))],
    "repeated_result": [
        ("assistant", call("a")),
        ("tool", result("a")),
        ("tool", result("a")),
    ],
    "result_before_call": [("tool", result("a")), ("assistant", call("a"))],
    "unknown_tool": [("assistant", call("a", name="other")), ("tool", result("a"))],
    "$.city: type": [
        ("assistant", call("a", arguments={"city": 5})),
        ("tool", result("a")),
    ],
    "malformed_arguments": [
        ("assistant", call("a", arguments="{oops")),
        ("tool", result("a")),
    ],
    "malformed_call": [("assistant", "<tool_call>{never closed")],
    "malformed_result": [("tool", None), ("tool", "[1, 2]")],
    "unknown_role": [(None, None), ("narrator", "x" * 200_000)],
}


@pytest.fixture(scope="module")
def tools(spark):
    return table(
        spark,
        [("trip", json.dumps(SCHEMA))] * 2 + [(None, None)],
        "name string, parameters string",
    )


@pytest.fixture(scope="module")
def formatted(spark, tools):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in CONVERSATIONS.items()
        for turn, message in enumerate(turns)
    ]
    transcripts_df = build_transcripts(
        format_messages(
            with_conflicting_columns(
                table(spark, rows, TURNS_SCHEMA), "step", "json", "name"
            ),
            tools,
        )
    )
    assert not uses_python_udf(transcripts_df)
    return {row.conv_id: row for row in transcripts_df.collect()}


def test_orders_calls_by_dependency_with_result_after_each_call(formatted):
    row = formatted["linked"]
    messages = json.loads(row.json)
    assert "".join(message.get("id", "-") for message in messages) == "--aaddbbcc-ee"
    assert [message["role"] for message in messages[:4]] == [
        "user",
        "assistant",
        "tool_call",
        "tool",
    ]
    assert messages[1]["content"] == "On it. Wait."
    assert messages[3] == {
        "content": {"a": [{"b": 2, "y": None}], "z": 1},
        "id": "a",
        "name": "trip",
        "role": "tool",
    }
    assert messages[-2]["arguments"] == {"city": "Rome", "days": 2}
    assert (row.n_messages, row.n_calls, row.problems) == (13, 5, [])


def test_json_is_canonical(formatted):
    for row in formatted.values():
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


@pytest.mark.parametrize("problem", list(CONVERSATIONS)[1:])
def test_reports_each_problem_without_dropping_messages(formatted, problem):
    n_calls = sum(
        (text or "").count("<tool_call>") for _, text in CONVERSATIONS[problem]
    )
    assert formatted[problem].problems == [problem]
    assert formatted[problem].n_messages == len(CONVERSATIONS[problem]) + n_calls


def test_validates_arguments_recursively(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "stops": [{"by": "bus"}, {"by": 2, "more": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"city": null, "days": 1.5}': ["$.city: type", "$.days: type"],
        '{"city": "O", "days": 9, "x": 1}': [
            "$.city: minLength",
            "$.days: maximum",
            "$.x: unexpected",
        ],
        '{"city": "Llanfairpwll", "days": 0}': ["$.city: maxLength", "$.days: minimum"],
        '{"stops": [{"by": "2"}, {}]}': [
            "$.city: required",
            "$.stops[0].by: enum",
            "$.stops[1].by: required",
        ],
        "[1]": ["$: type"],
    }
    df = table(spark, [(text,) for text in cases], "text string")
    violations_df = df.select(
        "text", violations(parse_json("text"), parse_json(lit(json.dumps(SCHEMA))))
    )
    assert dict(violations_df.collect()) == cases


def test_handles_refs_combinators_and_malformed_schemas(spark):
    node_schema = {
        "properties": {
            "tag": {"const": "n"},
            "next": {"anyOf": [{"$ref": "#/$defs/a~1node"}, {"type": "null"}]},
        }
    }
    linked_list_schema = {
        "$defs": {"a/node": node_schema | {"type": "object"}},
        "$ref": "#/$defs/a~1node",
        "title": "List",
    }
    one_of_schema = {
        "oneOf": [{"type": "integer"}, {"exclusiveMinimum": 2}],
        "not": {"anyOf": [{"const": 1}, {"const": 9.5}]},
    }
    cases = [
        (
            linked_list_schema,
            {"tag": "n", "next": {"next": {"tag": "n", "next": None}}},
            [],
        ),
        (
            linked_list_schema,
            {"tag": "x", "next": {"next": {"tag": "y"}}},
            ["$.next: anyOf", "$.tag: const"],
        ),
        *(
            (one_of_schema, value, expected)
            for value, expected in {
                2: [],
                2.5: [],
                3: ["$: oneOf"],
                1: ["$: not"],
            }.items()
        ),
        (
            {"items": {"pattern": "^a+$"}, "maxItems": 2},
            ["aa", "ab", 3],
            ["$: maxItems", "$[1]: pattern"],
        ),
        (
            {"allOf": [{"minItems": 1}, {"$ref": "#/allOf/0"}, True]},
            [],
            ["$: minItems"],
        ),
        (
            {"anyOf": [True, {"multipleOf": 2}]},
            3,
            ["$: unsupported_keyword multipleOf"],
        ),
        *(
            (malformed, "a", ["$: malformed_schema"])
            for malformed in ({"pattern": "("}, {"$ref": "#"}, {"$ref": "#/no"})
        ),
        *(
            (malformed, "a", ["$: malformed_schema"])
            for malformed in ({"minimum": "x"}, {"$ref": "other.json"}, [1], None)
        ),
    ]
    rows = [
        (n, schema and json.dumps(schema), json.dumps(value))
        for n, (schema, value, _) in enumerate(cases)
    ]
    df = table(spark, rows, "number int, schema string, value string")
    violations_df = df.select(
        "number", violations(parse_json("value"), parse_json("schema"))
    )
    assert dict(violations_df.collect()) == {
        n: case[-1] for n, case in enumerate(cases)
    }


def reference_call_order(dependencies):
    """Topologically sort one turn's call IDs level by level and return (order, has_cycle).

    Calls blocked by a cycle come last.
    """
    order, pending = [], dict(dependencies)
    while ready := [
        call_id for call_id, deps in pending.items() if not pending.keys() & deps
    ]:
        order += ready
        pending = {
            call_id: deps for call_id, deps in pending.items() if call_id not in ready
        }
    return order + list(pending), bool(pending)


def test_call_order_matches_reference_for_random_and_deep_graphs(spark, tools):
    rng, graphs = random.Random(0), {}
    for graph_index in range(100):
        call_ids = rng.sample("abcdefghij", rng.randrange(1, 10))
        graphs[str(graph_index)] = {
            call_id: rng.choices(call_ids, k=rng.choice([0, 0, 1, 2]))
            for call_id in call_ids
        }
    expected = {
        conv_id: reference_call_order(graph) for conv_id, graph in graphs.items()
    }
    call_ids = [f"c{n}" for n in range(5000)]
    graphs["chain"] = {
        call_id: call_ids[n + 1 : n + 2] for n, call_id in enumerate(call_ids)
    }
    graphs["ring"] = {call_id: [call_ids[n - 1]] for n, call_id in enumerate(call_ids)}
    expected |= {"chain": (call_ids[::-1], False), "ring": (call_ids, True)}

    texts = {
        conv_id: "".join(call(call_id, *deps) for call_id, deps in graph.items())
        for conv_id, graph in graphs.items()
    }
    rows = [(conv_id, 0, "assistant", text) for conv_id, text in texts.items()]
    transcripts = build_transcripts(
        format_messages(table(spark, rows, TURNS_SCHEMA), tools), 10_000
    ).collect()
    actual_order = {
        row.conv_id: [message["id"] for message in json.loads(row.json)[1:]]
        for row in transcripts
    }
    assert {
        row.conv_id: (actual_order[row.conv_id], "cyclic_dependency" in row.problems)
        for row in transcripts
    } == expected


def test_splits_oversized_conversations_into_consecutive_bounded_parts(spark, tools):
    rows = [("long", turn, "user", str(turn)) for turn in range(100)]
    rows += [("sparse", turn, "user", "hello") for turn in (0, 1000, 2000)]
    rows += [(None, None, "user", str(n % 150)) for n in range(300)]
    rows += [
        ("tools", n % 7, "assistant", call(f"a{n}") + call(f"b{n}"))
        for n in range(1000)
    ]
    rows += [
        ("tools", 9, "tool", result(f"{prefix}{n}"))
        for n in range(1000)
        for prefix in "ab"
    ]
    messages_df = materialize(format_messages(table(spark, rows, TURNS_SCHEMA), tools))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = build_transcripts(messages_df, 30).orderBy("part").collect()
    reassembled = {}
    for part in parts:
        part_messages = json.loads(part.json)
        reassembled.setdefault(part.conv_id, []).extend(part_messages)
        assert len(part_messages) == part.n_messages <= 31
        assert all(
            part_messages[n + 1]["id"] == message["id"]
            for n, message in enumerate(part_messages)
            if message["role"] == "tool_call"
        )
    assert reassembled == {
        row.conv_id: json.loads(row.json)
        for row in build_transcripts(messages_df, 10_000).collect()
    }
    assert [message["content"] for message in reassembled["long"]] == [
        str(turn) for turn in range(100)
    ]
    assert (
        len(reassembled["tools"]),
        len(reassembled[None]),
        sum(part.conv_id == "sparse" for part in parts),
    ) == (5000, 300, 1)


def test_chat_transcripts_uses_tools_table_from_source_directory(spark, tmp_path):
    conversations_df = table(
        spark,
        [("a", 0, "assistant", call("x")), ("a", 1, "tool", result("x"))],
        TURNS_SCHEMA,
    )
    conversations_df.write.parquet(str(tmp_path / "conversations.parquet"))
    table(spark, [("trip", "{broken")], "name string, parameters string").write.parquet(
        str(tmp_path / "tools.parquet")
    )
    assert chat_transcripts(spark, str(tmp_path)).first().problems == [
        "$: malformed_schema"
    ]


def test_empty_tables(spark, tools):
    assert (
        build_transcripts(
            format_messages(table(spark, [], TURNS_SCHEMA), tools.limit(0))
        ).collect()
        == []
    )
