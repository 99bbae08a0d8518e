"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest

from claimgauge.llm.edit_lattice import format_audit, find_min_cost_edits
from claimgauge.llm.queries import repaired_conversations
from claimgauge.llm.repair import repair_conversations, build_repair_report
from claimgauge.session import configured
from tests.llm.plain_repair import find_best_repair, reference_report
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.compare import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_min_cost_and_audit_tie_break_match_reference_for_all_short_inputs():
    for pattern in (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoUA-", repeat=length)
    ):
        rows = [(0, symbol.lower(), "") for symbol in pattern]
        defects = [
            "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
            for symbol in pattern
        ]
        edits = find_min_cost_edits(f"^{pattern}$")
        assert (
            sum(edit.cost for edit in edits),
            format_audit(edits),
        ) == find_best_repair(rows, defects)[:2], pattern


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello?"),
        *[("assistant", "Hi.")] * 2,
        ("user", "Bye!"),
    ]
    (part,) = repair_conversations(
        table(spark, [(1, 2 * n, *row) for n, row in enumerate(messages)], TURNS_SCHEMA)
    ).collect()
    assert (part.gaps, part.duplicate, part.illegal, part.cost, part.audit) == (
        4,
        1,
        3,
        10,
        "KRKDKI",
    )
    assert part.turns == [
        messages[0],
        ("user", "Hello?"),
        messages[2],
        messages[4],
        ("assistant", ""),
    ]


@pytest.mark.parametrize("rows_per_part", [1, 3, 512])
def test_malformed_conversations_match_reference_for_any_part_size(
    spark, rows_per_part
):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "agent", "User", "", None]
    texts = [
        *(
            f"Text {n}{suffix}"
            for n in range(12)
            for suffix in (".", "?\n ", "!", "", ". é")
        ),
        *EDGE_CASE_TEXTS,
    ]

    def generate_conversation(length):
        turns = [rng.choice([n, n, n, n, n - 1, 3 * n, None]) for n in range(length)]
        return [(turn, rng.choice(roles), rng.choice(texts)) for turn in turns]

    conversations = {n: generate_conversation(rng.randrange(12)) for n in range(200)}
    conversations[None] = generate_conversation(300)
    conversations[-1] = [(5, "user", "Again.")] * 200 + [
        (-(2**63), "user", "First."),
        (2**63 - 1, "user", "Last."),
    ]
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    rng.shuffle(rows)
    turns = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "part", "rows", "cost", "position", "count"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = repair_conversations(turns, rows_per_part)
        report = build_repair_report(
            parts, table(spark, [(n,) for n in conversations], "conv_id long")
        )
        assert_rows_equal(
            report,
            [
                (conv_id, *reference_report(conv_rows))
                for conv_id, conv_rows in conversations.items()
            ],
        )
    assert (
        max(len(row.audit.replace("I", "")) for row in parts.select("audit").collect())
        <= rows_per_part
    )


def test_repaired_corpus_has_valid_role_sequences(spark, corpus_dir):
    parts = repaired_conversations(spark, corpus_dir).collect()
    assert parts and all(
        re.fullmatch("(s?(ua)+)?", "".join(turn.role[0] for turn in part.turns))
        for part in parts
    )


def test_empty_table(spark):
    turns = table(spark, [], TURNS_SCHEMA)
    assert build_repair_report(repair_conversations(turns), turns).collect() == []
