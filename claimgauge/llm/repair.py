"""Repair conversations so each is empty or has an optional system turn followed by alternating user and assistant turns.

Spark groups rows by conversation and labels each row with its first matching defect: ``blank``, ``duplicate`` (same
role and text as an earlier row), or ``truncated`` (not ending in ``.``, ``!`` or ``?``). The ``edit_lattice`` search
receives one character per row instead of the text. Its edits are keep (``K``), change role (``R``), delete (``D``) and
insert an empty turn (``I``). Ties between minimum-cost repairs go to the lexicographically smallest *audit* string,
which is the sequence of these edit codes.

Long conversations are split into consecutive parts. Each part is solved for every pair of boundary states, and a
second search over those results selects the states. The result is identical to that of a single search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from claimgauge.llm import edit_lattice as lattice
from claimgauge.llm.batches import apply_in_batches
from claimgauge.llm.expressions import let, build_struct, text_or_empty, expand_struct
from claimgauge.llm.positions import split_by_group_size, with_positions
from claimgauge.operators.joins import join_null_safe, union_by_name
from claimgauge.sources.scratch import materialize

ROLES = {"s": "system", "u": "user", "a": "assistant"}
VALID_ROLE_PAIRS = ("su", "ua", "au")
DEFECT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
SORT_COLUMNS = ("turn", "role", "text")
WHITE_SPACE = " \t\n\x0b\x0c\r"
MAX_COUNT = (1 << 63) - 1
REPORT_BATCH_SIZE = 4096


def repair_conversations(turns: DataFrame, rows_per_part: int = 512) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with the repaired ``turns``, ``audit`` and ``METRIC_COLUMNS``.

    Reads only ``conv_id``, ``turn``, ``role`` and ``text``. Rows are sorted by turn (nulls first), then role and text.
    Roles are identified by their first letter. Null roles and texts are treated as empty strings, null conversation
    ids form one group, and repeated rows count as duplicates. Empty input produces no rows.

    A conversation with at most ``rows_per_part`` rows has a single part, flagged ``is_whole``. To combine the parts of
    a longer one, sum their metrics and concatenate their audits and turns in ``part`` order. ``gaps`` counts missing
    turn numbers, capped at the maximum long value, and ``illegal`` counts invalid role transitions between adjacent rows.
    """
    string_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    turns_df = turns.select(
        "conv_id", col("turn").cast("long").alias("turn"), *string_cols
    )
    short_df, long_df = split_by_group_size(turns_df, "conv_id", rows_per_part)
    single_part_df = short_df.groupBy("conv_id").agg(_collect_sorted_turns(lit(False)))
    single_part_df = _with_defect_counts(
        single_part_df.withColumns(
            {"part": lit(0).cast("long"), "before": get("rows", lit(-1))}
        )
    )
    parts_df = single_part_df.withColumns(
        {"entry": lit(lattice.START), "exit": lit(lattice.END)}
    )
    if long_df is not None:
        parts_df = parts_df.unionByName(
            _with_boundary_states(
                _split_long_conversations(long_df, rows_per_part)
            ).select(*parts_df.columns)
        )

    def build_repaired_turn(step: Column) -> Column:
        row = get("rows", step["row"])
        return build_struct(
            role=coalesce(step["role"], row["role"]),
            text=coalesce(row["text"], lit("")),
        )

    return_type = "cost long, audit string, steps array<struct<row: int, role: string>>"
    return expand_struct(
        parts_df,
        _solve_distinct_problems(
            _solve_repair, concat("entry", "shape", "exit"), return_type
        ),
    ).select(
        "conv_id",
        "part",
        ((col("part") == 0) & (col("exit") == lattice.END)).alias("is_whole"),
        *METRIC_COLUMNS,
        "audit",
        transform("steps", build_repaired_turn).alias("turns"),
    )


def build_repair_report(parts_df: DataFrame, conversations_df: DataFrame) -> DataFrame:
    """Return ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256`` for each ``conv_id`` in either input.

    The digest covers the repaired turns formatted as ``role:text`` lines. A conversation with no parts gets zero
    metrics, an empty audit and the digest of an empty string. Multi-part conversations are hashed incrementally.
    """
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    is_whole = col("is_whole")
    content_cols = {
        "repaired_sha256": when(is_whole, sha2(lines, 256)),
        "lines": when(~is_whole, lines),
    }
    records_df = union_by_name(
        [
            parts_df.withColumns(content_cols).drop("turns", "is_whole"),
            conversations_df.select("conv_id").distinct(),
        ]
    )
    schema = records_df.select(
        "conv_id", *METRIC_COLUMNS, "audit", "repaired_sha256"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grouped_records = groupby(
            (record for batch in batches for record in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for report_rows in batched(
            (_build_report_row(*conversation) for conversation in grouped_records),
            REPORT_BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(list(report_rows), arrow_schema)

    return (
        records_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(aggregate_partition, schema)
    )


def _build_report_row(conv_id: object, records: Iterator[dict]) -> dict:
    metrics, audits, hasher, precomputed_digest, separator = (
        dict.fromkeys(METRIC_COLUMNS, 0),
        [],
        hashlib.sha256(),
        None,
        "",
    )
    for part in (record for record in records if record["part"] is not None):
        metrics = {
            name: min(count + part[name], MAX_COUNT) for name, count in metrics.items()
        }
        audits.append(part["audit"])
        precomputed_digest = part["repaired_sha256"]
        if part["lines"]:
            hasher.update((separator + part["lines"]).encode())
            separator = "\n"
    digest = precomputed_digest or hasher.hexdigest()
    return {
        "conv_id": conv_id,
        **metrics,
        "audit": "".join(audits),
        "repaired_sha256": digest,
    }


def _collect_sorted_turns(is_repeat: Column, condition: Column | bool = True) -> Column:
    row = struct(*SORT_COLUMNS, is_repeat.alias("is_repeat"))
    return sort_array(collect_list(when(lit(condition), row))).alias("rows")


def _split_long_conversations(turns_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Split long conversations into parts, flagging duplicates and storing each part's preceding row in ``before``."""
    dedup_keys = ["conv_id", "role", "digest"]
    indexed_df = with_positions(
        turns_df.withColumn("digest", unhex(sha2("text", 256))), "conv_id", SORT_COLUMNS
    )
    indexed_df = join_null_safe(
        indexed_df,
        indexed_df.groupBy(*dedup_keys).agg(F.min("position").alias("first")),
        dedup_keys,
    )
    position = col("position")
    last_position = col("group_rows") - 1
    row_part, next_row_part = (
        floor(pos / rows_per_part)
        for pos in (position, least(position + 1, last_position))
    )
    is_in_part = col("part") == row_part
    is_repeat = position > col("first")
    grouped_parts = indexed_df.withColumn(
        "part", explode(sequence(row_part, next_row_part))
    ).groupBy("conv_id", "part")
    previous_row = get(_collect_sorted_turns(is_repeat, ~is_in_part), 0).alias("before")
    is_last = bool_or(position == last_position).alias("is_last")
    return materialize(
        _with_defect_counts(
            grouped_parts.agg(
                _collect_sorted_turns(is_repeat, is_in_part), previous_row, is_last
            )
        )
    )


def _with_boundary_states(parts_df: DataFrame) -> DataFrame:
    """Add each part's optimal ``entry`` and ``exit`` states.

    The task for a conversation receives at most 16 costs per part and none of the turn data.
    """
    entry_state = when(col("part") == 0, lattice.START).otherwise(lattice.ANY)
    exit_state = when(col("is_last"), lattice.END).otherwise(lattice.ANY)
    return_type = "array<struct<entry: string, exit: string, cost: long>>"
    transitions = _solve_distinct_problems(
        lattice.crossings_of, concat(entry_state, "shape", exit_state), return_type
    ).alias("crossings")
    sorted_transitions = sort_array(collect_list(struct("part", "crossings")))[
        "crossings"
    ].alias("crossings")
    conversations_df = (
        parts_df.select("conv_id", "part", transitions)
        .groupBy("conv_id")
        .agg(sorted_transitions)
    )

    def select_boundary_states(batch: pa.Array) -> pa.Array:
        conversations = (
            [
                [tuple(transition.values()) for transition in part]
                for part in conversation.as_py()
            ]
            for conversation in batch
        )
        states_type = pa.struct({"entry": pa.string(), "exit": pa.string()})
        return pa.array(
            [
                lattice.find_optimal_boundary_states(conversation)
                for conversation in conversations
            ],
            pa.list_(states_type),
        )

    boundary_states = apply_in_batches(
        select_boundary_states,
        col("crossings"),
        "array<struct<entry: string, exit: string>>",
    )
    states_df = conversations_df.withColumn("borders", boundary_states)
    states_df = states_df.select(
        "conv_id", posexplode("borders").alias("part", "states")
    )
    return join_null_safe(
        parts_df,
        materialize(states_df.select("conv_id", "part", "states.*")),
        ["conv_id", "part"],
    )


def _with_defect_counts(parts_df: DataFrame) -> DataFrame:
    """Derive all ``METRIC_COLUMNS`` except ``cost``, plus the search input ``shape``, from the collected ``rows``."""
    rows = col("rows")

    def classify_defects(role_text_pairs: Column) -> Column:
        def classify_row(row: Column, index: Column) -> Column:
            is_duplicate = row["is_repeat"] | (
                array_position(role_text_pairs, role_text_pairs[index]) <= index
            )
            return (
                when(~row["text"].rlike(f"[^{WHITE_SPACE}]"), "blank")
                .when(is_duplicate, "duplicate")
                .when(
                    ~row["text"].rlike(f"(?s)\\A(?>.*[^{WHITE_SPACE}])(?<=[.!?])"),
                    "truncated",
                )
            )

        return transform(rows, classify_row)

    def get_role_initial(row: Column) -> Column:
        return left(row["role"], lit(1))

    def encode_row(row: Column, defect: Column) -> Column:
        role = when(
            get_role_initial(row).isin(*ROLES), get_role_initial(row)
        ).otherwise(lattice.OTHER)
        return (
            when(defect.isNull(), role)
            .when(defect == "truncated", upper(role))
            .otherwise(lattice.SPOILT)
        )

    def map_adjacent_rows(func: Callable[[Column, Column], Column]) -> Column:
        return transform(
            rows, lambda row, index: func(coalesce(get(rows, index - 1), "before"), row)
        )

    def count_occurrences(values: Column, target: object) -> Column:
        return size(F.filter(values, lambda value: value == target)).cast("long")

    decimal_type = "decimal(38)"
    gap_sizes = map_adjacent_rows(
        lambda prev, curr: greatest(
            curr["turn"].cast(decimal_type) - prev["turn"] - 1, lit(0)
        )
    )
    gaps = aggregate(gap_sizes, lit(0).cast(decimal_type), lambda acc, gap: acc + gap)
    is_valid_transition = map_adjacent_rows(
        lambda prev, curr: concat(get_role_initial(prev), get_role_initial(curr)).isin(
            *VALID_ROLE_PAIRS
        )
    )
    parts_df = parts_df.withColumn(
        "faults",
        let(
            transform(rows, lambda row: array(row["role"], row["text"])),
            classify_defects,
        ),
    )
    summary = struct(
        least(gaps, lit(MAX_COUNT)).cast("long").alias("gaps"),
        *(
            count_occurrences(col("faults"), defect).alias(defect)
            for defect in DEFECT_TYPES
        ),
        count_occurrences(is_valid_transition, False).alias("illegal"),
        array_join(zip_with(rows, "faults", encode_row), "").alias("shape"),
    )
    # Use a generator so the optimizer cannot collapse the search UDF into the aggregation, where it cannot run.
    return parts_df.select("*", inline(array(summary))).drop("faults", "before")


def _solve_distinct_problems(
    solver: Callable[[str], object], problems: Column, return_type: str
) -> Column:
    """Apply ``solver`` once per distinct problem in each batch, since most conversations have the same shape."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def solve_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        return pa.array(map(solver, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return apply_in_batches(solve_batch, problems, return_type)


def _solve_repair(problem: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return the cost, the audit string and a (source row index, new role) pair for each repaired turn.

    The index is None for inserted turns, and the role is None for unchanged turns.
    """
    edits = lattice.find_min_cost_edits(problem)
    steps = []
    for operation, _, (row_index, _), (_, state) in edits:
        if operation == lattice.KEEP:
            steps.append((row_index, None))
        elif operation in (lattice.REROLE, lattice.INSERT):
            steps.append(
                (row_index if operation == lattice.REROLE else None, ROLES[state])
            )
    return lattice.sum_edit_costs(edits), lattice.format_audit(edits), steps
