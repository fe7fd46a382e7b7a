"""Repair conversations into an optional system turn followed by user and assistant pairs.

Each conversation is encoded as a signature of its roles and defects. The distinct signatures are
reversed and range-partitioned, so those with a common suffix land in the same task and share nodes
in a `SuffixDawg`. The repairs are then joined back and applied to the texts, which stay in the JVM
throughout.

A conversation with more than `part_rows` turns is split into parts, which are repaired in parallel
for every pair of start and end grammar states. Only their costs are grouped by conversation to
select the minimum-cost path, and the result matches that of an unsplit conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from fieldhouse.llm.suffix_dawg import END, MUST_GO, START, STATES, SuffixDawg
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.sequence import with_group_row_number, with_running_totals
from fieldhouse.session import (
    distribute_package,
    short_lived_shuffles,
    materialize_to_files,
)

MAX_ROWS_PER_PART = 1024
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_BATCH_ROWS = 1000
# Null-safe join key: wrapping the id in a struct makes null ids compare equal.
_CONVERSATION_KEY = "struct(conv_id) AS conversation"
_REVERSED_SIGNATURE_EXPR = "reverse(concat(signature, closing))"
_LAST_CHARACTER_EXPR = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_ROLE_CODE_EXPR = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_REPAIRS_SCHEMA = pa.schema(
    {
        "backwards": pa.string(),
        "entry": pa.int32(),
        "cost": pa.int64(),
        "audit": pa.string(),
        "plan": pa.list_(pa.struct({"source": pa.int32(), "role": pa.string()})),
    }
)


def repair_conversations(
    turns: DataFrame, part_rows: int = MAX_ROWS_PER_PART
) -> DataFrame:
    """Return one row per conversation `part` (out of `parts`) with its repaired `messages`.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are
    ordered by `turn`, nulls first, with ties broken by role and then text. Only the first defect of
    a turn is counted: `blank`, `duplicate` (same role and text as an earlier turn), or `truncated`
    (the last non-whitespace character is not one of `.!?`). `illegal` counts adjacent turns whose
    role initials are not su, ua or au, and `gaps` counts skipped turn numbers (null on 64-bit
    overflow).

    `audit` lists the initials of the edits with the minimum total `cost`: Keep 0, Rerole 3, Insert
    an empty turn 3, and Delete 4, which is mandatory for blank and duplicate turns. Retaining a
    truncated turn adds 3. Cost ties are broken by taking the alphabetically first audit.

    Null roles and texts are treated as empty, and turns with a null id form one conversation.
    Repeated rows count as duplicates. Texts of any length are compared and retained in full, but
    the texts of one part must fit in a single task. Empty input returns no rows.
    """
    distribute_package(turns.sparkSession)
    turns = turns.selectExpr(
        "conv_id",
        "bigint(turn)",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    with short_lived_shuffles(turns.sparkSession):
        parts = materialize_to_files(
            _summarize_parts(_split_into_parts(turns, part_rows))
        )
        repairs = materialize_to_files(
            _repair_signatures(_build_repair_requests(parts))
        )
        paths = materialize_to_files(
            _choose_repair_paths(parts.where("parts > 1"), repairs)
        )
    return (
        lookup(
            parts.selectExpr("*", _CONVERSATION_KEY),
            paths,
            ["conversation", "part"],
            "left",
        )
        .fillna({"entry": START, "closing": END})
        .withColumn("backwards", expr(_REVERSED_SIGNATURE_EXPR))
        .transform(lookup, repairs, ["backwards", "entry"], "left")
        .withColumns(
            {
                "gaps": expr(
                    f"try_cast(gaps + {_count_missing_turns('previous', 'opener')} AS bigint)"
                ),
                "illegal": expr(
                    f"illegal + {_flag_illegal_transition('previous', 'opener')}"
                ),
            }
        )
        .selectExpr(
            "conv_id",
            "part",
            "parts",
            """transform(plan, step -> named_struct(
                'role', coalesce(step.role, get(roles, step.source)),
                'text', coalesce(get(texts, step.source), ''))) AS messages""",
            *COUNT_COLUMNS,
            "audit",
        )
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into `conv_id`, `turn`, `role` and `text` rows.

    Turns are numbered consecutively from 0. Each part is offset by the total size of the preceding
    parts, so a long conversation stays distributed across tasks. Inserted turns have empty text,
    and a conversation whose turns were all deleted produces no rows.
    """
    parts = repaired.selectExpr("*", _CONVERSATION_KEY, "size(messages) AS turns")
    sizes = parts.where("parts > 1").select("conversation", "part", "turns")
    totals = with_running_totals(
        sizes, ["conversation"], ["part"], {"through": "turns"}
    )
    offsets = totals.selectExpr("conversation", "part", "through - turns AS start")
    return (
        lookup(parts, offsets, ["conversation", "part"], "left")
        .selectExpr("conv_id", "start", "posexplode(messages) AS (place, message)")
        .selectExpr("conv_id", "coalesce(start, 0) + place AS turn", "message.*")
    )


def report_repairs(repaired: DataFrame) -> DataFrame:
    """Return each conversation's counts, full audit and the SHA-256 of its `role:text` lines.

    A digest cannot be computed in parallel, so the parts of a long conversation are hashed in order.
    """
    lines_expr = (
        "transform(messages, message -> concat(message.role, ':', message.text))"
    )
    parts = repaired.withColumn(
        "messages", expr(rf"binary(array_join({lines_expr}, '\n'))")
    )
    single_part_reports = parts.where("parts = 1").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(messages, 256) AS repaired_sha256"
    )
    schema = single_part_reports.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _aggregate_part_reports(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(reports, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    multi_part = (
        parts.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_reports.union(multi_part.mapInArrow(merge_parts, schema))


def _split_into_parts(turns: DataFrame, part_rows: int) -> DataFrame:
    """Add each turn's `part`, the number of `parts`, and `said` (duplicated in an earlier part)."""
    sizes = turns.groupBy("conv_id").count().where(f"count > {part_rows}")
    part_counts = materialize_to_files(
        sizes.selectExpr(_CONVERSATION_KEY, f"int(ceil(count / {part_rows})) AS parts")
    )
    turns = turns.selectExpr("*", _CONVERSATION_KEY)
    unsplit_turns = lookup(turns, part_counts, "conversation", "left_anti").selectExpr(
        "*", "0 AS part", "1 AS parts", "false AS said"
    )

    # The input partition id is the last sort key, so even a run of identical rows can be split.
    turns_to_split = lookup(
        turns.selectExpr("*", "spark_partition_id() AS reader"),
        part_counts,
        "conversation",
    )
    numbered = with_group_row_number(
        turns_to_split, ["conv_id"], ["turn", "role", "text", "reader"], "number"
    )
    split_turns = numbered.selectExpr(
        "*",
        f"int((number - 1) div {part_rows}) AS part",
        "struct(conv_id, role, sha2(text, 256)) AS saying",
    )
    first_occurrences = split_turns.groupBy("saying").agg(
        F.min("part").alias("first_part")
    )
    split_turns = lookup(split_turns, first_occurrences, "saying").withColumn(
        "said", expr("part > first_part")
    )
    return unsplit_turns.union(split_turns.select(unsplit_turns.columns))


def _summarize_parts(turns: DataFrame) -> DataFrame:
    """Aggregate each part's ordered roles and texts, signature, counts, and first and last turns."""
    turn_expr = f"struct(turn, role, text, said, {_ROLE_CODE_EXPR} AS initial, {_LAST_CHARACTER_EXPR} AS last)"
    defects_expr = """transform(turns, (it, index) -> CASE
        WHEN it.last = '' THEN 'blank'
        WHEN it.said OR array_position(sayings, sayings[index]) <= index THEN 'duplicate'
        WHEN it.last NOT IN ('.', '!', '?') THEN 'truncated' END)"""
    symbols_expr = f"""zip_with(turns.initial, faults, (initial, fault) -> CASE
        WHEN fault IS NULL THEN initial
        WHEN fault = 'truncated' THEN translate(initial, 'suao', 'SUAO')
        ELSE '{MUST_GO}' END)"""

    def sum_adjacent_pairs(value_expr: str, zero: str) -> str:
        values_expr = f"transform(turns, (after, index) -> {value_expr})"
        return f"aggregate({values_expr}, {zero}, (total, value) -> total + value)"

    prev_turn = "get(turns, index - 1)"
    return (
        turns.groupBy("conv_id", "part", "parts")
        .agg(expr(f"sort_array(collect_list({turn_expr})) AS turns"))
        .selectExpr("*", "transform(turns, it -> struct(it.text, it.role)) AS sayings")
        .selectExpr("*", f"{defects_expr} AS faults")
        .selectExpr(
            "conv_id",
            "part",
            "parts",
            "turns.role AS roles",
            "turns.text AS texts",
            f"array_join({symbols_expr}, '') AS signature",
            f"{sum_adjacent_pairs(_count_missing_turns(prev_turn, 'after'), '0::decimal(38)')} AS gaps",
            f"{sum_adjacent_pairs(_flag_illegal_transition(prev_turn, 'after'), '0L')} AS illegal",
            *(
                f"bigint(size(filter(faults, fault -> fault = '{name}'))) AS {name}"
                for name in ("blank", "duplicate", "truncated")
            ),
            *(
                f"named_struct('turn', {element}.turn, 'initial', {element}.initial) AS {name}"
                for name, element in (
                    ("opener", "turns[0]"),
                    ("closer", "element_at(turns, -1)"),
                )
            ),
        )
    )


def _count_missing_turns(prev_turn: str, next_turn: str) -> str:
    """Build SQL that counts skipped turn numbers; 0 if `prev_turn` or either number is null."""
    return f"greatest({next_turn}.turn::decimal(20) - {prev_turn}.turn - 1, 0)"


def _flag_illegal_transition(prev_turn: str, next_turn: str) -> str:
    """Build SQL that is 1 for an illegal role transition; 0 if legal or `prev_turn` is null."""
    return f"IF(concat({prev_turn}.initial, {next_turn}.initial) NOT IN ('su', 'ua', 'au'), 1L, 0L)"


def _build_repair_requests(parts: DataFrame) -> DataFrame:
    """Return one row per part and possible pair of `entry` and `closing` states."""
    states_expr = f"sequence({STATES[0]}, {STATES[-1]})"
    closings_expr = (
        f"IF(part = parts - 1, array('{END}'), {states_expr}::array<string>)"
    )
    return (
        parts.selectExpr(
            "*", f"explode(IF(part = 0, array({START}), {states_expr})) AS entry"
        )
        .selectExpr("*", f"explode({closings_expr}) AS closing")
        .selectExpr(
            "conv_id",
            "part",
            "closer",
            "entry",
            "closing",
            f"{_REVERSED_SIGNATURE_EXPR} AS backwards",
        )
    )


def _repair_signatures(requests: DataFrame) -> DataFrame:
    """Compute the cost, audit and plan for each distinct feasible request."""

    def repair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixDawg()
        rows = (row for batch in batches for row in batch.to_pylist())
        repairs = (
            row | {"cost": best.cost, "audit": best.audit(), "plan": best.plan()}
            for row in rows
            if (best := graph.add(row["backwards"])[row["entry"]]).cost < math.inf
        )
        for chunk in batched(repairs, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), _REPAIRS_SCHEMA)

    distinct_requests = requests.select("backwards", "entry").distinct()
    sorted_by_suffix = distinct_requests.repartitionByRange(
        "backwards"
    ).sortWithinPartitions("backwards")
    return sorted_by_suffix.mapInArrow(
        repair_partition, from_arrow_schema(_REPAIRS_SCHEMA)
    )


def _choose_repair_paths(parts: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the `entry`, `closing` and `previous` turn for each part of a split conversation."""
    transitions_expr = "sort_array(collect_list(struct(audit, struct(entry, closing, cost) AS way))).way"
    transitions = (
        lookup(
            _build_repair_requests(parts), repairs.drop("plan"), ["backwards", "entry"]
        )
        .groupBy("conv_id", "part", "closer")
        .agg(expr(transitions_expr).alias("ways"))
    )

    def choose_path(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        entries, closings = zip(*_find_min_cost_path(parts["ways"]), strict=True)
        prev_turns = parts["closer"].take([None, *range(len(parts) - 1)])
        path_columns = {
            "previous": prev_turns,
            "entry": pa.array(entries, pa.int32()),
            "closing": closings,
        }
        return pa.table(
            {"conv_id": parts["conv_id"], "part": parts["part"], **path_columns}
        )

    template = parts.selectExpr(
        "conv_id", "part", "closer AS previous", "0 AS entry", "'' AS closing"
    )
    paths = transitions.groupBy("conv_id").applyInArrow(
        choose_path, template.schema.toNullable()
    )
    return paths.selectExpr(_CONVERSATION_KEY, *template.columns[1:])


def _find_min_cost_path(transitions: pa.ChunkedArray) -> Iterator[tuple[int, str]]:
    """Yield each part's (entry, closing) on the minimum-cost path, by backward dynamic programming.

    Each part's transitions must be sorted by audit, which determines how ties are broken.
    """
    cost_to_go, choices = {END: 0}, []
    for part in reversed(range(len(transitions))):
        costs, closings = {}, [" "] * len(STATES)
        for transition in transitions[part].as_py():
            cost = transition["cost"] + cost_to_go.get(transition["closing"], math.inf)
            entry = transition["entry"]
            if cost < costs.get(str(entry), math.inf):
                costs[str(entry)], closings[entry] = cost, transition["closing"]
        cost_to_go = costs
        choices.append("".join(closings))
    closing = str(START)
    for closings in reversed(choices):
        entry = int(closing)
        closing = closings[entry]
        yield entry, closing


def _aggregate_part_reports(conv_id: object, parts: Iterable[dict]) -> dict:
    totals = dict.fromkeys(COUNT_COLUMNS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for part in parts:
        for name in COUNT_COLUMNS:
            totals[name] += math.inf if part[name] is None else part[name]
        audits.append(part["audit"])
        if part["messages"]:
            digest.update(separator + part["messages"])
            separator = b"\n"
    report = {name: total if total < 2**63 else None for name, total in totals.items()}
    return report | {
        "conv_id": conv_id,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
