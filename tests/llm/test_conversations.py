"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import itertools
import random
import re

import pytest

from fieldhouse.llm.conversations import (
    repair_conversations,
    explode_repaired_turns,
    report_repairs,
)
from fieldhouse.llm.suffix_dawg import END, START, SuffixDawg
from tests.llm import support
from tests.llm.plain_conversations import find_min_cost_repair, reference_report
from tests.support.compare import assert_same_rows, collect, group_by

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 5 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Hello.", "Why?", "Go!\n\x0b\x0c", "cut off", "end.\xa0", "é", " \t", "", None]


def make_random_turns(seed, conv_id, length):
    rng = random.Random(seed)
    turn_numbers = [None, *range(-1, 2 * length)]
    texts = [*TEXTS, *(f"Line {number}." for number in range(2 * length))]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(texts))
        for _ in range(length)
    ]


def make_edge_case_turns():
    rows = [
        row
        for number in range(150)
        for row in make_random_turns(number, number, 1 + number % 9)
    ]
    long_text = support.prose("long", 60_000)
    return [
        *rows,
        *make_random_turns("no id", None, 7),
        *make_random_turns("a third of all rows", 200, 400),
        *[(201, 0, "user", "Again.")] * 40,
        *[
            (202, turn, "user", long_text + suffix)
            for turn, suffix in enumerate(["", " x", ""])
        ],
        *[(203, None, None, None)] * 5,
        *[(204, turn, "user", "Far.") for turn in (-(2**63), -1, 0, 1, 2**63 - 1)],
    ]


def test_short_signatures_get_min_cost_repair_with_ties_broken_by_audit():
    signatures = [
        word for size in range(5) for word in itertools.product("suaoSUAx", repeat=size)
    ]
    graph = SuffixDawg()
    for symbols in sorted(signatures, key=lambda word: word[::-1]):
        turns = [
            (None, symbol.lower(), str(index)) for index, symbol in enumerate(symbols)
        ]
        faults = [
            "blank" if s == "x" else "truncated" if s.isupper() else None
            for s in symbols
        ]
        best = graph.add(END + "".join(reversed(symbols)))[START]
        messages = tuple(
            (role or turns[index][1], "" if index is None else str(index))
            for index, role in best.plan()
        )
        assert (best.cost, best.audit(), messages) == find_min_cost_repair(
            turns, faults
        )
    assert graph.nodes_made == len(signatures), "one node per distinct suffix"


@pytest.mark.parametrize("part_rows", [1, 3, 1024])
def test_repairs_match_exhaustive_search_for_any_part_size(spark, part_rows):
    rows = make_edge_case_turns()
    expected = {
        conv_id: reference_report([row[1:] for row in turns]) | {"conv_id": conv_id}
        for conv_id, turns in group_by(rows, 0).items()
    }
    turns_df = support.make_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS Conversation"
    )
    repaired_df = repair_conversations(turns_df, part_rows)
    assert_same_rows(report_repairs(repaired_df), expected.values(), width=9)
    parts_by_conv = group_by(collect(repaired_df.orderBy("part")), "conv_id")
    assert len(parts_by_conv[200]) == -(-400 // part_rows)
    for conv_id, parts in parts_by_conv.items():
        messages = [
            tuple(message.values()) for part in parts for message in part["messages"]
        ]
        assert messages == expected[conv_id]["messages"]


def test_repaired_turns_are_numbered_across_parts_and_have_valid_role_order(spark):
    rows = make_edge_case_turns()
    turns_df = explode_repaired_turns(
        repair_conversations(support.make_df(spark, rows, TURNS_SCHEMA), part_rows=3)
    )
    assert turns_df.dtypes == [
        tuple(column.split()) for column in TURNS_SCHEMA.split(",")
    ]
    actual = group_by(turns_df.orderBy("turn").collect(), "conv_id")
    for conv_id, conv_rows in group_by(rows, 0).items():
        messages = reference_report([row[1:] for row in conv_rows])["messages"]
        assert actual[conv_id] == [
            (conv_id, turn, *message) for turn, message in enumerate(messages)
        ]
        assert re.fullmatch(
            "(s?(ua)+)?", "".join(row.role[0] for row in actual[conv_id])
        )


def test_valid_conversation_is_unchanged(spark):
    messages = [("system", "Be brief."), ("user", "Rain?"), ("assistant", "Yes!")]
    turns_df = support.make_df(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    [row] = repair_conversations(turns_df).collect()
    assert (row.messages, row.audit, row.cost) == (messages, "KKK", 0)


def test_empty_input_returns_no_rows(spark):
    repaired_df = repair_conversations(support.make_df(spark, [], TURNS_SCHEMA))
    assert (
        report_repairs(repaired_df).collect()
        == explode_repaired_turns(repaired_df).collect()
        == []
    )
