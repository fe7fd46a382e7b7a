"""Test generic operators against sequential reference implementations, across many partitions."""

import math
import random
from dataclasses import replace
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from fieldhouse.errors import SchemaMismatchError
from fieldhouse.model.spec import Field, Table
from fieldhouse.model.tables import (
    LEAGUES,
    MATCHUPS,
    PLAYERS,
    ROSTER_SLOTS,
    TABLES_BY_NAME,
    TEAMS,
)
from fieldhouse.operators import sequence
from fieldhouse.operators.components import connected_components
from fieldhouse.operators.conflicts import (
    resolve_conflicts,
    resolve_conflicts_with_counts,
)
from fieldhouse.operators.conform import cast_and_validate
from fieldhouse.operators.export_types import to_export_types
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.operators.nesting import Selection, select_nested
from tests.support.build import table_rows
from tests.support.compare import collect, group_by
from tests.support.plain_load import simulate_inserts

PAIR_FIELDS = (Field("a", "bigint"), Field("b", "bigint"))
TWO_KEY_TABLE = Table("two_keys", PAIR_FIELDS, key=("a",), also_unique="b")
CONFLICT_POLICY_TABLES = [
    Table("first_wins", PAIR_FIELDS, key=("a", "b")),
    Table("last_wins", PAIR_FIELDS, key=("a", "b"), last_wins=True),
    TWO_KEY_TABLE,
]
nullable_id_strategy = st.none() | st.integers(0, 12)


@pytest.fixture(autouse=True, scope="module")
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still span multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_matches_sequential_inserts(spark, table, pairs, **options):
    rows = [
        {"arrival": arrival, "a": a, "b": b} for arrival, (a, b) in enumerate(pairs)
    ]
    df = create_literal_df(
        spark, [row.values() for row in rows], "arrival int, a bigint, b bigint"
    )
    resolved_df = resolve_conflicts(df.repartition(5), table, ["arrival"], **options)
    expected = [row["arrival"] for row in simulate_inserts(table, rows)]
    assert sorted(row.arrival for row in resolved_df.collect()) == expected


def make_conflict_chain(length, start=0):
    return [(start + (step + 1) // 2, start + step // 2) for step in range(length)]


@pytest.mark.parametrize("table", CONFLICT_POLICY_TABLES, ids=lambda table: table.name)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    pairs=st.lists(
        st.tuples(nullable_id_strategy, nullable_id_strategy), min_size=25, max_size=60
    )
)
def test_resolve_conflicts_matches_sequential_inserts(spark, table, pairs):
    assert_matches_sequential_inserts(spark, table, pairs)


@pytest.mark.parametrize("table", CONFLICT_POLICY_TABLES, ids=lambda table: table.name)
def test_resolve_conflicts_with_counts_keeps_same_rows_and_counts_dropped_rows(
    spark, table
):
    rng = random.Random(5)
    pairs = [tuple(rng.choices([None, *range(8)], k=2)) for _ in range(200)] + [
        (1, 1)
    ] * 100
    rows = [
        {"arrival": arrival, "a": a, "b": b} for arrival, (a, b) in enumerate(pairs)
    ]
    df = create_literal_df(
        spark, [row.values() for row in rows], "arrival int, a bigint, b bigint"
    )
    resolved = resolve_conflicts_with_counts(
        df.repartition(5), table, ["arrival"]
    ).collect()
    expected = [row["arrival"] for row in simulate_inserts(table, rows)]
    assert sorted(row.arrival for row in resolved if not row.displaced) == expected
    assert sum(row.losers + row.displaced for row in resolved) == len(rows) - len(
        expected
    )
    assert [row.losers for row in resolved if (row.a, row.b) == (1, 1)] == [
        pairs.count((1, 1)) - 1
    ]


def test_dropped_rows_do_not_block_later_inserts_in_long_conflict_chains(spark):
    hot_key_pairs = [(100_000 + i, 7) for i in range(3000)]
    assert_matches_sequential_inserts(
        spark, TWO_KEY_TABLE, make_conflict_chain(5000) + hot_key_pairs
    )


def test_resolves_conflict_chains_exceeding_task_limit(spark):
    pairs = (
        make_conflict_chain(30)
        + make_conflict_chain(9, start=100)
        + make_conflict_chain(4, start=200)
        + [(14, None), (15, None)]
    )
    assert_matches_sequential_inserts(spark, TWO_KEY_TABLE, pairs, task_limit=12)


def test_connected_components(spark):
    expected = [list(range(60)), list(range(1000, 1300)), [2000, 2001], [3000]]
    edges = [(node, node + 1) for node in range(59)] + [
        (1000, node) for node in expected[1]
    ]
    edges_df = create_literal_df(
        spark, [*edges, (2001, 2000), (3000, 3000)], "a bigint, b bigint"
    )
    components = group_by(collect(connected_components(edges_df)), "component")
    assert (
        sorted(sorted(row["node"] for row in rows) for rows in components.values())
        == expected
    )


@pytest.mark.parametrize("task_edges", [3, 200])
def test_connected_components_are_independent_of_task_edge_limit(spark, task_edges):
    rng = random.Random(task_edges)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1000, 1001 + i) for i in range(85)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    edges_df = create_literal_df(spark, edges, "a int, b bigint").repartition(3)
    labels = dict(connected_components(edges_df, task_edges).collect())
    assert {
        node: {n for n in labels if labels[n] == labels[node]} for node in labels
    } == components
    assert all(label in components[node] for node, label in labels.items())


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows and their DataFrame: about half share one team, with many tied scores."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 4 + ["a", "z", None]),
            rng.choice([None, 0, 0, row_id % 97]),
        )
        for row_id in range(2000)
    ]
    return rows, create_literal_df(
        spark, rows, "id int, team string, score int"
    ).repartition(4)


def test_global_row_numbers_are_consecutive_across_partitions(skewed):
    rows, df = skewed
    numbered_df = sequence.with_global_row_number(df, [desc("id")], "number")
    assert all(row.number == len(rows) - row.id for row in numbered_df.collect())
    assert (
        sequence.with_global_row_number(df.limit(0), ["id"], "number").collect() == []
    )


def test_running_totals_accumulate_across_partitions(skewed):
    totals_df = sequence.with_running_totals(
        skewed[1], ["team"], ["id"], {"sum": "id", "count": "1"}
    )
    for rows in group_by(collect(totals_df.orderBy("id")), "team").values():
        assert [row["sum"] for row in rows] == list(
            accumulate(row["id"] for row in rows)
        )
        assert [row["count"] for row in rows] == list(range(1, len(rows) + 1))
    assert (
        totals_df.filter("team = 'hot'").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_group_rank_gives_ties_equal_rank_and_puts_nulls_last(skewed):
    ranked = collect(sequence.with_group_rank(skewed[1], ["team"], "score", "rank"))
    assert len(ranked) == len(skewed[0])
    for rows in group_by(ranked, "team").values():
        scores = sorted(
            (-1 if row["score"] is None else row["score"] for row in rows), reverse=True
        )
        for row in rows:
            assert row["rank"] == 1 + scores.index(
                -1 if row["score"] is None else row["score"]
            )


@pytest.mark.parametrize("limit", [2, 1050])
def test_top_n_per_group(skewed, limit):
    rows, df = skewed
    top_df = sequence.top_n_per_group(df, ["team"], ["id"], limit)
    assert top_df.dtypes[-1] == ("place", "int")
    top_by_team = group_by(collect(top_df), "team")
    for team, top_rows in top_by_team.items():
        expected = [row_id for row_id, row_team, _ in rows if row_team == team][:limit]
        assert [
            row["id"] for row in sorted(top_rows, key=lambda row: row["place"])
        ] == expected


def test_cast_and_validate_fills_defaults_and_reports_all_violations(spark):
    df = create_literal_df(
        spark,
        [(None, 3e9, "x" * 11)],
        "team_id long, losses double, team_abbrev string",
    )
    [row] = collect(
        cast_and_validate(
            df.selectExpr("*", "1L AS league_id", "2026 AS season_id"), TEAMS
        )
    )
    assert (row["wins"], row["losses"], row["waiver_rank"]) == (0, None, None)
    assert [tuple(violation.values()) for violation in row["violations"]] == [
        ("team_id", "missing", None),
        ("team_abbrev", "too_long", "x" * 11),
        ("losses", "out_of_range", "3.0E9"),
    ]


def test_cast_and_validate_rejects_unknown_columns(spark):
    with pytest.raises(SchemaMismatchError, match="motto"):
        cast_and_validate(spark.range(1).selectExpr("'go' AS motto"), TEAMS)


def test_interval_and_map_types_are_exported_as_strings(spark):
    df = spark.range(1).selectExpr(
        "INTERVAL 1 DAY AS span",
        "map('a', array(1, NULL)) AS nested",
        "1S AS small",
        "X'00' AS raw",
    )
    assert tuple(to_export_types(df).first()) == (
        "INTERVAL '1' DAY",
        '{"a":[1,null]}',
        1,
        b"\0",
    )


def test_selection_can_be_built_from_dict(spark):
    teams = [
        {"team_id": team_id, "team_name": name} for team_id, name in enumerate("abc")
    ]
    matchups = [
        {"matchup_id": n, "period_id": n, "winner_id": winner}
        for n, winner in enumerate([0, 9, 2])
    ]
    selection_spec = {
        "table": "matchups",
        "columns": ["matchup_id"],
        "order_by": ["period_id"],
        "descending": ["period_id"],
        "limit": 2,
        "include": {
            "winner": {"table": "teams", "columns": ["team_name"], "via": "winner_id"}
        },
    }
    tables = {
        "teams": table_rows(spark, TEAMS, teams),
        "matchups": table_rows(spark, MATCHUPS, matchups),
    }
    assert collect(
        select_nested(tables, Selection.from_dict(selection_spec, TABLES_BY_NAME))
    ) == [
        {"matchup_id": 2, "winner": {"team_name": "c"}},
        {"matchup_id": 1, "winner": None},
    ]


def test_selection_filters_and_orders_by_child_aggregates(spark):
    matchups = [
        {"matchup_id": n, "winner_id": winner}
        for n, winner in enumerate([1, 1, 2, 2, 3, 2])
    ]
    win_counts = Selection(
        MATCHUPS, ["count(*) AS won"], where="matchup_id <> 4", via="winner_id"
    )
    teams_by_wins = Selection(
        TEAMS,
        ["team_id", "won"],
        "won > 0",
        order_by=["won"],
        descending=["won"],
        aggregates=[win_counts],
    )
    tables = {
        "teams": table_rows(
            spark, TEAMS, [{"team_id": team_id} for team_id in range(4)]
        ),
        "matchups": table_rows(spark, MATCHUPS, matchups),
    }
    assert select_nested(tables, teams_by_wins).collect() == [(2, 3), (1, 2)]


@pytest.mark.parametrize(
    ("inner", "problem"), [(MATCHUPS, "Several"), (PLAYERS, "No foreign key")]
)
def test_nested_selection_requires_exactly_one_foreign_key(inner, problem):
    with pytest.raises(ValueError, match=problem):
        select_nested(
            {}, Selection(TEAMS, ["team_id"], include={"x": Selection(inner, ["1"])})
        )


def test_pagination_preserves_all_rows_at_every_nesting_level(spark):
    teams = [{"team_id": n, "league_id": min(n // 5, 1)} for n in range(6)]
    slots = [{"team_id": 0, "player_id": n} for n in range(7)] + [
        {"team_id": 5, "player_id": 1}
    ]
    matchups = [{"matchup_id": n, "league_id": 1} for n in range(3)]
    leagues = [{"league_id": n} for n in range(3)]
    rows_by_table = {
        LEAGUES: leagues,
        TEAMS: teams,
        ROSTER_SLOTS: slots,
        MATCHUPS: matchups,
    }
    tables = {
        table.name: table_rows(spark, table, rows)
        for table, rows in rows_by_table.items()
    }
    sort_options = {"order_by": ["player_id"], "descending": ["player_id"]}
    roster = Selection(ROSTER_SLOTS, ["player_id"], page_size=3, **sort_options)
    child_selections = {
        "teams": Selection(TEAMS, ["team_id"], include={"slots": roster}, page_size=4),
        "games": Selection(MATCHUPS, ["matchup_id"], page_size=2),
    }
    pages_df = select_nested(
        tables, Selection(LEAGUES, ["league_id"], include=child_selections)
    )
    first_team_pages = [
        (0, 1, [(6,), (5,), (4,)]),
        (0, 2, [(3,), (2,), (1,)]),
        (0, 3, [(0,)]),
    ]
    assert pages_df.columns == ["league_id", "page", "teams", "games"]
    assert sorted(pages_df.collect()) == [
        (0, 1, [*first_team_pages, (1, 1, [])], []),
        (0, 2, [(2, 1, []), (3, 1, []), (4, 1, [])], []),
        (1, 1, [(5, 1, [(1,)])], [(0,), (1,)]),
        (1, 2, [], [(2,)]),
        (2, 1, [], []),
    ]
    teams_with_slots = Selection(
        TEAMS, ["team_id"], include={"slots": replace(roster, required=True)}
    )
    assert sorted(select_nested(tables, teams_with_slots).collect()) == [
        *first_team_pages,
        (5, 1, [(1,)]),
    ]
