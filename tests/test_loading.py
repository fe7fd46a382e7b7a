"""Tests that compare loads and merges with the row-by-row reference implementation."""

from collections import Counter

import pytest

from fieldhouse.model.tables import (
    BATTING,
    DATA_TABLES,
    LOAD_REPORT,
    MANIFEST,
    PLAYERS,
    QUARANTINE,
    REFUSED_DELETES,
    TABLES_BY_NAME,
)
from fieldhouse.model.vocabulary import BATTING_SPEC, PRICE_MEASURES
from fieldhouse.operators.integrity import count_orphans
from fieldhouse.plans.delete import delete_rows
from fieldhouse.queries import loading
from fieldhouse.queries.inputs import OPTIONS
from fieldhouse.sources.feeds import read_table
from tests.support.compare import (
    assert_same_rows,
    collect,
    flatten_rows,
    group_by,
    index_by,
    select_columns,
    round_decimal,
    total,
)
from tests.support.plain_load import (
    JSON_FEEDS,
    VALUATION_KEY,
    classify_player,
    simulate_inserts,
)

JSON_COLUMNS = ("projections", "roster_settings", "eligible_date_by_position")
AUDIT_TIMESTAMPS = {"created_at": OPTIONS.run_time, "updated_at": OPTIONS.run_time}


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loading.load_players, "players"),
        (loading.load_projections, "player_projections"),
        (loading.load_leagues, "leagues"),
        (loading.load_scoring_categories, "league_scoring_categories"),
        (loading.load_teams, "teams"),
        (loading.load_roster_slots, "roster_slots"),
        (loading.load_assignments, "player_fantasy_assignments"),
        (loading.load_matchups, "matchups"),
        (loading.load_matchup_categories, "matchup_categories"),
    ],
)
def test_load_single_table(spark, data_dir, plain, query, table):
    df = query(spark, data_dir)
    assert df.columns == TABLES_BY_NAME[table].columns
    assert_same_rows(df, plain.kept(table), JSON_COLUMNS)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loading.load_batting, "player_stats_batting"),
        (loading.load_pitching, "player_stats_pitching"),
    ],
)
def test_load_stat_lines(spark, data_dir, plain, query, table):
    rows = flatten_rows(collect(query(spark, data_dir)))
    assert list(rows[0]) == TABLES_BY_NAME[table].columns
    assert_same_rows(rows, plain.kept(table))


def test_load_position_summary(spark, data_dir, plain):
    rows = collect(loading.load_position_summary(spark, data_dir))
    for row in rows:
        for measure in PRICE_MEASURES:
            for category, value in row.pop(measure).items():
                row[f"{measure}_{category.replace('k_per_9', 'K/9')}"] = value
    assert_same_rows(rows, plain.kept("position_summary"), width=55)


def test_valuation_ids_follow_load_order_and_are_referenced_by_details(
    spark, data_dir, plain
):
    valuations = sorted(
        collect(loading.load_valuations(spark, data_dir)), key=lambda row: row["id"]
    )
    expected = plain.kept("player_valuations")
    id_map = {
        expected_row["id"]: row["id"]
        for row, expected_row in zip(valuations, expected, strict=True)
    }
    assert len(set(id_map.values())) == len(id_map) and min(id_map.values()) > 0
    assert_same_rows(
        valuations, [row | {"id": id_map[row["id"]]} for row in expected], width=8
    )

    details = plain.kept("player_valuation_details")
    assert_same_rows(
        loading.load_valuation_details(spark, data_dir),
        [row | {"valuation_id": id_map[row["valuation_id"]]} for row in details],
    )
    parents = index_by(expected, *VALUATION_KEY)
    assert any(
        row["delivery_id"]
        != parents[tuple(row[name] for name in VALUATION_KEY)]["delivery_id"]
        for row in details
    ), "no superseded valuation adds a category in this sample"


def test_classify_player_type(spark, data_dir, plain):
    expected = [
        dict(zip(("player_type", "decided_by"), classify_player(doc), strict=True))
        | {"delivery_id": delivery["delivery_id"], "id_espn": doc.get("id_espn")}
        for delivery, doc in plain.readable("player_feed")
    ]
    assert_same_rows(loading.classify_player_type(spark, data_dir), expected)


def test_full_load_accounts_for_every_row(dataset, plain):
    assert_same_rows(dataset[LOAD_REPORT], plain.report())
    assert dataset[MANIFEST.name].count() == 0


@pytest.mark.parametrize("table", DATA_TABLES, ids=lambda table: table.name)
def test_full_load_stores_rows_in_load_order_without_orphans(dataset, plain, table):
    stored_df, expected = dataset[table.name], plain.stored[table.name]
    assert stored_df.dtypes == [
        (field.name, field.type) for field in table.stored_fields
    ]
    rows = collect(stored_df.drop("valuation_id"))
    if table.surrogate_id:
        assert len({row["id"] for row in rows}) == len(rows)
        rows.sort(key=lambda row: row["id"])
        rows, expected = (
            [row | {"id": n} for n, row in enumerate(records)]
            for records in (rows, expected)
        )
    assert_same_rows(rows, [row | AUDIT_TIMESTAMPS for row in expected], JSON_COLUMNS)


def test_full_load_quarantines_malformed_documents_verbatim(dataset, plain):
    expected = [
        {
            "table_name": feed,
            "delivery_id": delivery["delivery_id"],
            "record": delivery["doc"],
        }
        for feed in JSON_FEEDS
        for delivery, doc in plain.deliveries(feed)
        if doc is None
    ]
    malformed_df = dataset[QUARANTINE].filter("reason = 'unreadable'")
    assert_same_rows(
        malformed_df.select("table_name", "delivery_id", "record"), expected
    )


def test_insert_new_players(spark, data_dir, plain):
    existing = [row | {"origin": "stored"} for row in plain.file("stored_players")]
    incoming = [
        row | AUDIT_TIMESTAMPS | {"origin": "inserted"} for row in plain.good("players")
    ]
    expected = simulate_inserts(PLAYERS, incoming, existing)
    assert_same_rows(loading.insert_new_players(spark, data_dir), expected)

    xmlbam_to_espn = {
        row["id_xmlbam"]: row["id_espn"]
        for row in expected
        if row["id_xmlbam"] is not None
    }
    candidates = [
        row | {"held_by": xmlbam_to_espn.get(row["id_xmlbam"], row["id_espn"])}
        for row in incoming
    ]
    rejected = [row for row in candidates if row["held_by"] != row["id_espn"]]
    assert_same_rows(loading.refused_players(spark, data_dir), rejected, width=5)


def test_upsert_batting_stats(spark, data_dir, plain):
    existing = index_by(plain.file("stored_batting"), *BATTING.key)
    expected = {key: row | {"action": "kept"} for key, row in existing.items()}
    for key, row in index_by(plain.kept(BATTING.name), *BATTING.key).items():
        if key in existing:
            expected[key] |= select_columns(row, " ".join(BATTING_SPEC.stats)) | {
                "action": "updated"
            }
        else:
            expected[key] = row | AUDIT_TIMESTAMPS | {"id": None, "action": "inserted"}

    rows = flatten_rows(collect(loading.upsert_batting_stats(spark, data_dir)))
    new_ids = [row["id"] for row in rows if row["action"] == "inserted"]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(row["id"] for row in existing.values())
    rows = [row | {"id": None} if row["action"] == "inserted" else row for row in rows]
    assert_same_rows(rows, expected.values())


def test_refresh_season_partition(spark, data_dir, plain):
    history = [row for row in plain.file("stored_batting") if row["season_id"] != 2026]
    expected = []
    for rows in group_by(
        history + plain.kept(BATTING.name), "season_id", "stat_period"
    ).values():
        home_runs = [round_decimal(row["HR"]) for row in rows]
        counts = {
            "row_count": len(rows),
            "hr_rows": len(home_runs) - home_runs.count(None),
        }
        expected.append(rows[0] | counts | {"hr_total": total(home_runs)})
    assert_same_rows(
        loading.refresh_season_partition(spark, data_dir), expected, width=5
    )


def test_database_batch_write(spark, data_dir, plain):
    expected = [
        rows[0]
        | {
            "row_count": len(rows),
            "teams": len(group_by(rows, "team_id")),
            "players": len(group_by(rows, "player_id")),
            "keeper_total": total(row["keeper_value"] for row in rows),
            "last_acquired": max(
                filter(None, group_by(rows, "acquisition_date")), default=None
            ),
        }
        for rows in group_by(
            plain.kept("roster_slots"), "season_id", "lineup_slot"
        ).values()
    ]
    assert_same_rows(loading.database_batch_write(spark, data_dir), expected, width=7)


def _simulate_deletes(stored, requests):
    """Return remaining rows by table and row ID, and rejected deletes as (table, ID, blocking table)."""
    rows = {
        table: index_by(map(dict, stored[table.name]), table.row_id)
        for table in DATA_TABLES
    }
    rejections = set()
    stages = {"player_id": "players", "matchup_id": "matchups", "league_id": "leagues"}
    for column, name in (stages | {"team_id": "teams"}).items():
        root_table = TABLES_BY_NAME[name]
        accepted_actions = []
        child_indexes = [
            (table, fk, group_by(rows[table].values(), fk.column))
            for table in DATA_TABLES
            for fk in table.foreign_keys
        ]
        for root_id in {request[column] for request in requests} & set(
            rows[root_table]
        ):
            actions = [("cascade", root_table, root_id)]
            for rule, parent, parent_id in actions:
                actions += [
                    (fk.on_delete.value, table, row[table.row_id])
                    for table, fk, rows_by_parent in child_indexes
                    if rule == "cascade" and fk.parent is parent
                    for row in rows_by_parent[parent_id]
                ]
            deleted = {action[1:] for action in actions if action[0] == "cascade"}
            blockers = {
                action[1:] for action in actions if action[0] == "block"
            } - deleted
            rejections |= {(name, root_id, table.name) for table, _ in blockers}
            accepted_actions += [] if blockers else actions
        for rule, table, row_id in accepted_actions:
            if rule == "cascade":
                rows[table].pop(row_id, None)
            elif rule == "set null" and row_id in rows[table]:
                rows[table][row_id] |= {"team_id": None, "nulled": True}
    return rows, rejections


def test_cascade_delete(spark, data_dir, plain, dataset_copy):
    remaining_rows, rejections = _simulate_deletes(
        plain.stored, plain.file("delete_requests")
    )
    rejected_counts = Counter(
        name for name, _ in {rejection[:2] for rejection in rejections}
    )
    expected = [
        {
            "table_name": table.name,
            "rows_before": len(plain.stored[table.name]),
            "deleted": len(plain.stored[table.name]) - len(rows),
            "nulled": sum("nulled" in row for row in rows.values()),
            "refused": rejected_counts[table.name],
            "rows_after": len(rows),
        }
        for table, rows in remaining_rows.items()
    ]
    requests_df = read_table(spark, data_dir, "delete_requests")
    assert_same_rows(delete_rows(dataset_copy, requests_df), expected)

    snapshot = dataset_copy.snapshot()
    assert set(map(tuple, snapshot[REFUSED_DELETES].collect())) == rejections
    assert count_orphans(snapshot, DATA_TABLES).filter("orphans > 0").isEmpty()


def test_delete_rewrites_only_affected_tables(spark, data_dir, dataset_copy):
    before = dataset_copy.snapshot()
    requests_df = read_table(spark, data_dir, "delete_requests").selectExpr(
        "matchup_id",
        *(f"bigint(NULL) AS {name}" for name in ("player_id", "league_id", "team_id")),
    )
    delete_rows(dataset_copy, requests_df)
    after = dataset_copy.snapshot()
    rewritten = {name for name in before if before.parts(name) != after.parts(name)}
    assert rewritten == {"matchups", "matchup_categories"}
