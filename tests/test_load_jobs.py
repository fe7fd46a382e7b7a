"""Tests that a load reuses or skips work while its large tables wait on their parent tables."""

from fieldhouse.model.tables import ASSIGNMENTS, PLAYERS, ROSTER_SLOTS, TEAMS
from fieldhouse.operators import conflicts
from fieldhouse.plans.derive import Derivation
from tests.support.build import make_feeds


def test_tables_with_same_foreign_keys_share_missing_parent_lookup(spark):
    roster = {
        "team_id": 1,
        "league_id": 9,
        "bench": [{"player_id": 3}, {"player_id": 5}],
    }
    derivation = Derivation(
        make_feeds(spark, roster_feed=[roster]), [TEAMS, ROSTER_SLOTS]
    )
    foreign_keys = ROSTER_SLOTS.foreign_keys
    parents = {
        fk.parent.name: spark.range(4).toDF(fk.parent.row_id) for fk in foreign_keys
    }
    missing = derivation.missing_parents(ROSTER_SLOTS, parents)
    assert sorted(missing.ids.collect()) == [("leagues", 9), ("players", 5)]
    assert derivation.missing_parents(ASSIGNMENTS, parents) is missing
    assert derivation.missing_parents(TEAMS, parents).ids.collect() == [("leagues", 9)]


def test_small_conflict_sets_are_resolved_without_connected_components(
    spark, monkeypatch
):
    monkeypatch.delattr(conflicts, "connected_components")
    conflict_chain = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3)]
    players = [
        {
            "id_espn": espn_id + offset,
            "id_xmlbam": xmlbam_id + offset,
            "name": "Chained",
        }
        for espn_id, xmlbam_id in conflict_chain
        for offset in (0, 10)
    ]
    deduplicated_df = Derivation(
        make_feeds(spark, player_feed=players), [PLAYERS]
    ).kept(PLAYERS)
    actual = sorted(deduplicated_df.select("id_espn", "id_xmlbam").collect())
    assert actual == [(player_id, player_id) for player_id in (1, 2, 3, 11, 12, 13)]
