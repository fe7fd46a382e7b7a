"""Expected contents of the streaming tables after all deliveries have been processed."""

from collections import defaultdict

from tests.support.compare import group_by, select_columns
from tests.support.plain_load import recency, unpivot_matchups


def get_current_batting(reference):
    versions = group_by(
        reference.good("player_stats_batting"), "player_id", "stat_period"
    )
    return [max(rows, key=recency) for rows in versions.values()]


def current_slots(reference):
    return [
        slot
        for history in reference.roster_histories()
        for slot in history[-1]["slots"].values()
    ]


def get_current_records(reference):
    latest_matchups = [
        max(rows, key=recency)
        for rows in group_by(reference.good("matchups"), "matchup_id").values()
    ]
    records = defaultdict(
        lambda: dict.fromkeys(("won", "lost", "undecided", "byes"), 0)
    )
    for side in unpivot_matchups(latest_matchups):
        team_key = select_columns(side, "league_id season_id team_id")
        outcome = {None: "undecided", side["team_id"]: "won"}.get(
            side["winner_id"], "lost"
        )
        record = records[tuple(team_key.values())]
        record |= team_key
        record["byes" if side["is_bye_week"] else outcome] += 1
    return records.values()


def compute_daily_counts(reference):
    deliveries = [
        row
        | {"feed": feed, "fetch_date": row["fetched_at"].date(), "broken": doc is None}
        for feed in ("league_feed", "roster_feed", "schedule_feed")
        for row, doc in reference.deliveries(feed)
    ]
    return [
        rows[0]
        | {
            "deliveries": len(rows),
            "files": len(group_by(rows, "file_name")),
            "unreadable": sum(row["broken"] for row in rows),
            "doc_bytes": sum(len((row["doc"] or "").encode()) for row in rows),
            "last_fetched_at": max(row["fetched_at"] for row in rows),
        }
        for rows in group_by(
            deliveries, "feed", "feed_league_id", "fetch_date"
        ).values()
    ]
