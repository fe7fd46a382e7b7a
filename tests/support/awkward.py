"""Generate small fuzzed feeds with a high rate of edge cases and malformed records.

All names, IDs and malformed strings are synthetic. IDs are drawn from small ranges to force
frequent key collisions.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from fieldhouse.model.vocabulary import (
    POSITION_FIELDS,
    PROJECTION_PERIODS,
    SCENARIOS,
    STAT_PERIODS,
)

TABLE_NAMES = """player_feed league_feed roster_feed schedule_feed pricing_feed bio_feed crosswalk_feed
    stored_players stored_batting upload_log bucket_objects delete_requests""".split()

MISSING = object()
PLAYER_IDS = [8_000_000_000 + number for number in range(45)]
LEAGUE_IDS = [8_100_000_000 + number for number in range(5)]
TEAM_IDS = [1, 17, 170, 2, *(8_200_000_000 + number for number in range(12))]
MATCHUP_IDS = [8_300_000_000 + number for number in range(120)]

NUMBERS = [
    0,
    1,
    31,
    45,
    0.0,
    -0.0,
    0.2785,
    0.5005,
    -0.0005,
    2.5,
    -2.5,
    30.0,
    99.995,
    1e-7,
    1234.5,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 3e9]
NAMES = [
    "Ana Ruiz",
    "ANA RUIZ",
    "Åsa Öl",
    " padded ",
    "",
    'quote " \\ and\nbreak',
    "😀" * 200,
]
JSON_VALUES = [
    *(
        None,
        False,
        True,
        0,
        0.0,
        7,
        -1.5,
        "",
        "0",
        "text",
        "{}",
        '{"AB": 1}',
        [],
        {},
        [None],
        [[]],
    ),
    {"HR": 12, "AVG": 0.25, "note": None},
    {"HR": "12", "K": 1e2, "ERA": 3.0, "heart": {"runs": -4.25}},
    {"IP": None, "hr": 3, "heart": [1]},
    {"HR": True, "WHIP": 1.1, "heart": {"runs": "4"}},
    [{"pitch": "fast"}, {"pitch": "slow"}],
    [{"pitch": 5}],
]
TIMESTAMP_STRINGS = [
    *("2026-04-07", "20260407", "2026-04-07T10", "2026-04-07 10:15", "20260407T101530"),
    *(
        "2026-04-07T10:15:30.1234567Z",
        "2026-04-07T10:15:30,5+0530",
        "2026-12-31T23:30:00-01",
    ),
    *(
        "2026-03-08T02:30:00",
        "2026-01-01T00:10:00-00:30",
        "2026-02-30",
        "20260230T10:00",
    ),
    *(
        "2026",
        "2026-04",
        "2026-4-7",
        "2026-0407",
        " 2026-04-07",
        "2026-04-07\n",
        "",
        "soon",
    ),
    *(
        "2026-04-07T25:00:00",
        "2026-04-07T10:15:60Z",
        "2026-04-07T10:61+01:00",
        "2026-04-07T",
    ),
]
MALFORMED_DOCUMENTS = [
    *(
        None,
        "",
        "null",
        "[]",
        "7",
        "<html>",
        "{'league_id': 1}",
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
    ),
    *(
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        '{"a": {"b": tru}}',
        '{"a": [1,]}',
        '{"a": 1}]',
    ),
]


class FuzzGenerator(random.Random):
    def usually(self, default, *alternatives, rate=0.12):
        return self.choice(alternatives) if self.random() < rate else default

    def id(self, ids, rate=0.06):
        return self.usually(self.choice(ids), None, MISSING, rate=rate)

    def text(self, default, limit, rate=0.08):
        return self.usually(
            default, None, MISSING, "", "é" * limit, "x" * (limit + 1), rate=rate
        )

    def number(self):
        return self.usually(self.choice(NUMBERS), *EDGE_CASE_NUMBERS)

    def count(self):
        return self.usually(
            self.randrange(20), None, MISSING, MISSING, -(2**31), 2**31, rate=0.2
        )

    def flag(self):
        return self.usually(False, True, None, MISSING, rate=0.35)

    def season(self):
        return self.usually(2026, 2025, 2025, None, MISSING)

    def numbers(self, keys, size_bound):
        return {
            key: self.number()
            for key in self.sample(keys.split(), self.randrange(size_bound))
        }

    def several(self, factory, size_bound):
        return [
            self.usually(factory(), None, {}, rate=0.06)
            for _ in range(self.randrange(size_bound))
        ]

    def container(self, value):
        return self.usually(value, None, MISSING, type(value)())

    def object(self, **keys):
        keys["Surprise"] = self.usually(MISSING, None, math.nan, {"deep": [1]})
        items = [(key, value) for key, value in keys.items() if value is not MISSING]
        return dict(self.sample(items, len(items)))

    def document(self, value):
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.usually(None, 2)
        )
        return self.usually(
            text, self.choice(MALFORMED_DOCUMENTS), text[:-1], f" {text}\n", rate=0.15
        )


def write_fuzzed_dataset(sample_dir, output_dir, seed):
    """Copy the sample tables to `output_dir`, adding fuzzed deliveries and delete requests."""
    fuzzer = FuzzGenerator(seed)
    fuzzed_rows = {
        "player_feed": [_generate_player_delivery(fuzzer) for _ in range(220)],
        "league_feed": [_generate_league_delivery(fuzzer) for _ in range(16)],
        "roster_feed": [_generate_roster_delivery(fuzzer) for _ in range(90)],
        "schedule_feed": [_generate_schedule_delivery(fuzzer) for _ in range(30)],
        "pricing_feed": [_generate_pricing_delivery(fuzzer) for _ in range(40)],
        "bio_feed": [_generate_bio_delivery(fuzzer) for _ in range(200)],
        "crosswalk_feed": [_generate_crosswalk_delivery(fuzzer) for _ in range(200)],
        "delete_requests": [_generate_delete_request(fuzzer) for _ in range(14)],
    }
    for name in TABLE_NAMES:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = fuzzed_rows.get(name, [])
        for row_id, row in enumerate(rows, start=90_000_000_000):
            timestamp = datetime(2026, 7, 13) + timedelta(
                hours=23 * fuzzer.randrange(5)
            )
            row |= {"delivery_id": row_id, "request_id": row_id}
            row |= {"fetched_at": timestamp, "requested_at": timestamp}
            row["feed_league_id"] = fuzzer.choice(LEAGUE_IDS)
        if name in ("crosswalk_feed", "delete_requests"):
            rows += rows[:8]
        fuzzed_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([fuzzed_table, table]), output_dir / f"{name}.parquet"
        )


def _generate_player_delivery(fuzzer):
    stats = {}
    for source, key in [*STAT_PERIODS, ("espn", "postseason")]:
        period_stats = fuzzer.numbers(
            "AB AVG BB B_BB SO B_SO K IP ERA P_H H RBI swings k_per_9 hr new", 6
        )
        if key == "current_season":
            period_stats["HR"] = fuzzer.number()
        if key == "current_season" or fuzzer.random() < 0.2:
            stats.setdefault(source, {})[key] = fuzzer.usually(period_stats, None, {})
    for source, key in fuzzer.sample(list(PROJECTION_PERIODS), 3):
        stats.setdefault(source, {})[key] = fuzzer.choice(JSON_VALUES)
    valuations = {
        scenario: fuzzer.usually(_generate_valuation(fuzzer), None, {}, {"other": 1})
        for scenario in fuzzer.sample(
            [*SCENARIOS, "current", "current", "Current", "s" * 21], 3
        )
    }
    document = fuzzer.object(
        id_espn=fuzzer.id(PLAYER_IDS),
        id_xmlbam=fuzzer.id(range(60), rate=0.5),
        id_fangraphs=fuzzer.text(fuzzer.usually(None, "1", "2", "x1"), 20),
        name=fuzzer.text(fuzzer.choice(NAMES), 255),
        name_ascii=fuzzer.choice(NAMES),
        pro_team=fuzzer.text(fuzzer.choice(["AAA", "aaa", "BBB", "CCC"]), 10),
        primary_position=fuzzer.text(fuzzer.choice(["C", "SP"]), 10),
        eligible_slots=fuzzer.container(fuzzer.choice([["C", "UTIL"], [None, "C"]])),
        weight=fuzzer.usually(180.25, None, 9999.94, 9999.95, math.nan, -0.05, 200),
        height=fuzzer.count(),
        date_of_birth=fuzzer.usually(
            fuzzer.choice(["2000-02-29", "1999-06-30", "1999-07-01", "2026-07-01"]),
            *(None, "1999-02-29", "1999-6-30", "19990630", "", "1999-06-30 "),
        ),
        birth_place=fuzzer.container(
            {"city": None, "country": "Østmark", "state": "x"}
        ),
        injured=fuzzer.flag(),
        player_type=fuzzer.choice(
            [MISSING, MISSING, None, "HiTTer", "batter", "Pitcher", "batter "]
        ),
        stats=fuzzer.container(stats),
        valuations=fuzzer.usually(
            valuations, None, MISSING, [], [{"primary_position": "C"}]
        ),
    )
    file_name = (
        f"{fuzzer.choice(['hitters', 'pitchers'])}_2026090{fuzzer.randrange(3)}_00.json"
    )
    return {"file_name": file_name, "doc": fuzzer.document(document)}


def _generate_valuation(fuzzer):
    categories = f"HR hr K/9 ERA SBN {'c' * 21}"
    return fuzzer.object(
        primary_position=fuzzer.text(fuzzer.choice(["C", "SP", "c"]), 10),
        tier=fuzzer.text("top", 20),
        total_z=fuzzer.number(),
        total_dollars=fuzzer.number(),
        z_scores=fuzzer.container(fuzzer.numbers(categories, 5)),
        dollar_values=fuzzer.container(fuzzer.numbers(categories, 5)),
    )


def _generate_league_delivery(fuzzer):
    def generate_category():
        name = fuzzer.text(
            fuzzer.choice(["HR", "HR", "hr", "K/9", "ERA", "K", "swings", "AVG"]), 20
        )
        return fuzzer.object(
            stat_id=fuzzer.id(range(6)), name=name, is_reverse=fuzzer.flag()
        )

    stat_types = fuzzer.sample(
        ["batting", "pitching", "fielding", "a very long type"], 3
    )
    limits = fuzzer.object(
        stat_id=fuzzer.count(), min=fuzzer.number(), max_per_matchup=fuzzer.number()
    )
    document = fuzzer.object(
        league_id=fuzzer.id(LEAGUE_IDS[:4]),
        season_id=fuzzer.season(),
        league_name=fuzzer.text("Ligue Été", 100),
        num_teams=fuzzer.count(),
        roster_settings=fuzzer.choice(JSON_VALUES),
        scoring_categories=fuzzer.container(
            {
                stat_type: fuzzer.usually(fuzzer.several(generate_category, 6), None)
                for stat_type in stat_types
            }
        ),
        games_started_limits=fuzzer.container(limits),
    )
    return {
        "file_name": f"league_{fuzzer.choice(LEAGUE_IDS)}_summary.json",
        "doc": fuzzer.document(document),
    }


def _generate_roster_delivery(fuzzer):
    def generate_entry():
        return fuzzer.object(
            player_id=fuzzer.id(PLAYER_IDS),
            lineup_slot=fuzzer.text(
                fuzzer.choice(["C", "c", "BE", "BE ", MISSING]), 20
            ),
            acquisition_type=fuzzer.text("ADD", 20),
            acquisition_date=fuzzer.choice([*TIMESTAMP_STRINGS, None, MISSING]),
            keeper_value=fuzzer.count(),
            eligible_date_by_position=fuzzer.container({"C": "2026-04-01", "1B": None}),
            jersey=fuzzer.usually(MISSING, 7),
        )

    fields = {
        field: fuzzer.container(
            fuzzer.choice([generate_entry(), fuzzer.several(generate_entry, 5)])
        )
        for field in fuzzer.sample(POSITION_FIELDS, fuzzer.choice([0, 4, 8]))
    }
    win_pct = fuzzer.usually(
        fuzzer.choice([0.5, 0.565476, 0.56545, None]), 9.99994, 9.99995, math.inf
    )
    document = fuzzer.object(
        team_id=fuzzer.id(TEAM_IDS[:-2]),
        league_id=fuzzer.id(LEAGUE_IDS),
        season_id=fuzzer.season(),
        team_name=fuzzer.text(fuzzer.choice(NAMES), 255),
        team_logo=fuzzer.text("logo", 500),
        primary_owner=fuzzer.text(fuzzer.choice("abc"), 100, rate=0.3),
        owners=fuzzer.container(["a", None]),
        record=fuzzer.container(
            fuzzer.object(wins=fuzzer.count(), percentage=win_pct, games_back=2.25)
        ),
        transactions=fuzzer.container(
            fuzzer.object(drops=fuzzer.count(), waiver_rank=fuzzer.count())
        ),
        **fields,
    )
    return {
        "file_name": f"team_{fuzzer.choice(TEAM_IDS)}_roster.json",
        "doc": fuzzer.document(document),
    }


def _generate_schedule_delivery(fuzzer):
    def generate_result():
        return fuzzer.object(
            category=fuzzer.text(fuzzer.choice(["HR", "hr", "ERA"]), 20),
            value=fuzzer.number(),
            result=fuzzer.text(fuzzer.choice(["WIN", "LOSS", "TIE", "win"]), 10),
        )

    def generate_matchup():
        team_fields = {}
        for side in ("team1", "team2"):
            score = fuzzer.choice(["1-0-0", "0-1-0", "1-1-0", "001-0-1", "0-15-1"])
            edge_case_scores = (
                "0-0-0",
                "1-0",
                " 1-0-0",
                "1-0-0\n",
                "1000-0-0",
                "١-0-0",
            )
            games_started = fuzzer.object(
                value=fuzzer.number(), limit_exceeded=fuzzer.flag()
            )
            team_fields[f"{side}_id"] = fuzzer.id(TEAM_IDS[2:], rate=0.12)
            team_fields[f"{side}_score"] = fuzzer.text(
                fuzzer.usually(score, *edge_case_scores), 20
            )
            team_fields[f"{side}_categories"] = fuzzer.container(
                fuzzer.several(generate_result, 4)
            )
            team_fields[f"{side}_games_started"] = fuzzer.container(games_started)
        return fuzzer.object(
            matchup_id=fuzzer.id(MATCHUP_IDS),
            period_id=fuzzer.id(range(1, 9)),
            is_playoff=fuzzer.flag(),
            is_bye_week=fuzzer.flag(),
            winner_id=fuzzer.choice(
                [team_fields["team1_id"], team_fields["team2_id"], None, TEAM_IDS[3]]
            ),
            **team_fields,
        )

    document = fuzzer.object(
        league_id=fuzzer.id(LEAGUE_IDS),
        season_id=fuzzer.season(),
        matchups=fuzzer.container(fuzzer.several(generate_matchup, 25)),
    )
    file_name = f"league_{fuzzer.choice(LEAGUE_IDS)}_schedule.json"
    return {"file_name": file_name, "doc": fuzzer.document(document)}


def _generate_pricing_delivery(fuzzer):
    edge_case_numbers = (
        "",
        " 1.5 ",
        '"2.5"',
        "1e-3",
        "-.5",
        "+7.",
        "nan",
        "-inf",
        " ",
        "1d",
        '"1,5"',
        "0x1",
    )
    column_generators = {
        "position": lambda: fuzzer.usually(
            fuzzer.choice(["C", "SP", '"c"']), "", " C", '"A ""B"""'
        ),
        "role": lambda: fuzzer.usually("HITTER", '""', "R" * 11, '"A,B"', 'A"B'),
        "rostered_count": lambda: fuzzer.usually(
            "12", "", " +7", "7.0", "3000000000", "1e1"
        ),
        "remark": lambda: fuzzer.choice(["", '"see ""notes"", please"']),
        **dict.fromkeys(
            ["dollars_per_z_HR", "dollars_per_z_K/9", "total_budget", "Total_Budget"],
            lambda: fuzzer.usually("2.0005", *edge_case_numbers, rate=0.3),
        ),
    }
    header = fuzzer.sample(
        list(column_generators),
        len(column_generators) - fuzzer.usually(0, 1, 2, rate=0.3),
    )
    lines = [",".join(fuzzer.usually(name, f'"{name}"') for name in header)]
    for _ in range(fuzzer.randrange(7)):
        row = [column_generators[name]() for name in header]
        lines.append(
            ",".join(
                fuzzer.usually(row, row[:-2], [*row, "extra"], [], [" "], rate=0.2)
            )
        )
    text = fuzzer.choice(["\n", "\r\n"]).join([*lines, *fuzzer.choice([[], [""]])])
    folder = fuzzer.choice(["current", "current", "ros", "Current", "current_old"])
    return {
        "file_name": f"{folder}/position_summary.csv",
        "csv_text": fuzzer.usually(text, None, ""),
    }


def _generate_bio_delivery(fuzzer):
    def fuzz_numeric(default):
        edge_cases = (
            None,
            "07",
            " 7 ",
            "7.0",
            73.0,
            73.5,
            "",
            "TBD",
            2**31,
            2**63,
            "-3",
            1e-30,
        )
        return fuzzer.usually(default, *edge_cases, math.inf, "NaN", rate=0.15)

    document = fuzzer.object(
        id=fuzzer.usually(
            fuzz_numeric(fuzzer.choice(PLAYER_IDS)),
            MISSING,
            str(PLAYER_IDS[0]),
            2**63 - 1,
        ),
        id_espn=fuzzer.usually(MISSING, PLAYER_IDS[1], "none"),
        name=fuzzer.choice(
            ["\tAna M. Ruiz　", "Ana Ruiz Jr.", "Ané Ruiz", "", " ", None]
        ),
        firstName=fuzzer.choice(["Ana", "ana", "Ané", "", None, MISSING]),
        first_name=fuzzer.choice(["Ana", MISSING]),
        last_name=fuzzer.choice([" Ruiz\u0085", "​Ruiz"]),
        name_ascii=fuzzer.choice(["Ana", "", None, MISSING]),
        slug=fuzzer.choice(["ana", MISSING]),
        slug_fangraphs="old",
        status=fuzzer.usually(
            "active", "retired", " retired", "Retired", None, rate=0.3
        ),
        eligibleSlots=fuzzer.usually(
            [" C\n", ""], None, ["C", None], [], MISSING, rate=0.2
        ),
        birthPlace=fuzzer.container({"city": " Rio ", "City": "x", "state": "y"}),
        injured=fuzzer.usually(MISSING, True, False, None, rate=0.2),
        weight=fuzz_numeric(180.55),
        height=fuzz_numeric(73),
        jersey=fuzz_numeric("07"),
    )
    return {"doc": fuzzer.document(document)}


def _generate_crosswalk_delivery(fuzzer):
    def choose_optional(*choices):
        return fuzzer.choice([*choices, "", None, MISSING])

    document = fuzzer.object(
        id_espn=fuzzer.id(PLAYER_IDS[:20], rate=0.5),
        xmlbam_id=fuzzer.id(range(60), rate=0.7),
        playerid=choose_optional("1", "x1", " 2"),
        name=choose_optional(" Åsa "),
        ascii_name=choose_optional("ana ruiz", "åsa öl", "ÅSA ÖL"),
        slug=choose_optional("new"),
        stats_api=choose_optional("/route"),
        team=choose_optional("AAA", "BBB", "CCC"),
    )
    return {"doc": fuzzer.document(document)}


def _generate_delete_request(fuzzer):
    ids = {
        "player_id": PLAYER_IDS,
        "league_id": LEAGUE_IDS,
        "team_id": TEAM_IDS[:5],
        "matchup_id": MATCHUP_IDS,
    }
    return {
        column: fuzzer.choice(ids[column])
        for column in fuzzer.sample(list(ids), fuzzer.randrange(3))
    }
