"""Names used by the upstream providers for periods, stats, scenarios and roster fields."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Maps each stat block's (source, key under `stats`) to its stored stat_period.
STAT_PERIODS = {
    ("espn", "projections"): "espn_proj",
    ("espn", "current_season"): "espn_current",
    ("espn", "previous_season"): "espn_previous",
    ("espn", "last_7_games"): "espn_last_7",
    ("espn", "last_15_games"): "espn_last_15",
    ("espn", "last_30_games"): "espn_last_30",
    ("savant", "all"): "savant_all",
    ("savant", "vs_r"): "savant_vs_r",
    ("savant", "vs_l"): "savant_vs_l",
}
CURRENT_PERIOD = "espn_current"

# Maps each schemaless blob's (source, key under `stats`) to its stored projection_period.
PROJECTION_PERIODS = {
    ("fangraphs", "projections"): "preseason",
    ("fangraphs", "projs_updated"): "updated",
    ("fangraphs", "ros"): "ros",
    ("savant", "statcast"): "statcast",
    ("savant", "home_runs"): "home_runs",
    ("savant", "sprint_speed"): "sprint_speed",
    ("savant", "swing_take"): "swing_take",
    ("savant", "expected_statistics"): "expected_statistics",
    ("savant", "pitch_arsenal"): "pitch_arsenal",
}

# The valuation scenarios expected in a complete dataset.
SCENARIOS = ("preseason", "updated", "ros", "synthetic", "current")
CURRENT_SCENARIO = "current"

# The roster document keys that contain players, in load order.
POSITION_FIELDS = tuple(
    "c first_base second_base third_base shortstop util outfield sp rp bench injured_list".split()
)
PITCHER_POSITIONS = ("SP", "RP")

# A price file has one `<measure>_<category>` column for each combination of these.
PRICE_MEASURES = ("budget", "pool_total_z", "dollars_per_z", "replacement_baseline")
PRICE_CATEGORIES = tuple("R HR RBI SBN OBP SLG IP ERA WHIP K/9 QS SVHD".split())

# Maps scoring categories to stat columns where the names differ.
CATEGORY_COLUMNS = {"K/9": "k_per_9"}


@dataclass(frozen=True, eq=False)
class StatSpec:
    """The stats stored for one player type.

    `groups` lists the stat columns by topic, in storage order. `fallbacks` lists the keys to try
    when a stat's own key has no value. The presence of any of `telling_keys` in a stat block
    identifies the player type.
    """

    player_type: str
    groups: Mapping[str, str]
    whole_numbers: tuple[str, ...]
    fallbacks: Mapping[str, tuple[str, ...]]
    telling_keys: tuple[str, ...]

    @property
    def stats(self) -> list[str]:
        """All stat columns, in storage order."""
        return [stat for group in self.groups.values() for stat in group.split()]

    def keys_of(self, stat: str) -> tuple[str, ...]:
        """Return the source keys that can populate `stat`, in priority order."""
        return (stat, *self.fallbacks.get(stat, ()))


# Stat keys match the providers' spelling, including the misspelled `percieved_velo`.
BATTING_SPEC = StatSpec(
    player_type="batter",
    groups={
        "appearances": "G AB PA",
        "hits": "H singles doubles triples HR XBH TB",
        "scoring": "R RBI",
        "baserunning": "SB CS SBN",
        "plate": "BB IBB HBP SF SAC SO GDP",
        "rates": "AVG OBP SLG OPS BABIP ISO wOBA",
        "contact": "exit_velo adj_exit_velo launch_angle",
        "swing": "attack_angle attack_dir bat_speed swing_length swing_path_tilt",
        "swing_results": "swing_miss_pct swings takes whiffs",
        "barrels": "barrel_rate barrels_per_bbe_pct barrels_per_pa_pct barrels_total",
        "quality": "hard_hit_rate hardhit_pct batter_run_value_per_100",
        "expected": "xAVG xOBP xSLG xwOBA xAVGdiff xOBPdiff xSLGdiff",
        "discipline": "BB_pct K_pct BBdist Kdist BIP",
        "pitch_counts": "pitches total_pitches pitch_percent",
        "tracking": "run_exp rate_ideal_attack_angle percieved_velo pitch_velo wOBAdiff",
        "ranks": """barrels_per_bbe_pct_pct_rnk barrels_per_pa_pct_pct_rnk
                    barrels_total_pct_rnk hardhit_pct_pct_rnk""",
    },
    whole_numbers=("swings", "takes", "whiffs", "barrels_total"),
    fallbacks={"BB": ("B_BB",), "IBB": ("B_IBB",), "SO": ("B_SO", "K")},
    telling_keys=("AB", "AVG", "B_BB", "B_SO", "OBP", "SLG", "singles"),
)

PITCHING_SPEC = StatSpec(
    player_type="pitcher",
    groups={
        "workload": "GP GS OUTS IP TBF",
        "outcomes": "H R ER HR BB IBB K HBP WP BK",
        "decisions": "W L WPCT QS SV HLD SVHD SVO BLSV SV_pct",
        "rates": "ERA WHIP OBA OOBP k_bb_ratio k_per_9 bb_per_9",
        "delivery": """velo spin_rate eff_min_vel percieved_velo
                       release_extension release_pos_x release_pos_z""",
        "movement": "break_z induced_break_z break_x_arm_side break_x_batter_in arm_angle",
        "run_value": "pitcher_run_exp pitcher_run_value_per_100",
        "contact": "exit_velo adj_exit_velo launch_angle swing_miss_pct swings takes whiffs",
        "expected": "xAVG xOBP xSLG xwOBA xAVGdiff xOBPdiff xSLGdiff",
        "opponents": "AVG OBP SLG BABIP ISO BB_pct K_pct BBdist BIP PA",
        "pitch_counts": "pitches total_pitches pitch_percent",
        "barrel_rates": """barrels_per_bbe_pct barrels_per_bbe_pct_pct_rnk
                           barrels_per_pa_pct barrels_per_pa_pct_pct_rnk""",
        "hard_contact": "barrels_total barrels_total_pct_rnk hardhit_pct hardhit_pct_pct_rnk",
        "quality": "rate_ideal_attack_angle run_exp wOBA wOBAdiff",
    },
    whole_numbers=("swings", "takes", "whiffs"),
    fallbacks={
        "H": ("P_H",),
        "R": ("P_R",),
        "HR": ("P_HR",),
        "BB": ("P_BB",),
        "IBB": ("P_IBB",),
    },
    telling_keys=("IP", "ERA", "WHIP", "K", "ER", "P_H", "P_BB", "P_HR", "P_R"),
)
