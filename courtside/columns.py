"""Column names, raw header names and feature lists shared by every module."""

from __future__ import annotations

# Raw statistics headers and the clean column each one becomes, in output order.
STAT_HEADER_TO_COLUMN: list[tuple[str, str]] = [
    ("Team", "team"),
    ("CONF", "conference"),
    ("G", "games"),
    ("W", "wins"),
    ("ADJOE", "adjusted_offensive_efficiency"),
    ("ADJDE", "adjusted_defensive_efficiency"),
    ("BARTHAG", "power_rating"),
    ("EFG_O", "effective_field_goal_percentage"),
    ("EFG_D", "effective_field_goal_percentage_allowed"),
    ("TOR", "turnover_rate"),
    ("TORD", "caused_turnover_rate"),
    ("ORB", "offensive_rebound_rate"),
    ("DRB", "defensive_rebound_rate"),
    ("FTR", "freethrows_attempted_rate"),
    ("FTRD", "freethrows_allowed_rate"),
    ("2P_O", "two_point_shooting_percentage"),
    ("2P_D", "two_point_shooting_percentage_allowed"),
    ("3P_O", "three_point_shooting_percentage"),
    ("3P_D", "three_point_shooting_percentage_allowed"),
    ("ADJ_T", "adjusted_tempo"),
    ("WAB", "wins_above_bubble"),
    ("SEED", "tournament_seed"),
    ("POSTSEASON", "postseason_result"),
]
KNOWN_STAT_HEADERS: list[str] = [h for h, _ in STAT_HEADER_TO_COLUMN]

# Headers that some seasons carry and the cleaned table drops.
DROPPED_STAT_HEADERS: list[str] = ["RK", "3PR", "3PRD", "EFGD_D", "EFG%", "EFGD%"]

TEXT_STATS = ["team", "conference"]
INT_STATS = ["games", "wins"]
# The 17 rate and efficiency statistics, in dimension order.
DOUBLE_STATS: list[str] = [c for _, c in STAT_HEADER_TO_COLUMN[4:21]]

# Raw headers whose fields must be numeric text.
NUMERIC_STAT_HEADERS: list[str] = [h for h, _ in STAT_HEADER_TO_COLUMN[2:22]]

TEAM_STATS_COLUMNS: list[str] = [c for _, c in STAT_HEADER_TO_COLUMN] + [
    "source_filename",
    "college_season",
    "losses",
]

# Statistics carried per side in the wide training set, in dimension order.
WIDE_SIDE_COLUMNS: list[str] = (
    ["conference", "games", "wins"] + DOUBLE_STATS + ["tournament_seed", "losses"]
)
WIDE_NUMERIC_SIDE_COLUMNS: list[str] = WIDE_SIDE_COLUMNS[1:]

GAME_COLUMNS: list[str] = [
    "game_date",
    "team_1",
    "team_1_score",
    "team_2",
    "team_2_score",
    "team_1_won",
    "winning_team",
    "college_season",
]

# The comparison features, in output order. The spelling "effeciency" is part
# of the published feature names and is kept.
PLAIN_DIFFERENCES = {
    "games_difference": "games",
    "wins_difference": "wins",
    "losses_difference": "losses",
    "offensive_effeciency_difference": "adjusted_offensive_efficiency",
    "defensive_effeciency_difference": "adjusted_defensive_efficiency",
    "power_rating_difference": "power_rating",
    "effective_field_goal_percentage_difference": "effective_field_goal_percentage",
    "effective_field_goal_percentage_allowed_difference": "effective_field_goal_percentage_allowed",
    "turnover_rate_difference": "turnover_rate",
    "offensive_rebound_rate_difference": "offensive_rebound_rate",
    "defensive_rebound_rate_difference": "defensive_rebound_rate",
    "freethrows_attempted_rate_difference": "freethrows_attempted_rate",
    "freethrows_allowed_rate_difference": "freethrows_allowed_rate",
    "two_point_shooting_percentage_difference": "two_point_shooting_percentage",
    "two_point_shooting_percentage_allowed_difference": "two_point_shooting_percentage_allowed",
    "three_point_shooting_percentage_difference": "three_point_shooting_percentage",
    "three_point_shooting_percentage_allowed_difference": "three_point_shooting_percentage_allowed",
    "adjusted_tempo_difference": "adjusted_tempo",
    "wins_above_bubble_difference": "wins_above_bubble",
}
# Spread name -> (own statistic, opponent's counterpart); the t2_ twin swaps sides.
SPREADS = {
    "efficiency_spread": ("adjusted_offensive_efficiency", "adjusted_defensive_efficiency"),
    "effective_field_goal_percentage_spread": (
        "effective_field_goal_percentage",
        "effective_field_goal_percentage_allowed",
    ),
    "turnover_rate_spread": ("turnover_rate", "caused_turnover_rate"),
    "offensive_rebound_rate_spread": ("offensive_rebound_rate", "defensive_rebound_rate"),
}

FEATURE_COLUMNS: list[str] = [
    "games_difference",
    "wins_difference",
    "losses_difference",
    "offensive_effeciency_difference",
    "defensive_effeciency_difference",
    "t1_efficiency_spread",
    "t2_efficiency_spread",
    "power_rating_difference",
    "effective_field_goal_percentage_difference",
    "effective_field_goal_percentage_allowed_difference",
    "t1_effective_field_goal_percentage_spread",
    "t2_effective_field_goal_percentage_spread",
    "turnover_rate_difference",
    "t1_turnover_rate_spread",
    "t2_turnover_rate_spread",
    "offensive_rebound_rate_difference",
    "defensive_rebound_rate_difference",
    "t1_offensive_rebound_rate_spread",
    "t2_offensive_rebound_rate_spread",
    "freethrows_attempted_rate_difference",
    "freethrows_allowed_rate_difference",
    "two_point_shooting_percentage_difference",
    "two_point_shooting_percentage_allowed_difference",
    "three_point_shooting_percentage_difference",
    "three_point_shooting_percentage_allowed_difference",
    "adjusted_tempo_difference",
    "wins_above_bubble_difference",
    "tournament_seed_difference",
]
INT_FEATURES = {"games_difference", "wins_difference", "losses_difference", "tournament_seed_difference"}

# The four effective-field-goal features that default to 0.0 when missing.
EFG_FEATURES: list[str] = [
    "effective_field_goal_percentage_difference",
    "effective_field_goal_percentage_allowed_difference",
    "t1_effective_field_goal_percentage_spread",
    "t2_effective_field_goal_percentage_spread",
]

DIFFERENCE_KEY_COLUMNS = ["team_1", "team_2", "t1_conference", "t2_conference"]
DIFFERENCE_COLUMNS: list[str] = ["team_1_won"] + DIFFERENCE_KEY_COLUMNS + FEATURE_COLUMNS

# Seed used for a team without a tournament seed in differences and the wide set.
MISSING_SEED = 20
# Fixed seed for every seeded random choice (sampling, splits, weights).
RANDOM_SEED = 105
# Placeholder opponent that stands for teams without statistics.
PLACEHOLDER_OPPONENT = "Non-Division I"
